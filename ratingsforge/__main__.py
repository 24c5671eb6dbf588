"""Run a job or show a query from the command line.

    python -m ratingsforge load       <folder> [--out DIR]
    python -m ratingsforge anomalies  <folder> [--out DIR]
    python -m ratingsforge dashboard  <folder> [--out DIR]
    python -m ratingsforge query NAME <folder> [--rows N]
    python -m ratingsforge sql "SELECT ..." <folder> [--rows N]

``folder`` holds the four raw sheets as Parquet tables. The session comes
from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` options
(master, ``spark.checkpoint.dir`` and the rest) apply.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ratingsforge.plans import jobs, queries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratingsforge", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "anomalies", "dashboard"):
        p = sub.add_parser(name)
        p.add_argument("folder")
        p.add_argument("--out", default=None, help="output folder (default: under spark.checkpoint.dir)")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("folder")
    q.add_argument("--rows", type=int, default=20)
    s = sub.add_parser("sql")
    s.add_argument("statement")
    s.add_argument("folder")
    s.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ratingsforge {args.command}").getOrCreate()
    if args.command == "load":
        jobs.load_star_schema(spark, args.folder, args.out).show(truncate=False)
    elif args.command == "anomalies":
        jobs.composite_anomaly_run(spark, args.folder, args.out).groupBy("year_to", "anomaly_direction").count().orderBy(
            "year_to", "anomaly_direction").show(truncate=False)
    elif args.command == "dashboard":
        jobs.dashboard_exports(spark, args.folder, args.out).show(truncate=False)
    elif args.command == "query":
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"no query named {args.name!r}")
        fn(spark, args.folder).show(args.rows, truncate=False)
    else:
        jobs.sql_views(spark, args.folder, args.statement).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
