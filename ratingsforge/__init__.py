"""ratingsforge: school and district accountability analytics on Spark.

The package turns raw accountability sheets (detail indicators, totals and
multi-year rating histories) into a star schema, then derives rating tiers,
year-over-year anomalies, subgroup achievement gaps, data-quality reports and
dashboard datasets. Every operator is a DataFrame -> DataFrame (or
Column -> Column) function, so the whole flow stays one lazy Spark plan.

Sub-packages:

- ``functions``: column expressions (cell parsing, tiers, flags, rounding).
- ``sources``: sheet readers with declared schemas, workbook (XLSX) scan, CSV.
- ``operators``: loading, history, anomalies, equity, views, reports.
- ``plans``: the model that wires operators for one input folder, the named
  queries and the whole jobs (star-schema load, anomaly run, exports).
- ``streaming``: incremental merge of detail files as they arrive.
"""

__version__ = "0.1.0"
