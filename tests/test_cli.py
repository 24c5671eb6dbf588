"""The command line runs queries and SQL on the current session."""

import pytest

from ratingsforge.__main__ import main


def test_query_and_sql(spark, data_root, capsys):
    folder = f"{data_root}/sf0.001"
    main(["query", "anomaly_counts", folder])
    assert "spikes" in capsys.readouterr().out
    main(["sql", "SELECT COUNT(*) AS n_schools FROM dim_school", folder])
    assert "n_schools" in capsys.readouterr().out


def test_unknown_query_is_an_error(spark, data_root):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", f"{data_root}/sf0.001"])
