"""Jobs against DuckDB SQL that states their result, on the stored tables."""

import pytest

from tickline.plans import files, quality, research, stored

from conftest import duckdb_rows, normalize_rows

TABLES = ["eod_prices", "trades", "watchlists", "source_files", "report_lines", "history_lines",
          "refresh_log", "job_events", "run_log", "advice_requests", "ranking_requests",
          "recommendations", "ranking_runs", "ranking_candidates", "ranking_evaluations"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_staging_matches_sql(spark, data_dir, scale):
    import os

    root = os.path.join(data_dir, scale)
    got = normalize_rows(files.stage_symbol_history_job(spark, root).collect())
    want = normalize_rows(duckdb_rows(root, files.STAGE_SYMBOL_HISTORY_SQL, TABLES))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_inventory_matches_sql(spark, data_dir, scale):
    """The error text is free, so the comparison uses whether a file failed."""
    import os

    from pyspark.sql import functions as F

    root = os.path.join(data_dir, scale)
    inv = files.inventory_symbol_history_job(spark, root)
    got = normalize_rows(inv.withColumn("error", F.col("error").isNotNull()).collect())
    want = normalize_rows(duckdb_rows(root, files.INVENTORY_SYMBOL_HISTORY_SQL, TABLES))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("k", [2, 3, 10])
def test_ranking_backtest_matches_sql(spark, data_dir, scale, k):
    import os

    root = os.path.join(data_dir, scale)
    got = normalize_rows(research.backtest_ranking_job(spark, root, bucket_size=k).collect())
    want = normalize_rows(duckdb_rows(root, research.backtest_ranking_sql(k), TABLES))
    assert got == want
