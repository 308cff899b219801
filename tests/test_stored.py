"""Reports on the store: worked examples, laws and SQL."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from conftest import duckdb_rows, normalize_rows
from tickline.operators import stored as S
from tickline.plans import stored

PRICES = ("dataset_version string, exchange string, symbol string, trade_date date, open_price decimal(20,8), high_price decimal(20,8), low_price decimal(20,8), "
          "close_price decimal(20,8), volume_qty long, currency string, price_basis string, source_name string, source_file string, source_hash string, "
          "ingested_at timestamp, run_id string")


def prices(spark, *rows):
    """Rows (version, symbol, day of January, close); a close of 0 makes a bad row."""
    at = dt.datetime(2024, 2, 1)
    return spark.createDataFrame([(v, "NSE", s, dt.date(2024, 1, d), D(5), D(9), D(1), D(c), 1, "INR", "raw", "n", "f", "h", at, "r") for v, s, d, c in rows], PRICES)


def test_gaps_tell_missing_from_bad_days(spark):
    market = [("v", "ALL", d, 5) for d in (1, 2, 3, 4, 5, 8, 9)]
    table = prices(spark, *market, ("v", "X", 1, 0), ("v", "X", 2, 5), ("v", "X", 4, 0), ("v", "X", 4, 0), ("v", "X", 8, 5), ("v", "X", 9, 0), ("v", "BAD", 3, 0))
    got = sorted((r.symbol, r.first_day.day, r.last_day.day, r.missing_days, r.bad_days) for r in S.price_gaps(table).collect())
    assert got == [("BAD", 3, 3, 0, 1), ("X", 1, 1, 0, 1), ("X", 3, 5, 2, 1), ("X", 9, 9, 0, 1)]


def test_version_changes(spark):
    table = prices(spark, ("a", "X", 1, 5), ("b", "X", 1, 6), ("a", "X", 2, 5), ("b", "X", 3, 5), ("a", "X", 4, 5), ("b", "X", 4, 5), ("b", "X", 5, 0))
    got = sorted((r.trade_date.day, r.change, r.changed_columns, r.old_close, r.new_close) for r in S.compare_versions(table, "a", "b").collect())
    assert got == [(1, "CHANGED", ["close_price"], D(5), D(6)), (2, "REMOVED", [], D(5), None), (3, "ADDED", [], None, D(5))]
    assert S.compare_versions(table, "a", "a").isEmpty()


def test_refused_snapshots(spark):
    runs = spark.createDataFrame([("good", 1), ("twice", 1), ("twice", 1), ("torn", 2), ("bare", 1)], "ranking_run_id string, eligible_candidate_count long")
    runs = runs.selectExpr("*", "timestamp'2024-01-01' as generated_at", "'h' as universe_hash", "7L as max_price_age_days")
    candidates = spark.createDataFrame([("good",), ("twice",), ("torn",), ("lost",)], "ranking_run_id string")
    got = {r.ranking_run_id: r.reason for r in S.judge_snapshots(runs, candidates).collect()}
    assert got == {"good": None, "twice": "several headers", "torn": "wrong candidate count", "bare": "wrong candidate count", "lost": "no header"}


def test_inventory_counts_a_missing_dataset_as_empty(spark, tmp_path):
    spark.createDataFrame([("a", dt.datetime(2024, 1, 1)), ("a", dt.datetime(2024, 1, 3)), ("b", None)], "run_id string, finished_at timestamp").write.parquet(f"{tmp_path}/refresh_log.parquet")
    got = {r.dataset: tuple(r)[1:4] for r in stored.store_inventory_job(spark, str(tmp_path)).collect()}
    assert got.pop("refresh_log") == (3, 2, 1)
    assert len(got) == 6 and set(got.values()) == {(0, 0, 0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(stored.ledger_lookup_job, stored.LEDGER_LOOKUP_SQL), (stored.read_snapshot_job, stored.READ_SNAPSHOT_SQL)])
def test_jobs_match_sql(spark, data_dir, scale, job, sql):
    root = os.path.join(data_dir, scale)
    tables = ["ledger_lookups", "recommendations", "ranking_evaluations", "ranking_runs", "ranking_candidates"]
    got = normalize_rows(job(spark, root).collect())
    assert got and got == normalize_rows(duckdb_rows(root, sql, tables))
