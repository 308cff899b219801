"""Writers: keyed ledgers, the price table, snapshots and the refresh job."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tickline.sinks.deliveries import current_rows, write_delivery
from tickline.sinks.ledger import LedgerConflict, keyed_append
from tickline.sinks.prices import read_price_table, write_price_table

from test_laws import PRICE_SCHEMA


def test_keyed_append_refuses_or_skips(spark, tmp_path):
    path = str(tmp_path / "ledger")
    a = spark.createDataFrame([("r1", 1), ("r2", 2)], "id string, v int")
    keyed_append(a, path, ["id"])
    with pytest.raises(LedgerConflict):
        keyed_append(spark.createDataFrame([("r2", 9)], "id string, v int"), path, ["id"])
    with pytest.raises(LedgerConflict):
        keyed_append(spark.createDataFrame([("r3", 1), ("r3", 2)], "id string, v int"), path, ["id"])
    keyed_append(spark.createDataFrame([("r2", 9), ("r4", 4)], "id string, v int"), path, ["id"], "skip")
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [("r1", 1), ("r2", 2), ("r4", 4)]


def _row(symbol, day, close, file, version="v1"):
    c = D(str(close))
    return ("NSE", symbol, day, c, c, c, c, 1, "INR", "raw", "s", file, "h", dt.datetime(2024, 1, 1), "r", version)


def _closes(spark, path):
    return {(r.symbol, r.trade_date.year): int(r.close_price) for r in read_price_table(spark, path).collect()}


def test_price_table_replaces_only_redelivered_files(spark, tmp_path):
    path = str(tmp_path / "prices")
    day, later = dt.date(2022, 1, 3), dt.date(2023, 1, 2)
    deliver = lambda *rows, files=None: write_price_table(spark.createDataFrame(rows, PRICE_SCHEMA), path, files)
    assert read_price_table(spark, path) is None
    deliver(_row("AAA", day, 10, "a.csv"), _row("BBB", day, 20, "b.csv"))
    deliver(_row("AAA", later, 11, "a.csv"))  # the file's only row of 2022 goes, and that year keeps the other file's
    assert _closes(spark, path) == {("AAA", 2023): 11, ("BBB", 2022): 20}
    deliver(_row("AAA", later, 11, "a.csv"))
    assert _closes(spark, path) == {("AAA", 2023): 11, ("BBB", 2022): 20}
    deliver(_row("BBB", day, 30, "c.csv"))  # two files hold the key: the greater name counts
    assert _closes(spark, path)["BBB", 2022] == 30
    gone = spark.createDataFrame([("v1", "c.csv"), ("v2", "a.csv")], "dataset_version string, source_file string")
    deliver(files=gone)  # delivered again without a valid row; the other version's file is another one
    assert _closes(spark, path) == {("AAA", 2023): 11, ("BBB", 2022): 20}
    assert any(p.name == "trade_year=2023" for p in (tmp_path / "prices").rglob("*"))


def test_deliveries_count_once_committed(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = lambda *r: spark.createDataFrame(r, "source_file string, v int")
    write_delivery(rows(("a", 1), ("b", 2)).select("source_file"), {"x": rows(("a", 1), ("b", 2)), "y": rows(("a", 5))}, path)
    rows(("a", 9)).write.parquet(f"{path}/x/folder=dtorn")  # a delivery that stopped before its commit
    assert write_delivery(rows(("a", 0)).select("source_file"), {"x": rows()}, path) == 2
    assert [tuple(r) for r in current_rows(spark, path, "x").select("source_file", "v", "delivery").collect()] == [("b", 2, 1)]
    assert current_rows(spark, path, "y").count() == 0 and current_rows(spark, path, "z") is None


def test_bronze_and_silver_tables_and_audit(spark, data_dir, tmp_path):
    from tickline.plans import lakehouse

    root = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "lake")
    rows = lakehouse.bronze_daily_reports_job(spark, root, out_root=out, run_id="b1")
    assert spark.read.parquet(f"{out}/bronze_daily_reports").count() == rows.count()
    lakehouse.silver_daily_reports_job(spark, root, out_root=out, run_id="s1")
    events = spark.read.parquet(f"{out}/job_events")
    assert sorted(r["status"] for r in events.collect()) == ["STARTED", "STARTED", "SUCCESS", "SUCCESS"]
    assert spark.read.parquet(f"{out}/metrics").count() == 2
    audit = spark.read.parquet(f"{out}/quarantine_audit")
    assert audit.where(F.size("sample_rows") > 5).count() == 0


def test_equity_table_from_stored_silver_tables(spark, data_dir, tmp_path):
    from tickline.plans import lakehouse

    root, out = os.path.join(data_dir, "sf0.01"), str(tmp_path / "lake")
    lakehouse.silver_daily_reports_job(spark, root, out_root=out)
    with pytest.raises(ValueError, match="silver_symbol_history"):
        lakehouse.merge_stored_silver(spark, out, run_id="early")
    lakehouse.silver_symbol_history_job(spark, root, out_root=out)
    lakehouse.merge_stored_silver(spark, out)
    want = lakehouse.silver_equity_merge_job(spark, root)
    got = spark.read.parquet(f"{out}/silver_equity").select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
    failed = spark.read.parquet(f"{out}/job_events").where("status = 'FAILED'").collect()
    assert [r.run_id for r in failed] == ["early"]


@pytest.mark.parametrize("side", ["silver_daily", "silver_history"])
def test_blocked_side_leaves_equity_table_alone(spark, tmp_path, monkeypatch, side):
    from tickline.plans import lakehouse

    listing = [("r/bhav_02012024.csv.gz", "daily_report"), ("h/AAA.NS.csv.gz", "symbol_history")]
    files = "file_name string, feed string, size_bytes long, content_sha256 string, modified_at timestamp"
    spark.createDataFrame([(*f, 1, "x", dt.datetime(2024, 1, 3)) for f in listing], files).write.parquet(f"{tmp_path}/source_files.parquet")
    report = ["SYMBOL, SERIES, DATE1, PREV_CLOSE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, LAST_PRICE, CLOSE_PRICE, AVG_PRICE, TTL_TRD_QNTY, TURNOVER_LACS, NO_OF_TRADES, DELIV_QTY, DELIV_PER", "AAA, EQ, 02-Jan-2024, 1, 1, 2, 1, 1, 1, 1, 5, 1, 1, 1, 1"]
    history = ["Date,Open,High,Low,Close,Volume,Dividends,Stock Splits", "2020-01-02 00:00:00+05:30,1,2,1,1,5,0,0"]
    for name, (file, _), text in zip(("report_lines", "history_lines"), listing, (report, history)):
        lines = [(file, k + 1, t) for k, t in enumerate(text)]
        spark.createDataFrame(lines, "file_name string, line_number long, line_text string").write.parquet(f"{tmp_path}/{name}.parquet")
    out = str(tmp_path / "lake")
    lakehouse.silver_equity_merge_job(spark, str(tmp_path), out_root=out, run_id="good")
    stored = lambda: sorted((r.trade_date, r.data_src) for r in spark.read.parquet(f"{out}/silver_equity").collect())
    before = stored()
    assert [src for _, src in before] == ["history", "daily"]

    sound = getattr(lakehouse.L, side)

    def blocked(bronze, cutover):
        rows, checks = sound(bronze, cutover)
        return rows.limit(0), checks.withColumn("status", F.lit("FAIL"))

    monkeypatch.setattr(lakehouse.L, side, blocked)
    assert lakehouse.silver_equity_merge_job(spark, str(tmp_path), out_root=out, run_id="bad").count() == 0
    assert stored() == before
    ended = spark.read.parquet(f"{out}/job_events").where("run_id = 'bad' and status != 'STARTED'").collect()
    assert [r.status for r in ended] == ["FAILED"]


def test_ledger_lookup_reports_missing_and_repeated_keys(spark):
    from tickline.sinks.ledger import lookup

    ledger = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "id string, v int")
    wanted = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "id string")
    got = sorted((r["id"], r["v"], r["match_count"]) for r in lookup(ledger, wanted, ["id"]).collect())
    assert got == [("a", 1, 1), ("b", 2, 2), ("b", 3, 2), ("c", None, 0)]
