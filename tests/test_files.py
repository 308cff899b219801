"""Delivered-file parsing and staging on small made-up files."""

import datetime as dt

from pyspark.sql import functions as F

from tickline.operators import history, reports
from tickline.streaming import staging

LISTING = "file_name string, feed string, size_bytes bigint, content_sha256 string, modified_at timestamp"
LINES = "file_name string, line_number bigint, line_text string"
HEADER = ("SYMBOL, SERIES, DATE1, PREV_CLOSE, OPEN_PRICE, HIGH_PRICE, LOW_PRICE, LAST_PRICE, CLOSE_PRICE, "
          "AVG_PRICE, TTL_TRD_QNTY, TURNOVER_LACS, NO_OF_TRADES, DELIV_QTY, DELIV_PER")


def report(name, rows, modified):
    # made-up report lines for the test
    lines = [(name, 1, HEADER)] + [(name, i + 2, r) for i, r in enumerate(rows)]
    return (name, "daily_report", 100, "hash-" + name, modified), lines


def _frames(spark, files):
    listing = [f for f, _ in files]
    lines = [x for _, ls in files for x in ls]
    return spark.createDataFrame(listing, LISTING), spark.createDataFrame(lines, LINES)


def sample(spark):
    eq = "AAA, EQ, 02-Jan-2024, 10, 10, 11, 9, 10, 10.5, 10, 100, 1, 1, -, -"
    eq2 = "BBB, EQ, 02-Jan-2024, 10, 10, 11, 9, 10, 10, 10, 100, 1, 1, -, -"
    alt = "AAA, EQ, 02-Jan-2024, 10, 10, 11, 9, 10, 10.50, 10, 100, 1, 1, -, -"
    files = [
        report("r/s/bhav_02012024.csv.gz", [eq, eq2, "GS1, GS, 02-Jan-2024, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, -, -"],
               dt.datetime(2024, 1, 2, 18)),
        report("r/s/bhav_02012024_copy.csv.gz", [eq2, alt], dt.datetime(2024, 1, 5)),
        report("r/s/bhav_02012024_v2.csv.gz", [eq2, eq.replace("10.5", "10.6")], dt.datetime(2024, 1, 6)),
        report("r/s/bhav_03012024.csv.gz", [eq.replace("02-Jan", "03-Jan").replace(" 11,", " 9.5,")],
               dt.datetime(2024, 1, 3, 18)),
        (("r/s/bhav_04012024.csv.gz", "daily_report", 0, "empty", dt.datetime(2024, 1, 4, 18)), []),
    ]
    return _frames(spark, files)


def test_staging_verdicts_and_rows(spark):
    sf, rl = sample(spark)
    v = {r["file_name"]: r["verdict"] for r in reports.staging_verdicts(sf, rl)[0].collect()}
    assert v["r/s/bhav_02012024.csv.gz"] == "KEPT"
    assert v["r/s/bhav_02012024_copy.csv.gz"] == "SKIPPED"  # same content, other text scale
    assert v["r/s/bhav_02012024_v2.csv.gz"] == "CONFLICT"
    assert v["r/s/bhav_03012024.csv.gz"] == "FAILED"  # high below close
    assert v["r/s/bhav_04012024.csv.gz"] == "FAILED"  # listed, no lines
    rows = reports.stage_daily_reports(sf, rl).collect()
    assert sorted(r["symbol"] for r in rows) == ["AAA", "BBB"]


def test_incremental_staging_equals_batch_in_any_order(spark, tmp_path):
    sf, rl = sample(spark)
    want = sorted(reports.stage_daily_reports(sf, rl).collect())
    names = [r["file_name"] for r in sf.orderBy(F.col("file_name").desc()).collect()]
    for split in (1, 3):
        root = str(tmp_path / f"state{split}")
        staging.stage_increment(spark, sf.where(F.col("file_name").isin(names[:split])), rl, root, 0)
        staging.stage_increment(spark, sf.where(~F.col("file_name").isin(names[:split])), rl, root, 1)
        got = sorted(staging.current_rows(spark, root).collect())
        assert got == want


def test_history_rounding_offset_and_rejections(spark):
    # made-up history lines for the test
    name = "history/AAA.NS.csv.gz"
    lines = [
        (name, 1, "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"),
        (name, 2, "1997-03-28 00:00:00+05:30,15.1,15.412372589111326,15.0,15.412372589111328,12.0,0.0,0.0"),
        (name, 3, "1997-03-31 00:00:00+05:30,100,99,98,99,5,0.0,0.0"),
        (name, 4, "1997-04-01 00:00:00,10,11,9,10,5,0.0,0.0"),
    ]
    sf = spark.createDataFrame([(name, "symbol_history", 1, "h", dt.datetime(2024, 1, 1)),
                                ("history/bad.csv.gz", "symbol_history", 1, "h2", dt.datetime(2024, 1, 1))], LISTING)
    hl = spark.createDataFrame(lines, LINES)
    parsed = {r["line_number"]: r for r in history.parse_symbol_history(sf, hl).collect()}
    ok = parsed[2]
    assert ok["valid"] and ok["trade_date"] == dt.date(1997, 3, 28)
    assert str(ok["high_price"]) == "15.41237259" and ok["volume_qty"] == 12
    assert not parsed[3]["valid"] and not parsed[4]["valid"]
    inv = {r["file_name"]: r for r in history.inventory(sf, hl).collect()}
    assert inv[name]["valid_rows"] == 1 and inv[name]["rejected_rows"] == 2
    assert inv["history/bad.csv.gz"]["error"] is not None
    assert inv[None]["valid_rows"] == 1
