"""Symbol history files: deliveries that replace earlier ones, strict loads, and how often delivered lines are read."""

import datetime as dt

import pytest

from tickline.operators import history, reports
from tickline.plans.files import deliver_history
from tickline.sinks.deliveries import current_rows

HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
LISTING = "file_name string, feed string, size_bytes long, content_sha256 string, modified_at timestamp"


def line(day, close, low=1):
    return f"{day} 00:00:00+05:30,{close},{close},{low},{close},10,0,0"


def delivered(spark, files, feed="symbol_history"):
    """Listing and lines of made-up files: name to lines."""
    listing = spark.createDataFrame([(n, feed, 1, "x", dt.datetime(2024, 1, 1)) for n in files], LISTING)
    rows = [(n, k + 1, t) for n, lines in files.items() for k, t in enumerate(lines)]
    return listing, spark.createDataFrame(rows, "file_name string, line_number long, line_text string")


def test_later_delivery_replaces_whole_files(spark, tmp_path):
    path = str(tmp_path)
    rows = lambda table, *columns: sorted(tuple(r) for r in current_rows(spark, path, table).select("source_file", "delivery", *columns).collect())
    first = {
        "h/A.NS.csv.gz": [HEADER, line("2020-01-01", 5), line("2021-01-01", 6), line("2021-01-02", 6, low=9)],
        "h/B.NS.csv.gz": [HEADER, line("2020-01-01", 7), line("2020-01-02", 7, low=9)],
        "h/C.NS.csv.gz": [],
    }
    deliver_history(*delivered(spark, first), path)
    assert rows("prices", "line_number") == [("h/A.NS.csv.gz", 1, 2), ("h/A.NS.csv.gz", 1, 3), ("h/B.NS.csv.gz", 1, 2)]
    assert rows("rejections", "line_number") == [("h/A.NS.csv.gz", 1, 4), ("h/B.NS.csv.gz", 1, 3)]
    assert rows("failed_files") == [("h/C.NS.csv.gz", 1)]
    later = {"h/A.NS.csv.gz": [HEADER, line("2022-01-01", 8)], "h/C.NS.csv.gz": [HEADER, line("2022-01-01", 9)]}
    for delivery in (2, 3):  # the same delivery again changes nothing but its number
        deliver_history(*delivered(spark, later), path)
        assert rows("prices", "line_number") == [("h/A.NS.csv.gz", delivery, 2), ("h/B.NS.csv.gz", 1, 2), ("h/C.NS.csv.gz", delivery, 2)]
        assert rows("rejections", "line_number") == [("h/B.NS.csv.gz", 1, 3)]
        assert rows("failed_files") == []
    deliver_history(*delivered(spark, {"h/A.NS.csv.gz": ["wrong header"]}), path)
    assert [r[0] for r in rows("prices")] == ["h/B.NS.csv.gz", "h/C.NS.csv.gz"]
    assert rows("failed_files", "error") == [("h/A.NS.csv.gz", 4, "unexpected header")]


def test_one_bad_line_refuses_its_file_alone(spark):
    files = {
        "h/GOOD.NS.csv.gz": [HEADER, line("2020-01-01", 5), line("2020-01-02", 6)],
        "h/BAD.NS.csv.gz": [HEADER, line("2020-01-01", 5), line("2020-01-02", 6, low=9), line("2020-01-03", -1)],
        "h/BARE.NS.csv.gz": [HEADER],
        "h/NONE.NS.csv.gz": [],
        "h/OTHER.BO.csv.gz": [HEADER, line("2020-01-01", 5)],
    }
    outcome, rows = history.load_strictly(*delivered(spark, files))
    got = {r.file_name[2:].split(".")[0]: (r.status, r.first_rejected_line, r.loaded_rows) for r in outcome.collect()}
    assert got == {"GOOD": ("LOADED", None, 2), "BAD": ("REFUSED", 3, 0), "BARE": ("LOADED", None, 0), "NONE": ("FAILED", None, 0), "OTHER": ("FAILED", None, 0)}
    assert all(r.reason for r in outcome.where("status != 'LOADED'").collect())
    assert [(r.symbol, r.line_number) for r in rows.orderBy("line_number").collect()] == [("GOOD", 2), ("GOOD", 3)]


@pytest.mark.parametrize("job", [reports.stage_daily_reports, lambda files, lines: reports.daily_refresh(files, lines, "2024-01-02")[0]])
def test_delivered_lines_are_read_twice_at_most(spark, job):
    header = ",".join(reports.REQUIRED)
    files, lines = delivered(spark, {f"r/{k}.csv.gz": [header, f"AAA,EQ,0{k}-Jan-2024,1,2,1,1,5"] for k in range(1, 4)}, "daily_report")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    assert job(files, lines.mapInPandas(counted, lines.schema)).count() > 0
    assert read.value == 2 * 6
