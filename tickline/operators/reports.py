"""Daily exchange report files: parse, fingerprint, resolve, stage.

Every listed file gets a verdict: lines are parsed by header
name, per-file facts (validity, dates, fingerprint) come from one grouped
aggregate, and the choice among copies of a (folder, trade date) is a
window over those per-file facts only, which are tiny next to the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.decimals import PRICE
from tickline.session import materialize
from tickline.sources.lines import (
    data_rows, field, file_heads, file_lines, folder_of, has_columns, listed_files, to_decimal, to_whole,
)

FEED = "daily_report"
EXCHANGE = "NSE"
REQUIRED = ["SYMBOL", "SERIES", "DATE1", "OPEN_PRICE", "HIGH_PRICE", "LOW_PRICE", "CLOSE_PRICE", "TTL_TRD_QNTY"]
DATE_FORMAT = "d-MMM-yyyy"


def eq_rows(source_files: DataFrame, report_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed EQ rows of every listed report, and per-file facts.

    Returns ``(rows, files)``.  ``rows``: file_name, line_number, symbol,
    trade_date, the four prices, volume_qty and ``row_ok``.  ``files``: one
    row per listed file with ``line_count``, ``has_columns`` and the
    content hash.  Both are stored, so the lines are read twice however many
    uses follow: once for the headers and counts, once for the rows.
    """
    files = listed_files(source_files, FEED)
    found = materialize(files.join(file_heads(report_lines), "file_name", "left"))
    facts = found.select(
        "file_name", "content_sha256", "modified_at",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        has_columns(REQUIRED).alias("has_columns"),
    )
    data = report_lines.where(F.col("line_number") > 1).withColumn("fields", F.split("line_text", ","))
    rows = data.join(found.select("file_name", "hdr"), "file_name")
    eq = rows.where(F.coalesce(field("SERIES") == "EQ", F.lit(False)))
    o, h, l, c = (to_decimal(field(x)) for x in ("OPEN_PRICE", "HIGH_PRICE", "LOW_PRICE", "CLOSE_PRICE"))
    typed = eq.select(
        "file_name", "line_number",
        F.upper(field("SYMBOL")).alias("symbol"),
        F.try_to_date(field("DATE1"), DATE_FORMAT).alias("trade_date"),
        o.alias("open_price"), h.alias("high_price"), l.alias("low_price"), c.alias("close_price"),
        to_whole(field("TTL_TRD_QNTY")).alias("volume_qty"),
        has_columns(REQUIRED).alias("_cols"),
    )
    O, H, L, C, V = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price", "volume_qty"))
    ok = (
        F.col("symbol").isNotNull() & F.col("trade_date").isNotNull()
        & (O > 0) & (H > 0) & (L > 0) & (C > 0) & (V >= 0)
        & (H >= O) & (H >= L) & (H >= C) & (L <= O) & (L <= C)
    )
    typed = typed.withColumn("row_ok", F.coalesce(ok, F.lit(False)) & F.col("_cols")).drop("_cols")
    return materialize(typed), facts


def content_line(prefix: str = EXCHANGE) -> Column:
    """Canonical text of an EQ row: key, OHLCV, currency and basis, with
    prices at exactly 8 decimals (so '2510' and '2510.00' agree)."""
    def p(c: str) -> Column:
        return F.col(c).cast(PRICE).cast("string")

    return F.concat_ws(
        "|", F.lit(prefix), F.col("symbol"), F.date_format("trade_date", "yyyy-MM-dd"),
        p("open_price"), p("high_price"), p("low_price"), p("close_price"),
        F.col("volume_qty").cast("string"), F.lit("INR"), F.lit("raw"),
    )


def file_summary(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Per listed file: file_ok (parse contract), EQ row count, distinct
    dates, repeated symbols, its single trade date and fingerprint.

    The fingerprint is the SHA-256 of the file's canonical EQ lines sorted
    by symbol; one file is one trading day, so its list is bounded.
    """
    per = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("eq_rows"),
        F.bool_and("row_ok").alias("_rows_ok"),
        F.count_distinct("trade_date").alias("_dates"),
        F.min("trade_date").alias("_date"),
        (F.count(F.lit(1)) - F.count_distinct("symbol")).alias("_repeated"),
        F.sort_array(F.collect_list(F.struct(F.col("symbol"), content_line().alias("line")))).alias("_lines"),
    )
    j = facts.join(per, "file_name", "left")
    file_ok = (F.col("line_count") > 0) & F.col("has_columns") & F.coalesce(F.col("_rows_ok"), F.lit(True))
    fp = F.sha2(F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"), 256)
    return j.select(
        "file_name", "content_sha256", "modified_at", "line_count", "has_columns",
        file_ok.alias("file_ok"),
        F.coalesce("eq_rows", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("_dates", F.lit(0)).cast("long").alias("date_count"),
        F.coalesce("_repeated", F.lit(0)).cast("long").alias("repeated_symbols"),
        F.when(F.col("_dates") == 1, F.col("_date")).alias("trade_date"),
        F.when(F.col("eq_rows") > 0, fp).alias("fingerprint"),
    )


def parse_daily_reports(source_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Typed EQ rows of every report with its file's pass/fail verdict."""
    rows, facts = eq_rows(source_files, report_lines)
    ok = file_summary(rows, facts).select("file_name", "file_ok")
    return rows.join(ok, "file_name", "inner").select(
        "file_name", "line_number", "symbol", "trade_date",
        "open_price", "high_price", "low_price", "close_price", "volume_qty", "file_ok",
    )


def report_fingerprints(source_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Content fingerprint of every valid report with EQ rows."""
    rows, facts = eq_rows(source_files, report_lines)
    s = file_summary(rows, facts)
    return s.where(F.col("file_ok") & (F.col("row_count") > 0)).select(
        "file_name", "trade_date", "row_count", "fingerprint"
    )


def _decide(summary: DataFrame, failed: Column) -> DataFrame:
    """KEPT / SKIPPED / CONFLICT among valid files with rows, per folder
    and trade date in file-name order; FAILED and NO_ROWS otherwise."""
    s = summary.withColumn("folder", folder_of(F.col("file_name"))).withColumn("_failed", failed)
    cand = (~F.col("_failed")) & (F.col("row_count") > 0)
    w = Window.partitionBy("folder", "trade_date", F.when(cand, 1)).orderBy("file_name")
    first_fp = F.first("fingerprint").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rn = F.row_number().over(w)
    verdict = (
        F.when(F.col("_failed"), "FAILED")
        .when(F.col("row_count") == 0, "NO_ROWS")
        .when(rn == 1, "KEPT")
        .when(F.col("fingerprint") == first_fp, "SKIPPED")
        .otherwise("CONFLICT")
    )
    return s.withColumn("verdict", verdict)


def resolve_duplicate_files(source_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Verdict per listed report: KEPT, SKIPPED, CONFLICT, NO_ROWS or
    FAILED (invalid, or EQ rows holding more than one date)."""
    rows, facts = eq_rows(source_files, report_lines)
    s = file_summary(rows, facts)
    failed = ~F.col("file_ok") | (F.col("date_count") > 1)
    # the trade date is that of the file's fingerprint: valid files with rows only
    fingerprinted = F.col("file_ok") & (F.col("row_count") > 0)
    return _decide(s, failed).select(
        "file_name", F.when(fingerprinted, F.col("trade_date")).alias("trade_date"), "verdict"
    )


def staging_verdicts(source_files: DataFrame, report_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-file staging verdicts and the typed EQ rows.

    A file fails when it has no lines, lacks a column, holds a bad EQ row,
    repeats a symbol or holds several dates; among the rest, a later copy
    with equal content is skipped and one that differs fails (CONFLICT).
    """
    rows, facts = eq_rows(source_files, report_lines)
    s = file_summary(rows, facts)
    failed = ~F.col("file_ok") | (F.col("date_count") > 1) | (F.col("repeated_symbols") > 0)
    d = _decide(s, failed)
    reason = (
        F.when(F.col("line_count") == 0, "no lines (empty or unreadable)")
        .when(~F.col("has_columns"), "a required column is missing")
        .when(~F.col("file_ok"), "an EQ row does not parse or breaks a price rule")
        .when(F.col("date_count") > 1, "EQ rows hold more than one trade date")
        .when(F.col("repeated_symbols") > 0, "a symbol is repeated")
        .when(F.col("verdict") == "CONFLICT", "differs from the kept file of its date")
    )
    return d.withColumn("reason", reason), rows


def stage_daily_reports(source_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Validated EQ price rows of the kept report files."""
    verdicts, rows = staging_verdicts(source_files, report_lines)
    kept = verdicts.where(F.col("verdict") == "KEPT").select("file_name", "content_sha256")
    return rows.join(kept, "file_name", "inner").select(
        F.lit(EXCHANGE).alias("exchange"),
        "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume_qty",
        F.col("file_name").alias("source_file"),
        F.col("content_sha256").alias("source_hash"),
    )


def staging_totals(verdicts: DataFrame, staged: DataFrame) -> DataFrame:
    """Run totals per folder: discovered, processed (skipped copies and
    files without EQ rows included), failed, skipped and valid rows."""
    v = F.col("verdict")
    per = verdicts.groupBy("folder").agg(
        F.count(F.lit(1)).cast("long").alias("files_discovered"),
        F.count_if(v.isin("KEPT", "SKIPPED", "NO_ROWS")).cast("long").alias("files_processed"),
        F.count_if(v.isin("FAILED", "CONFLICT")).cast("long").alias("files_failed"),
        F.count_if(v == "SKIPPED").cast("long").alias("duplicate_files_skipped"),
    )
    rows = staged.groupBy(folder_of(F.col("source_file")).alias("folder")).agg(
        F.count(F.lit(1)).cast("long").alias("valid_rows"), F.max("trade_date").alias("_latest_any")
    )
    return per.join(rows, "folder", "left").withColumn("valid_rows", F.coalesce("valid_rows", F.lit(0)).cast("long"))


def daily_refresh(
    source_files: DataFrame,
    report_lines: DataFrame,
    as_of: dt.date | str,
    max_age_days: int = 3,
    warning_rate: float = 0.01,
    critical_rate: float = 0.05,
) -> tuple[DataFrame, DataFrame]:
    """Refresh outcome per report folder, and the staged rows.

    Rejected rows are not counted by staging (always 0), so the rejection
    rate is 0; failed or unprocessed files make quality WARNING.
    """
    verdicts, rows = staging_verdicts(source_files, report_lines)
    kept = verdicts.where(F.col("verdict") == "KEPT").select("file_name", "content_sha256")
    staged = rows.join(kept, "file_name", "inner").select(
        F.lit(EXCHANGE).alias("exchange"), "symbol", "trade_date", "open_price", "high_price", "low_price",
        "close_price", "volume_qty", F.col("file_name").alias("source_file"), F.col("content_sha256").alias("source_hash"),
    )
    a = F.lit(str(as_of)).cast("date")
    totals = staging_totals(verdicts, staged)
    latest = staged.where(F.col("trade_date") <= a).groupBy(folder_of(F.col("source_file")).alias("folder")).agg(
        F.max("trade_date").alias("_latest")
    )
    t = totals.join(latest, "folder", "left")
    age = F.datediff(a, F.col("_latest"))
    fresh = F.when(F.col("_latest").isNull(), "MISSING").when(age <= max_age_days, "FRESH").otherwise("STALE")
    rejected = F.lit(0).cast("long")
    total = F.col("valid_rows") + rejected
    rate = F.when(total > 0, rejected / total).otherwise(F.lit(0.0))
    quality = (
        F.when(rate > critical_rate, "CRITICAL")
        .when(
            (rate > warning_rate) | (F.col("files_failed") > 0) | (F.col("files_processed") < F.col("files_discovered")),
            "WARNING",
        )
        .otherwise("HEALTHY")
    )
    t = t.withColumn("freshness_status", fresh).withColumn("quality_status", quality)
    status = (
        F.when(F.col("freshness_status").isin("STALE", "MISSING") | (F.col("quality_status") == "CRITICAL"), "FAILED")
        .when(F.col("quality_status") == "WARNING", "COMPLETED_WITH_WARNINGS")
        .otherwise("COMPLETED")
    )
    out = t.select(
        "folder", status.alias("status"), "files_discovered", "files_processed", "files_failed",
        "duplicate_files_skipped", "valid_rows", rejected.alias("rejected_rows"),
        "freshness_status", "quality_status",
    )
    return out, staged


BRONZE_BIGINT = {"TTL_TRD_QNTY", "NO_OF_TRADES", "DELIV_QTY"}
BRONZE_COLUMNS = [
    "SYMBOL", "SERIES", "DATE1", "PREV_CLOSE", "OPEN_PRICE", "HIGH_PRICE", "LOW_PRICE", "LAST_PRICE",
    "CLOSE_PRICE", "AVG_PRICE", "TTL_TRD_QNTY", "TURNOVER_LACS", "NO_OF_TRADES", "DELIV_QTY", "DELIV_PER",
]


def bronze_daily_rows(source_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Every data row of every series, typed, keyed by file and line.

    Header names are normalised (stripped, lower-cased, spaces to
    underscores) and values taken by name; text that does not parse is
    NULL.  Nothing is filtered or de-duplicated.
    """
    files = listed_files(source_files, FEED)
    rows = data_rows(file_lines(files, report_lines)).withColumn(
        "hdr", F.transform("hdr", lambda x: F.regexp_replace(F.lower(x), r"\s+", "_"))
    )
    out = [F.col("file_name").alias("source_file"), "line_number"]
    for name in BRONZE_COLUMNS:
        v = field(name.lower())
        if name == "DATE1":
            out.append(F.try_to_date(v, DATE_FORMAT).alias("trade_date"))
        elif name in ("SYMBOL", "SERIES"):
            out.append(v.alias(name.lower()))
        elif name in BRONZE_BIGINT:
            out.append(v.try_cast("decimal(38,8)").try_cast("bigint").alias(name.lower()))
        else:
            out.append(to_decimal(v).alias(name.lower()))
    return rows.select(*out).withColumn("trade_year", F.year("trade_date"))
