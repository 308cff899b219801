"""Per-symbol history files: parse, stage, quarantine, inventory.

Each file is one symbol.  Its header is checked once and joined to its
lines, values are taken by header name, and each data line becomes either
a typed valid row or a rejection with its reasons.  Prices are rounded
half-up to 8 places before any check, so float noise cannot break the
open-high-low-close ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.dates import local_date
from tickline.session import materialize
from tickline.functions.rules import all_hold, broken_reasons
from tickline.sources.lines import (
    base_name, data_rows, field, file_lines, has_columns, headers, listed_files, to_decimal, to_whole,
)

FEED = "symbol_history"
REQUIRED = ["Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits"]
OPTIONAL = ["Capital Gains"]
OFFSET_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def header_ok(hdr: Column) -> Column:
    """Exactly the required set, optionally plus Capital Gains, any order."""
    known = F.array(*[F.lit(x) for x in REQUIRED + OPTIONAL])
    required = F.array(*[F.lit(x) for x in REQUIRED])
    no_dupes = F.size(hdr) == F.size(F.array_distinct(hdr))
    return F.coalesce(
        no_dupes & (F.size(F.array_except(required, hdr)) == 0) & (F.size(F.array_except(hdr, known)) == 0),
        F.lit(False),
    )


def file_facts(source_files: DataFrame, history_lines: DataFrame) -> DataFrame:
    """Per listed history file: names, line count and failure reason."""
    files = listed_files(source_files, FEED)
    lines = file_lines(files, history_lines)
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    hdr = headers(lines).select("file_name", header_ok(F.col("hdr")).alias("header_ok"))
    base = base_name(F.col("file_name"))
    named = base.endswith(".NS.csv.gz")
    j = files.join(counts, "file_name", "left").join(hdr, "file_name", "left")
    error = (
        F.when(~named, "file name does not end in .NS.csv.gz")
        .when(F.coalesce("line_count", F.lit(0)) == 0, "file has no lines (empty or unreadable)")
        .when(~F.coalesce("header_ok", F.lit(False)), "unexpected header")
    )
    stem = F.regexp_replace(base, r"\.csv\.gz$", "")
    return j.select(
        "file_name", "content_sha256",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.when(named, F.upper(stem)).alias("source_symbol"),
        F.when(named, F.regexp_replace(F.upper(stem), r"\.NS$", "")).alias("symbol"),
        error.alias("error"),
    )


def typed_lines(source_files: DataFrame, history_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every data line of files that did not fail, typed and judged.

    Returns ``(lines, facts)``.  ``lines`` carries valid and reason, and
    raw_row_json of rejected lines (the row as key-sorted JSON).
    """
    facts = file_facts(source_files, history_lines)
    good = facts.where(F.col("error").isNull()).select("file_name", "source_symbol", "symbol")
    listed = listed_files(source_files, FEED)
    rows = data_rows(file_lines(listed, history_lines)).join(good, "file_name", "inner")
    date_text = field("Date")
    has_offset = F.coalesce(date_text.rlike(OFFSET_PATTERN), F.lit(False))
    ts = F.when(has_offset, F.try_to_timestamp(date_text, F.lit(TIMESTAMP_FORMAT)))
    typed = rows.select(
        "file_name", "line_number", "hdr", "fields", "source_symbol", "symbol",
        ts.alias("source_timestamp"),
        local_date(ts).alias("trade_date"),
        to_decimal(field("Open")).alias("open_price"),
        to_decimal(field("High")).alias("high_price"),
        to_decimal(field("Low")).alias("low_price"),
        to_decimal(field("Close")).alias("close_price"),
        to_whole(field("Volume")).alias("volume_qty"),
        field("Volume").try_cast("decimal(38,8)").alias("_vol"),
        to_decimal(field("Dividends")).alias("dividends"),
        to_decimal(field("Stock Splits")).alias("stock_splits"),
        has_offset.alias("_offset"),
    )
    O, H, L, C = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    rules = [
        (F.col("_offset"), "date has no UTC offset"),
        (F.col("source_timestamp").isNotNull(), "date does not parse"),
        (O.isNotNull() & H.isNotNull() & L.isNotNull() & C.isNotNull(), "a price does not parse"),
        (F.col("_vol").isNotNull(), "volume does not parse"),
        (F.col("dividends").isNotNull() & F.col("stock_splits").isNotNull(), "dividends or splits do not parse"),
        ((O > 0) & (H > 0) & (L > 0) & (C > 0), "a price is not positive"),
        (F.col("volume_qty").isNotNull(), "volume is not a whole number"),
        (F.col("_vol") >= 0, "volume is negative"),
        ((F.col("dividends") >= 0) & (F.col("stock_splits") >= 0), "dividends or splits are negative"),
        ((H >= O) & (H >= L) & (H >= C), "high is below open, low or close"),
        ((L <= O) & (L <= C), "low is above open or close"),
    ]
    reason = broken_reasons(rules)
    out = typed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    out = out.withColumn("raw_row_json", F.when(~F.col("valid"), _raw_row()))
    return out.drop("_offset", "_vol", "hdr", "fields"), facts


def _raw_row() -> Column:
    pairs = F.transform(
        F.array_sort(F.col("hdr")),
        lambda k: F.struct(
            k.alias("k"), F.trim(F.get(F.col("fields"), F.array_position(F.col("hdr"), k).cast("int") - 1)).alias("v")
        ),
    )
    return F.to_json(F.map_from_entries(pairs), {"ignoreNullFields": "false"})


VALID_COLUMNS = [
    "source_file", "line_number", "source_symbol", "symbol", "source_timestamp", "trade_date",
    "open_price", "high_price", "low_price", "close_price", "volume_qty", "dividends", "stock_splits",
]


def judged_lines(source_files: DataFrame, history_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`typed_lines`, with the lines computed once and stored.

    Left lazy, Catalyst would copy every field parse of the rules into each
    filter on ``valid``.  Only typed columns are stored, not the raw text.
    """
    lines, facts = typed_lines(source_files, history_lines)
    return materialize(lines), facts


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid rows of judged lines, as staged."""
    return lines.where("valid").select(F.col("file_name").alias("source_file"), *VALID_COLUMNS[1:])


def parse_symbol_history(source_files: DataFrame, history_lines: DataFrame) -> DataFrame:
    lines, _ = typed_lines(source_files, history_lines)
    return lines.select(
        "file_name", "line_number", "symbol", "trade_date",
        "open_price", "high_price", "low_price", "close_price", "volume_qty", "dividends", "stock_splits",
        "valid", "reason",
    )


def stage_symbol_history(source_files: DataFrame, history_lines: DataFrame) -> DataFrame:
    """Valid history rows."""
    return valid_lines(judged_lines(source_files, history_lines)[0])


def load_strictly(source_files: DataFrame, history_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load each history file whole or not at all.

    Returns ``(files, rows)``.  ``files`` has one row per listed file: status
    FAILED (its name, header or lack of lines), REFUSED (a data line would be
    rejected) or LOADED; first_rejected_line; loaded_rows; reason.  ``rows``
    are the price rows of LOADED files alone.
    """
    lines, facts = judged_lines(source_files, history_lines)
    first = F.min(F.when(~F.col("valid"), F.struct("line_number", "reason")))
    per = lines.groupBy("file_name").agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
    refused = F.col("first").isNotNull()
    loaded = F.col("error").isNull() & ~refused
    files = facts.join(per, "file_name", "left").select(
        "file_name",
        F.when(F.col("error").isNotNull(), "FAILED").when(refused, "REFUSED").otherwise("LOADED").alias("status"),
        F.col("first.line_number").alias("first_rejected_line"),
        F.when(loaded, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("loaded_rows"),
        F.coalesce("error", "first.reason").alias("reason"),
    )
    refusals = files.where("status = 'REFUSED'").select("file_name")
    return files, valid_lines(lines.join(refusals, "file_name", "left_anti"))


def rejections(lines: DataFrame) -> DataFrame:
    """Rejected lines with reason and raw row."""
    return lines.where(~F.col("valid")).select(
        F.col("file_name").alias("source_file"), "source_symbol", "line_number", "reason", "raw_row_json"
    )


def inventory(source_files: DataFrame, history_lines: DataFrame) -> DataFrame:
    """Per history file: symbol, valid and rejected rows, date range and
    error; plus one total row (file_name NULL)."""
    lines, facts = judged_lines(source_files, history_lines)
    per = lines.groupBy("file_name").agg(
        F.count_if("valid").alias("valid_rows"),
        F.count_if(~F.col("valid")).alias("rejected_rows"),
        F.min(F.when(F.col("valid"), F.col("trade_date"))).alias("first_trade_date"),
        F.max(F.when(F.col("valid"), F.col("trade_date"))).alias("last_trade_date"),
    )
    files = facts.join(per, "file_name", "left").select(
        "file_name", "source_symbol",
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
        "first_trade_date", "last_trade_date", "error",
    )
    total = files.agg(
        F.sum("valid_rows").cast("long").alias("valid_rows"),
        F.sum("rejected_rows").cast("long").alias("rejected_rows"),
        F.min("first_trade_date").alias("first_trade_date"),
        F.max("last_trade_date").alias("last_trade_date"),
    ).select(
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("string").alias("source_symbol"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"),
        "first_trade_date", "last_trade_date", F.lit(None).cast("string").alias("error"),
    )
    return files.unionByName(total)


def inventory_totals(files: DataFrame) -> DataFrame:
    """Files discovered, processed, failed and with rejections."""
    f = files.where(F.col("file_name").isNotNull())
    return f.agg(
        F.count(F.lit(1)).cast("long").alias("files_discovered"),
        F.count_if(F.col("error").isNull()).cast("long").alias("files_processed"),
        F.count_if(F.col("error").isNotNull()).cast("long").alias("files_failed"),
        F.count_if(F.col("rejected_rows") > 0).cast("long").alias("files_with_rejections"),
        F.sum("valid_rows").cast("long").alias("valid_rows"),
        F.sum("rejected_rows").cast("long").alias("rejected_rows"),
        F.min("first_trade_date").alias("first_trade_date"),
        F.max("last_trade_date").alias("last_trade_date"),
    )


def bronze_history_rows(source_files: DataFrame, history_lines: DataFrame) -> DataFrame:
    """All data lines of history files whose header holds the required
    columns, typed, NULL where text does not parse; nothing dropped."""
    files = listed_files(source_files, FEED)
    lines = file_lines(files, history_lines)
    rows = data_rows(lines).where(has_columns(REQUIRED))
    stem = F.regexp_replace(base_name(F.col("file_name")), r"\.csv\.gz$", "")
    d = field("Date")
    ts = F.when(d.rlike(OFFSET_PATTERN), F.try_to_timestamp(d, F.lit(TIMESTAMP_FORMAT)))
    day = F.when(ts.isNotNull(), local_date(ts)).otherwise(F.try_to_date(F.substring(d, 1, 10), "yyyy-MM-dd"))
    out = rows.select(
        F.col("file_name").alias("source_file"), "line_number",
        F.upper(stem).alias("symbol"),
        day.alias("trade_date"),
        to_decimal(field("Open")).alias("open_price"),
        to_decimal(field("High")).alias("high_price"),
        to_decimal(field("Low")).alias("low_price"),
        to_decimal(field("Close")).alias("close_price"),
        field("Volume").try_cast("decimal(38,8)").try_cast("bigint").alias("volume_qty"),
        to_decimal(field("Dividends")).alias("dividends"),
        to_decimal(field("Stock Splits")).alias("stock_splits"),
    )
    return out.withColumn("trade_year", F.year("trade_date"))
