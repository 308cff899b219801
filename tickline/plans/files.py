"""Jobs over delivered files: listing, parsing, staging, inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import history as H
from tickline.operators import reports as R
from tickline.operators.adjusted import adjusted_history
from tickline.operators.corrections import latest_revisions, price_revisions
from tickline.session import materialize
from tickline.sinks.deliveries import current_files, write_delivery
from tickline.sinks.prices import write_price_table
from tickline.sources.lines import listed_files
from tickline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 12, 31)
HISTORY_AS_OF = dt.date(2023, 11, 1)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def file_manifest(source_files: DataFrame, report_lines: DataFrame, history_lines: DataFrame) -> DataFrame:
    """Every listed file with its line count; files without lines included."""
    counts = (
        report_lines.select("file_name", F.lit("daily_report").alias("feed"))
        .unionByName(history_lines.select("file_name", F.lit("symbol_history").alias("feed")))
        .groupBy("file_name", "feed")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    j = source_files.join(counts, ["file_name", "feed"], "left")
    n = F.coalesce("line_count", F.lit(0)).cast("long")
    return j.select(
        "file_name", "feed", "size_bytes", "content_sha256", n.alias("line_count"), (n > 0).alias("readable")
    ).orderBy("file_name")


def file_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every delivered file with its line count."""
    return file_manifest(_t(spark, root, "source_files"), _t(spark, root, "report_lines"), _t(spark, root, "history_lines"))


def dq_file_checks(
    source_files: DataFrame, report_lines: DataFrame, history_lines: DataFrame, min_files: int = 1, min_rows: int = 1
) -> DataFrame:
    """Per feed: enough listed files (OBSERVE either way) and enough data
    lines (BLOCK when too few)."""
    spark = source_files.sparkSession
    feeds = spark.createDataFrame([("daily_report",), ("symbol_history",)], "feed string")
    nfiles = source_files.groupBy("feed").agg(F.count(F.lit(1)).alias("n"))
    data = []
    for feed, lines in (("daily_report", report_lines), ("symbol_history", history_lines)):
        listed = listed_files(source_files, feed).select("file_name")
        data.append(
            lines.where(F.col("line_number") > 1).join(listed, "file_name", "left_semi")
            .agg(F.count(F.lit(1)).alias("n")).select(F.lit(feed).alias("feed"), "n")
        )
    nrows = data[0].unionByName(data[1])
    f = feeds.join(nfiles, "feed", "left").select(
        "feed", F.lit("files_exist").alias("check_name"), F.coalesce("n", F.lit(0)).cast("long").alias("observed_count")
    )
    f = f.withColumn("status", F.when(F.col("observed_count") >= min_files, "PASS").otherwise("FAIL")).withColumn(
        "action", F.lit("OBSERVE")
    )
    r = feeds.join(nrows, "feed", "left").select(
        "feed", F.lit("min_rows").alias("check_name"), F.coalesce("n", F.lit(0)).cast("long").alias("observed_count")
    )
    ok = F.col("observed_count") >= min_rows
    r = r.withColumn("status", F.when(ok, "PASS").otherwise("FAIL")).withColumn(
        "action", F.when(ok, "OBSERVE").otherwise("BLOCK")
    )
    return f.unionByName(r)


def dq_file_checks_job(spark: SparkSession, root: str, min_files: int = 1, min_rows: int = 1) -> DataFrame:
    """File-level checks of both feeds before loading."""
    return dq_file_checks(_t(spark, root, "source_files"), _t(spark, root, "report_lines"),
                          _t(spark, root, "history_lines"), min_files, min_rows)


def parse_daily_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed EQ rows of every daily report with its file verdict."""
    return R.parse_daily_reports(_t(spark, root, "source_files"), _t(spark, root, "report_lines"))


def report_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Content fingerprint of every valid daily report."""
    return R.report_fingerprints(_t(spark, root, "source_files"), _t(spark, root, "report_lines"))


def resolve_duplicate_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Kept, skipped, conflicting and failed daily report files."""
    return R.resolve_duplicate_files(_t(spark, root, "source_files"), _t(spark, root, "report_lines"))


def stage_daily_reports_job(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Validated EQ price rows of the kept daily reports; with
    ``table_path`` they are written to the price table."""
    listing = _t(spark, root, "source_files")
    rows = R.stage_daily_reports(listing, _t(spark, root, "report_lines"))
    if table_path is not None:
        deliver_daily_prices(rows, listing, table_path)
    return rows


def deliver_daily_prices(staged: DataFrame, source_files: DataFrame, table_path: str) -> None:
    """Write staged rows to the price table; reports no longer kept lose theirs."""
    version = F.lit("staged").alias("dataset_version")
    reports = listed_files(source_files, R.FEED).select(version, F.col("file_name").alias("source_file"))
    write_price_table(staged.select("*", version), table_path, reports)


def staging_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-file verdict and reason of daily staging."""
    v, _ = R.staging_verdicts(_t(spark, root, "source_files"), _t(spark, root, "report_lines"))
    return v.select("file_name", "folder", "trade_date", "verdict", "reason")


def daily_refresh_job(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, state_root: str | None = None,
    run_id: str = "daily-refresh",
) -> DataFrame:
    """Stage every report folder and record one refresh outcome per folder.

    With ``state_root`` the run is recorded as RUNNING and then ended in
    ``<state_root>/run_log``, the staged rows are written to
    ``<state_root>/daily_prices`` and the outcome appended to
    ``<state_root>/refresh_log`` (a reused run id refuses).  A staging error
    records FAILED with both statuses MISSING and re-raises.
    """
    from tickline.plans.recording import record_refresh

    return record_refresh(spark, root, as_of, state_root, run_id)


def parse_symbol_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every history data line, valid or rejected with its reason."""
    return H.parse_symbol_history(_t(spark, root, "source_files"), _t(spark, root, "history_lines"))


def stage_symbol_history_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Valid history rows; with ``out_root`` they are delivered to the tables
    there (see :func:`deliver_history`)."""
    sf, hl = _t(spark, root, "source_files"), _t(spark, root, "history_lines")
    if out_root is None:
        return H.stage_symbol_history(sf, hl)
    return deliver_history(sf, hl, out_root)


def deliver_history(source_files: DataFrame, history_lines: DataFrame, out_root: str) -> DataFrame:
    """Stage delivered history files into the tables under ``out_root``.

    ``prices`` has the valid rows by trade year, ``rejections`` the rejected
    ones with line, reason and raw row, ``failed_files`` the files that could
    not be read, with the reason.  A file delivered again replaces what it had
    in any of them, and nothing of other files.  Returns the valid rows.
    """
    lines, facts = H.judged_lines(source_files, history_lines)
    valid = H.valid_lines(lines)
    named = facts.withColumnRenamed("file_name", "source_file")
    tables = {
        "prices": valid.withColumn("trade_year", F.year("trade_date")),
        "rejections": H.rejections(lines),
        "failed_files": named.where("error is not null"),
    }
    write_delivery(named.select("source_file"), tables, out_root, {"prices": ["trade_year"]})
    return valid


def strict_symbol_history_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcome of loading each history file all or nothing.

    With ``out_root`` the rows of loaded files are delivered to its table
    ``prices``, and the reasons of failed and refused ones to ``refusals``.
    """
    files, rows = H.load_strictly(_t(spark, root, "source_files"), _t(spark, root, "history_lines"))
    if out_root is not None:
        named = files.withColumnRenamed("file_name", "source_file")
        tables = {"prices": rows.withColumn("trade_year", F.year("trade_date")), "refusals": named.where("status != 'LOADED'")}
        write_delivery(named.select("source_file"), tables, out_root, {"prices": ["trade_year"]})
    return files.drop("reason")


def inventory_symbol_history_job(spark: SparkSession, root: str, json_path: str | None = None) -> DataFrame:
    """Per-file inventory of the history folder plus a total row; with
    ``json_path`` the nested inventory (totals, files, rejections) is
    written as JSON."""
    sf, hl = _t(spark, root, "source_files"), _t(spark, root, "history_lines")
    inv = H.inventory(sf, hl)
    if json_path is not None:
        lines, _ = H.judged_lines(sf, hl)
        files = inv.where(F.col("file_name").isNotNull())
        rej = H.rejections(lines).groupBy("source_file").agg(
            F.sort_array(F.collect_list(F.struct("line_number", "reason", "raw_row_json"))).alias("rejections")
        )
        nested = files.join(rej, files["file_name"] == rej["source_file"], "left").drop("source_file")
        nested.write.mode("overwrite").json(f"{json_path}/files")
        H.inventory_totals(inv).write.mode("overwrite").json(f"{json_path}/totals")
    return inv


def adjusted_history_job(spark: SparkSession, root: str, as_of: dt.date = HISTORY_AS_OF, table_path: str | None = None) -> DataFrame:
    """Closes adjusted for splits and dividends; with ``table_path`` they are
    written to a table of their own there, apart from the raw prices."""
    rows = adjusted_history(H.stage_symbol_history(_t(spark, root, "source_files"), _t(spark, root, "history_lines")), as_of)
    if table_path is not None:
        rows.withColumn("as_of_date", F.lit(as_of)).write.mode("overwrite").parquet(table_path)
    return rows


def publish_corrections_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every revision of the daily prices with the period in which it was the latest known.

    With ``out_root`` the latest revisions are delivered to the price table
    there as a dataset version of their own (corrected_v1, then corrected_v2
    and so on), and failed files with their reasons to ``failed_files``.
    """
    listing = _t(spark, root, "source_files")
    revisions, failed = price_revisions(listing, _t(spark, root, "report_lines"))
    if out_root is not None:
        revisions = materialize(revisions)
        deliver_corrections(revisions, failed, listing, out_root)
    return revisions


def deliver_corrections(revisions: DataFrame, failed: DataFrame, source_files: DataFrame, out_root: str) -> str:
    """Publish the latest revisions as the next corrected dataset version and return its name; earlier versions stay as they are."""
    stored = current_files(revisions.sparkSession, out_root)
    number = F.regexp_extract("dataset_version", r"^corrected_v(\d+)$", 1).try_cast("long")
    last = stored.agg(F.max(number)).first()[0] if stored is not None else None
    name = f"corrected_v{(last or 0) + 1}"
    version = F.lit(name).alias("dataset_version")
    prices = latest_revisions(revisions).select("*", version, F.year("trade_date").alias("trade_year"))
    files = listed_files(source_files, R.FEED).select(version, F.col("file_name").alias("source_file"))
    write_delivery(files, {"prices": prices, "failed_files": failed.select("*", version)}, out_root, {"prices": ["trade_year"]})
    return name


# DuckDB SQL stating what the manifest job returns; used by the tests.

FILE_MANIFEST_SQL = """
WITH c AS (
  SELECT file_name, 'daily_report' AS feed, count(*) AS n FROM report_lines GROUP BY 1
  UNION ALL
  SELECT file_name, 'symbol_history' AS feed, count(*) AS n FROM history_lines GROUP BY 1)
SELECT s.file_name, s.feed, s.size_bytes, s.content_sha256,
       CAST(coalesce(c.n, 0) AS BIGINT) AS line_count, coalesce(c.n, 0) > 0 AS readable
FROM source_files s LEFT JOIN c USING (file_name, feed)
ORDER BY s.file_name
"""

# Daily reports in DuckDB: lines split and trimmed, values by header name.
_REPORT_BASE_SQL = """
files AS (SELECT file_name, content_sha256 FROM source_files WHERE feed = 'daily_report'),
lines AS (SELECT l.* FROM report_lines l SEMI JOIN files USING (file_name)),
hdr AS (SELECT file_name, list_transform(string_split(line_text, ','), lambda x: trim(x)) AS h
        FROM lines WHERE line_number = 1),
raw AS (
  SELECT l.file_name, l.line_number, list_transform(string_split(l.line_text, ','), lambda x: trim(x)) AS f, hdr.h
  FROM lines l LEFT JOIN hdr USING (file_name) WHERE l.line_number > 1),
fld AS (
  SELECT file_name, line_number,
         coalesce(list_has_all(h, ['SYMBOL', 'SERIES', 'DATE1', 'OPEN_PRICE', 'HIGH_PRICE', 'LOW_PRICE',
                                   'CLOSE_PRICE', 'TTL_TRD_QNTY']), false) AS cols,
         nullif(f[list_position(h, 'SYMBOL')], '') AS v_symbol,
         nullif(f[list_position(h, 'SERIES')], '') AS v_series,
         nullif(f[list_position(h, 'DATE1')], '') AS v_date,
         nullif(f[list_position(h, 'OPEN_PRICE')], '') AS v_open,
         nullif(f[list_position(h, 'HIGH_PRICE')], '') AS v_high,
         nullif(f[list_position(h, 'LOW_PRICE')], '') AS v_low,
         nullif(f[list_position(h, 'CLOSE_PRICE')], '') AS v_close,
         nullif(f[list_position(h, 'TTL_TRD_QNTY')], '') AS v_qty
  FROM raw),
eq AS (
  SELECT file_name, line_number, cols, upper(v_symbol) AS symbol,
         CAST(try_strptime(v_date, '%d-%b-%Y') AS DATE) AS trade_date,
         TRY_CAST(v_open AS DECIMAL(20,8)) AS open_price, TRY_CAST(v_high AS DECIMAL(20,8)) AS high_price,
         TRY_CAST(v_low AS DECIMAL(20,8)) AS low_price, TRY_CAST(v_close AS DECIMAL(20,8)) AS close_price,
         TRY_CAST(v_qty AS DECIMAL(38,8)) AS qty_dec
  FROM fld WHERE v_series = 'EQ'),
typed AS (
  SELECT *, CASE WHEN qty_dec = floor(qty_dec) THEN CAST(qty_dec AS BIGINT) END AS volume_qty FROM eq),
judged AS (
  SELECT *, cols AND coalesce(symbol IS NOT NULL AND trade_date IS NOT NULL AND open_price > 0 AND high_price > 0
            AND low_price > 0 AND close_price > 0 AND volume_qty >= 0 AND high_price >= open_price
            AND high_price >= low_price AND high_price >= close_price AND low_price <= open_price
            AND low_price <= close_price, false) AS row_ok
  FROM typed),
facts AS (
  SELECT files.file_name, files.content_sha256,
         (SELECT count(*) FROM lines WHERE lines.file_name = files.file_name) AS line_count,
         coalesce((SELECT list_has_all(h, ['SYMBOL', 'SERIES', 'DATE1', 'OPEN_PRICE', 'HIGH_PRICE', 'LOW_PRICE',
                                           'CLOSE_PRICE', 'TTL_TRD_QNTY'])
                   FROM hdr WHERE hdr.file_name = files.file_name), false) AS has_columns
  FROM files),
per AS (
  SELECT file_name, count(*) AS eq_rows, bool_and(row_ok) AS rows_ok, count(DISTINCT trade_date) AS dates,
         min(trade_date) AS one_date, count(*) - count(DISTINCT symbol) AS repeated,
         sha256(string_agg(concat_ws('|', 'NSE', symbol, strftime(trade_date, '%Y-%m-%d'),
                                     CAST(open_price AS VARCHAR), CAST(high_price AS VARCHAR),
                                     CAST(low_price AS VARCHAR), CAST(close_price AS VARCHAR),
                                     CAST(volume_qty AS VARCHAR), 'INR', 'raw'),
                           chr(10) ORDER BY symbol, concat_ws('|', 'NSE', symbol, strftime(trade_date, '%Y-%m-%d'),
                                     CAST(open_price AS VARCHAR), CAST(high_price AS VARCHAR),
                                     CAST(low_price AS VARCHAR), CAST(close_price AS VARCHAR),
                                     CAST(volume_qty AS VARCHAR), 'INR', 'raw'))) AS fingerprint
  FROM judged GROUP BY file_name),
summary AS (
  SELECT facts.*, line_count > 0 AND has_columns AND coalesce(rows_ok, true) AS file_ok,
         coalesce(eq_rows, 0) AS row_count, coalesce(dates, 0) AS date_count, coalesce(repeated, 0) AS repeated,
         CASE WHEN dates = 1 THEN one_date END AS trade_date, fingerprint,
         regexp_extract(facts.file_name, '^(.*)/[^/]*$', 1) AS folder
  FROM facts LEFT JOIN per USING (file_name))
"""

PARSE_DAILY_REPORTS_SQL = "WITH " + _REPORT_BASE_SQL + """
SELECT j.file_name, j.line_number, j.symbol, j.trade_date, j.open_price, j.high_price, j.low_price, j.close_price,
       j.volume_qty, s.file_ok
FROM judged j JOIN summary s USING (file_name)
"""

REPORT_FINGERPRINTS_SQL = "WITH " + _REPORT_BASE_SQL + """
SELECT file_name, trade_date, CAST(row_count AS BIGINT) AS row_count, fingerprint
FROM summary WHERE file_ok AND row_count > 0
"""


def _decided_sql(failed: str) -> str:
    return "WITH " + _REPORT_BASE_SQL + f""",
d AS (SELECT *, {failed} AS failed FROM summary),
c AS (
  SELECT *, row_number() OVER (PARTITION BY folder, trade_date ORDER BY file_name) AS k,
         first_value(fingerprint) OVER (PARTITION BY folder, trade_date ORDER BY file_name) AS kept_fp
  FROM d WHERE NOT failed AND row_count > 0),
v AS (
  SELECT d.file_name, d.trade_date, d.file_ok, d.row_count, d.content_sha256,
         CASE WHEN d.failed THEN 'FAILED' WHEN d.row_count = 0 THEN 'NO_ROWS' WHEN c.k = 1 THEN 'KEPT'
              WHEN c.fingerprint = c.kept_fp THEN 'SKIPPED' ELSE 'CONFLICT' END AS verdict
  FROM d LEFT JOIN c USING (file_name))
"""


RESOLVE_DUPLICATE_FILES_SQL = _decided_sql("NOT file_ok OR date_count > 1") + """
SELECT file_name, CASE WHEN file_ok AND row_count > 0 THEN trade_date END AS trade_date, verdict FROM v
"""

STAGE_DAILY_REPORTS_SQL = _decided_sql("NOT file_ok OR date_count > 1 OR repeated > 0") + """
SELECT 'NSE' AS exchange, j.symbol, j.trade_date, j.open_price, j.high_price, j.low_price, j.close_price,
       j.volume_qty, j.file_name AS source_file, v.content_sha256 AS source_hash
FROM judged j JOIN v USING (file_name) WHERE v.verdict = 'KEPT'
"""

# Symbol history files in DuckDB: header set check, values by name, rules.
_HISTORY_BASE_SQL = """
files AS (
  SELECT file_name, regexp_extract(file_name, '([^/]*)$', 1) AS base FROM source_files WHERE feed = 'symbol_history'),
lines AS (SELECT l.* FROM history_lines l SEMI JOIN files USING (file_name)),
hdr AS (SELECT file_name, list_transform(string_split(line_text, ','), lambda x: trim(x)) AS h
        FROM lines WHERE line_number = 1),
facts AS (
  SELECT f.file_name,
         CASE WHEN suffix(f.base, '.NS.csv.gz') THEN upper(regexp_replace(f.base, '\\.csv\\.gz$', '')) END AS source_symbol,
         CASE WHEN NOT suffix(f.base, '.NS.csv.gz') THEN 'name'
              WHEN (SELECT count(*) FROM lines WHERE lines.file_name = f.file_name) = 0 THEN 'empty'
              WHEN NOT coalesce((SELECT len(h) = len(list_distinct(h))
                                        AND list_has_all(h, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume',
                                                             'Dividends', 'Stock Splits'])
                                        AND list_has_all(['Date', 'Open', 'High', 'Low', 'Close', 'Volume',
                                                          'Dividends', 'Stock Splits', 'Capital Gains'], h)
                                 FROM hdr WHERE hdr.file_name = f.file_name), false) THEN 'header'
         END AS error
  FROM files f),
raw AS (
  SELECT l.file_name, l.line_number, list_transform(string_split(l.line_text, ','), lambda x: trim(x)) AS f, hdr.h
  FROM lines l JOIN hdr USING (file_name) JOIN facts USING (file_name)
  WHERE l.line_number > 1 AND facts.error IS NULL),
fld AS (
  SELECT file_name, line_number,
         nullif(f[list_position(h, 'Date')], '') AS v_date,
         nullif(f[list_position(h, 'Open')], '') AS v_open, nullif(f[list_position(h, 'High')], '') AS v_high,
         nullif(f[list_position(h, 'Low')], '') AS v_low, nullif(f[list_position(h, 'Close')], '') AS v_close,
         nullif(f[list_position(h, 'Volume')], '') AS v_vol, nullif(f[list_position(h, 'Dividends')], '') AS v_div,
         nullif(f[list_position(h, 'Stock Splits')], '') AS v_split
  FROM raw),
typed AS (
  SELECT file_name, line_number,
         coalesce(regexp_full_match(v_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}'), false) AS has_offset,
         try_strptime(v_date, '%Y-%m-%d %H:%M:%S%z') AS ts,
         TRY_CAST(v_open AS DECIMAL(20,8)) AS open_price, TRY_CAST(v_high AS DECIMAL(20,8)) AS high_price,
         TRY_CAST(v_low AS DECIMAL(20,8)) AS low_price, TRY_CAST(v_close AS DECIMAL(20,8)) AS close_price,
         TRY_CAST(v_vol AS DECIMAL(38,8)) AS vol, TRY_CAST(v_div AS DECIMAL(20,8)) AS dividends,
         TRY_CAST(v_split AS DECIMAL(20,8)) AS stock_splits
  FROM fld),
judged AS (
  SELECT t.*, CASE WHEN t.has_offset THEN t.ts END AS source_timestamp,
         CASE WHEN t.has_offset AND t.ts IS NOT NULL
              THEN DATE '1970-01-01' + CAST(floor((epoch(t.ts) + 19800) / 86400) AS INTEGER) END AS trade_date,
         CASE WHEN t.vol = floor(t.vol) THEN CAST(t.vol AS BIGINT) END AS volume_qty,
         t.has_offset AND t.ts IS NOT NULL
         AND coalesce(t.open_price > 0 AND t.high_price > 0 AND t.low_price > 0 AND t.close_price > 0, false)
         AND coalesce(t.vol = floor(t.vol) AND t.vol >= 0, false)
         AND coalesce(t.dividends >= 0 AND t.stock_splits >= 0, false)
         AND coalesce(t.high_price >= t.open_price AND t.high_price >= t.low_price AND t.high_price >= t.close_price
                      AND t.low_price <= t.open_price AND t.low_price <= t.close_price, false) AS valid,
         f.source_symbol, regexp_replace(f.source_symbol, '\\.NS$', '') AS symbol
  FROM typed t JOIN facts f USING (file_name))
"""

STAGE_SYMBOL_HISTORY_SQL = "WITH " + _HISTORY_BASE_SQL + """
SELECT file_name AS source_file, line_number, source_symbol, symbol, source_timestamp, trade_date,
       open_price, high_price, low_price, close_price, volume_qty, dividends, stock_splits
FROM judged WHERE valid
"""

STRICT_SYMBOL_HISTORY_SQL = "WITH " + _HISTORY_BASE_SQL + """,
per AS (SELECT file_name, count(*) AS n, min(line_number) FILTER (WHERE NOT valid) AS bad FROM judged GROUP BY file_name)
SELECT facts.file_name,
       CASE WHEN error IS NOT NULL THEN 'FAILED' WHEN bad IS NOT NULL THEN 'REFUSED' ELSE 'LOADED' END AS status,
       bad AS first_rejected_line,
       CAST(CASE WHEN error IS NULL AND bad IS NULL THEN coalesce(n, 0) ELSE 0 END AS BIGINT) AS loaded_rows
FROM facts LEFT JOIN per USING (file_name)
"""

INVENTORY_SYMBOL_HISTORY_SQL = "WITH " + _HISTORY_BASE_SQL + """,
per AS (
  SELECT file_name, count(*) FILTER (WHERE valid) AS valid_rows, count(*) FILTER (WHERE NOT valid) AS rejected_rows,
         min(trade_date) FILTER (WHERE valid) AS first_trade_date, max(trade_date) FILTER (WHERE valid) AS last_trade_date
  FROM judged GROUP BY file_name),
f AS (
  SELECT facts.file_name, facts.source_symbol, CAST(coalesce(valid_rows, 0) AS BIGINT) AS valid_rows,
         CAST(coalesce(rejected_rows, 0) AS BIGINT) AS rejected_rows, first_trade_date, last_trade_date,
         facts.error IS NOT NULL AS failed
  FROM facts LEFT JOIN per USING (file_name))
SELECT file_name, source_symbol, valid_rows, rejected_rows, first_trade_date, last_trade_date, failed FROM f
UNION ALL
SELECT NULL, NULL, CAST(sum(valid_rows) AS BIGINT), CAST(sum(rejected_rows) AS BIGINT),
       min(first_trade_date), max(last_trade_date), false FROM f
"""

DQ_FILE_CHECKS_SQL = """
WITH feeds AS (SELECT * FROM (VALUES ('daily_report'), ('symbol_history')) AS t(feed)),
nf AS (SELECT feed, count(*) AS n FROM source_files GROUP BY feed),
nr AS (
  SELECT 'daily_report' AS feed, count(*) AS n FROM report_lines l
  WHERE l.line_number > 1 AND l.file_name IN (SELECT file_name FROM source_files WHERE feed = 'daily_report')
  UNION ALL
  SELECT 'symbol_history', count(*) FROM history_lines l
  WHERE l.line_number > 1 AND l.file_name IN (SELECT file_name FROM source_files WHERE feed = 'symbol_history'))
SELECT f.feed, 'files_exist' AS check_name, CAST(coalesce(nf.n, 0) AS BIGINT) AS observed_count,
       CASE WHEN coalesce(nf.n, 0) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status, 'OBSERVE' AS action
FROM feeds f LEFT JOIN nf USING (feed)
UNION ALL
SELECT f.feed, 'min_rows', CAST(coalesce(nr.n, 0) AS BIGINT),
       CASE WHEN coalesce(nr.n, 0) >= 1 THEN 'PASS' ELSE 'FAIL' END,
       CASE WHEN coalesce(nr.n, 0) >= 1 THEN 'OBSERVE' ELSE 'BLOCK' END
FROM feeds f LEFT JOIN nr USING (feed)
"""

DAILY_REFRESH_SQL = _decided_sql("NOT file_ok OR date_count > 1 OR repeated > 0") + """,
vf AS (SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder, file_name, verdict FROM v),
staged AS (SELECT vf.folder, j.trade_date FROM judged j JOIN vf USING (file_name) WHERE vf.verdict = 'KEPT'),
t AS (
  SELECT folder, count(*) AS disc, count(*) FILTER (WHERE verdict IN ('KEPT', 'SKIPPED', 'NO_ROWS')) AS proc,
         count(*) FILTER (WHERE verdict IN ('FAILED', 'CONFLICT')) AS failed,
         count(*) FILTER (WHERE verdict = 'SKIPPED') AS skipped
  FROM vf GROUP BY folder),
r AS (SELECT folder, count(*) AS n, max(trade_date) FILTER (WHERE trade_date <= DATE '2025-12-31') AS latest
      FROM staged GROUP BY folder),
q AS (
  SELECT t.*, coalesce(r.n, 0) AS valid_rows, r.latest,
         CASE WHEN r.latest IS NULL THEN 'MISSING' WHEN DATE '2025-12-31' - r.latest <= 3 THEN 'FRESH'
              ELSE 'STALE' END AS freshness_status,
         CASE WHEN t.failed > 0 OR t.proc < t.disc THEN 'WARNING' ELSE 'HEALTHY' END AS quality_status
  FROM t LEFT JOIN r USING (folder))
SELECT folder,
       CASE WHEN freshness_status IN ('STALE', 'MISSING') THEN 'FAILED'
            WHEN quality_status = 'WARNING' THEN 'COMPLETED_WITH_WARNINGS' ELSE 'COMPLETED' END AS status,
       CAST(disc AS BIGINT) AS files_discovered, CAST(proc AS BIGINT) AS files_processed,
       CAST(failed AS BIGINT) AS files_failed, CAST(skipped AS BIGINT) AS duplicate_files_skipped,
       CAST(valid_rows AS BIGINT) AS valid_rows, CAST(0 AS BIGINT) AS rejected_rows, freshness_status, quality_status
FROM q
"""

PARSE_SYMBOL_HISTORY_SQL = "WITH " + _HISTORY_BASE_SQL + """
SELECT file_name, line_number, symbol, trade_date, open_price, high_price, low_price, close_price, volume_qty,
       dividends, stock_splits, valid,
       nullif(concat_ws('; ',
         CASE WHEN NOT has_offset THEN 'date has no UTC offset' END,
         CASE WHEN source_timestamp IS NULL THEN 'date does not parse' END,
         CASE WHEN NOT coalesce(open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
                                AND close_price IS NOT NULL, false) THEN 'a price does not parse' END,
         CASE WHEN vol IS NULL THEN 'volume does not parse' END,
         CASE WHEN NOT coalesce(dividends IS NOT NULL AND stock_splits IS NOT NULL, false)
              THEN 'dividends or splits do not parse' END,
         CASE WHEN NOT coalesce(open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0, false)
              THEN 'a price is not positive' END,
         CASE WHEN volume_qty IS NULL THEN 'volume is not a whole number' END,
         CASE WHEN NOT coalesce(vol >= 0, false) THEN 'volume is negative' END,
         CASE WHEN NOT coalesce(dividends >= 0 AND stock_splits >= 0, false) THEN 'dividends or splits are negative' END,
         CASE WHEN NOT coalesce(high_price >= open_price AND high_price >= low_price AND high_price >= close_price, false)
              THEN 'high is below open, low or close' END,
         CASE WHEN NOT coalesce(low_price <= open_price AND low_price <= close_price, false)
              THEN 'low is above open or close' END), '') AS reason
FROM judged
"""

INVENTORY_WITH_ERRORS_SQL = INVENTORY_SYMBOL_HISTORY_SQL.replace(
    "facts.error IS NOT NULL AS failed",
    "CASE facts.error WHEN 'name' THEN 'file name does not end in .NS.csv.gz' "
    "WHEN 'empty' THEN 'file has no lines (empty or unreadable)' WHEN 'header' THEN 'unexpected header' END AS failed",
).replace("min(first_trade_date), max(last_trade_date), false FROM f",
          "min(first_trade_date), max(last_trade_date), NULL FROM f")

STAGING_VERDICTS_SQL = _decided_sql("NOT file_ok OR date_count > 1 OR repeated > 0") + """
SELECT v.file_name, s.folder, v.trade_date, v.verdict,
       CASE WHEN s.line_count = 0 THEN 'no lines (empty or unreadable)'
            WHEN NOT s.has_columns THEN 'a required column is missing'
            WHEN NOT s.file_ok THEN 'an EQ row does not parse or breaks a price rule'
            WHEN s.date_count > 1 THEN 'EQ rows hold more than one trade date'
            WHEN s.repeated > 0 THEN 'a symbol is repeated'
            WHEN v.verdict = 'CONFLICT' THEN 'differs from the kept file of its date' END AS reason
FROM v JOIN summary s USING (file_name)
"""

PUBLISH_CORRECTIONS_SQL = _decided_sql("NOT file_ok OR date_count > 1 OR repeated > 0") + """,
ordered AS (
  SELECT d.file_name, modified_at,
         row_number() OVER (PARTITION BY folder, trade_date, fingerprint ORDER BY modified_at, file_name) AS copy
  FROM d JOIN source_files s USING (file_name) WHERE NOT failed AND row_count > 0 AND s.feed = 'daily_report'),
records AS (
  SELECT j.*, o.modified_at, lag((open_price, high_price, low_price, close_price, volume_qty)) OVER w AS before
  FROM judged j JOIN ordered o USING (file_name) WHERE copy = 1
  WINDOW w AS (PARTITION BY symbol, j.trade_date ORDER BY o.modified_at, j.file_name))
SELECT 'NSE' AS exchange, symbol, trade_date, row_number() OVER w AS revision,
       open_price, high_price, low_price, close_price, volume_qty, file_name AS source_file,
       modified_at AS known_from, lead(modified_at) OVER w AS known_to
FROM records WHERE before IS NULL OR before IS DISTINCT FROM (open_price, high_price, low_price, close_price, volume_qty)
WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY modified_at, file_name)
"""

ADJUSTED_HISTORY_SQL = "WITH staged AS (" + STAGE_SYMBOL_HISTORY_SQL + """),
rows AS (
  SELECT symbol, trade_date, close_price, CAST(close_price AS DOUBLE) AS c, CAST(dividends AS DOUBLE) AS d, CAST(stock_splits AS DOUBLE) AS s,
         lag(CAST(close_price AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY trade_date) AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY source_file, line_number) AS rn
        FROM staged WHERE trade_date <= DATE '2023-11-01') WHERE rn = 1),
judged_splits AS (
  SELECT *, CASE WHEN s NOT IN (0, 1) AND p IS NOT NULL THEN
              NOT CASE WHEN s > 1 THEN (p / c) * (p / c) > s ELSE (p / c) * (p / c) < s END END AS split_in_prices
  FROM rows),
factors AS (SELECT *, CASE WHEN NOT split_in_prices THEN 1 / s ELSE 1 END AS f FROM judged_splits),
both_factors AS (SELECT *, CASE WHEN 1 - d / (p * f) > 0 THEN 1 - d / (p * f) ELSE 1 END AS g FROM factors)
SELECT symbol, trade_date, close_price, split_in_prices, c * coalesce(product(f) OVER later, 1) AS split_adjusted_close,
       c * coalesce(product(f) OVER later, 1) * coalesce(product(g) OVER later, 1) AS total_return_close
FROM both_factors
WINDOW later AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""
