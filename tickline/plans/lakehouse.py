"""Bronze, silver and equity table jobs.

Each job returns its rows.  With an ``out_root``, it audits its start and
end in ``<out_root>/job_events``, checks the input, overwrites its table
(an empty result leaves the previous table untouched), appends check and
quarantine rows and records row-count metrics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import history as H
from tickline.operators import lakehouse as L
from tickline.operators import quality as Q
from tickline.operators import reports as R
from tickline.plans.files import dq_file_checks
from tickline.session import materialize
from tickline.sinks.ledger import read_ledger
from tickline.sinks.state import utc_now, write_job_event
from tickline.sinks.tables import append_quarantine_audit, overwrite_unless_empty
from tickline.sources.tables import read_table

PIPELINE_VERSION = "1"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def stage_metrics(rows_by_stage: dict[str, DataFrame], pipeline: str, table_name: str, layer: str,
                  ts: dt.datetime, tags: dict[str, str] | None = None) -> DataFrame:
    """Long-form row-count metrics, one per stage, in one aggregate per
    stage frame.  ``tags`` override the defaults; pipeline, table and layer
    are also columns."""
    base = {"pipeline": pipeline, "table": table_name, "layer": layer}
    base.update(tags or {})
    parts = []
    for stage, df in rows_by_stage.items():
        parts.append(df.agg(F.count(F.lit(1)).cast("double").alias("metric_value")).select(
            F.lit(ts).cast("timestamp").alias("ts"),
            F.lit(f"{stage}_rows").alias("metric_name"),
            F.lit("count").alias("metric_type"),
            "metric_value",
            F.lit(base["pipeline"]).alias("pipeline"),
            F.lit(base["table"]).alias("table_name"),
            F.lit(base["layer"]).alias("layer"),
            F.create_map(*[x for k, v in sorted(base.items()) for x in (F.lit(k), F.lit(v))]).alias("tags"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_metrics_job(spark: SparkSession, root: str, ts: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Row counts per stage of the two bronze loads, as long-form metrics."""
    rl, hl = _t(spark, root, "report_lines"), _t(spark, root, "history_lines")
    sf = _t(spark, root, "source_files")
    daily = stage_metrics(
        {"input_lines": rl, "data_lines": rl.where(F.col("line_number") > 1),
         "loaded": R.bronze_daily_rows(sf, rl)},
        "bronze_daily_reports", "bronze_daily_reports", "bronze", ts)
    hist = stage_metrics(
        {"input_lines": hl, "data_lines": hl.where(F.col("line_number") > 1),
         "loaded": H.bronze_history_rows(sf, hl)},
        "bronze_symbol_history", "bronze_symbol_history", "bronze", ts)
    return daily.unionByName(hist)


def _run_job(spark, out_root, job_name, run_id, body):
    """Audit a job run around ``body``.

    ``body`` returns the rows, whether they were written and, optionally, the
    checks that blocked them; a blocked run counts as FAILED.
    """
    events = f"{out_root}/job_events"
    write_job_event(spark, events, job_name=job_name, run_id=run_id, load_type="FULL", status="STARTED")
    try:
        rows, written, *failures = body()
        if failures and failures[0]:
            write_job_event(spark, events, job_name=job_name, run_id=run_id, load_type="FULL", status="FAILED",
                            error_message=f"blocked by {', '.join(failures[0])}")
            return rows
        mx = rows.agg(F.max("trade_date")).first()[0] if written else None
        n = rows.count() if written else 0
        write_job_event(spark, events, job_name=job_name, run_id=run_id, load_type="FULL", status="SUCCESS",
                        max_trade_date=mx, rows_written=n)
        return rows
    except Exception as exc:
        write_job_event(spark, events, job_name=job_name, run_id=run_id, load_type="FULL", status="FAILED",
                        error_message=str(exc))
        raise


def _bronze(spark, root, out_root, run_id, job_name, feed, rows_fn, lines_name, data_src):
    sf, lines = _t(spark, root, "source_files"), _t(spark, root, lines_name)
    rows = rows_fn(sf, lines)
    if out_root is None:
        return rows

    def body():
        empty = _t(spark, root, "report_lines").limit(0)
        checks = dq_file_checks(sf, lines if feed == "daily_report" else empty,
                                lines if feed == "symbol_history" else empty).where(F.col("feed") == feed)
        if checks.where(F.col("status") == "FAIL").limit(1).count():
            raise ValueError(f"{feed}: no files or no rows to load")
        now = utc_now()
        typed = L.add_lineage(rows, run_id, job_name, PIPELINE_VERSION, now, now.date(), data_src)
        return rows, overwrite_unless_empty(typed, f"{out_root}/{job_name}", ["trade_year"])

    return _run_job(spark, out_root, job_name, run_id, body)


def bronze_daily_reports_job(spark: SparkSession, root: str, out_root: str | None = None,
                             run_id: str = "bronze-daily") -> DataFrame:
    """Typed rows of every daily report line, every series."""
    return _bronze(spark, root, out_root, run_id, "bronze_daily_reports", "daily_report",
                   R.bronze_daily_rows, "report_lines", "daily_report")


def bronze_symbol_history_job(spark: SparkSession, root: str, out_root: str | None = None,
                              run_id: str = "bronze-history") -> DataFrame:
    """Typed rows of every symbol history line."""
    return _bronze(spark, root, out_root, run_id, "bronze_symbol_history", "symbol_history",
                   H.bronze_history_rows, "history_lines", "symbol_history")


def _silver(spark, out_root, run_id, job_name, load_bronze, transform, checks, cutover):
    if out_root is None:
        return transform(materialize(load_bronze()), cutover)[0]

    def body():
        # the bronze rows feed both the checks and the silver rows: compute
        # once, as reading the stored bronze table would
        bronze = materialize(load_bronze())
        rows, report = transform(bronze, cutover)
        blocked = sorted(r["check_name"] for r in report.where(F.col("action") == "BLOCK").select("check_name").collect())
        report.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{out_root}/dq_reports/{job_name}")
        audit = Q.quarantine_audit(bronze, report, checks)
        append_quarantine_audit(audit, f"{out_root}/quarantine_audit", run_id, job_name, checks)
        written = overwrite_unless_empty(rows, f"{out_root}/{job_name}", ["trade_year"])
        stage_metrics({"input": bronze, "output": rows}, job_name, job_name, "silver", utc_now()).write.mode(
            "append").parquet(f"{out_root}/metrics")
        return rows, written, blocked

    return _run_job(spark, out_root, job_name, run_id, body)


def silver_daily_reports_job(spark: SparkSession, root: str, out_root: str | None = None,
                             run_id: str = "silver-daily", cutover: dt.date = L.CUTOVER) -> DataFrame:
    """Checked, de-duplicated daily rows from the cutover on."""
    def bronze() -> DataFrame:
        return R.bronze_daily_rows(_t(spark, root, "source_files"), _t(spark, root, "report_lines"))

    return _silver(spark, out_root, run_id, "silver_daily_reports", bronze, L.silver_daily, L.daily_checks(), cutover)


def silver_symbol_history_job(spark: SparkSession, root: str, out_root: str | None = None,
                              run_id: str = "silver-history", cutover: dt.date = L.CUTOVER) -> DataFrame:
    """Checked history rows before the cutover, one per symbol and date."""
    def bronze() -> DataFrame:
        return H.bronze_history_rows(_t(spark, root, "source_files"), _t(spark, root, "history_lines"))

    return _silver(spark, out_root, run_id, "silver_symbol_history", bronze, L.silver_history,
                   L.history_checks(), cutover)


def silver_equity_merge_job(spark: SparkSession, root: str, out_root: str | None = None,
                            run_id: str = "silver-equity", cutover: dt.date = L.CUTOVER) -> DataFrame:
    """One equity row per symbol and trading day from both sources.

    A failed check on either source gives no rows.  With ``out_root`` the
    equity table is replaced; without rows it stays as it is, and a blocked
    run is audited as FAILED.
    """
    sf = _t(spark, root, "source_files")
    daily, daily_report = L.silver_daily(materialize(R.bronze_daily_rows(sf, _t(spark, root, "report_lines"))), cutover)
    hist, hist_report = L.silver_history(materialize(H.bronze_history_rows(sf, _t(spark, root, "history_lines"))), cutover)
    reports = {"daily": daily_report, "history": hist_report}
    blocked = [f"{side} {r.check_name}" for side, report in reports.items() for r in report.where("status = 'FAIL'").collect()]
    rows = L.equity_merge(daily, hist)
    if blocked:
        rows = rows.limit(0)
    if out_root is None:
        return rows

    def body():
        return rows, overwrite_unless_empty(rows, f"{out_root}/silver_equity", ["trade_year"]), sorted(blocked)

    return _run_job(spark, out_root, "silver_equity", run_id, body)


def merge_stored_silver(spark: SparkSession, out_root: str, run_id: str = "silver-equity") -> DataFrame:
    """Replace the equity table from the silver tables stored under ``out_root``, without parsing any delivered line again.

    Refuses, and audits the run as FAILED, unless both silver jobs succeeded in
    their latest run and have written their table.
    """
    def body():
        events = read_ledger(spark, f"{out_root}/job_events").where("status != 'STARTED'")
        ended = {r.job_name: r.status for r in events.groupBy("job_name").agg(F.max_by("status", "event_at").alias("status")).collect()}
        sides = []
        for job in ("silver_daily_reports", "silver_symbol_history"):
            table = read_ledger(spark, f"{out_root}/{job}") if ended.get(job) == "SUCCESS" else None
            if table is None:
                raise ValueError(f"{job} has no table from a successful latest run")
            sides.append(table)
        rows = L.equity_merge(*sides)
        return rows, overwrite_unless_empty(rows, f"{out_root}/silver_equity", ["trade_year"])

    return _run_job(spark, out_root, "silver_equity", run_id, body)


# DuckDB statements of the bronze loads; used by the tests.

_BRONZE_DAILY_NUMBERS = ["prev_close", "open_price", "high_price", "low_price", "last_price", "close_price",
                         "avg_price", "ttl_trd_qnty", "turnover_lacs", "no_of_trades", "deliv_qty", "deliv_per"]
_BRONZE_BIGINT = {"ttl_trd_qnty", "no_of_trades", "deliv_qty"}


def _bronze_number(c: str) -> str:
    v = f"nullif(f[list_position(h, '{c}')], '')"
    if c in _BRONZE_BIGINT:
        return f"CAST(trunc(TRY_CAST({v} AS DECIMAL(38,8))) AS BIGINT) AS {c}"
    return f"TRY_CAST({v} AS DECIMAL(20,8)) AS {c}"


BRONZE_DAILY_REPORTS_SQL = """
WITH lines AS (
  SELECT * FROM report_lines WHERE file_name IN (SELECT file_name FROM source_files WHERE feed = 'daily_report')),
hdr AS (
  SELECT file_name, list_transform(string_split(line_text, ','),
                                   lambda x: regexp_replace(lower(trim(x)), '\\s+', '_', 'g')) AS h
  FROM lines WHERE line_number = 1),
raw AS (
  SELECT l.file_name, l.line_number, list_transform(string_split(l.line_text, ','), lambda x: trim(x)) AS f, hdr.h
  FROM lines l LEFT JOIN hdr USING (file_name) WHERE l.line_number > 1)
SELECT file_name AS source_file, line_number,
       nullif(f[list_position(h, 'symbol')], '') AS symbol, nullif(f[list_position(h, 'series')], '') AS series,
       CAST(try_strptime(nullif(f[list_position(h, 'date1')], ''), '%d-%b-%Y') AS DATE) AS trade_date, """ + ", ".join(
    _bronze_number(c) for c in _BRONZE_DAILY_NUMBERS) + """,
       CAST(year(CAST(try_strptime(nullif(f[list_position(h, 'date1')], ''), '%d-%b-%Y') AS DATE)) AS INTEGER)
         AS trade_year
FROM raw
"""

BRONZE_SYMBOL_HISTORY_SQL = """
WITH lines AS (
  SELECT * FROM history_lines WHERE file_name IN (SELECT file_name FROM source_files WHERE feed = 'symbol_history')),
hdr AS (SELECT file_name, list_transform(string_split(line_text, ','), lambda x: trim(x)) AS h
        FROM lines WHERE line_number = 1),
raw AS (
  SELECT l.file_name, l.line_number, list_transform(string_split(l.line_text, ','), lambda x: trim(x)) AS f, hdr.h
  FROM lines l JOIN hdr USING (file_name)
  WHERE l.line_number > 1
    AND list_has_all(hdr.h, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Dividends', 'Stock Splits'])),
v AS (
  SELECT *, nullif(f[list_position(h, 'Date')], '') AS d,
         CASE WHEN regexp_full_match(nullif(f[list_position(h, 'Date')], ''),
                                     '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}')
              THEN try_strptime(nullif(f[list_position(h, 'Date')], ''), '%Y-%m-%d %H:%M:%S%z') END AS ts
  FROM raw),
t AS (
  SELECT file_name AS source_file, line_number,
         upper(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\\.csv\\.gz$', '')) AS symbol,
         CASE WHEN ts IS NOT NULL THEN DATE '1970-01-01' + CAST(floor((epoch(ts) + 19800) / 86400) AS INTEGER)
              ELSE CAST(try_strptime(substr(d, 1, 10), '%Y-%m-%d') AS DATE) END AS trade_date,
         TRY_CAST(nullif(f[list_position(h, 'Open')], '') AS DECIMAL(20,8)) AS open_price,
         TRY_CAST(nullif(f[list_position(h, 'High')], '') AS DECIMAL(20,8)) AS high_price,
         TRY_CAST(nullif(f[list_position(h, 'Low')], '') AS DECIMAL(20,8)) AS low_price,
         TRY_CAST(nullif(f[list_position(h, 'Close')], '') AS DECIMAL(20,8)) AS close_price,
         CAST(trunc(TRY_CAST(nullif(f[list_position(h, 'Volume')], '') AS DECIMAL(38,8))) AS BIGINT) AS volume_qty,
         TRY_CAST(nullif(f[list_position(h, 'Dividends')], '') AS DECIMAL(20,8)) AS dividends,
         TRY_CAST(nullif(f[list_position(h, 'Stock Splits')], '') AS DECIMAL(20,8)) AS stock_splits
  FROM v)
SELECT *, CAST(year(trade_date) AS INTEGER) AS trade_year FROM t
"""


def _checks_fail_sql(table: str, volume: str, vol_mostly: float, ohlc_mostly: float, keys: str) -> str:
    """True when a silver check fails on the bronze rows of ``table``."""
    ohlc = ("coalesce(open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL"
            " AND close_price IS NOT NULL AND high_price >= greatest(open_price, close_price)"
            " AND low_price <= least(open_price, close_price) AND high_price >= low_price, false)")
    return f"""(
  SELECT count(*) > 0 AND (
           count(*) FILTER (WHERE coalesce({volume} > 0, false)) / count(*) < {vol_mostly}
           OR count(*) FILTER (WHERE {ohlc}) / count(*) < {ohlc_mostly}
           OR (SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {table})) / count(*) < 0.8)
  FROM {table})"""


SILVER_DAILY_REPORTS_SQL = "WITH b AS (" + BRONZE_DAILY_REPORTS_SQL + """)
SELECT symbol, series, trade_date, prev_close, open_price, high_price, low_price, last_price, close_price,
       avg_price, ttl_trd_qnty, turnover_lacs, no_of_trades, deliv_qty, deliv_per, trade_year
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, symbol, series ORDER BY source_file, line_number) AS rn
  FROM b)
WHERE rn = 1 AND trade_date >= DATE '2023-10-30'
  AND NOT """ + _checks_fail_sql("b", "ttl_trd_qnty", 0.98, 0.97, "trade_date, symbol, series")

SILVER_SYMBOL_HISTORY_SQL = "WITH b AS (" + BRONZE_SYMBOL_HISTORY_SQL + """)
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume_qty, dividends, stock_splits,
       trade_year
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY source_file, line_number) AS rn
  FROM b WHERE trade_date < DATE '2023-10-30')
WHERE rn = 1
  AND NOT """ + _checks_fail_sql("b", "volume_qty", 0.94, 0.995, "trade_date, symbol")

SILVER_EQUITY_MERGE_SQL = "WITH d AS (" + SILVER_DAILY_REPORTS_SQL + "), h AS (" + SILVER_SYMBOL_HISTORY_SQL + """),
u AS (
  SELECT symbol, trade_date, prev_close, open_price, high_price, low_price, last_price, close_price, avg_price,
         ttl_trd_qnty, turnover_lacs, no_of_trades, deliv_qty, deliv_per,
         CAST(NULL AS DECIMAL(20,8)) AS dividends, CAST(NULL AS DECIMAL(20,8)) AS stock_splits,
         'daily' AS data_src, trade_year, 0 AS pri
  FROM d WHERE series = 'EQ'
  UNION ALL
  SELECT regexp_replace(symbol, '\\.NS$', ''), trade_date, NULL, open_price, high_price, low_price, NULL,
         close_price, NULL, volume_qty, NULL, NULL, NULL, NULL, dividends, stock_splits, 'history', trade_year, 1
  FROM h)
SELECT symbol, trade_date, prev_close, open_price, high_price, low_price, last_price, close_price, avg_price,
       ttl_trd_qnty, turnover_lacs, no_of_trades, deliv_qty, deliv_per, dividends, stock_splits, data_src, trade_year
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY pri, prev_close NULLS FIRST, open_price NULLS FIRST, high_price NULLS FIRST, low_price NULLS FIRST,
             last_price NULLS FIRST, close_price NULLS FIRST, avg_price NULLS FIRST, ttl_trd_qnty NULLS FIRST,
             turnover_lacs NULLS FIRST, no_of_trades NULLS FIRST, deliv_qty NULLS FIRST, deliv_per NULLS FIRST,
             dividends NULLS FIRST, stock_splits NULLS FIRST, trade_year NULLS FIRST) AS rn
  FROM u)
WHERE rn = 1
"""
