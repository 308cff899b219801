"""Bronze -> silver -> equity table transformations.

Silver jobs check their bronze input first (one fused aggregate for the
row checks, one grouped count for the key), stop when a check fails, and
then filter and de-duplicate.  De-duplication keeps the row from the
smallest source file, then line number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.quality import Check, run_checks

CUTOVER = dt.date(2023, 10, 30)

SILVER_DAILY_COLUMNS = [
    "symbol", "series", "trade_date", "prev_close", "open_price", "high_price", "low_price", "last_price",
    "close_price", "avg_price", "ttl_trd_qnty", "turnover_lacs", "no_of_trades", "deliv_qty", "deliv_per",
    "trade_year",
]
SILVER_HISTORY_COLUMNS = [
    "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume_qty",
    "dividends", "stock_splits", "trade_year",
]


def daily_checks() -> list[Check]:
    cols = [c for c in SILVER_DAILY_COLUMNS if c != "trade_year"]
    checks = [Check(f"not_null:{c}", "not_null", {"column": c, "mostly": 0.0}) for c in cols]
    checks.append(Check("volume_positive", "value_range", {"column": "ttl_trd_qnty", "min_val": 0, "mostly": 0.98}))
    checks.append(Check("ohlc", "ohlc", {"mostly": 0.97}))
    checks.append(
        Check("unique_key", "unique_key", {"keys": ["trade_date", "symbol", "series"], "mostly": 0.8},
              action_on_warn="CLEAN")
    )
    return checks


def history_checks() -> list[Check]:
    cols = [c for c in SILVER_HISTORY_COLUMNS if c != "trade_year"]
    checks = [Check(f"not_null:{c}", "not_null", {"column": c, "mostly": 0.0}) for c in cols]
    checks.append(Check("volume_positive", "value_range", {"column": "volume_qty", "min_val": 0, "mostly": 0.94}))
    checks.append(Check("ohlc", "ohlc", {"mostly": 0.995}))
    checks.append(
        Check("unique_key", "unique_key", {"keys": ["trade_date", "symbol"], "mostly": 0.8}, action_on_warn="CLEAN")
    )
    return checks


def _first_by_file(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("source_file").asc_nulls_last(), F.col("line_number").asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def silver_daily(bronze: DataFrame, cutover: dt.date = CUTOVER) -> tuple[DataFrame, DataFrame]:
    """Checked, de-duplicated daily rows from the cutover on, and the check
    report.  Any FAIL gives no rows."""
    report = run_checks(bronze, daily_checks())
    if report.where(F.col("status") == "FAIL").limit(1).count():
        return bronze.select(*SILVER_DAILY_COLUMNS).limit(0), report
    rows = _first_by_file(bronze, ["trade_date", "symbol", "series"])
    rows = rows.where(F.col("trade_date") >= F.lit(str(cutover)).cast("date"))
    return rows.select(*SILVER_DAILY_COLUMNS), report


def silver_history(bronze: DataFrame, cutover: dt.date = CUTOVER) -> tuple[DataFrame, DataFrame]:
    """Checked history rows before the cutover, one per symbol and date."""
    report = run_checks(bronze, history_checks())
    if report.where(F.col("status") == "FAIL").limit(1).count():
        return bronze.select(*SILVER_HISTORY_COLUMNS).limit(0), report
    rows = bronze.where(F.col("trade_date") < F.lit(str(cutover)).cast("date"))
    rows = _first_by_file(rows, ["symbol", "trade_date"])
    return rows.select(*SILVER_HISTORY_COLUMNS), report


EQUITY_COLUMNS = [
    "symbol", "trade_date", "prev_close", "open_price", "high_price", "low_price", "last_price", "close_price",
    "avg_price", "ttl_trd_qnty", "turnover_lacs", "no_of_trades", "deliv_qty", "deliv_per", "dividends",
    "stock_splits", "data_src", "trade_year",
]


def equity_merge(silver_daily_rows: DataFrame, silver_history_rows: DataFrame) -> DataFrame:
    """Daily EQ rows plus history rows, one per (symbol, trade_date); a
    daily row wins over a history row."""
    daily = silver_daily_rows.where(F.col("series") == "EQ").drop("series").withColumn("data_src", F.lit("daily"))
    hist = (
        silver_history_rows.withColumn("symbol", F.regexp_replace("symbol", r"\.NS$", ""))
        .withColumnRenamed("volume_qty", "ttl_trd_qnty")
        .withColumn("data_src", F.lit("history"))
    )
    both = daily.unionByName(hist, allowMissingColumns=True)
    rest = [c for c in EQUITY_COLUMNS if c not in ("symbol", "trade_date", "data_src")]
    w = Window.partitionBy("symbol", "trade_date").orderBy(
        F.when(F.col("data_src") == "daily", 0).otherwise(1), *[F.col(c).asc_nulls_first() for c in rest]
    )
    kept = both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.select(*EQUITY_COLUMNS)


def add_lineage(df: DataFrame, run_id: str, job_name: str, pipeline_version: str, ingested_at: dt.datetime,
                execution_date: dt.date, data_src: str, is_backfill: bool = False) -> DataFrame:
    """Lineage columns of a load: run, job, time, version and the year."""
    return df.withColumns({
        "exchange": F.lit("NSE"),
        "data_src": F.lit(data_src),
        "ingestion_ts": F.lit(ingested_at).cast("timestamp"),
        "execution_date": F.lit(execution_date).cast("date"),
        "run_id": F.lit(run_id),
        "job_name": F.lit(job_name),
        "pipeline_version": F.lit(pipeline_version),
        "is_backfill": F.lit(is_backfill),
    })
