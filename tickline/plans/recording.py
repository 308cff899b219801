"""The daily refresh job with its run state, price table and ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import reports as R
from tickline.operators.contracts import refresh_rules, require_sound
from tickline.plans.files import deliver_daily_prices
from tickline.session import materialize
from tickline.sinks.ledger import LedgerConflict, keyed_append, read_ledger
from tickline.sinks.state import utc_now, write_run_state
from tickline.sources.tables import read_table

PIPELINE = "daily_report_staging"


def record_refresh(
    spark: SparkSession, root: str, as_of: dt.date, state_root: str | None, run_id: str,
    max_age_days: int = 3, warning_rate: float = 0.01, critical_rate: float = 0.05,
) -> DataFrame:
    sf, rl = read_table(spark, root, "source_files"), read_table(spark, root, "report_lines")
    out, staged = R.daily_refresh(sf, rl, as_of, max_age_days, warning_rate, critical_rate)
    if state_root is None:
        return out
    used = read_ledger(spark, f"{state_root}/refresh_log")
    if used is not None and not used.where((F.col("run_id") == run_id) | F.col("run_id").startswith(f"{run_id}:")).isEmpty():
        raise LedgerConflict(f"refresh run id already used: {run_id}")
    started = utc_now()
    runs = f"{state_root}/run_log"
    write_run_state(spark, runs, run_id=run_id, pipeline_name=PIPELINE, input_dataset_version="staged",
                    status="RUNNING", started_at=started)
    try:
        result = materialize(out)
        deliver_daily_prices(staged, sf, f"{state_root}/daily_prices")
        tot = result.agg(*[F.sum(c).alias(c) for c in ("files_discovered", "files_processed", "files_failed", "valid_rows")]).first()
        write_run_state(
            spark, runs, run_id=run_id, pipeline_name=PIPELINE, input_dataset_version="staged",
            status="COMPLETED_WITH_WARNINGS" if tot["files_failed"] else "COMPLETED", started_at=started,
            finished_at=utc_now(), files_discovered=tot["files_discovered"],
            files_processed=tot["files_processed"], valid_rows=tot["valid_rows"], rejected_rows=0,
        )
        ledger = result.select(
            F.concat_ws(":", F.lit(run_id), F.col("folder")).alias("run_id"), "status",
            F.lit(started).cast("timestamp").alias("started_at"),
            F.lit(utc_now()).cast("timestamp").alias("finished_at"),
            "files_discovered", "files_processed", "files_failed", "duplicate_files_skipped",
            "valid_rows", "rejected_rows", "freshness_status", "quality_status",
            F.when(F.col("status") == "FAILED", F.lit("data not fresh or quality critical")).alias("error_message"),
        )
        require_sound(ledger, "refresh ledger", F.col("run_id"), refresh_rules())
        keyed_append(ledger, f"{state_root}/refresh_log", ["run_id"], "refuse")
        return result
    except Exception as exc:
        write_run_state(spark, runs, run_id=run_id, pipeline_name=PIPELINE, input_dataset_version="staged",
                        status="FAILED", started_at=started, finished_at=utc_now(), error_message=str(exc))
        failed = spark.createDataFrame(
            [(run_id, "FAILED", started, utc_now(), 0, 0, 0, 0, 0, 0, "MISSING", "MISSING", str(exc))],
            "run_id string, status string, started_at timestamp, finished_at timestamp, files_discovered bigint, "
            "files_processed bigint, files_failed bigint, duplicate_files_skipped bigint, valid_rows bigint, "
            "rejected_rows bigint, freshness_status string, quality_status string, error_message string",
        )
        failed.write.mode("append").parquet(f"{state_root}/refresh_log")
        raise
