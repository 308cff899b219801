"""Append-only state logs: run state writes and job audit events.

A state change is a new row with its write time; the current state is
read back with a latest-per-key aggregate (see
:mod:`tickline.operators.monitoring`).  Nothing is updated in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickline.operators.contracts import require_sound, run_rules

RUN_LOG_SCHEMA = (
    "run_id string, pipeline_name string, input_dataset_version string, status string, "
    "started_at timestamp, finished_at timestamp, files_discovered bigint, files_processed bigint, "
    "valid_rows bigint, rejected_rows bigint, error_message string, written_at timestamp"
)
COUNTS = ("files_discovered", "files_processed", "valid_rows", "rejected_rows")
JOB_EVENT_SCHEMA = (
    "job_name string, run_id string, load_type string, status string, event_at timestamp, "
    "max_trade_date date, rows_written bigint, error_message string"
)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def write_run_state(spark: SparkSession, path: str, **state) -> None:
    """Append one run state write (a row of the run log); counts not given are 0.

    A state that breaks the contract of run records, such as an end without
    its time, is refused.
    """
    state = dict.fromkeys(COUNTS, 0) | {"written_at": utc_now()} | state
    cols = [c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")]
    row = tuple(state.get(c) for c in cols)
    record = spark.createDataFrame([row], RUN_LOG_SCHEMA)
    require_sound(record, "run log", F.col("run_id"), run_rules())
    record.write.mode("append").parquet(path)


def write_job_event(spark: SparkSession, path: str, **event) -> None:
    """Append one job audit event (STARTED, SUCCESS or FAILED)."""
    event.setdefault("event_at", utc_now())
    cols = [c.split()[0] for c in JOB_EVENT_SCHEMA.split(", ")]
    row = tuple(event.get(c) for c in cols)
    spark.createDataFrame([row], JOB_EVENT_SCHEMA).write.mode("append").parquet(path)
