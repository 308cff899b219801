"""Streaming and resumable jobs: run states and daily staging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.session import scratch_path
from tickline.sinks.state import utc_now, write_run_state
from tickline.sources.tables import read_table, table_path
from tickline.streaming import run_states as RS
from tickline.streaming import staging as ST


def _stream_of(spark: SparkSession, root: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Stream a stored table, at most ``batch_bytes`` of its files at a time.

    Every batch goes through the state that the ones before left, so a batch
    for each file would cost ever more as files add up.
    """
    schema = read_table(spark, root, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(table_path(root, name).replace(".parquet", "*.parquet"))
    )


def stream_run_states_job(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Consume the run log as a stream and return the maintained states."""
    base = state_root or scratch_path(spark, "run-states")
    q = RS.start(_stream_of(spark, root, "run_log"), f"{base}/states", f"{base}/checkpoint")
    q.awaitTermination()
    return RS.current_states(spark, f"{base}/states")


def stream_daily_reports_job(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stage report files as their listings and lines arrive; return the current rows."""
    base = state_root or scratch_path(spark, "report-stream")
    q = ST.start_stream(_stream_of(spark, root, "source_files"), _stream_of(spark, root, "report_lines"),
                        f"{base}/state", f"{base}/checkpoint")
    q.awaitTermination()
    return ST.current_rows(spark, f"{base}/state")


def resume_daily_staging_job(
    spark: SparkSession, root: str, stopped_at: dt.datetime = dt.datetime(2025, 1, 1),
    done_files: list[str] | None = None, state_root: str | None = None,
) -> DataFrame:
    """Finish a daily staging run that stopped part-way.

    The files staged before the stop are ``done_files`` (by default those
    listed before ``stopped_at``).  Progress is read back from the written
    manifest, only the remaining files are staged, and groups they touch
    are re-decided, so nothing is repeated or lost; running it again after
    it finished changes nothing.
    """
    base = state_root or scratch_path(spark, "resume-staging")
    listing = read_table(spark, root, "source_files")
    lines = read_table(spark, root, "report_lines")
    state = f"{base}/state"
    if ST.staged_files(spark, state).limit(1).count() == 0:
        if done_files is None:
            first = listing.where(F.col("modified_at") < F.lit(stopped_at).cast("timestamp"))
        else:
            first = listing.where(F.col("file_name").isin(list(done_files)))
        ST.stage_increment(spark, first, lines, state, 0)
    done = ST.staged_files(spark, state)
    rest = listing.join(done, "file_name", "left_anti")
    number, started = ST.next_increment(spark, state), utc_now()
    added = ST.stage_increment(spark, rest, lines, state, number)
    write_run_state(spark, f"{base}/run_log", run_id=f"resume-{number}",
                    pipeline_name="daily_report_staging", input_dataset_version="staged",
                    status="COMPLETED", started_at=started, finished_at=utc_now(), files_discovered=added, files_processed=added)
    return ST.current_rows(spark, state)
