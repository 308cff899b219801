"""Current run states maintained by Structured Streaming.

State writes arrive in any order and batch size.  A streaming aggregate
keeps, per run, the greatest write under the same total order as the
batch reader (latest written_at, then status, then finished_at with NULL
first, then the other columns), so a late write with an older time never
replaces a newer state.  Each micro-batch's changed states are written
idempotently under their batch id; the checkpoint records progress, so a
restart neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators.monitoring import RUN_COLUMNS, _state_order


def state_updates(writes: DataFrame) -> DataFrame:
    """Streaming aggregate of the latest write per run."""
    return writes.groupBy("run_id").agg(F.max(_state_order(writes.columns)).alias("state"))


def start(writes: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the stream; changed states go to ``out_path/batch_id=<n>``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("run_id", "state").write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    w = state_updates(writes).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    w = w.foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_states(spark: SparkSession, out_path: str) -> DataFrame:
    """Latest emitted state per run (the newest batch holds it)."""
    changes = spark.read.parquet(out_path)
    best = F.max(F.struct("batch_id", "state")).alias("_b")
    return changes.groupBy("run_id").agg(best).select(*[F.col(f"_b.state.{c}").alias(c) for c in RUN_COLUMNS])
