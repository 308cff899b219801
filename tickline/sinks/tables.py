"""Replace-or-keep table writes and append-only audit tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite_unless_empty(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Replace the table at ``path`` with ``df``; an empty input leaves the
    previous table untouched.  Returns whether it wrote."""
    if df.isEmpty():
        return False
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return True


def append_quarantine_audit(
    audit: DataFrame, path: str, run_id: str, dataset: str, checks, created_at: dt.datetime | None = None
) -> None:
    """Append audit rows with run id, dataset, reason, predicate and the
    audit time (``created_at``, by default the time of writing)."""
    predicates = {c.name: f"{c.kind}:{sorted((k, str(v)) for k, v in c.params.items())}" for c in checks}
    pred_map = F.create_map(*[x for n, p in predicates.items() for x in (F.lit(n), F.lit(p))])
    now = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    out = audit.select(
        F.lit(run_id).alias("run_id"),
        F.lit(dataset).alias("dataset_name"),
        "check_name",
        F.col("status").alias("dq_status"),
        F.col("action").alias("dq_action"),
        F.concat(F.col("check_name"), F.lit(" flagged "), F.col("row_count").cast("string"), F.lit(" rows")).alias("reason"),
        pred_map[F.col("check_name")].alias("invalid_predicate"),
        "row_count",
        "sample_rows",
        F.lit(now).cast("timestamp").alias("created_at"),
        F.lit(now.date()).alias("created_day"),
    )
    out.write.mode("append").partitionBy("created_day", "dataset_name").parquet(path)
