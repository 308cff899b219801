"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickline.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back: computed once, compressed, and safe from lost executors."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
