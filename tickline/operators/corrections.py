"""Corrected daily prices: every record a re-issued report replaced stays readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.reports import EXCHANGE, staging_verdicts

VALUES = ["open_price", "high_price", "low_price", "close_price", "volume_qty"]
KEY = ["exchange", "symbol", "trade_date"]


def price_revisions(source_files: DataFrame, report_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Revisions of every symbol's daily record, and the failed files with their reasons.

    Valid files count in the order in which they were modified, whatever their
    folder; one whose content equals that of an earlier file of its folder and
    date is a copy and changes nothing, so that a late copy of the first report
    undoes no correction.  A record that differs from the latest revision in a
    price or the volume becomes the next one.  A re-issue without a symbol leaves
    that symbol's record as it is.

    ``known_from`` is when a revision's file was modified and ``known_to`` when
    the next one replaced it, NULL for the last.
    """
    files, rows = staging_verdicts(source_files, report_lines)
    delivered = ["modified_at", "file_name"]
    same = Window.partitionBy("folder", "trade_date", "fingerprint").orderBy(*delivered)
    valid = files.where(F.col("verdict").isin("KEPT", "SKIPPED", "CONFLICT")).withColumn("_copy", F.row_number().over(same))
    records = rows.join(valid.where("_copy = 1").select(*delivered), "file_name").withColumn("exchange", F.lit(EXCHANGE))

    by_delivery = Window.partitionBy(*KEY).orderBy(*delivered)
    values = F.struct(*VALUES)
    before = F.lag(values).over(by_delivery)
    changed = records.withColumn("_new", before.isNull() | (values != before)).where("_new")
    revisions = changed.select(
        *KEY, F.row_number().over(by_delivery).cast("long").alias("revision"), *VALUES, F.col("file_name").alias("source_file"),
        F.col("modified_at").alias("known_from"), F.lead("modified_at").over(by_delivery).alias("known_to"),
    )
    failed = files.where("verdict = 'FAILED'").select(F.col("file_name").alias("source_file"), "reason")
    return revisions, failed


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The record of each key that no later one replaced."""
    last = Window.partitionBy(*KEY).orderBy(F.col("revision").desc())
    return revisions.withColumn("_back", F.row_number().over(last)).where("_back = 1").drop("_back", "known_to")
