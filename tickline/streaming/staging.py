"""Incremental daily-report staging: streaming and resumable.

Listings and lines arrive in any order, a file's lines before or after its
listing and in any number of parts.  Each increment judges the files that
anything arrived for, again if need be, and records their facts (validity,
trade date, fingerprint).  It then decides anew only the (folder, trade date)
groups that these files are or were in, from the latest facts of all files.
The price rows of such a group are written again under the increment's id; a
group's current rows are those of its latest version.  So a late file that
sorts first in its group still decides, output is append-only, and the final
rows equal a batch staging of everything delivered, whatever the arrival
order or batch sizes.  Every increment writes under its own id with
overwrite, so replaying one after a failure is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import reports as R
from tickline.session import materialize
from tickline.sinks.ledger import read_ledger
from tickline.sources.lines import folder_of

FACT_COLUMNS = [
    "file_name", "content_sha256", "modified_at", "line_count", "has_columns", "file_ok", "row_count",
    "date_count", "repeated_symbols", "trade_date", "fingerprint",
]
STAGED_COLUMNS = [
    "exchange", "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume_qty",
    "source_file", "source_hash",
]


def _written(spark: SparkSession, state_root: str, name: str) -> DataFrame | None:
    """What increments wrote to a part of the state; ``None`` before the first one."""
    return read_ledger(spark, f"{state_root}/{name}")


def _write(df: DataFrame, state_root: str, name: str, increment_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{state_root}/{name}/increment_id={increment_id}")


def _latest_facts(facts: DataFrame) -> DataFrame:
    rest = [c for c in FACT_COLUMNS if c != "file_name"]
    latest = facts.groupBy("file_name").agg(F.max_by(F.struct(*rest), "increment_id").alias("f"))
    return latest.select("file_name", "f.*")


def _groups(facts: DataFrame) -> DataFrame:
    return facts.where("trade_date is not null").select(folder_of(F.col("file_name")).alias("folder"), "trade_date")


def next_increment(spark: SparkSession, state_root: str) -> int:
    """The number after that of the last finished increment; 0 for the first."""
    facts = _written(spark, state_root, "facts")
    last = None if facts is None else facts.agg(F.max("increment_id")).first()[0]
    return 0 if last is None else int(last) + 1


def stage_increment(
    spark: SparkSession, listing: DataFrame, report_lines: DataFrame, state_root: str, increment_id: int
) -> int:
    """Judge the listed report files, with the lines there are by now; returns their number.

    ``report_lines`` also has the lines of files judged before.
    """
    files = listing.where(F.col("feed") == R.FEED).dropDuplicates(["file_name"])
    added = materialize(R.file_summary(*R.eq_rows(files, report_lines)).select(*FACT_COLUMNS))
    n = added.count()
    if n == 0:
        return 0
    everything, touched = added, _groups(added)
    facts = _written(spark, state_root, "facts")
    if facts is not None:
        before = _latest_facts(facts.where(F.col("increment_id") != increment_id))
        judged = added.select("file_name")
        everything = added.unionByName(before.join(judged, "file_name", "left_anti"))
        touched = touched.union(_groups(before.join(judged, "file_name", "left_semi")))
    touched = materialize(touched.distinct())
    failed = ~F.col("file_ok") | (F.col("date_count") > 1) | (F.col("repeated_symbols") > 0)
    decided = R._decide(everything, failed).join(touched, ["folder", "trade_date"], "left_semi")
    kept = materialize(decided.where("verdict = 'KEPT'").select(
        "file_name", F.lit(R.FEED).alias("feed"), F.lit(None).cast("long").alias("size_bytes"), "content_sha256", "modified_at"))
    rows, _ = R.eq_rows(kept, report_lines)
    staged = rows.join(kept, "file_name").select(
        F.lit(R.EXCHANGE).alias("exchange"), "symbol", "trade_date", "open_price", "high_price", "low_price",
        "close_price", "volume_qty", F.col("file_name").alias("source_file"),
        F.col("content_sha256").alias("source_hash"),
    )
    _write(staged, state_root, "rows", increment_id)
    _write(touched, state_root, "versions", increment_id)
    # the facts mark the increment as done: a run that stops before staging
    # these files again starts from here
    _write(added, state_root, "facts", increment_id)
    return n


def current_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """Staged rows as of the latest version of every (folder, date) group."""
    versions = _written(spark, state_root, "versions")
    if versions is None:
        empty = "exchange string, symbol string, trade_date date, open_price decimal(20,8), high_price decimal(20,8), low_price decimal(20,8), close_price decimal(20,8), volume_qty long, source_file string, source_hash string"
        return spark.createDataFrame([], empty)
    latest = versions.groupBy("folder", "trade_date").agg(F.max("increment_id").alias("increment_id"))
    rows = _written(spark, state_root, "rows").withColumn("folder", folder_of(F.col("source_file")))
    return rows.join(latest, ["folder", "trade_date", "increment_id"], "left_semi").select(*STAGED_COLUMNS)


def staged_files(spark: SparkSession, state_root: str) -> DataFrame:
    """Files already judged (the progress manifest)."""
    facts = _written(spark, state_root, "facts")
    if facts is None:
        return spark.createDataFrame([], "file_name string")
    return facts.select("file_name").distinct()


def _arrived(batch: DataFrame, column: str, state_root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Keep what this batch has of one input; return its rows and all rows so far."""
    spark, name = batch.sparkSession, f"arrived_{column}"
    _write(batch.where(F.col(column).isNotNull()).select(f"{column}.*"), state_root, name, batch_id)
    rows = spark.read.parquet(f"{state_root}/{name}").where(F.col("increment_id") <= batch_id)
    return rows.where(F.col("increment_id") == batch_id).drop("increment_id"), rows.drop("increment_id")


def start_stream(listing_stream: DataFrame, line_stream: DataFrame, state_root: str, checkpoint: str,
                 available_now: bool = True):
    """Stage reports as their listings and lines arrive, one increment per micro-batch."""
    listing, line = F.struct(*listing_stream.columns).alias("listing"), F.struct(*line_stream.columns).alias("line")
    both = listing_stream.select(listing).unionByName(line_stream.select(line), allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new_listing, listed = _arrived(batch, "listing", state_root, batch_id)
        new_lines, lines = _arrived(batch, "line", state_root, batch_id)
        changed = new_listing.select("file_name").union(new_lines.select("file_name")).distinct()
        stage_increment(batch.sparkSession, listed.join(changed, "file_name", "left_semi"), lines, state_root, batch_id)

    w = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
