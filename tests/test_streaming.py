"""Streaming jobs give the batch result whatever the arrival order."""

import os

import pytest
from pyspark.sql import functions as F

from tickline.operators import reports
from tickline.streaming import staging


def _split(df, path, key, parts):
    """Write ``df`` as ``parts`` files in the order of ``key`` buckets."""
    b = df.withColumn("_b", F.abs(F.hash(key)) % parts)
    for i in range(parts):
        b.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("overwrite").parquet(f"{path}/part{i:02d}")


@pytest.fixture(scope="module")
def reports_in(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    listing = spark.read.parquet(os.path.join(root, "source_files.parquet"))
    lines = spark.read.parquet(os.path.join(root, "report_lines.parquet"))
    return root, listing, lines, sorted(reports.stage_daily_reports(listing, lines).collect())


@pytest.mark.parametrize(("listings", "line_parts", "line_key"), [(3, 1, "file_name"), (1, 3, "line_text")])
def test_report_stream_matches_batch(spark, reports_in, tmp_path, listings, line_parts, line_key):
    """Lines come with, before or after their listing, and those of one file in several batches."""
    _, listing, lines, want = reports_in
    _split(listing, str(tmp_path / "listing"), "file_name", listings)
    _split(lines, str(tmp_path / "lines"), line_key, line_parts)
    stream = lambda df, name: spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{name}/*")
    for _ in range(2):  # a restart over the same input changes nothing
        q = staging.start_stream(stream(listing, "listing"), stream(lines, "lines"), str(tmp_path / "state"), str(tmp_path / "ckpt"))
        q.awaitTermination()
        assert sorted(staging.current_rows(spark, str(tmp_path / "state")).collect()) == want


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_resume_is_idempotent_and_order_free(spark, reports_in, tmp_path, share):
    from tickline.plans import streams

    root, listing, _, want = reports_in
    names = [r["file_name"] for r in listing.orderBy(F.col("file_name").desc()).collect()]
    state = str(tmp_path / "resume")
    first = sorted(streams.resume_daily_staging_job(spark, root, done_files=names[: int(share * len(names))], state_root=state).collect())
    again = sorted(streams.resume_daily_staging_job(spark, root, state_root=state).collect())
    assert first == want and again == want
