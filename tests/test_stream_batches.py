"""Small files of a stored table share a batch of a stream."""

import os

from tickline.plans import streams


def _in_files(spark, data_dir, root, *names):
    for name in names:
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")


def test_report_files_share_an_increment(spark, data_dir, tmp_path):
    _in_files(spark, data_dir, tmp_path, "source_files", "report_lines")
    rows = streams.stream_daily_reports_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert rows.count() and len([d for d in os.listdir(tmp_path / "out/state/facts") if d.startswith("increment_id=")]) == 1


def test_run_log_files_share_a_batch(spark, data_dir, tmp_path):
    _in_files(spark, data_dir, tmp_path, "run_log")
    states = streams.stream_run_states_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert states.count() and len([d for d in os.listdir(tmp_path / "out/states") if d.startswith("batch_id=")]) == 1
