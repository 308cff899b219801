"""Tables that aren't written yet count as empty; a wrong folder is an error."""

import pytest
from pyspark.errors import AnalysisException

from tickline.plans import files, lakehouse, portfolio, quality, research
from tickline.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize(
    "job",
    [
        quality.price_coverage_job, files.stage_daily_reports_job, files.publish_corrections_job, files.adjusted_history_job, lakehouse.silver_equity_merge_job,
         portfolio.portfolio_value_history_job, portfolio.account_risk_job,
        research.compare_factors_job, research.simulate_strategies_job, research.market_regimes_job,
    ],
)
def test_job_over_empty_store(spark, tmp_path, job):
    assert job(spark, str(tmp_path)).count() == 0


def test_schemas_are_those_of_written_tables(spark, data_dir):
    for name, ddl in SCHEMAS.items():
        assert spark.createDataFrame([], ddl).dtypes == read_table(spark, f"{data_dir}/sf0.001", name).dtypes, name


def test_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path / "wrong"), "trades")
