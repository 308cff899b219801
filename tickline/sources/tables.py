"""Read the stored tables of a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.session import path_exists

#: Columns of every stored table, for one that isn't written yet.
SCHEMAS = {
    "source_files": "file_name string, feed string, size_bytes long, content_sha256 string, modified_at timestamp",
    "report_lines": "file_name string, line_number long, line_text string",
    "history_lines": "file_name string, line_number long, line_text string",
    "eod_prices": """exchange string, symbol string, trade_date date, open_price decimal(20,8), high_price decimal(20,8),
        low_price decimal(20,8), close_price decimal(20,8), volume_qty long, currency string, price_basis string,
        source_name string, source_file string, source_hash string, ingested_at timestamp, run_id string, dataset_version string""",
    "trades": """transaction_id string, account_id string, symbol string, trade_date date, side string, quantity decimal(20,8),
        unit_price decimal(20,8), fees decimal(20,8)""",
    "watchlists": "list_name string, symbol string",
    "advice_requests": """run_id string, account_id string, symbol string, as_of_date date, generated_at timestamp,
        input_dataset_version string""",
    "ranking_requests": """ranking_run_id string, as_of_date date, list_name string, generated_at timestamp,
        input_dataset_version string""",
    "run_log": """run_id string, pipeline_name string, input_dataset_version string, status string, started_at timestamp,
        finished_at timestamp, files_discovered long, files_processed long, valid_rows long, rejected_rows long,
        error_message string, written_at timestamp""",
    "refresh_log": """run_id string, status string, started_at timestamp, finished_at timestamp, files_discovered long,
        files_processed long, files_failed long, duplicate_files_skipped long, valid_rows long, rejected_rows long,
        freshness_status string, quality_status string, error_message string""",
    "job_events": """job_name string, run_id string, load_type string, status string, event_at timestamp, max_trade_date date,
        rows_written long, error_message string""",
    "recommendations": """recommendation_id string, account_id string, exchange string, symbol string, action string,
        as_of_date date, price_date date, reference_price decimal(20,8), currency string, score decimal(10,8), rationale string,
        strategy_name string, strategy_version string, generated_at timestamp, run_id string, input_dataset_version string""",
    "ranking_runs": """ranking_run_id string, exchange string, as_of_date date, generated_at timestamp, strategy_name string,
        strategy_version string, input_dataset_version string, universe_hash string, max_price_age_days long,
        eligible_candidate_count long""",
    "ranking_candidates": """ranking_run_id string, rank long, exchange string, symbol string, as_of_date date, price_date date,
        reference_price decimal(20,8), momentum_return decimal(20,8), score decimal(10,8), action string, strategy_name string,
        strategy_version string, input_dataset_version string""",
    "ranking_evaluations": """ranking_run_id string, exchange string, symbol string, rank long, action string, price_date date,
        reference_price decimal(20,8), input_dataset_version string, evaluation_as_of_date date, future_observations_found long,
        status string, future_price_date date, future_close_price decimal(20,8), forward_return decimal(20,8)""",
    "ledger_lookups": "record_id string, ledger string",
}

PRICE_COLUMNS = (
    "exchange",
    "symbol",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume_qty",
    "currency",
    "price_basis",
    "source_name",
    "source_file",
    "source_hash",
    "ingested_at",
    "run_id",
    "dataset_version",
)

TRADE_COLUMNS = (
    "transaction_id",
    "account_id",
    "symbol",
    "trade_date",
    "side",
    "quantity",
    "unit_price",
    "fees",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table of ``root``; one that isn't written yet is empty.

    A missing ``root`` is an error, since it is more likely a wrong path than
    a store without any table.
    """
    path = table_path(root, name)
    if name in SCHEMAS and not path_exists(spark, path) and path_exists(spark, root):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.parquet(path)
