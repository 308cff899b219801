"""Record contracts for rows entering the ledgers.

Each ledger has a list of named rules (boolean Columns).  A record breaks
a rule when the rule is false or NULL.  All rules of a ledger run in one
projection, so checking a batch costs one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.operators.prices import violations

ACTIONS = ["BUY", "SELL", "HOLD"]
RUN_STATUSES = ["RUNNING", "COMPLETED", "COMPLETED_WITH_WARNINGS", "FAILED"]
REFRESH_STATUSES = ["COMPLETED", "COMPLETED_WITH_WARNINGS", "FAILED"]
FRESHNESS = ["FRESH", "STALE", "MISSING"]
QUALITY = ["HEALTHY", "WARNING", "CRITICAL", "MISSING"]


def _c(name: str) -> Column:
    return F.col(name)


def _present(name: str) -> Column:
    return _c(name).isNotNull() & (F.length(F.trim(_c(name))) > 0)


def recommendation_rules() -> list[tuple[str, Column]]:
    return [
        ("id_present", _present("recommendation_id")),
        ("action_known", _c("action").isin(*ACTIONS)),
        ("score_in_unit_range", (_c("score") >= 0) & (_c("score") <= 1)),
        ("price_date_not_after_as_of", _c("price_date") <= _c("as_of_date")),
        ("reference_price_positive", _c("reference_price") > 0),
        ("currency_inr", _c("currency") == "INR"),
    ]


def ranking_candidate_rules() -> list[tuple[str, Column]]:
    return [
        ("run_present", _present("ranking_run_id")),
        ("rank_positive", _c("rank") >= 1),
        ("action_known", _c("action").isin(*ACTIONS)),
        ("score_in_unit_range", (_c("score") >= 0) & (_c("score") <= 1)),
        ("price_date_not_after_as_of", _c("price_date") <= _c("as_of_date")),
        ("reference_price_positive", _c("reference_price") > 0),
    ]


def run_rules() -> list[tuple[str, Column]]:
    failed = _c("status") == "FAILED"
    ended = _c("status") != "RUNNING"
    return [
        ("status_known", _c("status").isin(*RUN_STATUSES)),
        ("finish_not_before_start", _c("finished_at").isNull() | (_c("finished_at") >= _c("started_at"))),
        ("finished_exactly_when_ended", ended == _c("finished_at").isNotNull()),
        ("error_exactly_when_failed", failed == _present("error_message")),
        ("processed_not_above_discovered", _c("files_processed") <= _c("files_discovered")),
        ("counts_non_negative", (_c("valid_rows") >= 0) & (_c("rejected_rows") >= 0)),
    ]


def refresh_rules() -> list[tuple[str, Column]]:
    failed = _c("status") == "FAILED"
    return [
        ("status_known", _c("status").isin(*REFRESH_STATUSES)),
        ("freshness_known", _c("freshness_status").isin(*FRESHNESS)),
        ("quality_known", _c("quality_status").isin(*QUALITY)),
        ("finish_not_before_start", _c("finished_at") >= _c("started_at")),
        ("error_exactly_when_failed", failed == _present("error_message")),
        (
            "processed_and_failed_within_discovered",
            (_c("files_processed") + _c("files_failed")) <= _c("files_discovered"),
        ),
    ]


def check_records(df: DataFrame, ledger: str, key: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per record: ledger, key, broken rules and a valid flag."""
    v = violations(rules)
    return df.select(
        F.lit(ledger).alias("ledger"), key.cast("string").alias("record_key"),
        v.alias("violations"), (F.size(v) == 0).alias("valid"),
    )


def require_sound(df: DataFrame, ledger: str, key: Column, rules: list[tuple[str, Column]]) -> None:
    """Refuse records about to be written when any breaks a rule (shows a sample)."""
    bad = check_records(df, ledger, key, rules).where(~F.col("valid")).limit(5).collect()
    if bad:
        raise ValueError(f"{ledger}: records break their contract: {[(r.record_key, r.violations) for r in bad]}")
