"""Jobs that report on records, snapshots and prices already in the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.dates import local_date
from tickline.operators import stored as S
from tickline.plans.quality import LOAD_PRICE_FILE_SQL, VALIDATE_PRICES_SQL
from tickline.sinks.ledger import read_ledger
from tickline.sources.tables import read_table, table_path

#: Key and date column of each dataset in the inventory.
DATASETS = {
    "eod_prices": (["dataset_version", "exchange", "symbol", "trade_date"], "trade_date"),
    "recommendations": (["recommendation_id"], "as_of_date"),
    "recommendation_evaluations": (["recommendation_id"], "future_price_date"),
    "ranking_runs": (["ranking_run_id"], "as_of_date"),
    "ranking_candidates": (["ranking_run_id", "rank"], "as_of_date"),
    "ranking_evaluations": (["ranking_run_id", "rank"], "evaluation_as_of_date"),
    "refresh_log": (["run_id"], "finished_at"),
}


def ledger_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored recommendations and completed ranking evaluations by id."""
    return S.lookup_records(*(read_table(spark, root, t) for t in ("ledger_lookups", "recommendations", "ranking_evaluations")))


def read_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of all committed ranking snapshots."""
    return S.committed_snapshots(read_table(spark, root, "ranking_runs"), read_table(spark, root, "ranking_candidates"))


def refused_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that can't be read, each with the reason."""
    judged = S.judge_snapshots(read_table(spark, root, "ranking_runs"), read_table(spark, root, "ranking_candidates"))
    return judged.where("reason is not null").select("ranking_run_id", "reason")


def price_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Every gap in each symbol's stored prices."""
    return S.price_gaps(read_table(spark, root, "eod_prices"))


def compare_dataset_versions_job(spark: SparkSession, root: str, old: str = "nse_eod_v1", new: str = "nse_eod_v2") -> DataFrame:
    """What a re-issued price dataset changes."""
    return S.compare_versions(read_table(spark, root, "eod_prices"), old, new)


def store_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """What every dataset holds; one that isn't written yet counts as empty."""
    rows = []
    for name, (keys, date) in DATASETS.items():
        table = read_ledger(spark, table_path(root, name))
        if table is None:
            table = spark.createDataFrame([], ", ".join(f"{c} {'date' if c == date else 'string'}" for c in dict.fromkeys([*keys, date])))
        day = local_date(F.col(date), 0) if dict(table.dtypes)[date].startswith("timestamp") else F.col(date)
        rows.append(S.inventory(table, name, keys, day))
    return reduce(DataFrame.unionByName, rows)


# DuckDB SQL stating what these jobs return; used by the tests.

LEDGER_LOOKUP_SQL = """
WITH held AS (
  SELECT 'recommendations' AS ledger, recommendation_id AS record_id, CAST(NULL AS BIGINT) AS rank, symbol, action, price_date,
         reference_price, CAST(NULL AS DECIMAL(20,8)) AS forward_return FROM recommendations
  UNION ALL
  SELECT 'ranking_evaluations', ranking_run_id, rank, symbol, action, price_date, reference_price, forward_return
  FROM ranking_evaluations WHERE status = 'COMPLETED'),
numbered AS (SELECT *, count(*) OVER (PARTITION BY ledger, record_id, rank) AS n,
                    row_number() OVER (PARTITION BY ledger, record_id, rank) AS k FROM held)
SELECT l.ledger, l.record_id, h.rank, CASE WHEN n IS NULL THEN 'NOT_FOUND' WHEN n = 1 THEN 'FOUND' ELSE 'DUPLICATE' END AS status,
       CASE WHEN n = 1 THEN symbol END AS symbol, CASE WHEN n = 1 THEN action END AS action, CASE WHEN n = 1 THEN price_date END AS price_date,
       CASE WHEN n = 1 THEN reference_price END AS reference_price, CASE WHEN n = 1 THEN forward_return END AS forward_return
FROM (SELECT DISTINCT ledger, record_id FROM ledger_lookups WHERE ledger IN ('recommendations', 'ranking_evaluations')) l
LEFT JOIN numbered h ON h.ledger = l.ledger AND h.record_id = l.record_id AND k = 1
"""

READ_SNAPSHOT_SQL = """
SELECT c.ranking_run_id, c.rank, c.symbol, c.as_of_date, c.price_date, c.reference_price, c.momentum_return, c.score, c.action,
       c.input_dataset_version, r.generated_at, r.universe_hash, r.max_price_age_days
FROM ranking_candidates c JOIN ranking_runs r USING (ranking_run_id)
WHERE (SELECT count(*) FROM ranking_runs x WHERE x.ranking_run_id = c.ranking_run_id) = 1
  AND (SELECT count(*) FROM ranking_candidates x WHERE x.ranking_run_id = c.ranking_run_id) = r.eligible_candidate_count
ORDER BY c.ranking_run_id, c.rank
"""

PRICE_GAPS_SQL = """
WITH days AS (
  SELECT dataset_version, exchange, trade_date, row_number() OVER (PARTITION BY dataset_version, exchange ORDER BY trade_date) AS day
  FROM (SELECT DISTINCT dataset_version, exchange, trade_date FROM eod_prices)),
bars AS (
  SELECT dataset_version, exchange, symbol, trade_date, max(len(violations)) FILTER (WHERE len(violations) = 0) IS NOT NULL AS good
  FROM (""" + VALIDATE_PRICES_SQL + """) GROUP BY ALL),
spans AS (SELECT dataset_version, exchange, symbol, min(trade_date) AS first, max(trade_date) AS last FROM bars GROUP BY ALL),
followed AS (
  SELECT s.dataset_version, s.exchange, s.symbol, d.trade_date, d.day, b.good
  FROM spans s JOIN days d ON d.dataset_version = s.dataset_version AND d.exchange = s.exchange AND d.trade_date BETWEEN s.first AND s.last
  LEFT JOIN bars b ON b.dataset_version = s.dataset_version AND b.exchange = s.exchange AND b.symbol = s.symbol AND b.trade_date = d.trade_date),
runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY dataset_version, exchange, symbol ORDER BY day) AS run
  FROM followed WHERE good IS DISTINCT FROM true)
SELECT dataset_version, exchange, symbol, min(trade_date) AS first_day, max(trade_date) AS last_day,
       count(*) FILTER (WHERE good IS NULL) AS missing_days, count(*) FILTER (WHERE NOT good) AS bad_days
FROM runs GROUP BY dataset_version, exchange, symbol, run
"""

COMPARE_VERSIONS_SQL = """
WITH kept AS (""" + LOAD_PRICE_FILE_SQL + """),
o AS (SELECT * FROM kept WHERE dataset_version = 'nse_eod_v1'),
n AS (SELECT * FROM kept WHERE dataset_version = 'nse_eod_v2'),
sides AS (
  SELECT exchange, symbol, trade_date, o.close_price AS old_close, n.close_price AS new_close,
         CASE WHEN o.close_price IS NULL THEN 'ADDED' WHEN n.close_price IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
         list_filter([CASE WHEN o.close_price <> n.close_price THEN 'close_price' END, CASE WHEN o.high_price <> n.high_price THEN 'high_price' END,
                      CASE WHEN o.low_price <> n.low_price THEN 'low_price' END, CASE WHEN o.open_price <> n.open_price THEN 'open_price' END,
                      CASE WHEN o.volume_qty <> n.volume_qty THEN 'volume_qty' END], lambda c: c IS NOT NULL) AS changed_columns
  FROM o FULL JOIN n USING (exchange, symbol, trade_date))
SELECT exchange, symbol, trade_date, change, changed_columns, old_close, new_close
FROM sides WHERE change <> 'CHANGED' OR len(changed_columns) > 0
"""


def _inventory_sql(name: str, keys: list[str], date: str) -> str:
    return f"""
SELECT '{name}' AS dataset, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(*) AS key_count,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys, min(first) AS first_date, max(last) AS last_date
FROM (SELECT count(*) AS n, CAST(min({date}) AS DATE) AS first, CAST(max({date}) AS DATE) AS last FROM {name} GROUP BY {", ".join(keys)})
"""


#: For a store in which recommendation_evaluations isn't written yet.
STORE_INVENTORY_SQL = " UNION ALL ".join(
    _inventory_sql(name, keys, date) for name, (keys, date) in DATASETS.items() if name != "recommendation_evaluations"
) + " UNION ALL SELECT 'recommendation_evaluations', 0, 0, 0, NULL, NULL"
