"""Price-table and data-quality jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import prices as P
from tickline.operators import quality as Q
from tickline.sinks.prices import write_price_table
from tickline.sources.tables import PRICE_COLUMNS, TRADE_COLUMNS, read_table

PRICE_KEY = ["dataset_version", "exchange", "symbol", "trade_date"]


def _eod(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "eod_prices")


def price_suite() -> list[Q.Check]:
    """The declared suite for the stored price table."""
    checks = [
        Q.Check(f"not_null:{c}", "not_null", {"column": c, "mostly": 0.0})
        for c in ("open_price", "high_price", "low_price", "close_price", "volume_qty")
    ]
    checks.append(
        Q.Check("volume_positive", "value_range", {"column": "volume_qty", "min_val": 0, "mostly": 0.98})
    )
    checks.append(Q.Check("ohlc", "ohlc", {"mostly": 0.97}, action_on_warn="QUARANTINE"))
    checks.append(
        Q.Check("unique_key", "unique_key", {"keys": PRICE_KEY, "mostly": 0.8}, action_on_warn="CLEAN")
    )
    return checks


def dedupe_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """One survivor row per price key."""
    return P.dedupe_prices(_eod(spark, root))


def dedupe_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row labelled kept or dropped."""
    return P.dedupe_split(_eod(spark, root))


def validate_prices_job(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Broken contract rules of every stored price row."""
    checked = P.validate_prices(_eod(spark, root))
    if strict:
        P.require_valid(checked)
    return checked


def load_price_file_job(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Valid, de-duplicated canonical price rows.

    With ``table_path`` the valid rows are also delivered to the price
    table there (see :mod:`tickline.sinks.prices`); a file delivered again
    without a valid row loses those it had.
    """
    prices = _eod(spark, root)
    if table_path is not None:
        write_price_table(P.valid_price_rows(prices)[0], table_path, prices)
    return P.load_price_rows(prices)[0]


def rejected_price_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows the price load rejects, with their reasons."""
    return P.load_price_rows(_eod(spark, root))[1]


def volume_anomalies_job(spark: SparkSession, root: str, factor: int = 10) -> DataFrame:
    """Bars whose volume is far out of line with the symbol's recent volume."""
    return P.volume_anomalies(_eod(spark, root), factor)


def price_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Coverage per exchange and dataset version."""
    return P.price_coverage(_eod(spark, root))


def price_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Total, per-symbol and per-date row counts."""
    return P.price_profile(_eod(spark, root))


def duplicate_key_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade rows whose transaction id is held more than once."""
    return Q.duplicate_key_rows(read_table(spark, root, "trades"), ["transaction_id"])


def dq_not_null_job(
    spark: SparkSession, root: str, columns: list[str] | None = None, mostly: float = 0.0
) -> DataFrame:
    """NULL counts and status per chosen price column."""
    return Q.not_null_report(_eod(spark, root), list(columns or PRICE_COLUMNS), mostly)


def dq_value_range_job(
    spark: SparkSession,
    root: str,
    column: str = "volume_qty",
    min_val=0,
    max_val=None,
    inclusive_min: bool = False,
    inclusive_max: bool = True,
    allow_null: bool = False,
    mostly: float = 0.98,
    where=None,
) -> DataFrame:
    """Share of in-scope rows whose value lies within the bounds."""
    if not 0 < mostly <= 1:
        raise ValueError("mostly must be in (0, 1]")
    params = dict(column=column, min_val=min_val, max_val=max_val, inclusive_min=inclusive_min,
                  inclusive_max=inclusive_max, allow_null=allow_null, mostly=mostly, where=where)
    return Q.single_row_check(_eod(spark, root), Q.Check("value_range", "value_range", params))


def dq_ohlc_job(
    spark: SparkSession, root: str, allow_null: bool = False, mostly: float = 0.97, where=None
) -> DataFrame:
    """Share of in-scope rows with a consistent open-high-low-close."""
    params = dict(allow_null=allow_null, mostly=mostly, where=where)
    return Q.single_row_check(_eod(spark, root), Q.Check("ohlc", "ohlc", params))


def dq_unique_key_job(
    spark: SparkSession, root: str, keys: list[str] | None = None, mostly: float = 0.8
) -> DataFrame:
    """Rows, distinct keys and status of a key of the price table."""
    return Q.unique_key_report(_eod(spark, root), list(keys or PRICE_KEY), mostly)


def dq_null_profile_job(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """NULL count of every trades column."""
    prof = Q.null_profile(read_table(spark, root, "trades"), list(TRADE_COLUMNS))
    if strict:
        Q.require_no_nulls(prof)
    return prof


def dq_negative_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Numeric trades columns holding negative values."""
    return Q.negative_profile(read_table(spark, root, "trades"), ["quantity", "unit_price", "fees"])


def dq_suite_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The price suite's report: one row per check."""
    return Q.run_checks(_eod(spark, root), price_suite()).select(
        "check_name", "status", "action", "row_count", "invalid_count"
    )


def dq_quarantine_audit_job(spark: SparkSession, root: str, audit_path: str | None = None,
                            run_id: str = "adhoc") -> DataFrame:
    """Audit rows of the suite's QUARANTINE and CLEAN checks; with
    ``audit_path`` they are appended to the quarantine audit table."""
    df = _eod(spark, root)
    suite = price_suite()
    report = Q.run_checks(df, suite)
    audit = Q.quarantine_audit(df, report, suite)
    if audit_path is not None:
        from tickline.sinks.tables import append_quarantine_audit

        append_quarantine_audit(audit, audit_path, run_id, "eod_prices", suite)
    return audit


def dq_apply_actions_job(spark: SparkSession, root: str) -> DataFrame:
    """Price rows after the suite's actions (no rows on BLOCK)."""
    df = _eod(spark, root)
    suite = price_suite()
    report = Q.run_checks(df, suite)
    return Q.apply_actions(df, report, suite, P.survivor_sort(), strict=False).select(*PRICE_COLUMNS)


# DuckDB SQL stating what some of these jobs return; used by the tests.

DEDUPE_PRICES_SQL = """
SELECT exchange, symbol, trade_date, open_price, high_price, low_price, close_price, volume_qty, currency,
       price_basis, source_name, source_file, source_hash, ingested_at, run_id, dataset_version
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dataset_version, exchange, symbol, trade_date
    ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, close_price DESC NULLS LAST,
             open_price ASC NULLS FIRST, high_price ASC NULLS FIRST, low_price ASC NULLS FIRST,
             volume_qty ASC NULLS FIRST, currency ASC NULLS FIRST, price_basis ASC NULLS FIRST,
             source_name ASC NULLS FIRST, source_hash ASC NULLS FIRST, run_id ASC NULLS FIRST) AS rn
  FROM eod_prices)
WHERE rn = 1
"""

PRICE_COVERAGE_SQL = """
WITH k AS (SELECT exchange, dataset_version, symbol, trade_date, count(*) AS n FROM eod_prices GROUP BY ALL)
SELECT exchange, dataset_version, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(DISTINCT symbol) AS BIGINT) AS symbol_count,
       min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_keys
FROM k GROUP BY ALL
"""

DUPLICATE_KEY_ROWS_SQL = """
SELECT t.*, CAST(c.key_count AS BIGINT) AS key_count
FROM trades t
JOIN (SELECT transaction_id, count(*) AS key_count FROM trades GROUP BY 1 HAVING count(*) > 1) c
  ON t.transaction_id IS NOT DISTINCT FROM c.transaction_id
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM trades"
    for c in ("transaction_id", "account_id", "symbol", "trade_date", "side", "quantity", "unit_price", "fees")
)

NEGATIVE_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS negative_count FROM trades"
    for c in ("quantity", "unit_price", "fees")
) + ") WHERE negative_count > 0"

PRICE_PROFILE_SQL = """
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS symbol, CAST(NULL AS DATE) AS trade_date,
       CAST(count(*) AS BIGINT) AS row_count, CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date
FROM eod_prices
UNION ALL
SELECT 'symbol', symbol, NULL, CAST(count(*) AS BIGINT), min(trade_date), max(trade_date)
FROM eod_prices GROUP BY symbol
UNION ALL
SELECT 'date', NULL, trade_date, CAST(count(*) AS BIGINT), NULL, NULL FROM eod_prices GROUP BY trade_date
"""

DEDUPE_SPLIT_SQL = """
SELECT dataset_version, exchange, symbol, trade_date, source_file, ingested_at, close_price,
       rn = 1 AS kept, CAST(rn AS BIGINT) AS duplicate_rank
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dataset_version, exchange, symbol, trade_date
    ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, close_price DESC NULLS LAST,
             open_price ASC NULLS FIRST, high_price ASC NULLS FIRST, low_price ASC NULLS FIRST,
             volume_qty ASC NULLS FIRST, currency ASC NULLS FIRST, price_basis ASC NULLS FIRST,
             source_name ASC NULLS FIRST, source_hash ASC NULLS FIRST, run_id ASC NULLS FIRST) AS rn
  FROM eod_prices)
"""

_PRICE_RULES_SQL = [
    ("open_positive", "open_price > 0"),
    ("high_positive", "high_price > 0"),
    ("low_positive", "low_price > 0"),
    ("close_positive", "close_price > 0"),
    ("volume_non_negative", "volume_qty >= 0"),
    ("high_is_max", "high_price >= open_price AND high_price >= low_price AND high_price >= close_price"),
    ("low_is_min", "low_price <= open_price AND low_price <= close_price"),
    ("currency_inr", "currency = 'INR'"),
    ("basis_raw", "price_basis = 'raw'"),
    ("lineage_present", " AND ".join(
        f"length(trim({c})) > 0"
        for c in ("exchange", "symbol", "source_name", "source_file", "run_id", "dataset_version"))),
]

VALIDATE_PRICES_SQL = (
    "SELECT dataset_version, exchange, symbol, trade_date, source_file, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN NOT coalesce({rule}, false) THEN '{name}' END" for name, rule in _PRICE_RULES_SQL)
    + "], lambda x: x IS NOT NULL)) AS violations FROM eod_prices"
)

LOAD_PRICE_FILE_SQL = """
SELECT exchange, symbol, trade_date, open_price, high_price, low_price, close_price, volume_qty, currency,
       price_basis, source_name, source_file, source_hash, ingested_at, run_id, dataset_version
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dataset_version, exchange, symbol, trade_date
    ORDER BY ingested_at DESC, source_file DESC, close_price DESC) AS rn
  FROM eod_prices WHERE """ + " AND ".join(f"coalesce({rule}, false)" for _, rule in _PRICE_RULES_SQL) + """)
WHERE rn = 1
"""

_OHLC_VALID_SQL = (
    "coalesce(open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL"
    " AND high_price >= greatest(open_price, close_price) AND low_price <= least(open_price, close_price)"
    " AND high_price >= low_price, false)"
)


def _ratio_check_sql(valid: str, mostly: float) -> str:
    return f"""
SELECT CAST(count(*) AS BIGINT) AS scope_count,
       CAST(count(*) FILTER (WHERE NOT {valid}) AS BIGINT) AS invalid_count,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {valid}) / count(*) END AS valid_ratio,
       CASE WHEN count(*) = 0 THEN 'PASS'
            WHEN count(*) FILTER (WHERE {valid}) / count(*) >= {mostly} THEN 'WARN' ELSE 'FAIL' END AS status
FROM eod_prices
"""


DQ_OHLC_SQL = _ratio_check_sql(_OHLC_VALID_SQL, 0.97)
DQ_VALUE_RANGE_SQL = _ratio_check_sql("coalesce(volume_qty > 0, false)", 0.98)

DQ_UNIQUE_KEY_SQL = """
WITH k AS (SELECT count(*) AS n FROM (SELECT DISTINCT dataset_version, exchange, symbol, trade_date FROM eod_prices)),
r AS (SELECT count(*) AS n FROM eod_prices)
SELECT CAST(r.n AS BIGINT) AS row_count, CAST(k.n AS BIGINT) AS distinct_keys, CAST(r.n - k.n AS BIGINT) AS duplicate_rows,
       CASE WHEN k.n = r.n THEN 'PASS' WHEN k.n / r.n >= 0.8 THEN 'WARN' ELSE 'FAIL' END AS status
FROM r, k
"""

DQ_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) ELSE 0.0 END AS null_ratio,
       CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'PASS' ELSE 'WARN' END AS status
FROM eod_prices"""
    for c in PRICE_COLUMNS
)

DQ_SUITE_REPORT_SQL = " UNION ALL ".join(
    [
        f"""SELECT 'not_null:{c}' AS check_name,
       CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'PASS' ELSE 'WARN' END AS status,
       'OBSERVE' AS action, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS invalid_count FROM eod_prices"""
        for c in ("open_price", "high_price", "low_price", "close_price", "volume_qty")
    ]
    + [
        f"""SELECT '{name}', s, CASE WHEN s = 'PASS' THEN 'OBSERVE' WHEN s = 'WARN' THEN '{warn}' ELSE 'QUARANTINE' END,
       n, bad FROM (
  SELECT CASE WHEN count(*) = 0 THEN 'PASS'
              WHEN count(*) FILTER (WHERE {valid}) / count(*) >= {mostly} THEN 'WARN' ELSE 'FAIL' END AS s,
         CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE NOT {valid}) AS BIGINT) AS bad
  FROM eod_prices)"""
        for name, valid, mostly, warn in (
            ("volume_positive", "coalesce(volume_qty > 0, false)", 0.98, "OBSERVE"),
            ("ohlc", _OHLC_VALID_SQL, 0.97, "QUARANTINE"),
        )
    ]
    + [
        """SELECT 'unique_key', s, CASE WHEN s = 'PASS' THEN 'OBSERVE' WHEN s = 'WARN' THEN 'CLEAN' ELSE 'QUARANTINE' END,
       n, n - d FROM (
  SELECT CASE WHEN d = n THEN 'PASS' WHEN d / n >= 0.8 THEN 'WARN' ELSE 'FAIL' END AS s, n, d
  FROM (SELECT CAST(count(*) AS BIGINT) AS n,
               (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT dataset_version, exchange, symbol, trade_date
                                                      FROM eod_prices)) AS d
        FROM eod_prices))"""
    ]
)

DQ_APPLY_ACTIONS_SQL = """
WITH n AS (SELECT count(*) AS n FROM eod_prices),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT dataset_version, exchange, symbol, trade_date FROM eod_prices)),
clean AS (SELECT d.d < n.n AND d.d / n.n >= 0.8 AS c FROM n, d),
best AS (""" + DEDUPE_PRICES_SQL + """)
SELECT e.* FROM eod_prices e WHERE NOT (SELECT c FROM clean)
UNION ALL
SELECT * FROM best
WHERE (SELECT c FROM clean)
"""


def _as_text(c: str) -> str:
    if c == "ingested_at":
        return f"strftime(make_timestamp(epoch_us({c})), '%Y-%m-%d %H:%M:%S')"
    return f"CAST({c} AS VARCHAR)"


DQ_QUARANTINE_AUDIT_SQL = """
WITH report AS (""" + DQ_SUITE_REPORT_SQL + """),
dupkeys AS (
  SELECT dataset_version, exchange, symbol, trade_date FROM eod_prices GROUP BY ALL HAVING count(*) > 1),
off AS (
  SELECT 'volume_positive' AS check_name, e.* FROM eod_prices e WHERE NOT coalesce(volume_qty > 0, false)
  UNION ALL
  SELECT 'ohlc', e.* FROM eod_prices e WHERE NOT """ + _OHLC_VALID_SQL + """
  UNION ALL
  SELECT 'unique_key', e.* FROM eod_prices e SEMI JOIN dupkeys k
    ON e.dataset_version IS NOT DISTINCT FROM k.dataset_version AND e.exchange IS NOT DISTINCT FROM k.exchange
   AND e.symbol IS NOT DISTINCT FROM k.symbol AND e.trade_date IS NOT DISTINCT FROM k.trade_date
  UNION ALL """ + " UNION ALL ".join(
    f"SELECT 'not_null:{c}', e.* FROM eod_prices e WHERE {c} IS NULL"
    for c in ("open_price", "high_price", "low_price", "close_price", "volume_qty")) + """),
flagged AS (SELECT * FROM report WHERE action IN ('QUARANTINE', 'CLEAN') AND invalid_count > 0)
SELECT f.check_name, f.status, f.action, CAST(count(*) AS BIGINT) AS row_count,
       list_slice(list(MAP {""" + ", ".join(f"'{c}': {_as_text(c)}" for c in PRICE_COLUMNS) + """}
                       ORDER BY """ + ", ".join(f"{c} NULLS FIRST" for c in PRICE_COLUMNS) + """), 1, 5) AS sample_rows
FROM flagged f JOIN off o USING (check_name)
GROUP BY f.check_name, f.status, f.action
"""

REJECTED_PRICE_ROWS_SQL = (
    "SELECT *, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN NOT coalesce({rule}, false) THEN '{name}' END" for name, rule in _PRICE_RULES_SQL)
    + "], lambda x: x IS NOT NULL)) AS violations FROM eod_prices WHERE NOT ("
    + " AND ".join(f"coalesce({rule}, false)" for _, rule in _PRICE_RULES_SQL) + ")"
)

VOLUME_ANOMALIES_SQL = """
WITH kept AS (""" + LOAD_PRICE_FILE_SQL + """),
r AS (
  SELECT *, count(*) OVER w AS n, median(volume_qty) OVER w AS usual_volume FROM kept
  WINDOW w AS (PARTITION BY dataset_version, exchange, symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT dataset_version, exchange, symbol, trade_date, volume_qty, usual_volume,
       CASE WHEN volume_qty > 10 * usual_volume THEN 'HIGH' ELSE 'LOW' END AS kind
FROM r WHERE n = 20 AND (volume_qty > 10 * usual_volume OR 10 * volume_qty < usual_volume)
"""
