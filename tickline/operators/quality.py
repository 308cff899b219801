"""Data-quality checks, their policy, audit and actions.

Row checks are aggregate expressions, so a whole suite of them runs as one
``agg`` over a single scan.  Key-uniqueness checks need one grouped count
each.  A report has one row per check: name, status, action, rows checked
and invalid rows.  ``where`` scopes accept any boolean Column.

Statuses: PASS, WARN, FAIL.  Actions, in escalating order: NONE, OBSERVE,
QUARANTINE, CLEAN, BLOCK.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ["NONE", "OBSERVE", "QUARANTINE", "CLEAN", "BLOCK"]
ACTION_RANK = {a: i for i, a in enumerate(ACTIONS)}


# ------------------------------------------------------------------ policy


def default_action(status: str, severity: str) -> str:
    """Default action for a (status, severity) pair."""
    if status == "PASS":
        return "OBSERVE"
    table = {
        ("WARN", "WARN"): "OBSERVE",
        ("WARN", "FAIL"): "QUARANTINE",
        ("FAIL", "WARN"): "QUARANTINE",
        ("FAIL", "FAIL"): "BLOCK",
    }
    return table[(status, severity)]


def decide_action(
    status: str, severity: str, action_on_warn: str | None = None, action_on_fail: str | None = None
) -> str:
    """Default action, escalated (never lowered) by configuration."""
    action = default_action(status, severity)
    configured = {"WARN": action_on_warn, "FAIL": action_on_fail}.get(status)
    if configured and ACTION_RANK[configured] > ACTION_RANK[action]:
        action = configured
    return action


def action_column(status: Column, severity: str, action_on_warn: str | None, action_on_fail: str | None) -> Column:
    """:func:`decide_action` as a Column over a report's status column."""
    out = F.lit("OBSERVE")
    for st in ("WARN", "FAIL"):
        out = F.when(status == st, F.lit(decide_action(st, severity, action_on_warn, action_on_fail))).otherwise(out)
    return out


# -------------------------------------------------------------- row checks


@dataclass
class Check:
    """A declared check.  ``kind`` is not_null, value_range, ohlc or
    unique_key; ``params`` are the kind's options."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)
    severity: str = "WARN"
    action_on_warn: str | None = None
    action_on_fail: str | None = None
    enabled: bool = True


KINDS = ("not_null", "value_range", "ohlc", "unique_key")


def not_null_invalid(column: str) -> Column:
    return F.col(column).isNull()


def value_range_valid(
    column: str,
    min_val=None,
    max_val=None,
    inclusive_min: bool = False,
    inclusive_max: bool = True,
    allow_null: bool = False,
) -> Column:
    c = F.col(column)
    ok = F.lit(True)
    if min_val is not None:
        ok = ok & ((c >= F.lit(min_val)) if inclusive_min else (c > F.lit(min_val)))
    if max_val is not None:
        ok = ok & ((c <= F.lit(max_val)) if inclusive_max else (c < F.lit(max_val)))
    return F.when(c.isNull(), F.lit(allow_null)).otherwise(ok)


def ohlc_valid(
    open_col: str = "open_price",
    high_col: str = "high_price",
    low_col: str = "low_price",
    close_col: str = "close_price",
    allow_null: bool = False,
) -> Column:
    o, h, l, c = (F.col(x) for x in (open_col, high_col, low_col, close_col))
    ordered = (h >= F.greatest(o, c)) & (l <= F.least(o, c)) & (h >= l)
    any_null = o.isNull() | h.isNull() | l.isNull() | c.isNull()
    return F.when(any_null, F.lit(allow_null)).otherwise(ordered)


def invalid_predicate(check: Check) -> Column:
    """Rows the check counts as offenders: in scope and not valid."""
    p = dict(check.params)
    scope = p.pop("where", None)
    p.pop("mostly", None)
    if check.kind == "not_null":
        bad = not_null_invalid(p["column"])
    elif check.kind == "value_range":
        bad = ~value_range_valid(**p)
    elif check.kind == "ohlc":
        bad = ~ohlc_valid(**p)
    else:
        raise ValueError(f"{check.kind} is not a row check")
    return bad if scope is None else (F.coalesce(scope, F.lit(False)) & bad)


def _scope(check: Check) -> Column:
    s = check.params.get("where")
    return F.lit(True) if s is None else F.coalesce(s, F.lit(False))


def _status_from_counts(kind: str, scope_n: Column, invalid_n: Column, mostly: float) -> Column:
    valid_ratio = (scope_n - invalid_n) / scope_n
    if kind in ("not_null", "unique_key"):
        return (
            F.when(invalid_n == 0, "PASS")
            .when(valid_ratio >= F.lit(mostly), "WARN")
            .otherwise("FAIL")
        )
    # range and OHLC checks report PASS only on an empty scope
    return F.when(scope_n == 0, "PASS").when(valid_ratio >= F.lit(mostly), "WARN").otherwise("FAIL")


DEFAULT_MOSTLY = {"not_null": 0.0, "value_range": 0.98, "ohlc": 0.97, "unique_key": 0.8}


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Run a suite: all row checks in one aggregate, one grouped count per
    key check.  Refuses unknown kinds; skips disabled checks.

    Columns: check_name, kind, status, action, row_count, invalid_count,
    valid_ratio.
    """
    for c in checks:
        if c.kind not in KINDS:
            raise ValueError(f"unknown check: {c.kind}")
    active = [c for c in checks if c.enabled]
    parts: list[DataFrame] = []
    row_checks = [c for c in active if c.kind != "unique_key"]
    if row_checks:
        exprs = []
        for i, c in enumerate(row_checks):
            exprs.append(F.count_if(_scope(c)).alias(f"s{i}"))
            exprs.append(F.count_if(invalid_predicate(c)).alias(f"b{i}"))
        counts = df.agg(*exprs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.name).alias("check_name"),
                    F.lit(c.kind).alias("kind"),
                    F.col(f"s{i}").cast("long").alias("row_count"),
                    F.col(f"b{i}").cast("long").alias("invalid_count"),
                )
                for i, c in enumerate(row_checks)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    for c in active:
        if c.kind != "unique_key":
            continue
        keys = c.params["keys"]
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).cast("long").alias("_distinct"),
            ).select(
                F.lit(c.name).alias("check_name"),
                F.lit(c.kind).alias("kind"),
                "row_count",
                (F.col("row_count") - F.col("_distinct")).cast("long").alias("invalid_count"),
            )
        )
    if not parts:
        raise ValueError("the suite has no enabled check")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = F.lit(None).cast("string")
    action = F.lit(None).cast("string")
    for c in active:
        mostly = c.params.get("mostly", DEFAULT_MOSTLY[c.kind])
        st = _status_from_counts(c.kind, F.col("row_count"), F.col("invalid_count"), mostly)
        is_c = F.col("check_name") == c.name
        status = F.when(is_c, st).otherwise(status)
    report = report.withColumn("status", status)
    for c in active:
        is_c = F.col("check_name") == c.name
        action = F.when(is_c, action_column(F.col("status"), c.severity, c.action_on_warn, c.action_on_fail)).otherwise(action)
    ratio = F.when(F.col("row_count") > 0, (F.col("row_count") - F.col("invalid_count")) / F.col("row_count"))
    return report.withColumn("action", action).withColumn("valid_ratio", ratio.cast("double"))


# ------------------------------------------------------- single-check views


def not_null_report(df: DataFrame, columns: list[str], mostly: float = 0.0) -> DataFrame:
    """Per column: rows, NULLs, NULL ratio and status, in one pass."""
    checks = [Check(c, "not_null", {"column": c, "mostly": mostly}) for c in columns]
    r = run_checks(df, checks)
    ratio = F.when(F.col("row_count") > 0, F.col("invalid_count") / F.col("row_count")).otherwise(F.lit(0.0))
    return r.select(
        F.col("check_name").alias("column_name"),
        "row_count",
        F.col("invalid_count").alias("null_count"),
        ratio.cast("double").alias("null_ratio"),
        "status",
    )


def single_row_check(df: DataFrame, check: Check) -> DataFrame:
    r = run_checks(df, [check])
    return r.select(
        F.col("row_count").alias("scope_count"), "invalid_count", "valid_ratio", "status"
    )


def unique_key_report(df: DataFrame, keys: list[str], mostly: float = 0.8) -> DataFrame:
    r = run_checks(df, [Check("unique_key", "unique_key", {"keys": keys, "mostly": mostly})])
    return r.select(
        "row_count",
        (F.col("row_count") - F.col("invalid_count")).cast("long").alias("distinct_keys"),
        F.col("invalid_count").alias("duplicate_rows"),
        "status",
    )


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count of every column, one aggregate, unpivoted."""
    cols = columns or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_count")


def negative_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns holding values below zero, with their counts."""
    counts = df.agg(*[F.count_if(F.col(c) < 0).cast("long").alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "negative_count").where(F.col("negative_count") > 0)


def require_no_nulls(profile: DataFrame) -> None:
    bad = profile.where(F.col("null_count") > 0).collect()
    if bad:
        raise ValueError(f"NULLs found: {[(r['column_name'], r['null_count']) for r in bad]}")


# ------------------------------------------------------ audit and actions


def offenders(df: DataFrame, check: Check) -> DataFrame:
    """Rows a check flags.  For a key check: every row of a repeated key
    (NULL key values compare equal)."""
    if check.kind != "unique_key":
        return df.where(invalid_predicate(check))
    keys = check.params["keys"]
    repeated = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    )
    rows = df.alias("r")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return rows.join(repeated, cond, "left_semi").select(*[F.col(f"r.{c}") for c in df.columns])


def quarantine_audit(
    df: DataFrame, report: DataFrame, checks: list[Check], sample_size: int = 5
) -> DataFrame:
    """One row per QUARANTINE or CLEAN check with offenders: count and up
    to ``sample_size`` sample rows (first in ascending order of all
    columns), each a map from column name to text.

    Only the small report is collected; offenders stay distributed.
    """
    flagged = {
        r["check_name"]: r
        for r in report.where(F.col("action").isin("QUARANTINE", "CLEAN") & (F.col("invalid_count") > 0)).collect()
    }
    cols = df.columns
    as_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])
    parts = []
    for c in checks:
        if c.name not in flagged:
            continue
        r = flagged[c.name]
        parts.append(
            offenders(df, c).select(
                F.lit(c.name).alias("check_name"),
                F.lit(r["status"]).alias("status"),
                F.lit(r["action"]).alias("action"),
                F.struct(*cols).alias("_row"),
                as_map.alias("_map"),
            )
        )
    if not parts:
        return report.sparkSession.createDataFrame(
            [], "check_name string, status string, action string, row_count bigint, "
            "sample_rows array<map<string,string>>"
        )
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    w = Window.partitionBy("check_name").orderBy(F.col("_row").asc_nulls_first())
    numbered = allrows.withColumn("_rn", F.row_number().over(w))
    counts = allrows.groupBy("check_name", "status", "action").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    samples = (
        numbered.where(F.col("_rn") <= sample_size)
        .groupBy("check_name")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("_rn", "_map")),
                lambda a, b: F.when(a["_rn"] < b["_rn"], -1).when(a["_rn"] > b["_rn"], 1).otherwise(0),
            ).alias("_s")
        )
        .select("check_name", F.transform("_s", lambda x: x["_map"]).alias("sample_rows"))
    )
    return counts.join(samples, "check_name", "left").select(
        "check_name", "status", "action", "row_count", "sample_rows"
    )


class BlockedByQuality(RuntimeError):
    """A check decided BLOCK."""


def apply_actions(
    df: DataFrame,
    report: DataFrame,
    checks: list[Check],
    survivor_order: list[Column],
    strict: bool = True,
) -> DataFrame:
    """Apply decided actions: BLOCK refuses (raises, or returns no rows
    when not ``strict``); QUARANTINE removes nothing; CLEAN filters a row
    check's offenders and keeps one row per key for a key check."""
    decided = {r["check_name"]: r["action"] for r in report.select("check_name", "action").collect()}
    if any(a == "BLOCK" for a in decided.values()):
        if strict:
            raise BlockedByQuality([n for n, a in decided.items() if a == "BLOCK"])
        return df.limit(0)
    out = df
    cleaned = [c for c in checks if decided.get(c.name) == "CLEAN"]
    for c in cleaned:
        if c.kind != "unique_key":
            out = out.where(~F.coalesce(invalid_predicate(c), F.lit(False)))
    for c in cleaned:
        if c.kind == "unique_key":
            keys = c.params["keys"]
            # row_number() = 1 is limited per key before the shuffle
            w = Window.partitionBy(*keys).orderBy(*survivor_order)
            out = out.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return out


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key is held by two or more rows, with ``key_count``.

    Keys are counted with a map-side-combined ``groupBy`` and joined back
    null-safely (NULL keys form one group), so a hot key is never gathered
    into a single window partition.
    """
    rows = df.alias("r")
    counts = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias("key_count"))
        .where(F.col("key_count") > 1)
        .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "key_count")
    )
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = rows.join(counts, cond, "inner")
    return joined.select(*[F.col(f"r.{c}") for c in df.columns], "key_count")
