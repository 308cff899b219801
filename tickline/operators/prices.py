"""Stored price rows: survivor choice, contract checks, coverage.

The price key is (dataset_version, exchange, symbol, trade_date).  The
survivor of a key is the row with the latest ``ingested_at``, then the
greatest ``source_file``, then the greatest ``close_price`` (NULL lowest),
then the smallest remaining columns in table order, which makes the choice
total: input order and partitioning never change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.sources.tables import PRICE_COLUMNS

PRICE_KEY = ["dataset_version", "exchange", "symbol", "trade_date"]


def survivor_sort() -> list[Column]:
    first = [
        F.col("ingested_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("close_price").desc_nulls_last(),
    ]
    rest = [c for c in PRICE_COLUMNS if c not in PRICE_KEY and c not in ("ingested_at", "source_file", "close_price")]
    return first + [F.col(c).asc_nulls_first() for c in rest]


def dedupe_prices(eod_prices: DataFrame) -> DataFrame:
    """One survivor per price key, all 16 columns unchanged.

    ``row_number() = 1`` lets Spark limit each key before the shuffle
    (a partial window group limit), so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*PRICE_KEY).orderBy(*survivor_sort())
    first = eod_prices.withColumn("duplicate_rank", F.row_number().over(w)).where(F.col("duplicate_rank") == 1)
    return first.select(*PRICE_COLUMNS)


def dedupe_split(eod_prices: DataFrame) -> DataFrame:
    """Every row labelled kept (the survivor) or dropped, with its rank.

    Equal rows are counted before the shuffle and numbered together, so a
    row repeated any number of times is one row to sort.
    """
    rows = eod_prices.groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*PRICE_KEY).orderBy(*survivor_sort())
    before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))).alias("_copy")
    r = rows.withColumn("_before", before).select("*", copies).withColumn("duplicate_rank", F.col("_before") + F.col("_copy"))
    return r.select(
        "dataset_version", "exchange", "symbol", "trade_date", "source_file", "ingested_at",
        "close_price", (F.col("duplicate_rank") == 1).alias("kept"), "duplicate_rank",
    )


def _nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.length(F.trim(F.col(c))) > 0)


def price_rules() -> list[tuple[str, Column]]:
    """Named rules of the price contract; a NULL operand breaks a rule."""
    o, h, l, c, v = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price", "volume_qty"))
    return [
        ("open_positive", o > 0),
        ("high_positive", h > 0),
        ("low_positive", l > 0),
        ("close_positive", c > 0),
        ("volume_non_negative", v >= 0),
        ("high_is_max", (h >= o) & (h >= l) & (h >= c)),
        ("low_is_min", (l <= o) & (l <= c)),
        ("currency_inr", F.col("currency") == "INR"),
        ("basis_raw", F.col("price_basis") == "raw"),
        (
            "lineage_present",
            _nonempty("exchange") & _nonempty("symbol") & _nonempty("source_name")
            & _nonempty("source_file") & _nonempty("run_id") & _nonempty("dataset_version"),
        ),
    ]


def violations(rules: list[tuple[str, Column]]) -> Column:
    """Sorted names of the rules a row breaks (empty when valid)."""
    broken = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules]
    return F.array_sort(F.array_compact(F.array(*broken)))


def validate_prices(eod_prices: DataFrame) -> DataFrame:
    """Key columns and the broken rule names of every stored row."""
    return eod_prices.select(
        "dataset_version", "exchange", "symbol", "trade_date", "source_file",
        violations(price_rules()).alias("violations"),
    )


def require_valid(checked: DataFrame, sample: int = 5) -> None:
    """Strict mode: refuse when any row breaks a rule (shows a sample)."""
    bad = checked.where(F.size("violations") > 0).limit(sample).collect()
    if bad:
        raise ValueError(f"price rows break the contract, e.g. {[r.asDict() for r in bad]}")


def valid_price_rows(eod_prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split canonical rows into those that keep the price contract and those
    that don't, which carry their violations."""
    ok = F.lit(True)
    for _, rule in price_rules():
        ok = ok & F.coalesce(rule, F.lit(False))
    return eod_prices.where(ok), eod_prices.where(~ok).withColumn("violations", violations(price_rules()))


def load_price_rows(eod_prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate canonical rows and keep one valid row per price key.

    Returns ``(kept, rejected)``; rejected rows carry their violations and
    are never written.  Exact repeated rows count once.
    """
    valid, rejected = valid_price_rows(eod_prices)
    return dedupe_prices(valid), rejected


def volume_anomalies(eod_prices: DataFrame, factor: int = 10, lookback: int = 20) -> DataFrame:
    """Valid bars traded ``factor`` times more (HIGH) or less (LOW) than usual.

    Usual is the median volume of the symbol's ``lookback`` bars before, so
    later bars change nothing; bars with fewer before them are not judged.
    Both sides are compared as whole numbers, which no rounding can tip.
    """
    kept = load_price_rows(eod_prices)[0]
    before = Window.partitionBy("dataset_version", "exchange", "symbol").orderBy("trade_date").rowsBetween(-lookback, -1)
    recent = F.sort_array(F.collect_list("volume_qty").over(before))
    rows = kept.select(*PRICE_KEY, "volume_qty", recent.alias("_recent")).where(F.size("_recent") == lookback)
    middle = [F.element_at("_recent", k).cast("decimal(20,0)") for k in ((lookback + 1) // 2, lookback // 2 + 1)]
    volume, twice = F.col("volume_qty").cast("decimal(20,0)"), middle[0] + middle[1]
    kind = F.when(2 * volume > factor * twice, "HIGH").when(2 * factor * volume < twice, "LOW")
    return rows.select(*PRICE_KEY, "volume_qty", (twice.cast("double") / 2).alias("usual_volume"), kind.alias("kind")).where("kind is not null")


def price_coverage(eod_prices: DataFrame) -> DataFrame:
    """Rows, symbols, date range and duplicated keys per exchange and
    version.  Keys are counted first (map-side combined), then rolled up."""
    keys = eod_prices.groupBy("exchange", "dataset_version", "symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    out = keys.groupBy("exchange", "dataset_version").agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
    )
    return out.select(
        "exchange", "dataset_version",
        F.col("row_count").cast("long"), F.col("symbol_count").cast("long"),
        "first_trade_date", "last_trade_date", F.col("duplicated_keys").cast("long"),
    )


def price_profile(eod_prices: DataFrame) -> DataFrame:
    """Total rows, per-symbol rows and dates, and rows per date, in one
    grouping-sets aggregate over a single scan."""
    g = eod_prices.groupingSets([[], ["symbol"], ["trade_date"]], "symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("trade_date").alias("_first"),
        F.max("trade_date").alias("_last"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "symbol").otherwise("date")
    is_symbol = F.col("_gid") == 1
    return g.select(
        level.alias("level"),
        "symbol", "trade_date",
        F.col("row_count").cast("long"),
        F.when(is_symbol, F.col("_first")).alias("first_date"),
        F.when(is_symbol, F.col("_last")).alias("last_date"),
    )
