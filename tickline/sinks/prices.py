"""The daily price table: rows of every delivered file, partitioned by trade year.

A file delivered again replaces its own rows within its dataset version.
Files may hold the same key; readers see one row of it, chosen by a total
order, so the order of deliveries changes nothing, and a row that lost
against another file's comes back when that file is delivered without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.sinks.deliveries import current_rows, write_delivery

PRICE_KEY = ["dataset_version", "exchange", "symbol", "trade_date"]
FILE_KEY = ["dataset_version", "source_file"]


def write_price_table(rows: DataFrame, path: str, files: DataFrame | None = None) -> int:
    """Deliver price rows to the table at ``path``; returns the delivery's number.

    ``files`` (dataset_version, source_file) names the delivered files where
    some may have no valid row left; by default those of ``rows``.
    """
    files = rows if files is None else files
    dated = rows.withColumn("trade_year", F.year("trade_date"))
    # spread each year over its symbols: a year alone would be one task
    dated = dated.repartition("trade_year", "symbol")
    return write_delivery(files.select(*FILE_KEY), {"prices": dated}, path, {"prices": ["trade_year"]})


def read_price_table(spark: SparkSession, path: str, key: list[str] | None = None) -> DataFrame | None:
    """One row for each ``key`` of the table; ``None`` if nothing was delivered yet.

    Of several rows the latest ingested survives, then the greater source
    file, then the greater close.
    """
    rows = current_rows(spark, path, "prices")
    if rows is None:
        return None
    order = [F.col(c).desc_nulls_last() for c in ("ingested_at", "source_file", "close_price") if c in rows.columns]
    order += [F.col(c).asc_nulls_first() for c in sorted(rows.columns) if c not in ("ingested_at", "source_file", "close_price", "delivery")]
    place = F.row_number().over(Window.partitionBy(*(key or PRICE_KEY)).orderBy(*order))
    return rows.withColumn("_place", place).where("_place = 1").drop("_place", "delivery")
