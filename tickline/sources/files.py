"""Readers for delivered files on storage.

Delivered CSV files (plain or gzip, one trading day or one symbol per
file) are turned into the two shapes every parsing operator works on: a
listing (one row per file: name, feed, size, SHA-256 of the stored bytes,
modification time) and a line table (file name, line number, text).

* Each file is read whole and unpacked in the task, so one header applies to
  one file only, line numbers are exact, and a header-only file still yields
  its header line.  A corrupt or truncated gzip yields no text at all, so the
  file is listed with no lines and fails as a whole instead of being
  half-read.
* The listing comes from the file index, so zero-byte files, which the
  binary reader skips, are listed too.  Hashes are of the compressed bytes.

Canonical CSV tables (prices, transactions, symbol lists) are read with a
declared all-string schema and typed with ``try_cast``, so a bad value is
NULL (and then rejected by the operator's rules) instead of failing the
job.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.sources.tables import PRICE_COLUMNS, TRADE_COLUMNS

PRICE_TYPES = {
    "trade_date": "date", "open_price": "decimal(20,8)", "high_price": "decimal(20,8)",
    "low_price": "decimal(20,8)", "close_price": "decimal(20,8)", "volume_qty": "bigint",
    "ingested_at": "timestamp",
}
TRADE_TYPES = {
    "trade_date": "date", "quantity": "decimal(20,8)", "unit_price": "decimal(20,8)", "fees": "decimal(20,8)",
}


_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _plain(path: F.Column) -> F.Column:
    """Path without scheme and authority: readers render ``file:/x`` and
    ``file:///x`` differently for the same file."""
    return F.regexp_replace(path, _SCHEME, "")


def _relative(path: F.Column, root_plain: str) -> F.Column:
    return F.regexp_replace(_plain(path), "^" + re.escape(root_plain.rstrip("/")) + "/", "")


def _root_plain(spark: SparkSession, p: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(p)
    return re.sub(_SCHEME, "", path.getFileSystem(conf).makeQualified(path).toString())


def _unpacked(content: bytes) -> str:
    """The text of a delivered file; empty when its compressed data is damaged."""
    if content[:2] == b"\x1f\x8b":
        try:
            content = gzip.decompress(content)
        except (EOFError, OSError, zlib.error):
            return ""
    return content.decode("utf-8", "replace").replace("\r\n", "\n").removesuffix("\n")


def _file_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            text = _unpacked(content.as_py())
            lines = text.split("\n") if text else []
            columns = [pa.array([path.as_py()] * len(lines), pa.string()), pa.array(range(1, len(lines) + 1), pa.int64()), pa.array(lines, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["path", "line_number", "line_text"])


def delivered_files(
    spark: SparkSession, root: str, pattern: str, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Listing and line table of the files matching ``root/pattern``.

    ``file_name`` is the path relative to ``root``.  An empty file and one
    whose compressed data is damaged are listed without lines.  A read that
    fails is retried and then fails the job: it never makes a sound file look
    empty.
    """
    glob = f"{root.rstrip('/')}/{pattern}"
    base = _root_plain(spark, root)
    files = spark.read.format("binaryFile").load(glob)
    named = _relative(F.col("_metadata.file_path"), base).alias("file_name")
    read = files.select(named, F.col("length").alias("size_bytes"), F.sha2("content", 256).alias("content_sha256"), F.col("modificationTime").alias("modified_at"))
    paths = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string").select(_relative(F.col("path"), base).alias("file_name"))
    listing = paths.join(read, "file_name", "left").select(
        "file_name",
        F.lit(feed).alias("feed"),
        F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes"),
        F.coalesce("content_sha256", F.sha2(F.lit(""), 256)).alias("content_sha256"),
        "modified_at",
    )
    lines = files.select(named.alias("path"), "content").mapInArrow(_file_lines, "path string, line_number long, line_text string")
    return listing, lines.withColumnRenamed("path", "file_name")


def _typed_csv(spark: SparkSession, path: str, columns, types: dict[str, str]) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = (
        spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true").option("enforceSchema", "false")
        .schema(schema).csv(path)
    )
    return raw.select(
        *[(F.col(c).try_cast(types[c]) if c in types else F.col(c)).alias(c) for c in columns]
    )


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Canonical 16-column price files, typed; validate with the price
    rules (:func:`tickline.operators.prices.load_price_rows`)."""
    return _typed_csv(spark, path, PRICE_COLUMNS, PRICE_TYPES)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Portfolio transaction files (exactly the 8 columns), typed; validate
    with :func:`tickline.operators.portfolio.parse_transactions`."""
    return _typed_csv(spark, path, TRADE_COLUMNS, TRADE_TYPES)


def read_symbol_lists(spark: SparkSession, path: str) -> DataFrame:
    """Symbol list files with a ``symbol`` column; each file is one list
    named after its file.  Normalise and judge them with
    :func:`tickline.operators.catalog.parse_watchlists`."""
    raw = spark.read.option("header", "true").csv(path)
    if "symbol" not in raw.columns:
        raise ValueError("a symbol list needs a 'symbol' column")
    return raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("list_name"),
        F.coalesce(F.col("symbol"), F.lit("")).alias("symbol"),
    )
