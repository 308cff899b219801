"""Delivered CSV files, stored line by line.

A delivered file is a listing row (``source_files``) plus its lines in a
line table (``report_lines`` or ``history_lines``), line 1 being the
header.  Fields are split on commas and trimmed, and values are looked up
*by header name* per file: each file's header is parsed once and joined to
its data lines, so files with reordered or extra columns are read
correctly, and a file listed without lines is still seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_fields(text: Column) -> Column:
    """Comma-separated fields, each trimmed."""
    return F.transform(F.split(text, ","), lambda x: F.trim(x))


def listed_files(source_files: DataFrame, feed: str) -> DataFrame:
    return source_files.where(F.col("feed") == feed).select(
        "file_name", "feed", "size_bytes", "content_sha256", "modified_at"
    )


def folder_of(name: Column) -> Column:
    """Everything before the last '/'."""
    return F.regexp_extract(name, r"^(.*)/[^/]*$", 1)


def base_name(name: Column) -> Column:
    return F.regexp_extract(name, r"([^/]*)$", 1)


def file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the listed files (lines of unlisted files are ignored)."""
    return lines.join(files.select("file_name"), "file_name", "left_semi")


def headers(lines: DataFrame) -> DataFrame:
    """Per file: its header fields (trimmed) as ``hdr``."""
    return lines.where(F.col("line_number") == 1).select(
        "file_name", split_fields(F.col("line_text")).alias("hdr")
    )


def file_heads(lines: DataFrame) -> DataFrame:
    """Per file: its header fields (``hdr``, NULL without a first line) and
    ``line_count``, in one scan of which little is shuffled."""
    header = F.when(F.col("line_number") == 1, split_fields(F.col("line_text")))
    return lines.groupBy("file_name").agg(F.max(header).alias("hdr"), F.count(F.lit(1)).alias("line_count"))


def data_rows(lines: DataFrame) -> DataFrame:
    """Data lines joined to their file's header, with raw ``fields``.

    Fields are split but trimmed only when looked up (:func:`field`): a
    plain ``split`` is generated code, while trimming the whole array needs
    a lambda; and Catalyst may inline a field expression into every rule
    that uses it, so each lookup must stay cheap.
    """
    data = lines.where(F.col("line_number") > 1)
    return data.join(headers(lines), "file_name", "left").withColumn(
        "fields", F.split(F.col("line_text"), ",")
    )


def field(name: str) -> Column:
    """Trimmed value of header column ``name`` in a data row; NULL when the
    file lacks the column or the line is short.  Empty text becomes NULL."""
    pos = F.array_position(F.col("hdr"), F.lit(name)).cast("int")
    v = F.trim(F.get(F.col("fields"), pos - 1))
    return F.when((pos > 0) & (F.length(v) > 0), v)


def has_columns(names: list[str]) -> Column:
    """True when the header holds every one of ``names``."""
    ok = F.lit(True)
    for n in names:
        ok = ok & F.array_contains(F.col("hdr"), F.lit(n))
    return F.coalesce(ok, F.lit(False))


def to_decimal(c: Column, t: str = "decimal(20,8)") -> Column:
    """Text to decimal, rounding half-up to the type's scale; NULL when it
    does not parse."""
    return c.try_cast(t)


def to_whole(c: Column) -> Column:
    """Text holding a whole number (a zero fraction such as '12.0' allowed)
    to bigint; NULL otherwise."""
    d = c.try_cast("decimal(38,8)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))
