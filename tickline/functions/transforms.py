"""Generic DataFrame transforms used when loading raw tables.

Each is a single projection, so chaining them adds no pass over the data.
Casts use the ``try_`` forms: under ANSI mode a bad value becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType, _parse_datatype_string


def normalize_names(df: DataFrame) -> DataFrame:
    """Column names stripped, lower-cased, spaces turned into underscores."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def trim_nullify(df: DataFrame) -> DataFrame:
    """String columns trimmed; empty text becomes NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = F.nullif(F.trim(c), F.lit(""))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def parse_dates(df: DataFrame, columns: list[str], fmt: str) -> DataFrame:
    """Named columns trimmed and parsed to dates in place (NULL if bad)."""
    return df.withColumns({c: F.try_to_date(F.trim(F.col(c)), fmt) for c in columns})


def cast_rename(df: DataFrame, mapping: dict[str, tuple[str, str | DataType]]) -> DataFrame:
    """``{source: (target, type)}`` in one projection.

    Primitive and decimal targets use ``try_cast``; text aimed at an array,
    map or struct is parsed as JSON; a nested source is only renamed; an
    absent source is skipped.  Unmapped columns are kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        if name not in mapping:
            out.append(F.col(f"`{name}`"))
            continue
        target, t = mapping[name]
        t = _parse_datatype_string(t) if isinstance(t, str) else t
        src = F.col(f"`{name}`")
        if isinstance(types[name], (ArrayType, MapType, StructType)):
            out.append(src.alias(target))
        elif isinstance(t, (ArrayType, MapType, StructType)):
            out.append(F.from_json(src, t).alias(target))
        else:
            out.append(src.try_cast(t).alias(target))
    return df.select(*out)


def enforce_schema(df: DataFrame, schema: StructType, strict: bool = False) -> tuple[DataFrame, list[str]]:
    """Reorder to ``schema`` by name.  Strict refuses missing or extra
    columns; lenient adds typed NULLs and drops extras.  Returns the frame
    and the names added.  Only names are compared."""
    have = set(df.columns)
    want = [f.name for f in schema.fields]
    missing = [n for n in want if n not in have]
    extra = [n for n in df.columns if n not in set(want)]
    if strict and (missing or extra):
        raise ValueError(f"schema mismatch: missing {missing}, extra {extra}")
    cols = [
        F.col(f"`{f.name}`") if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols), missing
