"""Tables whose rows are replaced source file by source file.

A delivery appends its rows in a folder of its own, with a list of the files
it holds, and counts from the moment its commit record is written.  A file's
rows are those of the latest delivery that names it, so a file delivered
again replaces all its earlier rows and no others, also where it has fewer
of them, or none.  Nothing is rewritten or deleted, a delivery that stops
half-way is never seen, and several tables can be replaced by one commit.
A table has a single writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickline.sinks.ledger import read_ledger

COMMIT = "delivery long, folder string, tables map<string,string>"


def write_delivery(
    files: DataFrame, tables: dict[str, DataFrame], path: str, partition_by: dict[str, list[str]] | None = None
) -> int:
    """Append one delivery to the tables under ``path``; returns its number, from 1.

    ``files`` names every file delivered, those without rows too; its
    columns, such as source_file, are the key by which rows are replaced, and
    every table has them.  ``partition_by`` gives the partition columns of a
    table.
    """
    spark = files.sparkSession
    folder = f"d{uuid.uuid4().hex}"
    for name, rows in tables.items():
        by = (partition_by or {}).get(name, [])
        rows.write.partitionBy(*by).parquet(f"{path}/{name}/folder={folder}")
    files.distinct().write.parquet(f"{path}/files/folder={folder}")
    done = read_ledger(spark, f"{path}/commits")
    number = 1 + ((done.agg(F.max("delivery")).first()[0] or 0) if done is not None else 0)
    schemas = {name: rows.schema.json() for name, rows in tables.items()}
    spark.createDataFrame([(number, folder, schemas)], COMMIT).coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return number


def current_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Every file ever delivered with the folder and number of its latest delivery; ``None`` before the first one."""
    commits = read_ledger(spark, f"{path}/commits")
    if commits is None:
        return None
    files = spark.read.parquet(f"{path}/files")
    keys = [c for c in files.columns if c != "folder"]
    latest = files.join(commits.select("folder", "delivery"), "folder").groupBy(*keys)
    return latest.agg(F.max(F.struct("delivery", "folder")).alias("latest")).select(*keys, "latest.*")


def current_rows(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """The rows of ``table`` that no later delivery replaced, with their delivery; ``None`` before the first one."""
    files = current_files(spark, path)
    if files is None:
        return None
    commits = spark.read.parquet(f"{path}/commits").where(F.col("tables")[table].isNotNull())
    newest = commits.orderBy(F.desc("delivery")).select(F.col("tables")[table]).first()
    if newest is None:
        return None
    schema = StructType.fromJson(json.loads(newest[0]))
    rows = spark.read.schema(schema.add("folder", "string")).parquet(f"{path}/{table}")
    keys = [c for c in files.columns if c != "delivery"]
    return rows.join(files, keys).drop("folder")
