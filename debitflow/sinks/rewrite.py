"""Datasets changed by copy-on-write: only files that hold an affected row are rewritten.

A dataset is described by a list of its files. A changed dataset shares all other
files with the one before it. Nothing is deleted: files that a change has
replaced are no longer listed, and `replaced_files` names them for whoever owns them.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.sinks.paths import list_names

#: A file, and the folder below which its partition columns begin (NULL if it has none).
LISTED = T.StructType([T.StructField("file", T.StringType()), T.StructField("base", T.StringType())])
Files = dict[str, str | None]


def files_of(spark: SparkSession, path: str, schema: T.StructType) -> Files:
    """The files of a Parquet dataset, which may be one file or a folder with partitions."""
    base = path if list_names(spark, f"{path}/*") else None
    return {unquote(file): base for file in spark.read.schema(schema).parquet(path).inputFiles()}


def _scans(spark: SparkSession, files: Files, schema: T.StructType) -> list[DataFrame]:
    """One scan for each folder that files belong to."""
    scans = []
    for base in sorted(set(files.values()), key=str):
        reader = spark.read.schema(schema)
        reader = reader.option("basePath", base) if base else reader
        scans.append(reader.parquet(*(file for file, its_base in files.items() if its_base == base)))
    return scans


def read_files(spark: SparkSession, files: Files, schema: T.StructType) -> DataFrame:
    rows = spark.createDataFrame([], schema)
    for scan in _scans(spark, files, schema):
        rows = rows.union(scan.select(*schema.fieldNames()))
    return rows


def without_rows(spark: SparkSession, files: Files, schema: T.StructType, gone: Column, path: str) -> Files:
    """The files of the dataset without the rows for which `gone` holds.

    Files with such rows are replaced by new ones below `path`, where the new list of
    files is kept too. What reaches the driver is names of files.
    """
    holding = set()
    for scan in _scans(spark, files, schema):
        holding |= {_plain(unquote(row[0])) for row in scan.where(gone).select("_metadata.file_path").distinct().collect()}
    affected = {file: base for file, base in files.items() if _plain(file) in holding}
    kept = {file: base for file, base in files.items() if file not in affected}
    if affected:
        read_files(spark, affected, schema).where(~F.coalesce(gone, F.lit(False))).write.parquet(f"{path}/rewritten")
        kept |= {unquote(file): None for file in spark.read.schema(schema).parquet(f"{path}/rewritten").inputFiles()}
    spark.createDataFrame(list(kept.items()), LISTED).coalesce(1).write.json(f"{path}/files")
    spark.createDataFrame(list(affected.items()), LISTED).coalesce(1).write.json(f"{path}/replaced")
    return kept


def _plain(file: str) -> str:
    """A local path without its scheme, which Spark spells in two ways."""
    return file.replace("file:///", "/").replace("file:/", "/")


def listed_files(spark: SparkSession, path: str) -> Files:
    """The files of a changed dataset, as listed below `path`."""
    return {row["file"]: row["base"] for row in spark.read.schema(LISTED).json(f"{path}/files").collect()}


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files that the change has replaced and that still hold the removed rows."""
    return [row["file"] for row in spark.read.schema(LISTED).json(f"{path}/replaced").collect()]
