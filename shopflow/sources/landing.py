"""Landed tables: each raw input is a Parquet dataset ``<root>/<name>.parquet``
(a file or a folder of files). Streams read the same datasets with a fixed
schema, picking up new files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landed_path(root: str, name: str) -> str:
    """Path of landed table `name` under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Batch read of a landed table; `columns` prunes the scan."""
    df = spark.read.parquet(landed_path(root, name))
    return df.select(*columns) if columns else df


def stream_path(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet file or folder at `path`.

    A file stream watches folders; the last character of the name is turned
    into a one-letter glob so that a single landed file works as well."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
