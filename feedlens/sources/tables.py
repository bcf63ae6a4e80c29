"""Readers for the input tables, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.schemas import SCHEMAS


def table_location(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (any other table as the files describe it)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_location(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A file stream source watches a folder or a glob. The last character of the location is
    wrapped in a one-character class (``….parque[t]``) so that the glob matches exactly the table,
    whether it is a single file or a folder of files that keeps growing.
    """
    location = table_location(data_dir, name)
    pattern = f"{location[:-1]}[{location[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)
