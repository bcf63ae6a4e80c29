"""Parquet tables by key to which several runs may write at once.

Every write adds a folder of its own and changes nothing that is there, so no run can lose the rows of another. Readers take the
newest row of each key. From time to time ``settle`` merges what older writes have left into one folder, which readers then use in
place of them; the folders it has merged can be removed by any clean-up of the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlens.sinks import storage

VERSION, SETTLED = "version=", "-settled"


def _time(seconds_ago: float = 0) -> str:
    """A time as a text that sorts."""
    return f"{time.time_ns() - int(seconds_ago * 1e9):020d}"


def _folders(spark: SparkSession, location: str) -> list[str]:
    """The finished writes that a reader needs: the newest settled one and all after it."""
    names = [n for n in storage.children(spark, location) if n.startswith(VERSION) and storage.exists(spark, f"{location}/{n}/_SUCCESS")]
    settled = max((n for n in names if n.endswith(SETTLED)), default="")
    return [n for n in names if n >= settled]


def _read(spark: SparkSession, location: str, folders: list[str], key: list[str], schema: StructType) -> DataFrame:
    """The newest row of each key."""
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("version", StringType())])).option("basePath", location).parquet(
        *[f"{location}/{name}" for name in folders])
    newest = F.max_by(F.struct(*[c for c in schema.names if c not in key]), "version").alias("_row")
    return rows.groupBy(*key).agg(newest).select(*key, "_row.*").select(*schema.names)


def read_newest(spark: SparkSession, location: str, key: list[str], schema: StructType) -> DataFrame:
    """The newest row of each key; an empty frame if nothing has been written."""
    return _read(spark, location, _folders(spark, location), key, schema)


def write_version(rows: DataFrame, location: str, key: list[str], partition_by: list[str], schema: StructType) -> None:
    """Add ``rows`` as the newest ones of their keys; the last row of a key that repeats counts."""
    order = Window.partitionBy(*key).orderBy(F.desc("_place"))
    newest = (rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).withColumn("_place", F.monotonically_increasing_id())
              .withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank", "_place"))
    newest.write.partitionBy(*partition_by).parquet(f"{location}/{VERSION}{_time()}-{uuid.uuid4().hex[:8]}")


def settle(spark: SparkSession, location: str, key: list[str], partition_by: list[str], schema: StructType, older_than: float = 86_400) -> None:
    """Merge all writes that began more than ``older_than`` seconds ago. Choose it longer than any write takes, as one that
    began before and ends after the merge would be left out."""
    merged = f"{VERSION}{_time(older_than)}{SETTLED}"
    folders = [name for name in _folders(spark, location) if name < merged]
    if len(folders) > 1:
        _read(spark, location, folders, key, schema).repartition(*partition_by).write.partitionBy(*partition_by).parquet(f"{location}/{merged}")
