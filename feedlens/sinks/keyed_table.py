"""Parquet tables updated by key: upserts that rewrite only the partitions they touch.

Used by streaming jobs whose ``foreachBatch`` output must be idempotent: replaying a batch upserts the same
rows again and changes nothing. One run at a time may write to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.sinks import storage
from feedlens.session import materialize


def read_keyed(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """All rows of the table (partition columns included), or an empty frame if absent."""
    if not storage.exists(spark, location):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(location)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def upsert(spark: SparkSession, location: str, rows: DataFrame, key: list[str],
           partition_by: list[str], schema: StructType) -> None:
    """Upsert ``rows`` by ``key``; the last row per key wins.

    ``rows`` carries every column of ``schema``, partition columns included. Only partitions that
    receive rows are read and rewritten; the merged partitions are checkpointed first because
    they are read from the location they are written to. Removing a key is an upsert of a
    tombstone row that readers filter out, so nothing is ever deleted outside Spark's own
    partition overwrite."""
    cols = [f.name for f in schema.fields]
    incoming = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    incoming = materialize(
        incoming.withColumn("_seq", F.monotonically_increasing_id())
        .withColumn("_rn", F.row_number().over(Window.partitionBy(*key).orderBy(F.col("_seq").desc())))
        .where(F.col("_rn") == 1).drop("_rn", "_seq"))
    if incoming.isEmpty():
        return
    if storage.exists(spark, location):
        touched = incoming.select(*partition_by).distinct()
        current = read_keyed(spark, location, schema).select(*cols)
        kept = (current.join(touched, partition_by, "left_semi")
                .join(incoming.select(*key), key, "left_anti"))
        merged = materialize(kept.unionByName(incoming))
    else:
        merged = incoming
    (merged.repartition(*partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(location))
