"""Delivery outbox for reports and alerts, keyed by ``(kind, ts, metric)``.

A sender reads the outbox and delivers each key once. Merging upserts by key: a later row with
the same key replaces the earlier one, so replayed or overlapping runs never add a second row for
a key. Runs may merge at the same time, as each only adds rows. The table is partitioned by kind and the date of ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from feedlens.sinks import versioned_table

OUTBOX_SCHEMA = StructType([
    StructField("kind", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("metric", StringType()),
    StructField("value", DoubleType()),
    StructField("text", StringType()),
])
KEY = ["kind", "ts", "metric"]
PARTITIONS = ["kind", "ts_date"]
# Stored rows carry a tombstone flag: a withdrawn key is kept as a row that readers skip.
_STORED = StructType([*OUTBOX_SCHEMA.fields, StructField("withdrawn", BooleanType()),
                      StructField("ts_date", DateType())])


def read_outbox(spark: SparkSession, location: str) -> DataFrame:
    """The rows to deliver (withdrawn keys excluded)."""
    stored = versioned_table.read_newest(spark, location, KEY, _STORED)
    return stored.where(~F.coalesce(F.col("withdrawn"), F.lit(False))).select(*[f.name for f in OUTBOX_SCHEMA.fields])


def merge_outbox(spark: SparkSession, location: str, rows: DataFrame,
                 withdrawn: DataFrame | None = None) -> None:
    """Upsert ``rows`` into the outbox by ``(kind, ts, metric)``; the incoming row wins. Keys in
    ``withdrawn`` (same key columns) are removed, e.g. an alert that late rows cleared."""
    staged = rows.select(*[f.name for f in OUTBOX_SCHEMA.fields]).withColumn("withdrawn", F.lit(False))
    if withdrawn is not None:
        tombstones = withdrawn.select(*KEY).join(rows.select(*KEY), KEY, "left_anti").select(
            *KEY, F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("text"),
            F.lit(True).alias("withdrawn"))
        staged = staged.unionByName(tombstones)
    versioned_table.write_version(staged.withColumn("ts_date", F.to_date("ts")), location, KEY, PARTITIONS, _STORED)


def settle_outbox(spark: SparkSession, location: str, older_than: float = 86_400) -> None:
    """Merge the rows of all runs that began more than ``older_than`` seconds ago, so that reading stays fast."""
    versioned_table.settle(spark, location, KEY, PARTITIONS, _STORED, older_than)
