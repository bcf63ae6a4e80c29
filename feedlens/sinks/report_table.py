"""The long daily report table, partitioned by ``event_date``.

Writes replace whole day partitions (dynamic partition overwrite), so rerunning a day leaves one
copy of it and never touches other days. The table holds exactly the report's rows: a day without any has
no partition, or an empty one if it had rows before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from feedlens.session import materialize
from feedlens.sinks import storage

REPORT_SCHEMA = StructType([
    StructField("event_date", DateType()),
    StructField("dimension", StringType()),
    StructField("dimension_value", StringType()),
    *[StructField(m, LongType()) for m in
      ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]],
])


def create_report_table(spark: SparkSession, location: str) -> None:
    """Create the (empty) report table folder if it is absent."""
    if not storage.exists(spark, location):
        storage.make_dirs(spark, location)


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """The report rows, with ``event_date`` read from the partition folders."""
    if not storage.exists(spark, location):
        return spark.createDataFrame([], REPORT_SCHEMA)
    cols = [f.name for f in REPORT_SCHEMA.fields]
    try:
        df = spark.read.schema(REPORT_SCHEMA).parquet(location)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], REPORT_SCHEMA)
        raise
    return df.select(*cols)


def replace_days(report: DataFrame, location: str, days: list) -> None:
    """Write report rows, replacing exactly the partitions of ``days``; those without rows become empty."""
    spark = report.sparkSession
    report = report.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields])
    old = [str(d) for d in days if storage.exists(spark, f"{location}/event_date={d}")]
    if old:  # a dynamic overwrite leaves the partitions alone for which it has no rows
        report = materialize(report)
        new = {str(r["event_date"]) for r in report.select("event_date").distinct().collect()}
        for day in set(old) - new:
            report.where("false").drop("event_date").write.mode("overwrite").parquet(f"{location}/event_date={day}")
    (report.repartition("event_date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date")
     .parquet(location))
