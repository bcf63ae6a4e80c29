"""Input-quality jobs: table profiles and the clean/quarantine load of the action logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.common import output_location
from feedlens.sources import quality as Q
from feedlens.sources.tables import read_table

PROFILED = ["feed_actions", "message_actions", "tariff_plans", "subscribers", "usage_records", "ride_orders"]
LOG_RULES = {
    "feed_actions": (["user_id", "time"], "action"),
    "message_actions": (["user_id", "time", "receiver_id"], None),
}


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column types and non-null counts per column of the six input tables."""
    out = None
    for name in PROFILED:
        p = Q.profile(read_table(spark, data_dir, name), name)
        out = p if out is None else out.unionByName(p)
    return out



def load_action_logs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read both logs with declared schemas and write each as one table partitioned by outcome:
    the clean copy is the ``outcome=clean`` partition, quarantined rows sit in the
    ``null_field``, ``bad_action`` and ``duplicate`` partitions with their outcome. Each table is
    classified in one shuffle and written once; a rerun replaces the table. Returns
    ``(table_name, outcome, rows)`` counted from what was written."""
    base = output_location(spark, data_dir, "action_logs", output)
    counts = None
    for name, (required, action) in LOG_RULES.items():
        classified = Q.expand_rows(Q.classify(read_table(spark, data_dir, name), required, action))
        (classified.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(f"{base}/{name}"))
        written = (spark.read.parquet(f"{base}/{name}").groupBy("outcome")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "outcome", "rows"))
        counts = written if counts is None else counts.unionByName(written)
    return counts


LOAD_ACTION_LOGS_SQL = """
WITH f AS (SELECT *, count(*) OVER (PARTITION BY user_id, post_id, action, time, gender, age, country, city, os, source, exp_group) AS k,
                  row_number() OVER (PARTITION BY user_id, post_id, action, time, gender, age, country, city, os, source, exp_group) AS rn
           FROM feed_actions),
m AS (SELECT *, row_number() OVER (PARTITION BY user_id, receiver_id, time, gender, age, country, city, os, source, exp_group) AS rn
      FROM message_actions)
SELECT 'feed_actions' AS table_name,
       CASE WHEN user_id IS NULL OR time IS NULL THEN 'null_field'
            WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action'
            WHEN rn > 1 THEN 'duplicate' ELSE 'clean' END AS outcome, CAST(count(*) AS BIGINT) AS rows
FROM f GROUP BY 1, 2
UNION ALL
SELECT 'message_actions',
       CASE WHEN user_id IS NULL OR time IS NULL OR receiver_id IS NULL THEN 'null_field'
            WHEN rn > 1 THEN 'duplicate' ELSE 'clean' END, CAST(count(*) AS BIGINT)
FROM m GROUP BY 1, 2
"""


def _profile_sql() -> str:
    from feedlens.sources.schemas import SCHEMAS
    parts = []
    for table in PROFILED:
        for field in SCHEMAS[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                         f"'{field.dataType.simpleString()}' AS spark_type, CAST(count(*) AS BIGINT) AS rows, "
                         f"CAST(count({field.name}) AS BIGINT) AS non_null FROM {table}")
    return "\nUNION ALL ".join(parts)


PROFILE_TABLE_SQL = _profile_sql()
