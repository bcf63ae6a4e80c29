"""Shared helpers of the jobs: reading the logs and naming output locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import job_dir
from feedlens.sources.tables import read_table


def feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions")


def message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_actions")


def logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feed and message logs with their declared schemas."""
    return feed_log(spark, data_dir), message_log(spark, data_dir)


def dataset_key(data_dir: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs never mix."""
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:10]


def output_location(spark: SparkSession, data_dir: str, table: str, location: str | None) -> str:
    """The given location, or the table's folder for this input under the shared folder."""
    return location or f"{job_dir(spark, table)}/{dataset_key(data_dir)}"
