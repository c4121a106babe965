"""Small helpers shared by the operators: reading tables and saving steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songbook.session import saved

__all__ = ["saved", "shuffle_partitions", "table"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
