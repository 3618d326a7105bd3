"""Intermediate tables of the jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.stores import work_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame under the session's checkpoint folder and read it back.

    This cuts the lineage: an executor that is lost later costs no earlier
    work, and the rows are computed once however often they are read.
    """
    spark = frame.sparkSession
    path = work_dir(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which users size to their data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
