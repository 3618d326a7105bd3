"""Distinct vehicles over spans of days, from mergeable summaries.

A summary holds one row per carrier and day: a sketch of the vehicles seen and the
number of observations. Sketches of several days, or of several batches of one
day, merge without counting a vehicle twice, so any span is answered without the
observations.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LG_CONFIG_K = 14  # standard error below 1 %; up to about 1,500 vehicles are counted nearly exactly


def summarise_vehicles(obs: DataFrame) -> DataFrame:
    """One row per carrier and day: carrier_id, day, sketch, observations."""
    # The sketch skips empty strings, but a blank plate is a vehicle, too.
    return obs.groupBy("carrier_id", F.to_date("snapshot_ts").alias("day")).agg(
        F.hll_sketch_agg(F.concat(F.lit("v"), "vehicle_id"), LG_CONFIG_K).alias("sketch"),
        F.count(F.lit(1)).alias("observations"))


def store_summaries(summaries: DataFrame, path: str, batch: str) -> None:
    """Adds a batch's summaries to a stored table.

    Each batch has a folder of its own, so days can be extended by later batches,
    and a batch that is stored again replaces itself.
    """
    summaries.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries of all batches, one row per carrier and day."""
    return spark.read.parquet(path).groupBy("carrier_id", "day").agg(
        F.hll_union_agg("sketch").alias("sketch"), F.sum("observations").alias("observations"))


def vehicles_by_span(summaries: DataFrame) -> DataFrame:
    """Estimated vehicles and exact observations per carrier for every span between two of its days.

    ``summaries`` has one row per carrier and day. For each first day, one pass over
    the carrier's later days merges their sketches one after the other.
    """
    firsts = summaries.select("carrier_id", F.col("day").alias("from_day"))
    span = Window.partitionBy("carrier_id", "from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summaries.join(firsts, "carrier_id").where("day >= from_day").select(
        "carrier_id", "from_day", F.col("day").alias("to_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(span)).cast("double").alias("vehicles_est"),
        F.sum("observations").over(span).alias("observations"))
