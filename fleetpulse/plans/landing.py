"""Landing of the feed in a stored detail table, which the detail jobs read."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import naive_literal
from fleetpulse.operators.parsing import parse_positions
from fleetpulse.sources.stores import RETENTION_HOURS, DetailStore, work_dir
from fleetpulse.sources.tables import read_envelopes

BATCH_HOURS = 96
_landed: dict[tuple, str] = {}


def arrival_batches(envelopes: DataFrame, batch_hours: float = BATCH_HOURS) -> Iterator[DataFrame]:
    """A backlog of envelopes cut into batches that landed within ``batch_hours``, in order of arrival."""
    span = envelopes.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).first()
    if span.first is None:
        yield envelopes
        return
    start = span.first
    while start <= span.last:
        end = start + timedelta(hours=batch_hours)
        since = F.col("landed_at") >= naive_literal(start)
        if start == span.first:
            since = since | F.col("landed_at").isNull()
        yield envelopes.where(since & F.coalesce(F.col("landed_at") < naive_literal(end), F.lit(True)))
        start = end


def land_feed(store: DetailStore, envelopes: DataFrame, batch_hours: float = BATCH_HOURS,
              retain_hours: float = RETENTION_HOURS) -> None:
    """Appends a backlog of envelopes in the order of arrival.

    Only one batch is held at a time, and rows past the retention expire after it.
    """
    for batch in arrival_batches(envelopes, batch_hours):
        store.append(parse_positions(batch), retain_hours)


def detail_store(spark: SparkSession, tables_dir: str) -> DetailStore:
    """The detail table of a feed, landed by the session's first job that needs it.

    Later jobs of the session read the same table as long as the feed has no
    new envelopes.
    """
    envelopes = read_envelopes(spark, tables_dir)
    feed = envelopes.agg(F.count(F.lit(1)), F.max("ingest_key"), F.max("landed_at"), F.bit_xor(F.xxhash64("ingest_key"))).first()
    key = (spark.sparkContext.applicationId, tables_dir, *feed)
    path = _landed.get(key)
    if path is None or not DetailStore(spark, path).exists():
        path = work_dir(spark, "detail")
        land_feed(DetailStore(spark, path), envelopes)
        _landed[key] = path
    return DetailStore(spark, path)
