"""The two persistent tables: the rolling detail table and the metric history.

Both are plain Parquet datasets partitioned by capture date
(``snapshot_date``), so every maintenance step touches only the partitions
it needs:

* The **detail table** is partitioned by capture date and hour, and receives
  each batch's observations by append. A batch whose ingest keys are already
  stored adds nothing, so replaying a batch is idempotent. After each
  append, rows older than the newest snapshot minus the retention period
  expire: wholly expired hours are dropped and the one hour that straddles
  the cut-off is rewritten, so a cycle never rewrites more than an hour.
  A **capture log** beside the data has one row for each stored capture, so
  the table's size, span and newest snapshot need no scan of it.
* The **metric history** is upserted: the touched dates are read, merged
  with the new rows keeping the last-written row per metric key, and
  written back with dynamic partition overwrite. Nothing expires. On request, a
  small table beside it keeps the newest row of every carrier and route, which is
  all that the boards read.

Writes go through Spark's commit protocol; a date partition is dropped with a
static ``INSERT OVERWRITE ... PARTITION`` of no rows. One writer per table is
assumed: dynamic overwrite is atomic per job, not for concurrent writers.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.times import naive_literal
from fleetpulse.operators.dashboard import MIN_FLEET, board_rows
from fleetpulse.operators.rollup import dedup_metrics, union_metrics
from fleetpulse.schemas import CAPTURE, METRIC, METRIC_COLUMNS, METRIC_KEY, OBSERVATION, OBSERVATION_COLUMNS
from fleetpulse.sources.tables import path_exists, read_parquet

DATE_COLUMN = "snapshot_date"
HOUR_COLUMN = "snapshot_hour"
RETENTION_HOURS = 168
_SLOT_DIR = re.compile(DATE_COLUMN + r"=(\d{4}-\d{2}-\d{2})(?:/" + HOUR_COLUMN + r"=(\d+))?")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables under the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the shared location a
    cluster names for such data. A local session without one gets a scratch
    folder; a cluster never falls back to a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for the job's tables")
    return f"{root.rstrip('/')}/fleetpulse/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared work folder and read back, so that later
    steps neither compute them again nor depend on tables that change meanwhile."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_PARTITION_TYPES = {DATE_COLUMN: T.DateType(), HOUR_COLUMN: T.IntegerType()}
_PARTITION_VALUES = {DATE_COLUMN: lambda: F.to_date("snapshot_ts"), HOUR_COLUMN: lambda: F.hour("snapshot_ts")}


class _PartitionedTable:
    """A Parquet table partitioned by capture date (and, optionally, hour)."""

    schema: T.StructType
    columns: list[str]
    partitions: tuple[str, ...] = (DATE_COLUMN,)

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._rows: int | None = None

    @property
    def rows(self) -> int:
        """The table's row count, counted on first request and kept current
        by later writes where that is cheaper than counting again."""
        if self._rows is None:
            self._rows = self.count()
        return self._rows

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(c, _PARTITION_TYPES[c]) for c in self.partitions])

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The table's rows, without the partition columns."""
        return self.read_partitioned().select(*self.columns)

    def read_partitioned(self) -> DataFrame:
        return read_parquet(self.spark, self.path, self.stored_schema)

    def count(self) -> int:
        """Row count; Parquet footers give it without reading column data."""
        return self.read_partitioned().count() if self.exists() else 0

    def _slot_path(self, slot: tuple) -> str:
        parts = [f"{DATE_COLUMN}={slot[0].isoformat()}"] + [f"{HOUR_COLUMN}={h}" for h in slot[1:]]
        return "/".join([self.path] + parts)

    def read_slots(self, slots) -> DataFrame:
        """Rows of the given partitions (a date, or a date and hour), listing
        only those folders."""
        paths = [self._slot_path(s) for s in sorted(set(slots))]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], self.stored_schema)
        return self.spark.read.schema(self.stored_schema).option("basePath", self.path).parquet(*paths)

    def slots(self) -> list[tuple]:
        """Stored partitions as (date[, hour]) tuples, from the file listing alone."""
        if not self.exists():
            return []
        found = set()
        for f in self.read_partitioned().inputFiles():
            m = _SLOT_DIR.search(f)
            if m:
                d = date.fromisoformat(m.group(1))
                found.add((d, int(m.group(2))) if len(self.partitions) > 1 and m.group(2) else (d,))
        return sorted(found)

    def _batch_stats(self, df: DataFrame):
        # Distinct partitions of a batch (a handful of values) and its newest snapshot.
        values = F.struct(*[_PARTITION_VALUES[c]().alias(c) for c in self.partitions])
        row = df.agg(F.collect_set(values).alias("s"), F.max("snapshot_ts").alias("hi")).collect()[0]
        return sorted(tuple(v) for v in row["s"] if v[0] is not None), row["hi"]

    def _slots_of(self, df: DataFrame) -> list[tuple]:
        return self._batch_stats(df)[0]

    def _clustered(self, df: DataFrame) -> DataFrame:
        # REBALANCE clusters rows by partition so each gets few files, and lets
        # adaptive execution split a large partition into several tasks.
        cols = df.select(*self.columns).withColumns({c: _PARTITION_VALUES[c]() for c in self.partitions})
        return cols.hint("rebalance", *self.partitions)

    def _overwrite(self, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for."""
        self._clustered(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*self.partitions).parquet(self.path)

    def _append(self, df: DataFrame) -> None:
        self._clustered(df).write.mode("append").partitionBy(*self.partitions).parquet(self.path)

    def _drop(self, slots: list[tuple]) -> None:
        """Empty whole partitions with a static overwrite of no rows."""
        if not slots:
            return
        view = f"fleetpulse_store_{uuid.uuid4().hex}"
        empty = f"fleetpulse_empty_{uuid.uuid4().hex}"
        self.read_partitioned().createOrReplaceTempView(view)
        self.spark.createDataFrame([], self.schema).createOrReplaceTempView(empty)
        cols = ", ".join(f"`{c}`" for c in self.columns)
        try:
            for slot in slots:
                spec = [f"{DATE_COLUMN} = DATE'{slot[0].isoformat()}'"] + \
                    [f"{HOUR_COLUMN} = {h}" for h in slot[1:]]
                self.spark.sql(f"INSERT OVERWRITE TABLE {view} PARTITION ({', '.join(spec)}) "
                               f"SELECT {cols} FROM {empty}")
        finally:
            self.spark.catalog.dropTempView(view)
            self.spark.catalog.dropTempView(empty)


class CaptureLog(_PartitionedTable):
    """The captures that the detail table holds, with their row counts.

    One row per ingest key and snapshot, partitioned by capture date: as many
    rows as captures within the retention period.
    """

    schema = CAPTURE
    columns = CAPTURE.fieldNames()

    def refresh(self, detail: "DetailStore", touched: list[tuple], kept: set[tuple], cutoff, expired: bool = True) -> None:
        """Counts the touched hours of the detail table again and forgets expired captures.

        Counting what is stored, not what was appended, keeps the log right when
        a batch is run again after an interrupted append. ``kept`` are the hours
        that the detail table holds; whole dates are looked for only if some ``expired``.
        """
        if not self.exists():
            touched = sorted(kept)
        dates = {(s[0],) for s in touched} | {(cutoff.date(),)} & {(s[0],) for s in kept}
        counted = detail.read_slots([s for s in touched if s in kept]).groupBy("ingest_key", "snapshot_ts") \
            .agg(F.count(F.lit(1)).alias("rows"))
        hour = F.struct(*[_PARTITION_VALUES[c]().alias(c) for c in detail.partitions])
        again = [F.struct(F.lit(d.isoformat()).cast("date").alias(DATE_COLUMN), F.lit(h).alias(HOUR_COLUMN))
                 for d, h in touched]
        others = self.read_slots(dates).select(*self.columns).where(~hour.isin(again))
        self._overwrite(others.unionByName(counted).where(F.col("snapshot_ts") >= naive_literal(cutoff)))
        if expired:
            self._drop([d for d in self.slots() if d not in {(s[0],) for s in kept}])

    def _clustered(self, df: DataFrame) -> DataFrame:
        # A row for each capture: one small file a date, without a shuffle.
        return df.select(*self.columns).withColumns({c: _PARTITION_VALUES[c]() for c in self.partitions}).coalesce(1)


class DetailStore(_PartitionedTable):
    """Rolling table of observations, partitioned by capture date and hour.

    Maintenance reads only what a cycle needs: partitions come from the file
    listing, the newest snapshot and the row count from the capture log, and
    expiry looks only at the one hour that can straddle the cut-off.
    """

    schema = OBSERVATION
    columns = OBSERVATION_COLUMNS
    partitions = (DATE_COLUMN, HOUR_COLUMN)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        # A name with an underscore is no part of the table to Spark's readers.
        self.captures = CaptureLog(spark, f"{self.path}/_captures")
        # Stored hours and newest snapshot as this writer's last append left them.
        self._known: tuple[list[tuple], datetime] | None = None

    def newest(self, slots: list[tuple] | None = None):
        """The newest stored snapshot, from the capture log's newest date."""
        slots = self.slots() if slots is None else slots
        if not slots:
            return None
        logged = self.captures.read_slots([slots[-1][:1]]).agg(F.max("snapshot_ts")).first()[0]
        if logged is None or (logged.date(), logged.hour) < slots[-1]:  # the log is written after the data
            return self.read_slots([slots[-1]]).agg(F.max("snapshot_ts")).first()[0]
        return logged

    def count(self) -> int:
        """Row count, from the capture log."""
        if not self.captures.exists():
            return super().count()
        return self.captures.read().agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    def coverage(self) -> DataFrame:
        """Row count, oldest and newest snapshot, from the capture log alone."""
        return self.captures.read().agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("detail_rows"),
                                        F.min("snapshot_ts").alias("oldest"), F.max("snapshot_ts").alias("newest"))

    def recent(self, hours: float) -> DataFrame:
        """Rows within ``hours`` of the newest snapshot; only those hours' partitions are read."""
        slots = self.slots()
        newest = self.newest(slots)
        if newest is None:
            return self.read()
        cutoff = newest - timedelta(hours=hours)
        kept = self.read_slots([s for s in slots if s >= (cutoff.date(), cutoff.hour)])
        return kept.where(F.col("snapshot_ts") >= naive_literal(cutoff)).select(*self.columns)

    def append(self, batch: DataFrame, retain_hours: float = RETENTION_HOURS) -> bool:
        """Appends a batch of observations and applies retention.

        Rows already stored (same ingest key and position) are skipped (replay-safe), as are
        rows already older than the retention cut-off. Returns False, writing
        nothing, when the batch has no rows. ``rows`` then holds the table's
        row count.
        """
        # The batch is read for its statistics and for the write: keep it for the call, unless the caller does.
        kept = batch.is_cached
        batch = batch.select(*self.columns)
        if kept:
            return self._append_batch(batch, retain_hours)
        batch = batch.persist()
        try:
            return self._append_batch(batch, retain_hours)
        finally:
            batch.unpersist()

    def _append_batch(self, batch: DataFrame, retain_hours: float) -> bool:
        batch_slots, newest_new = self._batch_stats(batch)
        if not batch_slots:
            return False
        known, self._known = self._known, None  # an append that fails leaves nothing known
        stored = known[0] if known else self.slots()
        newest_old = known[1] if known else self.newest(stored)
        newest = max(t for t in (newest_new, newest_old) if t is not None)
        cutoff = newest - timedelta(hours=retain_hours)
        touched = [s for s in batch_slots if s in set(stored)]
        fresh = batch.where(F.col("snapshot_ts") >= naive_literal(cutoff))
        if touched:
            # By position, too: an interrupted commit may have stored an envelope in part.
            seen = self.read_slots(touched).select("ingest_key", "pos").distinct()
            fresh = fresh.join(seen, ["ingest_key", "pos"], "left_anti")
        self._append(fresh)
        # New rows are all at or after the cut-off, so only partitions listed
        # before the write can expire.
        expired = self.expire(retain_hours, newest, stored)
        written = {s for s in batch_slots if s >= (cutoff.date(), cutoff.hour)}
        kept = written | set(stored) - set(expired)
        self.captures.refresh(self, sorted(written), kept, cutoff, expired=bool(expired) or known is None)
        if (cutoff.date(), cutoff.hour) not in written:  # that hour's rows may all have been too old to store
            self._known = sorted(kept), newest
        self._rows = None  # counted when next asked for
        return True

    def expire(self, retain_hours: float = RETENTION_HOURS, newest=None, slots: list[tuple] | None = None) -> list[tuple]:
        """Removes rows older than the newest snapshot minus ``retain_hours``.

        Hours before the cut-off's hour are wholly expired and dropped; the
        cut-off's own hour is rewritten with its remaining rows when it holds
        expired ones. Returns the dropped hours.
        """
        self._known = None
        slots = self.slots() if slots is None else slots
        newest = newest if newest is not None else self.newest(slots)
        if newest is None:
            return []
        cutoff = newest - timedelta(hours=retain_hours)
        edge_slot = (cutoff.date(), cutoff.hour)
        # Every hour before the cut-off's hour is dropped by a fully static
        # partition spec, which deletes it whatever the session's overwrite mode.
        expired = [s for s in slots if s < edge_slot]
        if edge_slot in slots:
            edge = self.read_slots([edge_slot])
            old = F.col("snapshot_ts") < naive_literal(cutoff)
            n_old, n_left = edge.agg(F.count_if(old), F.count_if(~old)).first()
            if not n_left:
                expired.append(edge_slot)  # a dynamic overwrite with no rows would replace nothing
            elif n_old:
                # Dynamic overwrite stages the new files and swaps the partition
                # only at job commit, so reading the same partition is safe.
                self._overwrite(edge.where(F.col("snapshot_ts") >= naive_literal(cutoff)))
        self._drop(expired)
        return expired


class BoardTable:
    """The rows of a metric history that decide the boards (``operators.dashboard.board_rows``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, METRIC).select(*METRIC_COLUMNS)

    def update(self, new: DataFrame, history: DataFrame) -> None:
        """Takes in metric rows that ``history`` holds by now; doing so twice changes nothing."""
        stored = self.read()
        # A capture written again may have fewer vehicles than it was kept for. An
        # earlier one then takes its place, which only the history knows.
        versions = union_metrics(stored, new).groupBy(*METRIC_KEY).agg(
            F.max("total").alias("most"), F.max_by("total", "ingest_key").alias("last"))
        shrunk = versions.where((F.col("most") >= MIN_FLEET) & (F.col("last") < MIN_FLEET)) \
            .select("carrier_id", "level", F.col("route").alias("_route")).distinct()
        rows = union_metrics(stored, new)
        if not shrunk.isEmpty():
            again = history.join(shrunk, ["carrier_id", "level"]).where(F.col("route").eqNullSafe(F.col("_route")))
            rows = union_metrics(rows, again)
        # Dynamic overwrite swaps the folders at commit, so reading the same table is safe.
        board_rows(dedup_metrics(rows)).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("level").parquet(self.path)


class MetricStore(_PartitionedTable):
    """Metric history, one row per metric key, partitioned by capture date.

    With ``boards`` every write also updates the table of newest rows, ``self.boards``.
    """

    schema = METRIC
    columns = METRIC_COLUMNS

    def __init__(self, spark: SparkSession, path: str, boards: bool = False):
        super().__init__(spark, path)
        self.boards = BoardTable(spark, f"{self.path}/_boards") if boards else None

    def upsert(self, new: DataFrame, dates: list[date] | None = None) -> None:
        """Merges new rows, keeping the last-written row per metric key.

        Only the dates the new rows touch (``dates``, found from the rows when
        not given) are read and rewritten; running the same upsert again
        changes nothing. ``rows`` then holds the table's row count, kept from
        counts of the touched dates only.
        """
        new = new.select(*self.columns)
        if dates is None:
            # Read once for its dates and once for the merge: keep it for the call.
            new = new.persist()
        try:
            slots = [(d,) for d in dates] if dates is not None else self._slots_of(new)
            if not slots:
                return
            stored = self.read_slots(slots).select(*self.columns)
            before = stored.count() if self._rows is not None else None
            self._overwrite(dedup_metrics(union_metrics(stored, new)))
            if self.boards:
                self.boards.update(new, self.read())
            if before is not None:
                self._rows += self.read_slots(slots).count() - before
        finally:
            if dates is None:
                new.unpersist()

    def load(self, history: DataFrame) -> None:
        """Upserts a whole history; into a new store it is a plain write."""
        if self.exists():
            self.upsert(history)
            return
        self._append(dedup_metrics(history.select(*self.columns)))
        if self.boards:
            self.boards.update(self.read(), self.read())
        self._rows = None

    def since(self, cutoff: datetime) -> DataFrame:
        """Rows of snapshots at or after ``cutoff``; only those dates are read."""
        recent = self.read_slots([s for s in self.slots() if s[0] >= cutoff.date()])
        return recent.where(F.col("snapshot_ts") >= naive_literal(cutoff)).select(*self.columns)

    def deduplicate(self) -> None:
        """Rewrites every date so the stored table holds one row per key."""
        self._overwrite(dedup_metrics(self.read()))
        self._rows = None
