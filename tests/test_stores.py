"""Detail and metric stores: round trips, replay, retention and upserts."""

import json
import os
from datetime import datetime, timedelta

from fleetpulse.operators.rollup import snapshot_metrics
from fleetpulse.sources.stores import DetailStore, MetricStore
from fleetpulse.sources.tables import read_carriers_json
from fleetpulse.sources.writers import write_carriers_json
from tests.builders import SMALL_FLEET, observations, ts

T0 = datetime(2024, 3, 1, 7, 0)


def test_detail_append_replay_and_retention(spark, scratch):
    store = DetailStore(spark, f"{scratch}/detail")
    first = observations(spark, SMALL_FLEET)
    assert store.append(first) is True
    assert store.rows == 8 and store.read().count() == 8
    store.append(first)  # replaying the same batch adds nothing
    assert store.read().count() == 8
    assert store.append(first.limit(0)) is False
    # A snapshot 168 hours after 07:00 expires the 06:50 row only.
    week = observations(spark, [(T0 + timedelta(hours=168), "V9", 1, "A", "moving", "k-week", 0)])
    store.append(week)
    kept = sorted((r.snapshot_ts, r.vehicle_id) for r in store.read().collect())
    assert len(kept) == 8 and (datetime(2024, 3, 1, 6, 50), "V1") not in kept
    # A later snapshot expires the whole first date, whose partition is dropped.
    store.append(observations(spark, [(T0 + timedelta(hours=200), "V9", 1, "A", "moving", "k-late", 0)]))
    assert [(d.isoformat(), h) for d, h in store.slots()] == [("2024-03-08", 7), ("2024-03-09", 15)]
    assert not any(f for f in os.listdir(f"{store.path}/snapshot_date=2024-03-01"))
    assert store.read().count() == 2 and store.rows == 2


def test_detail_skips_rows_beyond_retention(spark, scratch):
    store = DetailStore(spark, f"{scratch}/detail")
    store.append(observations(spark, [(T0 + timedelta(hours=400), "V1", 1, "A", "moving", "k1", 0)]))
    store.append(observations(spark, SMALL_FLEET))  # a late envelope older than the retention
    assert store.read().count() == 1


def test_metric_upsert_is_idempotent(spark, scratch):
    store = MetricStore(spark, f"{scratch}/metrics")
    metrics = snapshot_metrics(observations(spark, SMALL_FLEET))
    store.load(metrics)
    assert store.rows == 11
    store.upsert(metrics)
    assert store.read().count() == 11 and store.rows == 11
    redelivered = snapshot_metrics(observations(spark, [
        (datetime(2024, 3, 1, 8), "V1", 1, "A", "moving", "z-again", 0)]))
    store.upsert(redelivered)
    rows = {(r.level, r.carrier_id, r.route, r.snapshot_ts.hour): (r.total, r.ingest_key) for r in store.read().collect()}
    assert rows[("carrier", 1, None, 8)] == (1, "z-again")
    assert rows[("route", 1, "B", 8)][1] != "z-again"
    assert store.rows == store.read().count() == 11


def test_dedup_in_place(spark, scratch):
    store = MetricStore(spark, f"{scratch}/history")
    metrics = snapshot_metrics(observations(spark, SMALL_FLEET))
    store._append(metrics.unionByName(metrics))
    assert store.count() == 22
    store.deduplicate()
    assert store.read().count() == 11


def test_carrier_json_round_trip(spark, scratch):
    names = spark.createDataFrame([(10, "Vía Ñandú"), (2, "Alpha "), (3, "")], "carrier_id bigint, name string")
    path = f"{scratch}/carriers"
    write_carriers_json(names, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert json.loads(text) == {"2": "Alpha ", "3": "", "10": "Vía Ñandú"}
    assert "Ñ" in text
    back = {r.carrier_id: r.name for r in read_carriers_json(spark, path).collect()}
    assert back == {2: "Alpha ", 3: "", 10: "Vía Ñandú"}
    assert read_carriers_json(spark, f"{scratch}/missing").count() == 0


def test_carrier_json_with_odd_keys(spark, scratch):
    # An invented dimension file: a non-integer key, a null name and accented text.
    path = f"{scratch}/odd.json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"4": "Ruta Ñandú ", "x": "Skipped", "27": null, "7": "Siete"}')
    got = {r.carrier_id: r.name for r in read_carriers_json(spark, path).collect()}
    assert got == {4: "Ruta Ñandú ", 27: None, 7: "Siete"}


def test_hour_of_expired_rows_only_disappears(spark, scratch):
    store = DetailStore(spark, f"{scratch}/detail")
    store.append(observations(spark, [(T0, "V1", 1, "A", "moving", "k1", 0)]))
    store.append(observations(spark, [(T0 + timedelta(hours=168, minutes=10), "V2", 1, "A", "moving", "k2", 0)]))
    assert [r.vehicle_id for r in store.read().collect()] == ["V2"]


def test_replay_completes_a_partly_stored_envelope(spark, scratch):
    store = DetailStore(spark, f"{scratch}/detail")
    whole = observations(spark, [(T0, f"V{k}", 1, "A", "moving", "k1", k) for k in range(3)])
    store.append(whole.where("pos = 0"))
    store.append(whole)
    assert sorted(r.vehicle_id for r in store.read().collect()) == ["V0", "V1", "V2"]


def test_capture_log_follows_the_detail_table(spark, scratch):
    store = DetailStore(spark, f"{scratch}/detail")
    day = lambda d, h, key: (ts(f"2024-03-{d:02} {h:02}:10:00"), "V1", 1, "A", "moving", key, 0)
    for rows in ([day(1, 8, "a"), day(1, 9, "b")], [day(1, 8, "c")], [day(8, 8, "d")], [day(8, 9, "e")], [day(8, 8, "d")], [day(30, 1, "f")]):
        store.append(observations(spark, rows))
        held = {(r.ingest_key, r.snapshot_ts) for r in store.read().collect()}
        assert {(r.ingest_key, r.snapshot_ts) for r in store.captures.read().collect()} == held
        summary = store.coverage().first()
        times = [t for _, t in held]
        assert (summary.detail_rows, summary.oldest, summary.newest) == (len(held), min(times), max(times))
        assert store.newest() == max(times) and store.rows == len(held)


def test_append_uses_the_callers_copy_and_what_it_knows(spark, scratch, monkeypatch):
    store = DetailStore(spark, f"{scratch}/detail")
    store.append(observations(spark, SMALL_FLEET))
    batch = observations(spark, [(T0 + timedelta(hours=2), "V1", 1, "A", "moving", "k-next", 0)]).persist()

    def unneeded(*_):
        raise AssertionError("a second copy of the batch, or another listing of the table")

    with monkeypatch.context() as m:
        m.setattr(type(batch), "persist", unneeded)
        m.setattr(store, "slots", unneeded)
        store.append(batch)
        m.setattr(store, "_append", unneeded)
        try:
            store.append(batch)
        except AssertionError:
            pass
    batch.unpersist()
    assert store._known is None  # after a failure the table is listed again
    store.append(batch)
    assert store.rows == store.read().count() == 9
