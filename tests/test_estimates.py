"""Jobs without a SQL statement: checked against exact brute force or round trips."""

import json
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import audit, spans
from fleetpulse.operators.ordered import prefix_aggregate
from fleetpulse.plans import dashboard, detail, feed, history, inputs
from tests.builders import observations


@pytest.fixture(scope="module")
def obs_rows(spark, sf001):
    return inputs.observations(spark, sf001).select("snapshot_ts", "carrier_id", "vehicle_id", "speed_max").collect()


def test_approx_daily_vehicles_within_five_percent(spark, sf001, obs_rows):
    exact = defaultdict(set)
    for r in obs_rows:
        exact[(r.snapshot_ts.date(), r.carrier_id)].add(r.vehicle_id)
    got = {(r.day, r.carrier_id): r.vehicles_est for r in feed.approx_daily_vehicles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, plates in exact.items():
        assert abs(got[key] - len(plates)) <= 0.05 * len(plates), key


def test_speed_quantiles_rank_within_one_percent(spark, sf001, obs_rows):
    speeds = defaultdict(list)
    for r in obs_rows:
        speeds[r.carrier_id].append(r.speed_max)
    for r in feed.speed_quantiles(spark, sf001).collect():
        values = sorted(speeds[r.carrier_id])
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.carrier_id, q)


def test_heatmap_wide_round_trip(spark, sf001):
    long = {(r.carrier_id, r.hour_text): r.pct_moving_mean for r in history.hourly_heatmap(spark, sf001).collect()}
    wide = history.hourly_heatmap_wide(spark, sf001)
    back = {}
    for r in wide.collect():
        for col in wide.columns[2:]:
            if r[col] is not None:
                back[(r.carrier_id, col)] = r[col]
    assert back == long


def test_dashboard_views_hold_each_view(spark, sf001):
    views = defaultdict(list)
    for r in dashboard.dashboard_views(spark, sf001).collect():
        views[r.view].append(json.loads(r.row))
    assert len(views["carrier_board"]) == history.carrier_board(spark, sf001).count()
    assert len(views["route_board"]) == history.route_board(spark, sf001).count()
    assert len(views["position_map"]) == detail.position_map(spark, sf001).count()
    assert views["fleet_kpis"][0]["carriers"] == history.fleet_kpis(spark, sf001).collect()[0].carriers


def test_blank_plate_counts_as_a_vehicle(spark):
    rows = [(datetime(2024, 3, 1, 7), plate, 1, "A", "moving", "k", k) for k, plate in enumerate(["", "V1", "V2"])]
    assert [round(r.vehicles_est) for r in audit.approx_daily_vehicles(observations(spark, rows)).collect()] == [3]


@pytest.mark.parametrize("n", [5_000, 50_000])
def test_prefix_scan_in_order_finds_nothing_late(spark, scratch, n):
    path = f"{scratch}/ordered"
    spark.range(n, numPartitions=7).selectExpr("lpad(id, 9, '0') AS key", "id AS value", "repeat('x', 50) AS other").write.parquet(path)
    rows = prefix_aggregate(spark.read.parquet(path), "key", "value").collect()
    assert len(rows) == n and not [r for r in rows if r.prefix is not None and r.prefix > r.value]


def test_vehicles_by_span_within_five_percent(spark, sf001, scratch):
    obs = inputs.observations(spark, sf001)
    # Two batches that share days; the second is stored twice, as after a failure.
    half = F.xxhash64("ingest_key") % 2 == 0
    for batch, rows in (("a", obs.where(half)), ("b", obs.where(~half)), ("b", obs.where(~half))):
        spans.store_summaries(spans.summarise_vehicles(rows), f"{scratch}/summaries", batch)
    got = {(r.carrier_id, r.from_day, r.to_day): r for r in spans.vehicles_by_span(spans.read_summaries(spark, f"{scratch}/summaries")).collect()}
    days = defaultdict(lambda: defaultdict(list))
    for r in obs.select("carrier_id", F.to_date("snapshot_ts").alias("day"), "vehicle_id").collect():
        days[r.carrier_id][r.day].append(r.vehicle_id)
    want = {(c, a, b) for c, held in days.items() for a in held for b in held if a <= b}
    assert set(got) == want
    for (carrier, a, b), r in got.items():
        seen = [v for day, vehicles in days[carrier].items() if a <= day <= b for v in vehicles]
        assert r.observations == len(seen) and abs(r.vehicles_est - len(set(seen))) <= 0.05 * len(set(seen))
