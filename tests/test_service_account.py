"""The stored account of daily service, and the street jobs, on small invented tracks."""

from datetime import date

import pytest

from fleetpulse.operators import service, streets
from fleetpulse.operators.tracks import vehicle_trips
from fleetpulse.sources.accounts import ServiceAccount
from tests.builders import ts

REPORT = "vehicle_id string, gps_ts timestamp_ntz, carrier_id bigint, route string, direction string, lat double, lon double, " \
    "speed double, ingest_key string, pos int, block int"


def _reports(spark, *rows):
    """rows: (ingest_key, vehicle, time, route[, lat, lon, speed])."""
    full = [(r[1], ts(r[2]), 7, r[3], "I", *(r[4:7] if len(r) > 4 else (-33.4, -70.6, 9.0)), r[0], 0, 0) for r in rows]
    return spark.createDataFrame(full, REPORT)


# In order of arrival: a trip of 1 March, one of 2 March, the late point that joins them
# over midnight, and a late correction that gives the joining point another route.
BATCHES = [
    [("k1", "A", "2024-03-01 23:00:00", "R1"), ("k1", "B", "2024-03-02 12:00:00", "R1")],
    [("k2", "A", "2024-03-02 00:30:00", "R1", -33.5, -70.6, 9.0), ("k2", " ", "2024-03-04 08:00:00", "")],
    [("k3", "A", "2024-03-01 23:50:00", "R1")],
    [("k4", "A", "2024-03-01 23:50:00", "R2"), ("k4", "B", "2024-03-02 12:00:00", "R1")],
]


@pytest.mark.parametrize("landed", [3, 4])
def test_late_captures_join_and_split_trips_of_days_already_written(spark, scratch, landed):
    account = ServiceAccount(spark, scratch)
    rows = []
    for batch in BATCHES[:landed]:
        account.add(_reports(spark, *batch))
        rows += batch
    account.add(_reports(spark, *BATCHES[landed - 1]))  # the same batch once more
    at_once = ServiceAccount(spark, f"{scratch}/at-once")
    at_once.add(_reports(spark, *rows))
    columns = ["day", "carrier_id", "route", "trips", "vehicles", "hours"]
    got = sorted(tuple(r) for r in account.read().select(*columns).collect())
    assert got == sorted(tuple(r) for r in at_once.read().select(*columns).collect())
    first, second = date(2024, 3, 1), date(2024, 3, 2)
    apart = [(first, 7, "R1", 1, 1, 0.0), (first, 7, "R2", 1, 1, 0.0), (second, 7, "R1", 2, 2, 0.0)]
    joined = [(first, 7, "R1", 1, 1, 1.5), (second, 7, "R1", 1, 1, 0.0)]
    assert got == (joined if landed == 3 else apart) + [(date(2024, 3, 4), 7, "", 1, 1, 0.0)]


def test_a_day_whose_only_trip_moves_to_the_day_before_ends_empty(spark, scratch):
    account = ServiceAccount(spark, scratch)
    account.add(_reports(spark))
    assert account.read().count() == 0
    for key, time in (("k1", "2024-03-02 00:30:00"), ("k2", "2024-03-01 23:50:00")):
        account.add(_reports(spark, (key, "A", time, "R1")))
    assert [(r.day, r.trips) for r in account.read().collect()] == [(date(2024, 3, 1), 1)]


def test_squares_join_along_a_winding_chain(spark):
    chain = [(0, 0), (1, 1), (2, 0), (3, 1), (4, 2), (3, 3), (2, 4), (1, 5), (0, 6), (-1, 7), (-2, 8)]
    alone = [(9, 9), (-5, -5)]
    found = streets.touching_squares(spark.createDataFrame(chain + alone, "cell_lat bigint, cell_lon bigint")).collect()
    assert {(r.cell_lat, r.cell_lon): tuple(r.place) for r in found} == {c: (-2, 8) for c in chain} | {c: c for c in alone}


def test_depots_need_two_vehicles_that_stand(spark):
    here, there = (10.0005, 20.0005), (11.0005, 20.0005)
    rows = [("k", v, f"2024-03-01 08:0{i}:00", "R1", *at, speed) for i, (v, at, speed) in enumerate([
        ("A", here, 0.0), ("B", here, 0.0), ("C", here, 9.0), ("C", here, None), ("A", there, 0.0), ("A ", there, 0.0)])]
    (depot,) = streets.find_depots(_reports(spark, *rows)).collect()
    assert (depot.cell_lat, depot.cell_lon, depot.squares, depot.points, depot.vehicles) == (10000, 20000, 1, 2, 2)


def test_points_are_off_route_where_no_other_vehicle_drives(spark):
    rows = [("k", "A", "2024-03-01 08:00:00", "R1", 10.001, 20.001, 9.0), ("k", "A", "2024-03-01 08:01:00", "R1", 10.1, 20.001, 9.0),
            ("k", "A ", "2024-03-01 08:01:00", "R1", 10.1, 20.001, 9.0), ("k", "B", "2024-03-01 09:00:00", "R1", 10.006, 20.001, 9.0),
            ("k", "C", "2024-03-01 09:00:00", "R2", 10.1, 20.001, 9.0), ("k", "D", "2024-03-01 09:00:00", "", 10.1, 20.001, 9.0)]
    found = streets.route_deviations(_reports(spark, *rows)).collect()
    assert {r.vehicle_id: (r.points, r.off_points, r.peers) for r in found} == {
        "A": (2, 1, 1), "A ": (1, 1, 1), "B": (1, 0, 1), "C": (1, 1, 0)}


def test_forecast_uses_earlier_days_only_and_follows_the_recent_level(spark):
    def metrics(today):
        rows = [(ts(f"2024-02-{d:02d} {h:02d}:00:00"), 7, "carrier", None, n * (2 if d == 28 else 1), 0, 0, 0.0, "k")
                for d in range(1, 29, 3) for h, n in ((8, 10), (9, 20))]
        rows.append((ts("2024-03-01 08:00:00"), 7, "carrier", None, today, 0, 0, 0.0, "k"))
        rows.append((ts("2024-03-01 08:00:00"), 8, "carrier", None, today, 0, 0, 0.0, "k"))
        return spark.createDataFrame(rows, "snapshot_ts timestamp_ntz, carrier_id bigint, level string, route string, total bigint, "
                                           "moving bigint, not_moving bigint, pct_moving double, ingest_key string")
    one, other = ({r.hour: r for r in service.forecast_fleet(metrics(n)).collect()} for n in (5, 500))
    assert len(one) == 24 and {h: r.forecast for h, r in one.items()} == {h: r.forecast for h, r in other.items()}
    assert one[8].usual == 11 and one[8].forecast > 11 and one[8].actual == 5 and other[8].actual == 500
    assert one[3].usual is None and one[3].actual is None and one[8].forecast < one[3].forecast < one[9].forecast


def test_daily_service_has_no_speed_without_hours(spark):
    (row,) = service.daily_service(vehicle_trips(_reports(spark, ("k", "A", "2024-03-01 08:00:00", "R1")))).collect()
    assert (row.trips, row.km, row.hours, row.speed_kmh) == (1, 0.0, 0.0, None)
