"""Tracks, trips and spacing on small invented feeds."""

from fleetpulse.operators import tracks
from fleetpulse.operators.parsing import classify_positions, parse_positions
from tests.builders import block, envelopes, ts


def _tracks(spark, *rows):
    return tracks.vehicle_tracks(classify_positions(envelopes(spark, [(*r, None) for r in rows])))


def test_every_valid_block_gives_a_point_and_the_last_report_wins(spark):
    first = ";".join([block("9", "01-03-2024 07:58:00"), block("x", "01-03-2024 05:00:00"), block("7", "never"),
                      "01-03-2024 04:00:00;P;-33.5;-70.5"])
    again = ";".join([block("9", "01-03-2024 08:08:00"), block("30", "01-03-2024 07:58:00", lat="-33.41")])
    off = block("9", "01-03-2024 08:09:00", lat="91")
    found = _tracks(spark, ("k1", "20240301080000", [first]), ("k2", "20240301081000", [again, off]))
    assert {(r.gps_ts, r.lat, r.speed) for r in found.collect()} == {
        (ts("2024-03-01 04:00:00"), -33.5, None), (ts("2024-03-01 05:00:00"), -33.4, None),
        (ts("2024-03-01 07:58:00"), -33.41, 30.0), (ts("2024-03-01 08:08:00"), -33.4, 9.0)}


def test_trips_cross_clock_hours_and_end_after_a_long_pause_or_a_new_route(spark):
    # One minute before and after the hour, exactly an hour later, then a second more than an hour later.
    times = ["07:59:00", "08:01:00", "09:01:00", "10:01:01"]
    rows = [(f"k{i}", f"20240301{t.replace(':', '')}", [block("9", f"01-03-2024 {t}")]) for i, t in enumerate(times)]
    rows.append(("k8", "20240301100200", [block("9", "01-03-2024 10:02:00", route="R2")]))
    trips = tracks.vehicle_trips(_tracks(spark, *rows)).orderBy("start_ts").collect()
    assert [(r.points, r.route, r.end_ts) for r in trips] == [
        (3, "R1", ts("2024-03-01 09:01:00")), (1, "R1", ts("2024-03-01 10:01:01")), (1, "R2", ts("2024-03-01 10:02:00"))]
    assert {r.km for r in trips} == {0.0}


def test_spacing_counts_a_plate_once_and_leaves_out_lone_vehicles(spark):
    at = "01-03-2024 07:58:00"
    strings = [block(t=at, plate="A", lat="10"), block(t=at, plate="A", lat="0"), block(t=at, plate="B", lat="1"),
               block(t=at, plate="C", lat="3"), block(t=at, plate="D", route="R2"), block(t=at, plate="E", route=""),
               block(t=at, plate="F", route="")]
    (row,) = tracks.route_spacing(parse_positions(envelopes(spark, [("k", "20240301080000", strings, None)]))).collect()
    degree = 6371 * 3.141592653589793 / 180
    assert row.vehicles == 3 and abs(row.closest_km - degree) < 1e-6 and abs(row.nearest_mean_km - degree * 4 / 3) < 1e-6
