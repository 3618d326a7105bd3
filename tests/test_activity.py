"""Sweep-based rolling activity and the parallel prefix scan, against brute force."""

import random
from datetime import datetime, timedelta
from fleetpulse.operators.audit import capture_gaps, late_envelopes
from fleetpulse.operators.ordered import prefix_aggregate
from tests.builders import envelopes, observations

T0 = datetime(2024, 3, 1, 6, 0)


def _brute_rolling(rows, hours=1):
    anchors = sorted({r[0] for r in rows})
    out = {}
    for a in anchors:
        lo = a - timedelta(hours=hours)
        seen, moved = {}, {}
        for ts, v, c, _, state in rows:
            if lo <= ts <= a:
                seen.setdefault(c, set()).add(v)
                if state == "moving":
                    moved.setdefault(c, set()).add(v)
        for c, vs in seen.items():
            out[(a, c)] = (len(vs), len(moved.get(c, ())))
    return out


def _random_fleet(seed, n=300):
    rnd = random.Random(seed)
    # Capture times on an irregular grid, with exact 1-hour gaps and repeats.
    minutes = sorted(rnd.choice([0, 10, 20, 30, 60, 70, 75, 130, 131, 190, 250, 251, 310]) + 360 * rnd.randint(0, 2)
                     for _ in range(n))
    rows = []
    for m in minutes:
        rows.append((T0 + timedelta(minutes=m), rnd.choice(["V1", "V2", "V3", " V1", ""]), rnd.choice([1, 2, 3]),
                     "R", rnd.choice(["moving", "stopped", "dwelling"])))
    return rows


def test_prefix_aggregate_matches_brute_force(spark):
    rnd = random.Random(7)
    data = [(f"k{i:04d}", rnd.randint(-50, 50)) for i in range(500)]
    rnd.shuffle(data)
    df = spark.createDataFrame(data, "k string, v int")
    keys = sorted(data)
    for how, inclusive in (("max", False), ("max", True), ("sum", True), ("min", False)):
        got = {r.k: r.prefix for r in prefix_aggregate(df, "k", "v", how, inclusive).collect()}
        for i, (k, _) in enumerate(keys):
            window = [v for _, v in keys[: i + 1 if inclusive else i]]
            want = None if not window else {"max": max, "sum": sum, "min": min}[how](window)
            assert got[k] == want, (how, inclusive, k)


def test_late_envelopes_and_gaps(spark):
    land = datetime(2024, 3, 2)
    env = envelopes(spark, [
        ("k1", "20240301080000", [], land), ("k2", "20240301081000", [], land),
        ("k3", "20240301075000", [], land), ("k4", None, [], land), ("k5", "20240220080000", [], land),
    ])
    got = {r.ingest_key: (r.behind_min, r.expired) for r in late_envelopes(env).collect()}
    assert got == {"k3": (20, False), "k5": (10 * 24 * 60 + 10, True)}
    rows = [(T0 + timedelta(minutes=m), "V1", 1, "A", "moving") for m in (0, 10, 10, 25, 35, 95)]
    gaps = [(r.gap_min) for r in capture_gaps(observations(spark, rows)).orderBy("from_ts").collect()]
    assert gaps == [15.0, 60.0]
