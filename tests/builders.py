"""Small hand-built inputs for the tests (all values are invented)."""

from datetime import datetime

from pyspark.sql import SparkSession

from fleetpulse.schemas import ENVELOPE, OBSERVATION


def block(speed="9", t="01-03-2024 07:58:00", carrier="7", lat="-33.40", route="R1", plate="AA01"):
    """One 12-field transmission block of a position string."""
    return f"{t};{plate};{lat};-70.60;{speed};x;{carrier};{route};I;x;x;x"


def blocks(*speeds, **kw):
    return ";".join(block(s, **kw) for s in speeds)


def envelopes(spark: SparkSession, rows):
    """rows: (ingest_key, fecha_consulta, [position strings], landed_at or None)."""
    return spark.createDataFrame(rows, ENVELOPE)


def observations(spark: SparkSession, rows):
    """rows: (snapshot_ts, vehicle_id, carrier_id, route, state[, ingest_key, pos])."""
    full = []
    for i, r in enumerate(rows):
        ts, vehicle, carrier, route, state = r[:5]
        key = r[5] if len(r) > 5 else ts.strftime("k%Y%m%d%H%M%S")
        pos = r[6] if len(r) > 6 else i
        speed = 10.0 if state == "moving" else (2.0 if state == "dwelling" else 0.0)
        full.append((ts, vehicle, carrier, route, "I", -33.4, -70.6, speed, speed, speed, speed, state, 1.0, key, pos))
    return spark.createDataFrame(full, OBSERVATION)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


# The small fleet: observations on 2024-03-01 in arrival order.
SMALL_FLEET = [
    (ts("2024-03-01 06:50:00"), "V1", 1, "A", "moving"),
    (ts("2024-03-01 07:00:00"), "V2", 1, "A", "moving"),
    (ts("2024-03-01 07:00:00"), "V3", 2, "B", "stopped"),
    (ts("2024-03-01 08:00:00"), "V1", 1, "A", "stopped"),
    (ts("2024-03-01 08:00:00"), "V2", 1, "A", "dwelling"),
    (ts("2024-03-01 08:00:00"), "V4", 1, "B", "moving"),
    (ts("2024-03-01 08:00:00"), "V5", 2, "B", "moving"),
    (ts("2024-03-01 08:00:00"), "V5", 2, "B", "stopped"),
]
