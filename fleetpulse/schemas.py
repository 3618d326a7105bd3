"""Declared schemas of every table the library reads or writes."""

from pyspark.sql import types as T

# Landed feed envelope: one poll of the fleet.
ENVELOPE = T.StructType([
    T.StructField("ingest_key", T.StringType()),
    T.StructField("fecha_consulta", T.StringType()),
    T.StructField("posiciones", T.ArrayType(T.StringType())),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# Body of a landed JSON envelope file; ingest_key and landed_at come from the file.
ENVELOPE_BODY = T.StructType([
    T.StructField("fecha_consulta", T.StringType()),
    T.StructField("posiciones", T.ArrayType(T.StringType())),
])

# One accepted position string: a vehicle at a capture time.
OBSERVATION = T.StructType([
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("carrier_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed_current", T.DoubleType()),
    T.StructField("speed_max", T.DoubleType()),
    T.StructField("speed_min", T.DoubleType()),
    T.StructField("speed_avg", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("age_min", T.DoubleType()),
    T.StructField("ingest_key", T.StringType()),
    T.StructField("pos", T.IntegerType()),
])
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION.fields]

# How many rows of each landed capture the detail table holds.
CAPTURE = T.StructType([
    T.StructField("ingest_key", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
])

# Rollup of one snapshot at carrier or carrier-route level.
METRIC = T.StructType([
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("carrier_id", T.LongType()),
    T.StructField("level", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("moving", T.LongType()),
    T.StructField("not_moving", T.LongType()),
    T.StructField("pct_moving", T.DoubleType()),
    T.StructField("ingest_key", T.StringType()),
])
METRIC_COLUMNS = [f.name for f in METRIC.fields]
METRIC_KEY = ["snapshot_ts", "carrier_id", "level", "route"]

# Carrier dimension as stored: JSON object key (decimal text) and display name.
CARRIER_NAMES = T.StructType([
    T.StructField("carrier_key", T.StringType()),
    T.StructField("name", T.StringType()),
])

# Official route catalog rows, in workbook order.
ROUTE_CATALOG = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("servicio_deco", T.StringType()),
    T.StructField("cli_dsc", T.StringType()),
])

# Position strings that parsing drops, with the first rule they break.
REJECTED_POSITION = T.StructType([
    T.StructField("ingest_key", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])

LEVEL_CARRIER = "carrier"
LEVEL_ROUTE = "route"

STATE_MOVING = "moving"
STATE_DWELLING = "dwelling"
STATE_STOPPED = "stopped"
