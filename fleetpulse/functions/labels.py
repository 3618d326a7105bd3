"""Display labels for carriers, states and hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.schemas import STATE_DWELLING, STATE_MOVING, STATE_STOPPED

# Placeholders used when a carrier has no display name.
UNKNOWN_NAME = "Unknown"
SHORT_PREFIX = "Op "
LONG_PREFIX = "Carrier "

# Map colour of each motion state: moving green, dwelling orange, stopped red.
STATE_COLORS = {
    STATE_MOVING: "#2ecc71",
    STATE_DWELLING: "#f39c12",
    STATE_STOPPED: "#e74c3c",
}


def label_id_name(carrier_id: Column, name: Column) -> Column:
    """``"{id} - {name}"``, with ``Unknown`` for a missing name."""
    return F.concat(carrier_id.cast("string"), F.lit(" - "), F.coalesce(name, F.lit(UNKNOWN_NAME)))


def label_to_id(label: Column) -> Column:
    """The carrier id of an ``"{id} - {name}"`` label (null when not one)."""
    return F.split_part(label, F.lit(" - "), F.lit(1)).try_cast("bigint")


def label_short(carrier_id: Column, name: Column) -> Column:
    """The name, or ``"Op {id}"`` when it is missing."""
    return F.coalesce(name, F.concat(F.lit(SHORT_PREFIX), carrier_id.cast("string")))


def label_long(carrier_id: Column, name: Column) -> Column:
    """The name, or ``"Carrier {id}"`` when it is missing."""
    return F.coalesce(name, F.concat(F.lit(LONG_PREFIX), carrier_id.cast("string")))


def state_color(state: Column) -> Column:
    """Map colour of a motion state."""
    pairs = []
    for key, value in STATE_COLORS.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), state)


def hour_text(hour: Column) -> Column:
    """Hour of day as ``HH:00``."""
    return F.format_string("%02d:00", hour)
