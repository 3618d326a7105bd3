"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from fleetpulse.functions.numbers import (
    strict_double, truncate_to_long, round_half_even_1, round_like_python_1, pct_one_decimal,
)
from fleetpulse.functions.times import (
    parse_capture_time, parse_gps_time, minutes_between, whole_minutes_between,
    hours_ago,
)
from fleetpulse.functions.labels import (
    label_id_name, label_short, label_long, label_to_id, state_color, hour_text,
)

__all__ = [
    "strict_double", "truncate_to_long", "round_half_even_1", "round_like_python_1",
    "pct_one_decimal", "parse_capture_time", "parse_gps_time", "minutes_between",
    "whole_minutes_between", "hours_ago", "label_id_name", "label_short", "label_long",
    "label_to_id", "state_color", "hour_text",
]
