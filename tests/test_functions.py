"""Column functions against plain-Python statements of the same rules."""

import math
import re
from datetime import datetime

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import pct_one_decimal, strict_double
from fleetpulse.functions.times import minutes_between, parse_capture_time, parse_gps_time, whole_minutes_between

# A plain finite decimal with the white space Java's \s allows at either end.
DECIMAL = re.compile(r"[ \t\n\x0b\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0b\f\r]*")


def _expected(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE \tdxnaif_,", max_size=8), min_size=1, max_size=60))
def test_strict_double_matches_the_decimal_pattern(spark, texts):
    texts = texts + ["1e999", "-1e-999", " 12.5 ", "5d", "nan", "inf", "0x1p3", "1_0", "", ".", "+.5e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_double(F.col("t"))).collect()]
    assert got == [_expected(t) for t in texts]


def test_time_parsing(spark):
    rows = [("20250303001000", "1-3-2025 7:5:0"), ("20250229000000", "29-02-2024 23:59:59"),
            ("2025030300100", "01-03-2025 07:05"), (None, "2025-03-01 07:05:00"), ("20251231236000", "32-1-2025 0:0:0")]
    df = spark.createDataFrame(rows, "c string, g string")
    got = [(r[0], r[1]) for r in df.select(parse_capture_time(F.col("c")), parse_gps_time(F.col("g"))).collect()]
    assert got == [(datetime(2025, 3, 3, 0, 10), datetime(2025, 3, 1, 7, 5)), (None, datetime(2024, 2, 29, 23, 59, 59)),
                   (None, None), (None, None), (None, None)]


def test_differences_are_exact_and_truncate_toward_zero(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 3, 0, 0), datetime(2025, 3, 3, 1, 29, 59, 999000)),
                                (datetime(2025, 3, 3, 1, 30), datetime(2025, 3, 3, 0, 0, 30))], "a timestamp_ntz, b timestamp_ntz")
    got = df.select(whole_minutes_between(F.col("a"), F.col("b")), minutes_between(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [89, -89]
    assert got[1][1] == -89.5


def test_percentage_rounds_half_even_after_scaling(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (3, 8), (0, 5), (5, 5)], "m long, t long")
    got = [r[0] for r in df.select(pct_one_decimal(F.col("m"), F.col("t"))).collect()]
    assert got == [33.3, 66.7, 12.5, 37.5, 0.0, 100.0]
