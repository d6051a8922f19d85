"""Properties: results do not depend on partitioning; amounts follow the number rule."""

import re
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import parse_float32
from ledgerlake.operators import analytics, keyed
from test_keyed import WRITES_DDL, random_writes

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_amount(text):
    """The number rule in plain Python: strip, match, round to a 32-bit float."""
    if text is None:
        return None
    stripped = text.strip(" \t\n\x0b\f\r")
    if not NUMBER.fullmatch(stripped):
        return None
    value = float(stripped)
    if abs(value) > 3.4028235677973366e38:
        return float("inf") if value > 0 else float("-inf")
    return struct.unpack("f", struct.pack("f", value))[0]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE $,\t", max_size=8), min_size=40, max_size=40))
def test_amount_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_float32(F.col("t")).alias("v")).collect()}
    for i, text in enumerate(texts):
        want = python_amount(text)
        if want is None:
            assert got[i] is None, repr(text)
        else:
            # Spark rounds the text to 32 bits directly, Python through a double first;
            # the two agree except for rare double-rounding cases one ulp apart.
            # Texts beyond the 32-bit range read as infinity on both sides.
            assert got[i] == want or abs(got[i] - want) <= abs(want) * 1.2e-7, repr(text)


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_ignore_partitioning(spark, partitions):
    df = spark.createDataFrame(random_writes(), WRITES_DDL)
    shuffled = df.repartition(partitions)
    for op in (keyed.change_feed, keyed.current_documents, keyed.document_write_history):
        a = sorted(map(repr, (tuple(r) for r in op(df).drop("entities").collect())))
        b = sorted(map(repr, (tuple(r) for r in op(shuffled).drop("entities").collect())))
        assert a == b, op.__name__
    def summary(frame):
        rows = analytics.category_summary(analytics.spend_amount(frame)).collect()
        return sorted(((r.category, r.transaction_count, round(r.average_spend, 9)) for r in rows), key=repr)

    assert summary(df) == summary(shuffled)
