"""Property: counting row combinations from per-key counts equals counting the plain join."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators import count_pairs

keys = st.integers(min_value=1, max_value=4)
labels = st.sampled_from(["a", "b", None])
weights = st.one_of(st.none(), st.integers(min_value=-3, max_value=5))
side = st.lists(st.tuples(keys, labels, weights), min_size=0, max_size=25)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=side, right=side)
def test_count_pairs_equals_plain_join(spark, left, right):
    schema = "k int, label string, w int"
    a = spark.createDataFrame(left, schema).select("k", "label")
    b = spark.createDataFrame(right, schema).select("k", F.col("w"))
    got = count_pairs([a, b], on=["k"], by=["label"], weights={1: F.col("w")})
    plain = a.join(b, "k").groupBy("label").agg(F.sum("w").cast("long").alias("n"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    counted = count_pairs([a, b], on=["k"], by=["label"])
    plain_counted = a.join(b, "k").groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, counted.collect()), key=repr) == sorted(map(tuple, plain_counted.collect()), key=repr)
