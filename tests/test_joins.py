"""Per-key joins give the same rows broadcast or salted."""

from __future__ import annotations

from collections import Counter

from tierflow.operators.joins import join_per_key


def test_salted_join_equals_broadcast_join(spark):
    # Made-up detail rows: one hot key holding most rows, repeated rows, a key without statistics.
    detail = spark.createDataFrame(
        [("hot", i % 7) for i in range(500)] + [("cold", 1), ("cold", 1), ("lonely", 3)], "k string, v long"
    )
    per_key = spark.createDataFrame([("hot", 10.0), ("cold", 20.0)], "k string, mean double")
    broadcast = join_per_key(detail, per_key, ["k"])
    salted = join_per_key(detail, per_key, ["k"], max_broadcast_rows=0, salts=4)
    assert Counter(map(tuple, broadcast.collect())) == Counter(map(tuple, salted.collect()))
    assert salted.count() == 502
    left = join_per_key(detail, per_key, ["k"], how="left", max_broadcast_rows=0, salts=4)
    assert left.where("mean IS NULL").count() == 1
