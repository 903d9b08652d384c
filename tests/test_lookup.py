"""Lookup joins give the same rows whether the lookup side is broadcast, shuffled or salted."""
from txnrisk.operators.lookup import hot_keys, lookup_join


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_salted_join_equals_plain_join(spark):
    left = [(i, "HOT" if i % 3 else f"K{i % 50}", float(i)) for i in range(3000)] + [(9000, None, 1.0)]
    right = [("HOT", 1.5)] + [(f"K{i}", float(i)) for i in range(0, 50, 2)]
    ldf = spark.createDataFrame(left, "seq long, key string, v double")
    rdf = spark.createDataFrame(right, "key string, w double")
    assert hot_keys(ldf, ["key"]) == [("HOT",)]
    expected = rows(ldf.join(rdf, "key", "left"))
    for max_bytes in (10_000, 0):
        assert rows(lookup_join(ldf, rdf, "key", "left", max_bytes=max_bytes)) == expected
    assert rows(lookup_join(ldf, rdf, "key", "inner", max_bytes=0)) == rows(ldf.join(rdf, "key", "inner"))
