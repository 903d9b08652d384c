"""Account graph: numbering, node statistics, features, layers and exposure on hand-made graphs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import graph as G

WIN = "seq long, account_id string, receiver_id string, amount double, is_fraud int"


def test_vertices_are_numbered_in_string_order(spark):
    w = spark.createDataFrame([(1, "C2", "C10", 1.0, 0), (2, "M1", "C2", 1.0, 0)], WIN)
    got = {r.account: r.node_id for r in G.vertices(w).collect()}
    assert got == {"C10": 0, "C2": 1, "M1": 2}


def test_node_statistics_and_weak_labels(spark):
    w = spark.createDataFrame([(1, "A", "B", 10.0, 0), (2, "A", "B", 20.0, 0), (3, "B", "C", 5.0, 1)], WIN)
    got = {r.account: (r.out_degree, r.in_degree, r.total_sent, r.total_received, r.label) for r in G.node_stats(w).collect()}
    assert got == {"A": (2, 0, 30.0, 0.0, 0), "B": (1, 2, 5.0, 30.0, 1), "C": (0, 1, 0.0, 5.0, 1)}


def test_self_loop_counts_on_both_sides(spark):
    w = spark.createDataFrame([(1, "A", "A", 3.0, 0)], WIN)
    (r,) = G.node_stats(w).collect()
    assert (r.out_degree, r.in_degree, r.total_sent, r.total_received) == (1, 1, 3.0, 3.0)


def test_constant_statistic_gives_zeros_not_nan(spark):
    stats = spark.createDataFrame([("A", 1, 1, 2.0, 2.0), ("B", 1, 1, 2.0, 2.0)],
                                  "account string, out_degree long, in_degree long, total_sent double, total_received double")
    feats = [r.features for r in G.standardized_features(stats).collect()]
    assert feats == [[0.0, 0.0, 0.0, 0.0]] * 2


def test_population_deviation_and_null_for_impossible_values(spark):
    stats = spark.createDataFrame([("A", 0, 1, 0.0, -5.0), ("B", 3, 1, 1.0, 1.0), ("C", 8, 1, 3.0, 3.0)],
                                  "account string, out_degree long, in_degree long, total_sent double, total_received double")
    got = {r.account: r.features for r in G.standardized_features(stats).collect()}
    logs = np.log1p([0, 3, 8])
    z = (logs - logs.mean()) / logs.std()
    assert np.allclose([got[a][0] for a in "ABC"], z)
    assert got["A"][3] is None
    assert abs(got["B"][3] + got["C"][3]) < 1e-12


def dense_layer(x, edges, a, b, c, relu):
    n = len(x)
    out = []
    for v in range(n):
        srcs = [u for (u, d) in edges if d == v]
        m = np.mean([x[u] for u in srcs], axis=0) if srcs else np.zeros(len(x[0]))
        h = np.array(a) @ m + np.array(b) + np.array(c) @ x[v]
        out.append(np.maximum(h, 0) if relu else h)
    return np.array(out)


def test_mean_layer_matches_dense_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6, 4))
    edges = [(0, 1), (0, 1), (2, 1), (3, 3), (4, 5), (1, 5), (5, 0)]  # parallel edge, self-loop, vertex 2 and 4 unreached
    vecs = spark.createDataFrame([(i, *map(float, x[i])) for i in range(6)], "node_id long, v0 double, v1 double, v2 double, v3 double")
    e = spark.createDataFrame([(k, u, v) for k, (u, v) in enumerate(edges)], "edge_id long, src long, dst long")
    a, b, c = G.stand_in_layer(1, 4, 4)
    h = G.mean_layer(vecs, e, a, b, c, relu=True)
    got = np.array([[r[f"v{i}"] for i in range(4)] for r in h.orderBy("node_id").collect()])
    exp = dense_layer(x, edges, a, b, c, True)
    assert np.allclose(got, exp)
    a2, b2, c2 = G.stand_in_layer(2, 4, 4)
    z = G.mean_layer(h, e, a2, b2, c2, relu=False)
    gotz = np.array([[r[f"v{i}"] for i in range(4)] for r in z.orderBy("node_id").collect()])
    assert np.allclose(gotz, dense_layer(exp, edges, a2, b2, c2, False))
    # A vertex without in-edges gets the root term and bias only.
    assert np.allclose(got[2], np.maximum(np.array(c) @ x[2] + np.array(b), 0))


def test_sampling_respects_caps_and_seed(spark):
    edges = [(k, k % 40, 0 if k < 100 else 1 + k % 3) for k in range(130)]
    e = spark.createDataFrame(edges, "edge_id long, src long, dst long")
    s1 = G.sample_neighbors(e, (15, 10), seed=1)
    per = {(r.seed_node, r.hop): r["count"] for r in s1.groupBy("seed_node", "hop").count().collect()}
    assert per[(0, 1)] == 15 and all(v <= 15 * 10 for (_, hop), v in per.items() if hop == 2)
    again = sorted(tuple(r) for r in G.sample_neighbors(e, (15, 10), seed=1).collect())
    assert sorted(tuple(r) for r in s1.collect()) == again
    full = G.sample_neighbors(e, (1000, 1000), seed=1).filter(F.col("hop") == 1).count()
    assert full == 130


def test_both_ends_of_a_fraud_edge_are_labelled(spark):
    w = spark.createDataFrame(
        [(1, "F1", "U", 1.0, 1), (2, "F1", "U", 1.0, 0), (3, "U", "V", 1.0, 0), (4, "F1", "V", 1.0, 0), (5, "V", "V", 1.0, 0)], WIN
    )
    assert {r.account: r.label for r in G.node_stats(w).collect()} == {"F1": 1, "U": 1, "V": 0}


@pytest.mark.parametrize("hub_senders", [0, 2, 256])
def test_exposure_counts_distinct_fraud_accounts(spark, hub_senders):
    """Bitmaps of busy accounts, lists of the others, and both below one receiver give the same counts."""
    rng = np.random.default_rng(6)
    rows = [(i, f"A{a}", f"A{b}", 1.0, int(rng.random() < 0.08)) for i, (a, b) in enumerate(rng.integers(0, 40, size=(150, 2)) // [1, 2])]
    edges = {(u, v) for _, u, v, _, _ in rows}
    fraud = {a for _, u, v, _, f in rows if f for a in (u, v)}
    expected = {}
    for v in {a for e in edges for a in e}:
        before = {u for u, w in edges if w == v}
        expected[v] = (len(before & fraud - {v}), len({w for w, u in edges if u in before and w in fraud} - {v}))
    got = G.fraud_exposure(spark.createDataFrame(rows, WIN), hub_senders).collect()
    assert {r["account"]: (r["direct"], r["indirect"]) for r in got} == expected and len(got) == len(expected)
