"""The graph network: gradients against finite differences, neighbourhood rows, mini-batches and a falling loss."""

import numpy as np
import pyarrow as pa

from txnrisk.operators import sage as S
from txnrisk.plans import graph as PG


def batch(rng, b=5):
    return S.Batch(rng.normal(size=(b, 4)), rng.normal(size=(b, 3, 4)), (rng.random((b, 3)) > 0.3).astype(float),
                   rng.normal(size=(b, 3, 4)), (rng.random(b) > 0.5).astype(float))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = S.init_params(3, 4, 8, 6)
    bt = batch(rng)
    _, g = S.loss_and_grads(p, bt, 3.0)
    for k in p:
        for idx in np.ndindex(p[k].shape):
            q = {kk: vv.copy() for kk, vv in p.items()}
            q[k][idx] += 1e-6
            lp, _ = S.loss_and_grads(q, bt, 3.0)
            q[k][idx] -= 2e-6
            lm, _ = S.loss_and_grads(q, bt, 3.0)
            assert abs((lp - lm) / 2e-6 - g[k][idx]) < 1e-6


def test_adam_lowers_the_loss():
    rng = np.random.default_rng(1)
    p = S.init_params(1)
    bt = batch(rng, 64)
    bt.y = (bt.xv[:, 0] > 0).astype(float)
    m = {k: np.zeros_like(v) for k, v in p.items()}
    v = {k: np.zeros_like(x) for k, x in p.items()}
    first, _ = S.loss_and_grads(p, bt, 1.0)
    for t in range(1, 60):
        _, g = S.loss_and_grads(p, bt, 1.0)
        p, m, v = S.adam(p, g, m, v, t)
    last, _ = S.loss_and_grads(p, bt, 1.0)
    assert last < first


def test_neighbourhood_rows_hold_features_and_means(spark):
    vertices = spark.createDataFrame(
        [(v, v % 2, [float(v), None if v == 3 else 10.0 * v, 0.0, 1.0]) for v in range(5)],
        "node_id long, label int, features array<double>",
    )
    # 1 and 2 send to 0; 3 and 4 send to 1.
    sample = spark.createDataFrame(
        [(0, 1, 7, 1, 0), (0, 1, 8, 2, 0), (0, 2, 9, 3, 1), (0, 2, 10, 4, 1), (1, 1, 9, 3, 1)],
        "seed_node long, hop int, edge_id long, src long, dst long",
    )
    rows = {r["node_id"]: r["inputs"] for r in S.neighbourhoods(vertices, sample, k1=3).collect()}
    none = [0.0] * 9
    assert rows[0] == [0, 0, 0, 1] + [1, 1, 10, 0, 1, 3.5, 20, 0, 1] + [1, 2, 20, 0, 1, 0, 0, 0, 0] + none
    assert rows[1] == [1, 10, 0, 1] + [1, 3, 0, 0, 1, 0, 0, 0, 0] + none * 2
    assert rows[4] == [4, 40, 0, 1] + none * 3


def test_mini_batches_fill_up_across_arrow_batches():
    def part(groups, first):
        return pa.RecordBatch.from_pylist([{"grp": g, "label": first + i, "inputs": [1.0, 2.0]} for i, g in enumerate(groups)])

    found = [(int(g), y.tolist(), x.shape) for g, y, x in S.mini_batches([part([0] * 5, 0), part([0, 0, 1], 5), part([1, 2], 8)], 3)]
    assert found == [(0, [0, 1, 2], (3, 2)), (0, [3, 4, 5], (3, 2)), (0, [6], (1, 2)), (1, [7, 8], (2, 2)), (2, [9], (1, 2))]


def test_partitions_do_not_change_the_network(spark, small_dir, tmp_path):
    def run(name, partitions):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        out = PG.train_graph_embeddings(spark, small_dir, epochs=2, batch_size=64, out_dir=str(tmp_path / name))
        return {r["account"]: r["embedding"] for r in out.collect()}

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert run("three", 3) == run("seven", 7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_training_job_laws(spark, small_dir, tmp_path):
    a = PG.train_graph_embeddings(spark, small_dir, epochs=3, out_dir=str(tmp_path / "a"))
    b = PG.train_graph_embeddings(spark, small_dir, epochs=3, out_dir=str(tmp_path / "b"))
    ra = {r.account: r.embedding for r in a.collect()}
    rb = {r.account: r.embedding for r in b.collect()}
    verts = PG.graph_vertices(spark, small_dir).select("account").collect()
    assert set(ra) == {r.account for r in verts} and len(ra) == a.count()
    assert ra == rb
    assert all(len(v) == 64 and all(np.isfinite(v)) for v in ra.values())
    losses = [r.loss for r in spark.read.parquet(str(tmp_path / "a" / "losses")).orderBy("epoch").collect()]
    assert len(losses) == 3 and losses[-1] < losses[0]



def test_missing_neighbours_take_no_room_and_no_part():
    """A row without padding trains like the padded one, and what stands in place of a missing neighbour is not looked at."""
    rng = np.random.default_rng(5)
    rows = [rng.normal(size=4 + 9 * n) for n in (0, 2, 1, 3)]
    for row in rows:
        row[4::9] = 1.0
    stored = pa.RecordBatch.from_pylist([{"grp": 0, "label": i % 2, "inputs": row.tolist()} for i, row in enumerate(rows)])
    ((_, labels, inputs),) = S.mini_batches([stored], 10, S.input_width(3))
    assert all(np.array_equal(x, np.pad(row, (0, 31 - len(row)))) for x, row in zip(inputs, rows))
    bt = S.batch_of(inputs, labels, 3)
    p = S.init_params(2)
    loss, gradients = S.loss_and_grads(p, bt, 2.0)
    bt.n1, bt.mu = (np.where(bt.m1[..., None] > 0, part, np.nan) for part in (bt.n1, bt.mu))
    again, same = S.loss_and_grads(p, bt, 2.0)
    assert loss == again and all(np.array_equal(gradients[k], same[k]) for k in p)
