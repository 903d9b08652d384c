"""Two-layer mean-aggregating graph network (GraphSAGE) trained on sampled neighbourhoods.

    h(v)     = relu(A1 . mean{x(u) : u->v} + b1 + C1 . x(v))
    z(v)     =      A2 . mean{h(u) : u->v} + b2 + C2 . h(v)      (the embedding)
    logit(v) = w . z(v) + b
    loss     = mean(-pw . y . log s(logit) - (1 - y) . log(1 - s(logit)))

Every vertex is a seed.  A seed's row holds its own features and, for each of up to
15 sampled in-neighbours, that neighbour's features and the mean features of up to 10
of its own in-neighbours: one row is bounded by the fan-out, whatever the graph.  Rows
are stored without padding, since most vertices have few in-neighbours, and a task pads
them while it turns them into arrays without a loop.

Vertices are dealt into a fixed number of groups by a seeded hash.  In every epoch
each group streams through mini-batch Adam from the same parameters, and the results
are averaged by group size.  Groups do not depend on partitions, so neither does the
trained network.  What reaches the driver is bounded: 8,897 parameters and their two
moments for each of at most `MAX_GROUPS` groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.lookup import lookup_join

MAX_GROUPS = 64
# Mini-batches that a group should hold before there is a further group.
GROUP_BATCHES = 4


def shapes(in_dim: int = 4, hidden: int = 64, out: int = 64) -> dict[str, tuple]:
    return {"A1": (hidden, in_dim), "b1": (hidden,), "C1": (hidden, in_dim), "A2": (out, hidden), "b2": (out,),
            "C2": (out, hidden), "w": (out,), "b": (1,)}


def init_params(seed: int, in_dim: int = 4, hidden: int = 64, out: int = 64) -> dict[str, np.ndarray]:
    """Glorot-uniform weights and zero biases from a seeded generator."""
    rng = np.random.default_rng(seed)
    params = {}
    for name, shape in shapes(in_dim, hidden, out).items():
        if len(shape) == 2:
            limit = np.sqrt(6.0 / (shape[0] + shape[1]))
            params[name] = rng.uniform(-limit, limit, size=shape)
        elif name == "w":
            limit = np.sqrt(6.0 / (shape[0] + 1))
            params[name] = rng.uniform(-limit, limit, size=shape)
        else:
            params[name] = np.zeros(shape)
    return params


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[k].ravel() for k in sorted(params)])


def unflatten(vec: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for k in sorted(like):
        n = like[k].size
        out[k] = np.asarray(vec[i:i + n]).reshape(like[k].shape)
        i += n
    return out


class Batch:
    """Arrays of a mini-batch: x of seeds and of hop 1, the mask of hop 1, the mean x below each hop-1 vertex, labels."""

    def __init__(self, xv, n1, m1, mu, y):
        self.xv, self.n1, self.m1, self.mu, self.y = xv, n1, m1, mu, y


def batch_of(inputs: np.ndarray, labels: np.ndarray, k1: int, dim: int = 4) -> Batch:
    """A mini-batch from rows of `neighbourhoods`."""
    hop1 = inputs[:, dim:].reshape(len(inputs), k1, 2 * dim + 1)
    return Batch(inputs[:, :dim], hop1[:, :, 1 : dim + 1], hop1[:, :, 0], hop1[:, :, dim + 1 :], labels.astype(float))


def _softplus(x):
    return np.logaddexp(0.0, x)


def _sums(values: np.ndarray, seed: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of each of `n` seeds; rows come sorted by seed."""
    out = np.zeros((n, values.shape[1]))
    if len(seed):
        starts = np.flatnonzero(np.diff(seed, prepend=-1))
        out[seed[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def forward(p: dict[str, np.ndarray], bt: Batch):
    """Embeddings, logits and what the gradients need; work grows with the neighbours there are, not with the fan-out."""
    seed, place = np.nonzero(bt.m1)
    near, mu, n = bt.n1[seed, place], bt.mu[seed, place], len(bt.xv)
    c1 = np.maximum(bt.m1.sum(1), 1.0)[:, None]
    mv = _sums(near, seed, n) / c1
    hv = np.maximum(mv @ p["A1"].T + p["b1"] + bt.xv @ p["C1"].T, 0.0)
    hu = np.hstack([mu, near]) @ np.hstack([p["A1"], p["C1"]]).T
    hu += p["b1"]
    np.maximum(hu, 0.0, out=hu)
    agg = _sums(hu, seed, n) / c1
    z = agg @ p["A2"].T + p["b2"] + hv @ p["C2"].T
    logit = z @ p["w"] + p["b"][0]
    cache = dict(c1=c1, mv=mv, hv=hv, hu=hu, agg=agg, z=z, seed=seed, near=near, mu=mu)
    return z, logit, cache


def loss_and_grads(p: dict[str, np.ndarray], bt: Batch, pos_weight: float):
    """Weighted logistic loss of a batch and its gradients by backpropagation."""
    z, logit, c = forward(p, bt)
    y = bt.y
    n = len(y)
    loss = float(np.mean(pos_weight * y * _softplus(-logit) + (1 - y) * _softplus(logit)))
    sig = 1.0 / (1.0 + np.exp(-logit))
    dlogit = (pos_weight * y * (sig - 1.0) + (1 - y) * sig) / n
    g = {}
    g["w"] = c["z"].T @ dlogit
    g["b"] = np.array([dlogit.sum()])
    dz = np.outer(dlogit, p["w"])
    g["A2"] = dz.T @ c["agg"]
    g["b2"] = dz.sum(0)
    g["C2"] = dz.T @ c["hv"]
    dagg = dz @ p["A2"]
    dhv = dz @ p["C2"]
    dhu = (dagg / c["c1"])[c["seed"]]
    dhu *= c["hu"] > 0
    dhv *= c["hv"] > 0
    g["A1"] = dhv.T @ c["mv"] + dhu.T @ c["mu"]
    g["b1"] = dhv.sum(0) + dhu.sum(0)
    g["C1"] = dhv.T @ bt.xv + dhu.T @ c["near"]
    return loss, g


def adam(p, g, m, v, t, lr=0.003, b1=0.9, b2=0.999, eps=1e-8):
    """One Adam step; returns new (params, m, v)."""
    out_p, out_m, out_v = {}, {}, {}
    for k in p:
        out_m[k] = b1 * m[k] + (1 - b1) * g[k]
        out_v[k] = b2 * v[k] + (1 - b2) * g[k] * g[k]
        mhat = out_m[k] / (1 - b1**t)
        vhat = out_v[k] / (1 - b2**t)
        out_p[k] = p[k] - lr * mhat / (np.sqrt(vhat) + eps)
    return out_p, out_m, out_v


def neighbourhoods(vertex_table: DataFrame, sample: DataFrame, k1: int, dim: int = 4, pad: bool = True) -> DataFrame:
    """Rows (node_id, label, inputs), one per vertex.

    `inputs` holds the vertex's features, then for each of `k1` in-neighbours a 1, its
    features and the mean features of its own sampled in-neighbours; zeros stand for
    missing neighbours, or nothing without `pad`.  `sample` is the output of graph.sample_neighbors.  Means are
    added up in edge order, so they do not depend on how rows are dealt out.
    """
    zeros = F.array_repeat(F.lit(0.0), dim)
    x = vertex_table.select("node_id", "label", F.transform("features", lambda v: F.coalesce(v, F.lit(0.0))).alias("x"))
    of_source = x.select(F.col("node_id").alias("src"), "x")
    listed = F.sort_array(F.collect_list(F.struct("edge_id", "x")))["x"]
    below = lookup_join(sample.filter(F.col("hop") == 2), of_source, "src", "inner")
    below = below.groupBy("seed_node", F.col("dst").alias("src")).agg(listed.alias("xs"))
    total = F.aggregate("xs", zeros, lambda a, b: F.zip_with(a, b, lambda p, q: p + q))
    below = below.select("seed_node", "src", F.transform(total, lambda t: t / F.size("xs")).alias("mean"))
    hop1 = lookup_join(sample.filter(F.col("hop") == 1), of_source, "src", "inner").join(below, ["seed_node", "src"], "left")
    one = F.concat(F.array(F.lit(1.0)), F.col("x"), F.coalesce("mean", zeros)).alias("x")
    joined = hop1.select(F.col("seed_node").alias("node_id"), "edge_id", one).groupBy("node_id").agg(listed.alias("near"))
    width = k1 * (2 * dim + 1)
    near = F.coalesce(F.flatten("near"), F.array().cast("array<double>"))
    inputs = F.slice(F.concat("x", near, F.array_repeat(F.lit(0.0), width if pad else 0)), 1, dim + width)
    return x.join(joined, "node_id", "left").select("node_id", "label", inputs.alias("inputs"))


def deal_groups(rows: DataFrame, groups: int, seed: int) -> DataFrame:
    """Rows with their group, one partition per group, each in a seeded random order; stored for all epochs."""
    draw = F.xxhash64(F.lit(seed), "node_id")
    dealt = rows.withColumns({"grp": F.pmod(draw, F.lit(groups)), "draw": draw})
    return dealt.repartitionById(groups, F.col("grp").cast("int")).sortWithinPartitions("draw", "node_id").drop("draw").checkpoint(eager=True)


def input_width(k1: int, dim: int = 4) -> int:
    """Length of a padded row of inputs."""
    return dim + k1 * (2 * dim + 1)


def _arrays(batch: pa.RecordBatch, width: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, label and inputs of every row; inputs are padded to `width`, or all of one length."""
    group, label, inputs = (batch.column(batch.schema.get_field_index(c)) for c in ("grp", "label", "inputs"))
    values = inputs.flatten().to_numpy()
    if width is None:
        return group.to_numpy(), label.to_numpy(), values.reshape(len(group), -1)
    padded = np.zeros((len(group), width))
    padded[np.arange(width) < inputs.value_lengths().to_numpy()[:, None]] = values
    return group.to_numpy(), label.to_numpy(), padded


def mini_batches(batches, size: int, width: int | None = None):
    """(group, labels, inputs) of `size` rows each, fewer at the end of a group; rows come sorted by group."""
    held: list[tuple] = []
    for batch in batches:
        group, label, inputs = _arrays(batch, width)
        if not len(group):
            continue
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0] != group[start]:
                yield tuple(held)
                held = []
            label_rest, inputs_rest = label[start:end], inputs[start:end]
            if held:
                label_rest, inputs_rest = np.concatenate([held[1], label_rest]), np.concatenate([held[2], inputs_rest])
            while len(label_rest) > size:
                yield group[start], label_rest[:size], inputs_rest[:size]
                label_rest, inputs_rest = label_rest[size:], inputs_rest[size:]
            held = [group[start], label_rest, inputs_rest]
    if held:
        yield tuple(held)


EPOCH_SCHEMA = "grp long, params array<double>, m array<double>, v array<double>, n long, loss_sum double, steps long"


def _epoch(start: tuple[np.ndarray, np.ndarray, np.ndarray], step: int, pos_weight: float, size: int, lr: float, like, k1: int):
    """One epoch of every group in a partition, each from the same start."""

    def result(group, state, n, loss_sum, steps):
        row = {"grp": group, "n": n, "loss_sum": loss_sum, "steps": steps} | dict(zip(("params", "m", "v"), map(flatten, state)))
        return pa.RecordBatch.from_pylist([{f: row[f] for f in ("grp", "params", "m", "v", "n", "loss_sum", "steps")}])

    def run(batches):
        current, state, n, loss_sum, steps = None, None, 0, 0.0, 0
        for group, labels, inputs in mini_batches(batches, size, input_width(k1)):
            if group != current:
                if current is not None:
                    yield result(current, state, n, loss_sum, steps)
                current, state, n, loss_sum, steps = int(group), [unflatten(s, like) for s in start], 0, 0.0, 0
            loss, gradients = loss_and_grads(state[0], batch_of(inputs, labels, k1), pos_weight)
            steps += 1
            state = adam(state[0], gradients, state[1], state[2], step + steps, lr)
            loss_sum += loss * len(labels)
            n += len(labels)
        if current is not None:
            yield result(current, state, n, loss_sum, steps)

    return run


def train(rows: DataFrame, pos_weight: float, k1: int, epochs: int = 20, size: int = 1024, lr: float = 0.003, seed: int = 42):
    """Train on the rows of `deal_groups`; returns (params, per-epoch losses)."""
    like = init_params(seed)
    params = flatten(like)
    start = params, np.zeros_like(params), np.zeros_like(params)
    step, losses = 0, []
    for _ in range(epochs):
        found = rows.mapInArrow(_epoch(start, step, pos_weight, size, lr, like, k1), EPOCH_SCHEMA).collect()
        found.sort(key=lambda r: r["grp"])
        total = sum(r["n"] for r in found)
        start = tuple(sum(np.asarray(r[c]) * (r["n"] / total) for r in found) for c in ("params", "m", "v"))
        step += max(r["steps"] for r in found)
        losses.append(sum(r["loss_sum"] for r in found) / total)
    return unflatten(start[0], like), losses


def embed(rows: DataFrame, params: dict[str, np.ndarray], k1: int, size: int = 1024) -> DataFrame:
    """z(v) for every row of `deal_groups`, as (node_id, embedding array<float>)."""

    def run(batches):
        for whole in batches:
            for begin in range(0, whole.num_rows, size):
                batch = whole.slice(begin, size)
                _, labels, inputs = _arrays(batch, input_width(k1))
                z = forward(params, batch_of(inputs, labels, k1))[0].astype(np.float32)
                values = pa.ListArray.from_arrays(np.arange(0, z.size + 1, z.shape[1], dtype=np.int32), z.ravel())
                ids = batch.column(batch.schema.get_field_index("node_id"))
                yield pa.RecordBatch.from_arrays([ids, values], ["node_id", "embedding"])

    return rows.mapInArrow(run, "node_id long, embedding array<float>")
