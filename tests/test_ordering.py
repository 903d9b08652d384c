"""Exact positions and running aggregates against brute force, with several range partitions."""

import numpy as np
import pandas as pd

from txnrisk.operators import payments as pay
from txnrisk.operators.ordering import nth_keys, running


def test_nth_keys_match_sorting(spark):
    rng = np.random.default_rng(1)
    rows = [(int(rng.integers(20)), i) for i in range(500)]
    df = spark.createDataFrame(rows, "step int, seq long")
    ordered = sorted(rows)
    got = nth_keys(df, ["step", "seq"], [0, 1, 250, 500, 501], parts=5)
    assert got == [None, ordered[0], ordered[249], ordered[499], None]


def test_running_sums_by_group(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"g": rng.integers(3, size=400), "k": rng.permutation(400), "v": rng.integers(-50, 50, size=400).astype(float)})
    pdf.loc[rng.choice(400, 20, replace=False), "v"] = np.nan
    df = spark.createDataFrame(pdf)
    for exclusive in (False, True):
        out = running(df, order=["k"], group=["g"], sums=["v"], exclusive=exclusive, parts=6).toPandas()
        out = out.sort_values(["g", "k"]).reset_index(drop=True)
        exp = pdf.sort_values(["g", "k"]).reset_index(drop=True)
        vals = exp["v"]
        csum = vals.fillna(0).groupby(exp["g"]).cumsum()
        if exclusive:
            csum = csum - vals.fillna(0)
        assert np.allclose(out["run_v"].to_numpy(dtype=float), csum.to_numpy(dtype=float))


def test_running_maxima_by_group(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(3, size=300), "k": rng.permutation(300), "v": rng.integers(-50, 50, size=300).astype(float)})
    df = spark.createDataFrame(pdf)
    for exclusive in (False, True):
        out = running(df, order=["k"], group=["g"], maxes=["v"], exclusive=exclusive, parts=6).toPandas()
        out = out.sort_values(["g", "k"]).reset_index(drop=True)
        exp = pdf.sort_values(["g", "k"]).reset_index(drop=True)
        cmax = exp["v"].groupby(exp["g"]).cummax()
        if exclusive:
            cmax = cmax.groupby(exp["g"]).shift(1)
        assert np.allclose(out["run_v"].to_numpy(dtype=float), cmax.to_numpy(dtype=float), equal_nan=True)


def test_running_max_exclusive_global(spark):
    steps = [5, 3, 9, 2, 9, 10, 1]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(steps)], "seq long, step int")
    out = running(df, order=["seq"], maxes=["step"], exclusive=True, parts=3).orderBy("seq").collect()
    assert [r.run_step for r in out] == [None, 5, 5, 9, 9, 9, 10]


def test_split_positions_of_ten_rows(spark):
    rows = [(i, i, "A", 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "seq long, step int, account_id string, amount double")
    out = pay.split_history(df, 0.8).orderBy("seq").collect()
    assert [r.split for r in out] == ["historical"] * 8 + ["streaming"] * 2


def test_seq_breaks_ties_inside_one_hour(spark):
    rows = [(s, 0) for s in (70, 10, 50, 30, 20, 60, 40)]
    df = spark.createDataFrame(rows, "seq long, step int")
    out = pay.split_history(df, 0.8).collect()
    assert sorted(r.seq for r in out if r.split == "historical") == [10, 20, 30, 40, 50]


def test_three_way_split_sizes(spark):
    rows = [(i, i // 3) for i in range(100)]
    df = spark.createDataFrame(rows, "seq long, step int")
    out = pay.split_records(df, 0.8).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in out} == {"train": 64, "test": 16, "streaming": 20}
