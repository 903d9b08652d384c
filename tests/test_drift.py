"""Drift statistics: no drift on equal inputs, a planted shift is found, a missing column is named."""

import math

import numpy as np
import pytest

from txnrisk.functions import stats
from txnrisk.operators import drift as D


def frames(spark, shift=0.0, n=1500, seed=0):
    rng = np.random.default_rng(seed)
    base = [(float(x), int(c), 0) for x, c in zip(rng.normal(size=n), rng.integers(2, size=n))]
    cur = [(float(x) + shift, int(c)) for x, c in zip(rng.normal(size=n), rng.integers(2, size=n))]
    return (spark.createDataFrame(base, "amount double, flag int, target int"),
            spark.createDataFrame(cur, "amount double, flag int"))


def test_equal_inputs_show_no_drift(spark):
    b, _ = frames(spark)
    rep = {r.column_name: r for r in D.drift_report(b, b.drop("target")).collect()}
    assert rep["amount"].method == "wasserstein" and rep["amount"].score == 0.0
    assert rep["flag"].method == "jensenshannon" and rep["flag"].score == 0.0
    assert not rep["amount"].dataset_drift
    counts = D.value_counts(b, b.drop("target"), ["amount"])
    num = D.numeric_stats(counts, D.column_kinds(b, ["amount"])).first()
    assert (num.wasserstein, num.ks, num.ks_p) == (0.0, 0.0, 1.0)


def test_a_planted_shift_is_found(spark):
    b, c = frames(spark, shift=1.0)
    rep = {r.column_name: r for r in D.drift_report(b, c).collect()}
    assert rep["amount"].drifted and not rep["flag"].drifted
    assert rep["amount"].drifted_share == 0.5 and rep["amount"].dataset_drift


def test_small_baselines_use_tests(spark):
    b, c = frames(spark, shift=1.0, n=300)
    rep = {r.column_name: r for r in D.drift_report(b, c).collect()}
    assert rep["amount"].method == "ks" and rep["amount"].score < 0.05 and rep["amount"].drifted
    assert rep["flag"].method == "z"


def test_a_missing_column_is_named(spark):
    b, c = frames(spark)
    with pytest.raises(D.DriftInputError, match="flag"):
        D.drift_report(b, c.drop("flag"))


def exact_distance(a, b):
    """The area between two distribution functions, value by value."""
    values = np.unique(np.concatenate([a, b]))
    below = [np.searchsorted(np.sort(x), values[:-1], side="right") / len(x) for x in (a, b)]
    return float(np.sum(np.abs(below[0] - below[1]) * np.diff(values))) / max(a.std(), 0.001)


@pytest.mark.parametrize("extremes", [[], [1e9] * 10, [1e6, 1e7, 3e7, 1e9, 1e12], [-1e8] * 5 + [1e8] * 5])
def test_summaries_see_rare_extreme_values(spark, extremes):
    """Ten values among 100,000 can make up most of a distance."""
    rng = np.random.default_rng(5)
    a, b = rng.lognormal(3, 2, size=20_000), rng.lognormal(3.05, 2, size=100_000)
    b[: len(extremes)] = extremes
    frames = [spark.createDataFrame([(float(v), None) for v in side], "amount double, empty double") for side in (a, b)]
    for one, other, x, y in ((*frames, a, b), (*frames[::-1], b, a)):
        ((name, score),) = D.approx_wasserstein(one, other, ["amount", "empty"])
        exact = exact_distance(x, y)
        assert name == "amount" and abs(score - exact) <= 0.001 + 0.001 * exact


def test_shares_of_categories_drift(spark):
    b = spark.createDataFrame([(i % 2, 0) for i in range(1200)], "flag int, target int")
    c = spark.createDataFrame([(int(i % 4 == 0),) for i in range(400)], "flag int")
    (row,) = D.drift_report(b, c).collect()
    p, q, m = (0.5, 0.5), (0.75, 0.25), (0.625, 0.375)
    divergence = sum(x * math.log(x / z) + y * math.log(y / z) for x, y, z in zip(p, q, m)) / 2
    assert row.method == "jensenshannon" and row.drifted and math.isclose(row.score, math.sqrt(divergence), rel_tol=1e-12)


def test_tail_probabilities():
    assert stats.ks_q(0.0) == 1.0
    assert math.isclose(stats.ks_q(1.36), 0.0494, abs_tol=5e-4)
    assert math.isclose(stats.ks_q(0.5), stats.ks_q(0.5 + 1e-12), rel_tol=1e-9)
    assert math.isclose(stats.chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(stats.chi2_sf(11.070497693516351, 5), 0.05, rel_tol=1e-9)
    assert math.isclose(stats.normal_two_sided(1.959963984540054), 0.05, rel_tol=1e-9)
