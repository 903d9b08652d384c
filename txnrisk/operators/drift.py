"""Distribution drift between a baseline table and current data, column by column.

Both sides are unpivoted to (column, value) and counted per distinct value;
cumulative distributions per column come from the distributed running sum, so
no column is ever sorted in one task.  A column with more than five distinct
baseline values is numeric, otherwise categorical.  An optional `grp` column
on the current side (a day, say) compares each group with the whole baseline.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.stats import chi2_p_udf, ks_p_udf, z_p_udf
from txnrisk.operators.ordering import running

NUMERIC_MIN_VALUES = 6


class DriftInputError(ValueError):
    """The current data lacks columns of the baseline."""


def compared_columns(baseline: DataFrame, current: DataFrame, target: str = "target") -> list[str]:
    cols = [c for c in baseline.columns if c != target]
    missing = [c for c in cols if c not in current.columns]
    if missing:
        raise DriftInputError(f"current data lacks baseline columns: {', '.join(missing)}")
    return cols


def _long(df: DataFrame, cols: Sequence[str], grp=None) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]))
    keep = [grp.alias("grp")] if grp is not None else [F.lit("all").alias("grp")]
    return df.select(*keep, pairs.alias("p")).select("grp", "p.column_name", "p.value")


def value_counts(baseline: DataFrame, current: DataFrame, cols: Sequence[str], grp=None) -> DataFrame:
    """(grp, column_name, value, nb, nc): baseline and current counts per distinct value and group."""
    cur = _long(current, cols, grp).filter(F.col("value").isNotNull()).groupBy("grp", "column_name", "value").agg(F.count("*").alias("nc"))
    base = _long(baseline, cols).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("nb"))
    groups = [r[0] for r in cur.select("grp").distinct().collect()]
    # The baseline is repeated once per group; groups are few (days of a log, say).
    base_g = base.withColumn("grp", F.explode(F.array(*[F.lit(g) for g in groups]))) if groups else base.withColumn("grp", F.lit(None).cast("string"))
    both = base_g.join(cur, ["grp", "column_name", "value"], "full_outer")
    return both.select("grp", "column_name", "value", F.coalesce("nb", F.lit(0)).alias("nb"), F.coalesce("nc", F.lit(0)).alias("nc"))


def column_kinds(baseline: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, baseline_values, numeric, n, baseline deviation)."""
    base = _long(baseline, cols).filter(F.col("value").isNotNull())
    per = base.groupBy("column_name").agg(
        F.count_distinct("value").alias("baseline_values"),
        F.count("*").alias("n"),
        F.stddev_pop("value").alias("sd"),
    )
    return per.withColumn("numeric", F.col("baseline_values") >= NUMERIC_MIN_VALUES)


def numeric_stats(counts: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per (grp, numeric column): wasserstein, wasserstein_norm, ks and ks_p."""
    # Broadcast tables here have one row per compared column, or per group and column.
    num = counts.join(F.broadcast(kinds.filter("numeric").select("column_name", "sd")), "column_name")
    totals = num.groupBy("grp", "column_name").agg(F.sum("nb").alias("n"), F.sum("nc").alias("m"))
    run = running(num, order=["value"], group=["grp", "column_name"], sums=["nb", "nc"], maxes=["value"], exclusive=True)
    run = run.join(F.broadcast(totals), ["grp", "column_name"])
    f_prev = F.col("run_nb") / F.col("n")
    g_prev = F.col("run_nc") / F.col("m")
    f_now = (F.col("run_nb") + F.col("nb")) / F.col("n")
    g_now = (F.col("run_nc") + F.col("nc")) / F.col("m")
    gap = F.col("value") - F.col("run_value")
    per = run.groupBy("grp", "column_name", "n", "m", "sd").agg(
        F.coalesce(F.sum(F.when(F.col("run_value").isNotNull(), F.abs(f_prev - g_prev) * gap)), F.lit(0.0)).alias("wasserstein"),
        F.max(F.abs(f_now - g_now)).alias("ks"),
    )
    lam = F.sqrt(F.col("n") * F.col("m") / (F.col("n") + F.col("m"))) * F.col("ks")
    return per.select(
        "grp",
        "column_name",
        "wasserstein",
        (F.col("wasserstein") / F.greatest(F.coalesce("sd", F.lit(0.0)), F.lit(0.001))).alias("wasserstein_norm"),
        "ks",
        ks_p_udf(lam).alias("ks_p"),
    )


def categorical_stats(counts: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per (grp, categorical column): values, js, z_p (at most two values) and chi_p."""
    cat = counts.join(F.broadcast(kinds.filter(~F.col("numeric")).select("column_name")), "column_name")
    totals = cat.groupBy("grp", "column_name").agg(
        F.sum("nb").alias("n"), F.sum("nc").alias("m"), F.count("*").alias("values"),
        F.count_if(F.col("nb") > 0).alias("base_values"), F.max("value").alias("top"),
    )
    c = cat.join(totals, ["grp", "column_name"])
    p, q = F.col("nb") / F.col("n"), F.col("nc") / F.col("m")
    mid = (p + q) / 2

    def kl(a):
        return F.when(a > 0, a * F.log(a / mid)).otherwise(F.lit(0.0))

    expected = F.col("m") * p
    agg = c.groupBy("grp", "column_name", "values", "base_values", "n", "m").agg(
        F.sum(kl(p) / 2 + kl(q) / 2).alias("jsd"),
        F.sum(F.when(F.col("nb") > 0, (F.col("nc") - expected) * (F.col("nc") - expected) / expected)).alias("chi2"),
        F.sum(F.when(F.col("value") == F.col("top"), F.col("nb"))).alias("b_top"),
        F.sum(F.when(F.col("value") == F.col("top"), F.col("nc"))).alias("c_top"),
    )
    p1, p2 = F.col("b_top") / F.col("n"), F.col("c_top") / F.col("m")
    pooled = (F.col("b_top") + F.col("c_top")) / (F.col("n") + F.col("m"))
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / F.col("m")))
    z = F.when(se > 0, (p1 - p2) / se).otherwise(F.lit(0.0))
    return agg.select(
        "grp",
        "column_name",
        F.col("values").cast("long").alias("values"),
        F.sqrt(F.greatest(F.col("jsd"), F.lit(0.0))).alias("js"),
        F.when(F.col("values") <= 2, z_p_udf(z)).alias("z_p"),
        F.when(F.col("base_values") > 1, chi2_p_udf(F.coalesce("chi2", F.lit(0.0)), (F.col("base_values") - 1).cast("double"))).alias("chi_p"),
    )


def drift_report(baseline: DataFrame, current: DataFrame, grp=None, target: str = "target",
                 large_baseline: int = 1000, distance_cut: float = 0.1, p_cut: float = 0.05) -> DataFrame:
    """Per (grp, column): method, score and verdict, plus the drifted share and dataset verdict."""
    cols = compared_columns(baseline, current, target)
    counts = value_counts(baseline, current, cols, grp).checkpoint(eager=True)
    kinds = column_kinds(baseline, cols).checkpoint(eager=True)
    n_base = baseline.count()
    num = numeric_stats(counts, kinds)
    cat = categorical_stats(counts, kinds)
    if n_base > large_baseline:
        num_rows = num.select("grp", "column_name", F.lit("wasserstein").alias("method"), F.col("wasserstein_norm").alias("score"),
                              (F.col("wasserstein_norm") >= distance_cut).alias("drifted"))
        cat_rows = cat.select("grp", "column_name", F.lit("jensenshannon").alias("method"), F.col("js").alias("score"),
                              (F.col("js") >= distance_cut).alias("drifted"))
    else:
        num_rows = num.select("grp", "column_name", F.lit("ks").alias("method"), F.col("ks_p").alias("score"),
                              (F.col("ks_p") < p_cut).alias("drifted"))
        use_z = F.col("values") <= 2
        score = F.when(use_z, F.col("z_p")).otherwise(F.col("chi_p"))
        cat_rows = cat.select("grp", "column_name", F.when(use_z, "z").otherwise("chisquare").alias("method"),
                              score.alias("score"), F.coalesce(score < p_cut, F.lit(False)).alias("drifted"))
    rows = num_rows.unionByName(cat_rows).checkpoint(eager=True)
    share = rows.groupBy("grp").agg((F.count_if("drifted") / F.count("*")).alias("drifted_share"))
    return rows.join(F.broadcast(share), "grp").withColumn("dataset_drift", F.col("drifted_share") >= 0.5)


def cut_points(summaries: Sequence, tail_steps: int = 400, per_octave: int = 8) -> np.ndarray:
    """Points between which `interval_sums` counts: the quantiles of both sides, and points towards both extremes.

    The outer points lie ever closer together towards the outermost quantile, so that
    rare values far from all others get intervals of their own, however far they lie.
    """
    quantiles = np.unique(np.concatenate([s["q"] for s in summaries]))
    low, high = min(s["low"] for s in summaries), max(s["high"] for s in summaries)
    shrink = 2.0 ** (-np.arange(tail_steps) / per_octave)
    inner_low, inner_high = quantiles[0], quantiles[-1]
    tails = [inner_low - (inner_low - low) * shrink, inner_high + (high - inner_high) * shrink]
    return np.unique(np.clip(np.concatenate([[low, high], quantiles, *tails]), low, high))


def interval_sums(df: DataFrame, points: dict[str, np.ndarray]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per column, how many values lie from each point to the next, and the sum of their distances to the next.

    Every task adds its rows up first, so that at most one row per column and interval leaves it.
    """
    names = list(points)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(points[n]), dtype=np.int64) for n in names]
        gaps = [np.zeros(len(points[n])) for n in names]
        for batch in batches:
            for i, name in enumerate(names):
                own, values = points[name], batch.column(i).drop_null().to_numpy(zero_copy_only=False)
                at = np.searchsorted(own, values, side="right") - 1
                counts[i] += np.bincount(at, minlength=len(own))
                gaps[i] += np.bincount(at, own[np.minimum(at + 1, len(own) - 1)] - values, len(own))
        for i in range(len(names)):
            used = np.flatnonzero(counts[i])
            columns = [np.full(len(used), i), used, counts[i][used], gaps[i][used]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "at", "n", "gap"])

    rows = df.select(*(F.col(f"`{n}`").cast("double") for n in names)).mapInArrow(scan, "place long, at long, n long, gap double")
    found = {n: (np.zeros(len(points[n])), np.zeros(len(points[n]))) for n in names}
    for r in rows.groupBy("place", "at").agg(F.sum("n").alias("n"), F.sum("gap").alias("gap")).collect():
        counts, gaps = found[names[r["place"]]]
        counts[r["at"]], gaps[r["at"]] = r["n"], r["gap"]
    return found


def approx_wasserstein(baseline: DataFrame, current: DataFrame, cols: Sequence[str], levels: int = 1000,
                       accuracy: int = 20_000) -> list[tuple[str, float]]:
    """Approximate normalized Wasserstein-1 per column from summaries of bounded size.

    Wasserstein-1 is the area between the two distribution functions.  Quantile
    sketches give points that cut both sides into thin slices; counts and distances
    within the slices then give each function's exact area from point to point.  Only
    where the functions cross within a slice does the sum fall short, by less than the
    slice holds.  Columns that are null on one side throughout are left out.
    """
    us = [(k + 0.5) / levels for k in range(levels)]
    # One sketch per (column, side): the final merges run as separate groups in parallel.
    sides = _long(baseline, cols).withColumn("side", F.lit("b")).unionByName(
        _long(current, cols).withColumn("side", F.lit("c"))
    ).filter(F.col("value").isNotNull())
    sketches = sides.groupBy("column_name", "side").agg(
        F.percentile_approx("value", us, accuracy).alias("q"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.stddev_pop("value").alias("sd"),
    ).collect()
    by = {(r["column_name"], r["side"]): r for r in sketches}
    both = [c for c in cols if (c, "b") in by and (c, "c") in by]
    points = {c: cut_points([by[c, "b"], by[c, "c"]]) for c in both}

    def areas(df: DataFrame) -> dict[str, np.ndarray]:
        """The area below the distribution function from each point to the next."""
        out = {}
        for name, (counts, gaps) in interval_sums(df, points).items():
            before = np.cumsum(counts) - counts
            out[name] = (before[:-1] * np.diff(points[name]) + gaps[:-1]) / counts.sum()
        return out

    b, c = areas(baseline), areas(current)
    return [(name, float(np.abs(b[name] - c[name]).sum()) / max(by[name, "b"]["sd"] or 0.0, 0.001)) for name in both]
