"""Key lookups against a table that may or may not be small.

A lookup side of a proven small size is broadcast.  Otherwise the join
shuffles, and keys that hold a large share of the probing rows (a busy sender,
say) are salted: their probing rows are spread over buckets by a hash of the
row, and only their lookup rows are copied once per bucket.  The hot-key set
is bounded by 1 / hot_share keys, so it is small enough to hold on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.session import shared_dir

# A lookup side of at most this many bytes is broadcast.
BROADCAST_BYTES = 64 << 20
# A key holding at least this share of the probing rows is salted.
HOT_SHARE = 0.01
SALT_BUCKETS = 64
# A task of a join of wide rows gets about this many bytes of them.
TASK_BYTES = 128 << 20
_SALT = "_salt"


def table_bytes(df: DataFrame) -> int:
    """About how much memory the rows of a table take: 8 bytes a value, texts by length, arrays by their number of values."""

    def size(field: T.StructField) -> Column:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return 8 + F.coalesce(F.octet_length(col), F.lit(0))
        return F.lit(8) + 8 * F.greatest(F.size(col), F.lit(0)) if isinstance(field.dataType, T.ArrayType) else F.lit(8)

    return df.agg(F.sum(sum((size(f) for f in df.schema), F.lit(0)))).first()[0] or 0


def hot_keys(left: DataFrame, on: Sequence[str], share: float = HOT_SHARE) -> list[tuple]:
    """Keys of `left` holding at least `share` of its rows (at most 1 / share of them), from one pass over it."""
    shared_dir(left.sparkSession)
    counts = left.groupBy(*on).count().checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    rows = counts.filter(F.col("count") >= F.lit(share * total)).collect() if total else []
    return [tuple(r[c] for c in on) for r in rows]


def sized_parts(df: DataFrame) -> int:
    """Partitions that give every task about TASK_BYTES of the rows, and at least the session's number.

    Shuffled rows that repeat a few long arrays compress so well that their size on disk
    says little about the memory that they take.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, table_bytes(df) // TASK_BYTES + 1)


def _is_hot(on: Sequence[str], keys: list[tuple]):
    cond = F.lit(False)
    for key in keys:
        match = F.lit(True)
        for c, v in zip(on, key):
            match = match & (F.col(c) == F.lit(v)) if v is not None else match & F.col(c).isNull()
        cond = cond | match
    return cond


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str,
    how: str = "left",
    max_bytes: int = BROADCAST_BYTES,
    hot_share: float = HOT_SHARE,
    buckets: int = SALT_BUCKETS,
    keys: DataFrame | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Join `left` to a lookup table: broadcast when proven small, else shuffle with hot keys salted.

    `keys` holds the keys of `left` where they are cheaper to read than `left` itself;
    `parts` is the number of partitions of a shuffled join.
    """
    on = [on] if isinstance(on, str) else list(on)
    if table_bytes(right) <= max_bytes:
        return left.join(F.broadcast(right), on=on, how=how)
    hot = hot_keys(left if keys is None else keys, on, hot_share)
    if not hot:
        return (left.repartition(parts, *on) if parts else left).join(right, on=on, how=how)
    is_hot = _is_hot(on, hot)
    # A hash of the whole row is deterministic, so a retried task sends each row to the same bucket.
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn(_SALT, F.when(is_hot, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
    salted_right = right.withColumn(
        _SALT, F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    )
    if parts:
        salted_left = salted_left.repartition(parts, *on, _SALT)
    return salted_left.join(salted_right, on=[*on, _SALT], how=how).drop(_SALT)
