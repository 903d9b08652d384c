"""Scalar column helpers: event time, exact money sums and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk import config

# Money is summed as a decimal so that a total does not depend on the order in
# which partitions are combined; amounts carry at most a few decimals.
MONEY_DECIMAL = "decimal(38,6)"


def event_time(step: Column | str = "step", base: str = config.BASE_TIME) -> Column:
    """Naive event time: the base time plus `step` whole hours."""
    step = F.col(step) if isinstance(step, str) else step
    return F.timestamp_add("HOUR", step, F.lit(base).cast("timestamp_ntz"))


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a naive timestamp, as a long."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def money_sum(col: Column | str) -> Column:
    """Order-independent sum of a money column, returned as a double (null when no rows)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.sum(col.cast(MONEY_DECIMAL)).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def nan_or_null(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.isNull() | F.isnan(col)


def hour_start(ts: Column | str) -> Column:
    """A naive timestamp truncated to its hour, without passing through the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
