"""Per-account activity over the trailing 24 hours of event time (batch rule).

A record at hour t sees the other records of its account with event time in
[t - 24 h, t): a record exactly 24 hours older counts, one at the same hour
never does.  Event times are whole hours, so the records are first reduced to
one row per (account, hour).  A busy account then costs at most one row per
hour of the time span in the window, and joining the result back spreads its
records over all of its hours instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.columns import MONEY_DECIMAL


def hourly_activity(records: DataFrame, account: str = "account_id", hour: str = "step") -> DataFrame:
    """One row per (account, hour): record count, exact amount sum and largest amount."""
    return records.groupBy(account, hour).agg(
        F.count("amount").alias("n"),
        F.sum(F.col("amount").cast(MONEY_DECIMAL)).alias("s"),
        F.max("amount").alias("max_amount"),
    )


def windowed_activity(
    records: DataFrame, account: str = "account_id", hour: str = "step", hours: int = config.WINDOW_HOURS
) -> DataFrame:
    """Per (account, hour): txn_count_24h and amount_sum_24h of the earlier hours in the window."""
    per_hour = hourly_activity(records, account, hour)
    w = Window.partitionBy(account).orderBy(hour).rangeBetween(-hours, -1)
    return per_hour.select(
        account,
        hour,
        "n",
        "s",
        "max_amount",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long").alias("txn_count_24h"),
        F.coalesce(F.sum("s").over(w).cast("double"), F.lit(0.0)).alias("amount_sum_24h"),
    )


def rolling_features(
    records: DataFrame, account: str = "account_id", hour: str = "step", hours: int = config.WINDOW_HOURS
) -> DataFrame:
    """Every record with its account's txn_count_24h and amount_sum_24h (inner join on (account, hour))."""
    window = windowed_activity(records, account, hour, hours).select(account, hour, "txn_count_24h", "amount_sum_24h")
    return records.join(window, on=[account, hour], how="inner")
