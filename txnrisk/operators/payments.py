"""Raw payment records: canonical columns, de-duplication, validity, ids and time splits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import config
from txnrisk.functions.columns import event_time
from txnrisk.operators.ordering import nth_keys

RAW_COLUMNS = (
    "seq",
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
)

# A record is complete when these columns are all present.
REQUIRED_COLUMNS = ("amount", "nameDest", *config.BALANCES)

# Order of the time splits: event time, then the source line id.
TIME_ORDER = ("step", "seq")


def normalize(raw: DataFrame, base: str = config.BASE_TIME) -> DataFrame:
    """Raw columns plus the canonical names and the naive event time."""
    return raw.withColumns(
        {
            "account_id": F.col("nameOrig"),
            "receiver_id": F.col("nameDest"),
            "merchant_category": F.col("type"),
            "is_fraud": F.col("isFraud"),
            "timestamp": event_time("step", base),
        }
    )


def one_per_seq(raw: DataFrame) -> DataFrame:
    """One row per record: re-sent copies share their seq and are whole copies."""
    return raw.dropDuplicates(["seq"])


def complete(cols=REQUIRED_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_records(raw: DataFrame) -> DataFrame:
    """Complete records, one per seq."""
    return one_per_seq(raw).filter(complete())


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Incomplete records, one per seq, unchanged."""
    return one_per_seq(raw).filter(~complete())


def with_transaction_id(records: DataFrame, namespace: str = "payments") -> DataFrame:
    """A UUID-shaped id derived from the record's seq, so reruns give the same ids."""
    h = F.md5(F.concat(F.lit(namespace + ":"), F.col("seq").cast("string")))
    uuid = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
    return records.withColumn("transaction_id", uuid)


def at_or_before(key: tuple | None) -> Column:
    """Rows whose (step, seq) is at or before `key`; nothing when key is None."""
    if key is None:
        return F.lit(False)
    step, seq = key
    return (F.col("step") < F.lit(step)) | ((F.col("step") == F.lit(step)) & (F.col("seq") <= F.lit(seq)))


def cut_positions(n: int, fraction: float) -> tuple[int, int]:
    """(historical, train) row counts: floor(n f) and floor(floor(n f) f), double arithmetic."""
    if not 0 < fraction < 1:
        raise ValueError("fraction must lie strictly between 0 and 1")
    h = math.floor(n * fraction)
    return h, math.floor(h * fraction)


def split_records(records: DataFrame, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Add `split`: 'train', 'test' or 'streaming' by exact position in (event time, seq) order.

    Only the two cut keys are computed globally; assigning the split is then a
    projection, so the records are never sorted as a whole.
    """
    keys = records.select(*TIME_ORDER)
    train_key, hist_key = nth_keys(keys, TIME_ORDER, lambda n: list(reversed(cut_positions(n, fraction))))
    return records.withColumn(
        "split",
        F.when(at_or_before(train_key), "train").when(at_or_before(hist_key), "test").otherwise("streaming"),
    )


def split_history(records: DataFrame, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Add `split`: 'historical' for the first floor(n f) records by time, else 'streaming'."""
    keys = records.select(*TIME_ORDER)
    (hist_key,) = nth_keys(keys, TIME_ORDER, lambda n: [cut_positions(n, fraction)[0]])
    return records.withColumn("split", F.when(at_or_before(hist_key), "historical").otherwise("streaming"))


def split_train_test(history: DataFrame, fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    """Add `split`: 'train' for the first floor(h f) rows of a historical table by (time, seq), else 'test'."""
    keys = history.select(*TIME_ORDER)
    (key,) = nth_keys(keys, TIME_ORDER, lambda h: [cut_positions(h, fraction)[0]])
    return history.withColumn("split", F.when(at_or_before(key), "train").otherwise("test"))
