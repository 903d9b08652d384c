"""The scorer's prediction log: written as JSON lines, read back strictly for monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txnrisk.sources.tables import PREDICTION_LOG


class LogError(RuntimeError):
    """The prediction log is missing, empty or malformed."""


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the log with its declared schema; a missing, empty or malformed log raises LogError."""
    try:
        if fmt == "json":
            df = (
                spark.read.schema(PREDICTION_LOG)
                .option("mode", "FAILFAST")
                .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
                .json(path)
            )
        else:
            df = spark.read.parquet(path)
            missing = [f.name for f in PREDICTION_LOG.fields if f.name not in df.columns]
            if missing:
                raise LogError(f"prediction log at {path} lacks columns {missing}")
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in PREDICTION_LOG.fields])
        if df.isEmpty():
            raise LogError(f"prediction log at {path} is empty")
    except AnalysisException as exc:
        raise LogError(f"cannot read prediction log at {path}: {exc}") from exc
    return df


def write_log(scored: DataFrame, path: str) -> None:
    """Write one batch's scored rows as JSON lines, keeping microsecond timestamps.

    `path` is the batch's own folder; a batch that runs again replaces what it wrote.
    """
    scored.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
