"""Declared schemas and readers of the project's tables.

Every boundary declares its schema, so a file that drifts from it fails at the
scan instead of producing silently different columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_PAYMENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

_FEATURES = [
    T.StructField("amount", T.DoubleType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("txn_count_24h", T.LongType()),
    T.StructField("amount_sum_24h", T.DoubleType()),
    T.StructField("merchant_category_CASH_IN", T.DoubleType()),
    T.StructField("merchant_category_CASH_OUT", T.DoubleType()),
    T.StructField("merchant_category_DEBIT", T.DoubleType()),
    T.StructField("merchant_category_PAYMENT", T.DoubleType()),
    T.StructField("merchant_category_TRANSFER", T.DoubleType()),
]

PREDICTION_LOG = T.StructType(
    [T.StructField("transaction_id", T.StringType()), T.StructField("scored_at", T.TimestampNTZType())]
    + _FEATURES
    + [T.StructField("fraud_probability", T.DoubleType()), T.StructField("is_fraud", T.IntegerType())]
)

DRIFT_REFERENCE = T.StructType(
    _FEATURES + [T.StructField("target", T.IntegerType()), T.StructField("prediction", T.DoubleType())]
)

ACCOUNT_EMBEDDINGS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

SCORING_TIMES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("auc_pr", T.DoubleType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("scale_pos_weight", T.DoubleType()),
        T.StructField("base_margin", T.DoubleType()),
        T.StructField("registered", T.BooleanType()),
        T.StructField("sender_embeddings", T.BooleanType()),
    ]
)

BOOSTER_TREES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("yes_node", T.IntegerType()),
        T.StructField("no_node", T.IntegerType()),
        T.StructField("missing_node", T.IntegerType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
        T.StructField("leaf_value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "payments": RAW_PAYMENTS,
    "payment_messages": MESSAGES,
    "prediction_log": PREDICTION_LOG,
    "drift_reference": DRIFT_REFERENCE,
    "account_embeddings": ACCOUNT_EMBEDDINGS,
    "earlier_embeddings": ACCOUNT_EMBEDDINGS,
    "scoring_times": SCORING_TIMES,
    "model_runs": MODEL_RUNS,
    "booster_trees": BOOSTER_TREES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# A quote within a text is doubled; outer spaces belong to the text.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw payment file as delivered in CSV form; its header line names the columns, in any order.

    An empty field is null.  A missing column, or a number that does not parse, is an error.
    """
    text = spark.read.options(**CSV_FORMAT).csv(path)
    return text.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_PAYMENTS))
