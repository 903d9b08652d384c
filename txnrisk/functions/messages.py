"""Validation and type coercion of live payment messages, as column expressions.

A message value must be UTF-8 JSON holding one object with all eleven required
fields.  Parsing uses Spark's variant type, so the JSON type of every field is
known: text fields must be JSON strings, money a JSON number or a string
holding a decimal number, the label a boolean or an integer, the time ISO-8601
text.  Extra fields are ignored.  Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = ("transaction_id", "account_id", "receiver_id", "merchant_category")
MONEY_FIELDS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")

# The required fields, in the order in which a reject names the first bad one.
REQUIRED_FIELDS = (
    "transaction_id",
    "account_id",
    "receiver_id",
    "amount",
    "merchant_category",
    "timestamp",
    "is_fraud",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)

# The rolling features, which a scoring request has instead of the label.
COUNT_FIELD, SUM_FIELD = "txn_count_24h", "amount_sum_24h"
SCORING_FIELDS = (
    "transaction_id",
    "account_id",
    "receiver_id",
    "amount",
    "merchant_category",
    "timestamp",
    COUNT_FIELD,
    SUM_FIELD,
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)

DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _text(value: str) -> Column:
    return F.col(value).cast("string")


def parsed_json(value: str = "msg_value") -> Column:
    """The message as a variant, or null when it is not valid UTF-8 JSON."""
    return F.when(F.expr(f"is_valid_utf8(cast(`{value}` as string))"), F.try_parse_json(_text(value)))


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def _integer(v: Column, t: Column, s: Column, kind: str) -> Column:
    as_double = F.try_variant_get(v, "$", "double")
    integral = _is_number(t) & (as_double == F.floor(as_double))
    return F.when(integral, F.try_variant_get(v, "$", kind)).when(
        (t == "STRING") & F.trim(s).rlike(INTEGER_TEXT), F.trim(s).try_cast(kind)
    )


def _coerced(name: str, v: Column, t: Column, s: Column) -> Column:
    """The typed value of field `name` from its variant `v`, JSON type `t` and string form `s`; null if not coercible."""
    if name in TEXT_FIELDS:
        return F.when(t == "STRING", s)
    if name in MONEY_FIELDS or name == SUM_FIELD:
        return F.when(_is_number(t), F.try_variant_get(v, "$", "double")).when(
            (t == "STRING") & F.trim(s).rlike(DECIMAL_TEXT), F.trim(s).try_cast("double")
        )
    if name == "is_fraud":
        return F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("int")).otherwise(_integer(v, t, s, "int"))
    if name == COUNT_FIELD:
        return _integer(v, t, s, "bigint")
    if name == "timestamp":
        return F.when(t == "STRING", s.try_cast("timestamp_ntz"))
    raise ValueError(name)


def validate(messages, value: str = "msg_value"):
    """Add the coerced fields and `reason` / `field` (both null for a valid message).

    The work is staged in projections, so each message is parsed once and each
    field looked up once, however many checks read it.
    """
    cols = list(messages.columns)
    df = messages.withColumn("_utf8", F.expr(f"is_valid_utf8(cast(`{value}` as string))"))
    df = df.withColumn("_doc", F.when(F.col("_utf8"), F.try_parse_json(_text(value))))
    df = df.withColumns(
        {"_obj": F.schema_of_variant("_doc").startswith("OBJECT"),
         **{f"_v_{n}": F.variant_get("_doc", f"$.{n}", "variant") for n in REQUIRED_FIELDS}}
    )
    df = df.withColumns(
        {**{f"_t_{n}": F.schema_of_variant(f"_v_{n}") for n in REQUIRED_FIELDS},
         **{f"_s_{n}": F.try_variant_get(f"_v_{n}", "$", "string") for n in REQUIRED_FIELDS}}
    )
    df = df.withColumns({n: _coerced(n, F.col(f"_v_{n}"), F.col(f"_t_{n}"), F.col(f"_s_{n}")) for n in REQUIRED_FIELDS})
    df = df.withColumns(
        {f"_st_{n}": F.when(F.col(f"_v_{n}").isNull(), 1).when(F.col(n).isNull(), 2).otherwise(0) for n in REQUIRED_FIELDS}
    )
    first_bad = F.coalesce(
        *[
            F.when(F.col(f"_st_{n}") != 0,
                   F.struct(F.when(F.col(f"_st_{n}") == 1, "missing_field").otherwise("bad_value").alias("r"), F.lit(n).alias("f")))
            for n in REQUIRED_FIELDS
        ]
    )
    df = df.withColumn("_bad", first_bad)
    ok_doc = F.col(value).isNotNull() & F.col("_utf8") & F.col("_doc").isNotNull() & F.col("_obj")
    reason = (
        F.when(F.col(value).isNull() | ~F.col("_utf8"), "not_utf8")
        .when(F.col("_doc").isNull(), "not_json")
        .when(~F.col("_obj"), "not_object")
        .otherwise(F.col("_bad.r"))
    )
    df = df.withColumns({"reason": reason, "field": F.when(ok_doc, F.col("_bad.f"))})
    # The partition id is a cheap non-deterministic column: a later filter on
    # `reason` that also reads it stays above this projection instead of copying
    # the whole validation into its own predicate (see `accepted`, `rejected`).
    return df.select(*cols, *REQUIRED_FIELDS, "reason", "field", F.spark_partition_id().alias("_part"))


def accepted(checked):
    """Valid rows of `validate`'s output, computed once."""
    return checked.filter(F.col("reason").isNull() & (F.col("_part") >= 0)).drop("_part")


def rejected(checked):
    """Rejected rows of `validate`'s output, computed once."""
    return checked.filter(F.col("reason").isNotNull() & (F.col("_part") >= 0)).drop("_part")


def check_requests(requests: DataFrame, value: str = "request") -> DataFrame:
    """Add `valid`, `missing` and `malformed` to scoring requests; `value` names the column with their JSON text.

    `missing` lists absent fields of `SCORING_FIELDS`, `malformed` those that are
    null or not coercible.  A text that is not one JSON object lacks every field.
    """
    kept = [c for c in requests.columns if c != value]
    fields = requests.withColumn("_doc", F.try_parse_json(value)).withColumns(
        {f"_v_{n}": F.try_variant_get("_doc", f"$.{n}", "variant") for n in SCORING_FIELDS}
    )

    def good(name: str) -> Column:
        v = F.col(f"_v_{name}")
        return _coerced(name, v, F.schema_of_variant(v), F.try_variant_get(v, "$", "string")).isNotNull()

    def listed(found: dict[str, Column]) -> Column:
        return F.array_compact(F.array(*(F.when(bad, name) for name, bad in found.items())))

    absent = {n: F.col(f"_v_{n}").isNull() for n in SCORING_FIELDS}
    checked = fields.select(
        *kept,
        listed(absent).alias("missing"),
        listed({n: ~absent[n] & ~good(n) for n in SCORING_FIELDS}).alias("malformed"),
    )
    valid = (F.size("missing") == 0) & (F.size("malformed") == 0)
    return checked.select(*kept, valid.alias("valid"), "missing", "malformed")
