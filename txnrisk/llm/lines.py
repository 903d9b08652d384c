"""Expressions and joins on the words and lines of texts, all evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; an empty array for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def lines(text: Column) -> Column:
    """The lines of a text as they are, blank ones included; an empty array for a null text."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def row_key(id_col: str, text_col: str) -> Column:
    """Identifies a document by its id and text, so that rows that repeat an id stay apart."""
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def one_of_each(docs: DataFrame, keys: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row of every group of rows with equal id and text; `keys` has `row_key` once for every row."""
    several = keys.groupBy("key").count().filter("count > 1").select("key")
    keyed = docs.select(F.struct(*_columns(docs)).alias("doc"), row_key(id_col, text_col).alias("key"))
    once = keyed.join(several, "key", "left_anti").select("doc")
    first = keyed.join(several, "key", "left_semi").groupBy("key").agg(F.first("doc").alias("doc")).select("doc")
    return once.union(first).select(*(F.col("doc")[c].alias(c) for c in docs.columns))


def drop_lines(
    docs: DataFrame, dropped: DataFrame, text_col: str = "text", id_col: str = "doc_id", how: str = "left"
) -> DataFrame:
    """Documents without some of their lines; `dropped` has (key, lines) with `row_key` and places from 0.

    With `how` "inner", documents that `dropped` does not list go; null lines leave a text as it is.

    Columns stay as they are; a column n_chars, if there is one, is counted anew.
    """
    keyed = docs.select(F.struct(*_columns(docs)).alias("doc"), row_key(id_col, text_col).alias("key"))
    joined = keyed.join(dropped.select("key", "lines"), "key", how)
    text = F.col("doc")[text_col]
    left = let(
        F.split(text, "\n"),
        lambda x: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("lines")), lambda i: F.get(x, i)), "\n"
        ),
    )
    changed = F.struct(F.when(F.col("lines").isNull(), text).otherwise(left).alias("text"), F.col("lines").isNotNull().alias("new"))
    joined = joined.select("doc", changed.alias("left"))
    out = {c: F.col("doc")[c].alias(c) for c in docs.columns} | {text_col: F.col("left.text").alias(text_col)}
    if "n_chars" in out:
        counted = F.when(F.col("left.new"), F.length("left.text")).otherwise(F.col("doc")["n_chars"])
        out["n_chars"] = counted.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return joined.select(*out.values())
