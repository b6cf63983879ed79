"""Shared Spark helpers for the corpus operators: intermediate tables, text functions and per-document joins."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millpond.llm.words import as_bytes, text_slices
from millpond.session import scoped_defaults
from millpond.storage.workspace import materialize, write_once

_MATERIALIZE_CONF = {
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with scoped_defaults(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def materialize_to(df: DataFrame, path: str) -> None:
    """Atomically write a DataFrame to `path` and clean up its shuffle files."""
    with scoped_defaults(df.sparkSession, _MATERIALIZE_CONF):
        write_once(df, path)


def hint_no_broadcast(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the smaller side of a join, which has few rows per key but grows with the input.

    It is never broadcast, so the plan is the same at every scale, and the texts on the other side are not sorted.
    """
    return lookup.hint("shuffle_hash")


def arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def map_texts(
    func: Callable[..., list],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `func` to a text column in size-limited batches, mapping a list of UTF-8 texts to a list of results.

    Null texts are passed as empty texts. The values of `extra_cols` are passed as additional lists.
    """
    return_type = arrow_type(result_type)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        results = (
            func(
                as_bytes(texts[rows]),
                *(column[rows].to_pylist() for column in extra_arrays),
            )
            for rows in text_slices(texts)
        )
        return pa.chunked_array(
            [pa.array(result, return_type) for result in results], return_type
        ).combine_chunks()

    return F.arrow_udf(apply_in_batches, result_type)(text, *extra_cols)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return a join key that identifies a document even if its doc_id is null or not unique.

    The key sorts by doc_id first. Duplicate rows share the same key.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )


def apply_text_updates(
    docs: DataFrame,
    updates: DataFrame,
    new_text: Column,
    new_cols: Mapping[str, Column],
) -> DataFrame:
    """Add `new_cols` to every row of `docs`, and update `text` and `n_chars` wherever `new_text` is not null.

    `updates` must have at most one row per `document_key`. The expressions can reference `text` and the columns of
    `updates`, which are null for unmatched documents. The other columns of `docs` are passed through and cannot be
    referenced; any with the same name as a new column is replaced.
    """
    aliases = {
        name.lower(): f"passing_{index}" for index, name in enumerate(docs.columns)
    } | {"text": "text"}
    keyed = docs.select("*", document_key()).toDF(*aliases.values(), "document")
    joined = keyed.join(hint_no_broadcast(updates), "document", "left").withColumns(
        {"new_text": new_text, **new_cols}
    )

    values = {name: F.col(alias) for name, alias in aliases.items()} | {
        "text": F.coalesce("new_text", "text")
    }
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        values["n_chars"] = F.coalesce(F.length("new_text"), values["n_chars"])
    passthrough_cols = [
        values[name.lower()].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    ]
    return joined.select(*passthrough_cols, *new_cols)


def semi_join_documents(docs: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `document_key` is in `document_keys`, preserving all columns."""
    return _join_on_document_key(docs, document_keys, "left_semi")


def anti_join_documents(docs: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `document_key` is not in `document_keys`, preserving all columns."""
    return _join_on_document_key(docs, document_keys, "left_anti")


def _join_on_document_key(
    docs: DataFrame, document_keys: DataFrame, how: str
) -> DataFrame:
    keyed = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed.join(hint_no_broadcast(document_keys), "document", how).select("row.*")
