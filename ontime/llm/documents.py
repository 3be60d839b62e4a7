"""Shared helpers for corpus operators: document keys, tokenization and shingling.

Operators work on narrow rows and join back to documents on ``DOC_KEY``, the document id plus a hash of its text.
Null ids are therefore treated as regular ids, and different texts with the same id stay distinct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from ontime.functions.text import words

DOC_KEY = ["doc_id", "text_hash"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def tokenize_text() -> Column:
    """Split the ``text`` column into tokens on ASCII whitespace."""
    return words(text_or_empty())


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select only ``DOC_KEY`` and ``columns``, so other input columns cannot collide with an operator's own."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("text_hash"),
        *columns
    )


def shingles(tokens: Column, length: int) -> Column:
    """Return space-joined shingles of ``length`` tokens in order. Shorter input gives one; empty input gives none."""

    def build_shingles(token_array: Column) -> Column:
        starts = F.slice(
            sequence(lit(0), greatest(size(token_array) - length, lit(0))),
            1,
            size(token_array),
        )
        return transform(
            starts,
            lambda start: concat_ws(
                " ", *(get(token_array, start + offset) for offset in range(length))
            ),
        )

    # Bind the array to a lambda argument so it is evaluated once rather than on every element access.
    return transform(array(tokens), build_shingles)[0]


def drop_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``DOC_KEY``, preserving all input columns."""
    excluded_keys = excluded_docs.select(struct(*DOC_KEY).alias("key"))
    keyed_docs = select_with_doc_key(docs, struct("*").alias("row")).select(
        struct(*DOC_KEY).alias("key"), "row"
    )
    return keyed_docs.join(excluded_keys, "key", "left_anti").select("row.*")
