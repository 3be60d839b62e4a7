"""Parsing helpers shared by list and detail pages."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get

from ontime.functions.markup import Selector, normalize_html, extract_texts
from ontime.operators.columns import repartition_if_needed

BODY = "body"


def with_body(pages: DataFrame, selectors: Collection[Selector] = ()) -> DataFrame:
    """Add ``body``, the page HTML normalized for selecting the tags in ``selectors`` (all tags by default)."""
    return repartition_if_needed(pages, "page_id").withColumn(
        BODY, normalize_html("html", selectors)
    )


def with_texts(df: DataFrame, fragments: Mapping[str, Column]) -> DataFrame:
    """Add a text column for each named HTML fragment, decoding all fragments in a single expression."""
    decoded = df.withColumn("_texts", extract_texts(array(*fragments.values())))
    texts = col("_texts")
    return decoded.withColumns(
        {name: get(texts, index) for index, name in enumerate(fragments)}
    ).drop("_texts")
