"""Parse list pages, each containing about twenty of a carrier's current flights."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from ontime.functions.airports import has_too_many_codes, split_airport_codes
from ontime.functions.markup import Selector, extract_texts, strip_depth_markers
from ontime.functions.text import empty_to_null
from ontime.operators.columns import with_pushdown_barrier
from ontime.plans.pages.reading import BODY, with_body, with_texts
from ontime.schemas import LIST_FIELDS
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table
from ontime.sources.warehouse import Warehouse

# Selectors and layout constants for the tracking site's list pages.
BASE_URL = "https://tracker.example"
END_OF_LIST = "Sorry. No matching flights found; try again later."
FLIGHT_TABLE = Selector("table").having("class", "prettyTable fullWidth")
HEADER_ROWS = 2
AIRPORT_LABEL = Selector("span").having("dir", "ltr")

ERROR_STATUSES = ["failed", "no_table"]
OBSERVATION_COLUMNS = ["page_id", "position", "corp", "query_date", *LIST_FIELDS]

_ELEMENTS = [Selector(tag) for tag in ["a", "td", "i", "tr", "span"]]
_ANCHOR, _CELL, _ITALIC, _ROW, _SPAN = _ELEMENTS


class ParsedLists(NamedTuple):
    """Result of parsing list pages: valid flight rows, plus rejected pages and rows with a ``reason``."""

    sightings: DataFrame
    rejects: DataFrame

    @classmethod
    def of(cls, parsed: DataFrame) -> "ParsedLists":
        valid_rows = parsed.filter("reason IS NULL").drop("reason", "html")
        return cls(valid_rows, parsed.filter("reason IS NOT NULL").drop(*LIST_FIELDS))

    def quarantine(self, warehouse: Warehouse) -> None:
        warehouse.quarantine("list_rows", self.rejects, ["page_id", "position"])


def is_end_page(body: Column | str) -> Column:
    """Check whether the page marks the end of a carrier's paginated list."""
    return array_contains(extract_texts(_ITALIC.every(body)), END_OF_LIST)


def absolute_link(href: Column | str, base_url: str = BASE_URL) -> Column:
    return concat(lit(base_url), empty_to_null(href))


def classify_list_pages(pages: DataFrame) -> DataFrame:
    """Add ``status`` (failed, end, no_table or ok) and ``rows``, the HTML of an ok page's flight rows."""
    pages_with_rows = with_body(pages, [FLIGHT_TABLE, *_ELEMENTS]).withColumn(
        "rows", _ROW.outermost(FLIGHT_TABLE.first(BODY))
    )
    status = (
        when(isnull(BODY), "failed")
        .when(is_end_page(BODY), "end")
        .when(isnull("rows"), "no_table")
        .otherwise("ok")
    )
    data_rows = F.slice("rows", HEADER_ROWS + 1, size("rows"))
    classified = with_pushdown_barrier(pages_with_rows, "status", status).drop(BODY)
    return classified.withColumn(
        "rows", when(col("status") == "ok", data_rows).otherwise(array())
    )


def with_cell_texts(df: DataFrame) -> DataFrame:
    """Add the flight number, href, aircraft type, and airport names and codes from the HTML cells in ``row``."""
    cells = col("cells")
    cells_df = df.withColumn("cells", _CELL.outermost("row")).withColumns(
        {
            "ident": _SPAN.first(get(cells, 0)),
            "departure": AIRPORT_LABEL.every(get(cells, 2)),
            "arrival": AIRPORT_LABEL.every(get(cells, 3)),
        }
    )
    fragments = {
        "flight_no": _ANCHOR.first("ident"),
        "href": _ANCHOR.attribute("ident", "href"),
        "flight_type": _ANCHOR.first(_SPAN.first(get(cells, 1))),
        "departure_airport": get("departure", 0),
        "departure_codes": get("departure", 1),
        "arrival_airport": get("arrival", 0),
        "arrival_codes": get("arrival", 1),
    }
    return with_texts(cells_df, fragments).drop(
        "cells", "ident", "departure", "arrival"
    )


def split_into_rows(classified: DataFrame) -> DataFrame:
    """Explode pages into flight rows with ``position`` and ``row`` (HTML). Both are null for an invalid page."""
    exploded = classified.select(
        "*", posexplode_outer("rows").alias("position", "row")
    ).drop("rows")
    return exploded.filter(isnotnull("position") | col("status").isin(ERROR_STATUSES))


def flight_rows(pages: DataFrame) -> DataFrame:
    """Return each flight row with its ``position`` on the page and its HTML in ``row``."""
    return split_into_rows(classify_list_pages(pages)).filter("position IS NOT NULL")


def _with_list_fields(df: DataFrame, base_url: str) -> DataFrame:
    fields = {name: empty_to_null(name) for name in ["flight_no", "flight_type"]}
    fields["link"] = absolute_link("href", base_url)
    for prefix in ["departure", "arrival"]:
        fields[f"{prefix}_airport"] = empty_to_null(f"{prefix}_airport")
        fields[f"{prefix}_airport_code_1"], fields[f"{prefix}_airport_code_2"] = (
            split_airport_codes(f"{prefix}_codes")
        )
    reason = (
        when(isnull("position"), col("status"))
        .when(isnull("link"), "no_link")
        .when(
            has_too_many_codes("departure_codes") | has_too_many_codes("arrival_codes"),
            "bad_code",
        )
    )
    return with_pushdown_barrier(
        with_cell_texts(df).withColumns(fields), "reject_reason", reason
    )


def extract_list_rows(pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return one typed record per flight row. Invalid rows have a ``reject_reason`` of no_link or bad_code."""
    return _with_list_fields(flight_rows(pages), base_url).select(
        *OBSERVATION_COLUMNS, "reject_reason"
    )


def extract_observations_and_rejects(
    pages: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Return one record per flight row or invalid page. Rejects include a ``reason`` and the page or row ``html``."""
    parsed = _with_list_fields(
        split_into_rows(_keep_invalid_page_html(classify_list_pages(pages))), base_url
    )
    rejected_html = when(
        isnotnull("reject_reason"), coalesce(strip_depth_markers("row"), "html")
    )
    return parsed.select(
        *OBSERVATION_COLUMNS,
        col("reject_reason").alias("reason"),
        rejected_html.alias("html"),
    )


def parse_list_pages(pages: DataFrame, base_url: str = BASE_URL) -> ParsedLists:
    """Parse the pages once and split the result into valid rows and rejects."""
    return ParsedLists.of(
        materialize(extract_observations_and_rejects(pages, base_url))
    )


def triage_list_pages(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each page's status and flight row count, and quarantine invalid pages."""
    classified = _keep_invalid_page_html(classify_list_pages(pages))
    page_summaries = materialize(
        classified.withColumn("flight_rows", size("rows")).drop("rows")
    )
    invalid_pages = page_summaries.filter(col("status").isin(ERROR_STATUSES)).drop(
        "flight_rows"
    )
    warehouse.quarantine("list_pages", invalid_pages, ["page_id"])
    return page_summaries.drop("html")


def _keep_invalid_page_html(classified: DataFrame) -> DataFrame:
    return classified.withColumn(
        "html", when(col("status").isin(ERROR_STATUSES), col("html"))
    )


def list_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse list pages into typed flight records, with a reject reason for invalid rows."""
    return extract_list_rows(read_table(spark, data_dir, "list_pages"))


def list_page_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify list pages as valid, end-of-list or invalid."""
    return triage_list_pages(
        read_table(spark, data_dir, "list_pages"), Warehouse.at(spark, warehouse_dir)
    )
