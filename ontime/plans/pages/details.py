"""Parse flight detail pages into scheduled times, actual times and flight metadata."""

from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    get,
    isnull,
    lit,
    reverse,
    size,
    to_date,
    transform,
    when,
)

from ontime.functions.clocks import (
    bare_time_text,
    is_clock_and_zone,
    split_clock_and_zone,
)
from ontime.functions.markup import Selector, extract_class_attributes, extract_texts
from ontime.functions.text import (
    before,
    empty_to_null,
    replace_no_break_spaces,
    squeeze,
    trim,
    without,
    words,
)
from ontime.operators.columns import unpivot, with_pushdown_barrier
from ontime.operators.lookup import Salting, flag_matching_rows
from ontime.plans.pages.reading import BODY, with_body, with_texts
from ontime.schemas import DETAIL_FIELDS, LANDING, MOMENTS, TAKEOFF
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table
from ontime.sources.warehouse import Warehouse

_ELEMENTS = [Selector(tag) for tag in ["div", "h1", "span"]]
_DIV, _HEADING, _SPAN = _ELEMENTS

# Selectors and layout constants for the tracking site's detail pages.
IDENT = _DIV.of_class("flightPageIdent")
ORIGIN = _DIV.of_class("flightPageSummaryOrigin")
DESTINATION = _DIV.of_class("flightPageSummaryDestination")
AIRPORT_CODE = _SPAN.of_class("displayFlexElementContainer")
ORIGIN_CITY = _SPAN.of_class("flightPageSummaryCity")
DESTINATION_CITY = _SPAN.of_class("destinationCity")
DEPARTURE_DAY = _SPAN.of_class("flightPageSummaryDepartureDay")
ARRIVAL_DAY = _SPAN.of_class("flightPageSummaryArrivalDay")
TIME_BLOCK = _DIV.of_class("flightPageDataTimesChild")
ACTUAL_TIME = _DIV.of_class("flightPageDataActualTimeText")
DATA_ROW = _DIV.of_class("flightPageDataRow")
DATA_LABEL = _DIV.of_class("flightPageDataLabel")
DATA_VALUE = _DIV.of_class("flightPageData")
AIRCRAFT_ROW, AIRLINE_ROW = 0, 2
DISTANCE_LABEL = "距離"
GATE_KEYWORDS = ["閘口", "停机位", "Gate", "gate"]

# CSS classes required for parsing. Their absence signals a layout change.
MONITORED_CLASSES = [
    "flightPageIdent",
    "flightPageDataRow",
    "flightPageDataLabel",
    "flightPageData",
    "flightPageSummaryOrigin",
    "flightPageSummaryDestination",
    "flightPageSummaryDepartureDay",
    "flightPageSummaryArrivalDay",
    "flightPageDataTimesChild",
    "flightPageDataActualTimeText",
]

ERROR_STATUSES = ["failed", "not_loaded", "no_ident", "bad_time"]
TIME_FIELDS = [
    name
    for name in DETAIL_FIELDS
    if name.endswith(("_estimate", "_actual", "_timezone"))
]
SUMMARY_FIELDS = [name for name in DETAIL_FIELDS if name not in [*TIME_FIELDS, "link"]]


def _with_body(pages: DataFrame) -> DataFrame:
    return with_body(pages, _ELEMENTS)


def find_row_by_label(data_rows: Column | str, label: str) -> Column:
    """Return the last data row whose label equals ``label``, or null if none matches."""
    reversed_rows = reverse(data_rows)
    labels = extract_texts(transform(reversed_rows, DATA_LABEL.first))
    return get(reversed_rows, array_position(labels, label).cast("int") - 1)


def with_summary(pages: DataFrame) -> DataFrame:
    """Add the flight number, aircraft, airline, distance, airports, cities and dates parsed from ``body``."""
    sections = {
        "facts": DATA_ROW.every(BODY),
        "origin": ORIGIN.first(BODY),
        "destination": DESTINATION.first(BODY),
    }
    fragments = {
        "flight_no": _HEADING.first(IDENT.first(BODY)),
        "flight_type": DATA_VALUE.first(get("facts", AIRCRAFT_ROW)),
        "flight_company": DATA_VALUE.first(get("facts", AIRLINE_ROW)),
        "fly_distance": _SPAN.first(find_row_by_label("facts", DISTANCE_LABEL)),
        "departure_airport_code": AIRPORT_CODE.first("origin"),
        "departure_city": ORIGIN_CITY.first("origin"),
        "arrival_airport_code": AIRPORT_CODE.first("destination"),
        "arrival_city": DESTINATION_CITY.first("destination"),
        "departure_date": DEPARTURE_DAY.first(BODY),
        "arrival_date": ARRIVAL_DAY.first(BODY),
    }
    cleaned_cols = {name: trim(name) for name in fragments} | {
        "flight_type": replace_no_break_spaces(trim("flight_type")),
        "flight_company": before(trim("flight_company"), "\n"),
        "fly_distance": without(trim("fly_distance"), ",\n\t"),
        "departure_date": col("departure_date"),
        "arrival_date": col("arrival_date"),
    }
    extracted = with_texts(pages.withColumns(sections), fragments).drop(*sections)
    return extracted.withColumns(
        {name: empty_to_null(value) for name, value in cleaned_cols.items()}
    )


def mentions_gate(body: Column | str) -> Column:
    """Check whether the page uses the layout with gate times, which can only be detected from its text."""
    return exists(
        extract_texts(_DIV.outermost(body)),
        lambda text: reduce(or_, map(text.contains, GATE_KEYWORDS)),
    )


def with_times(pages: DataFrame) -> DataFrame:
    """Add ``has_gate``, the eight time fields, both time zones and ``bad_time``, parsed from ``body``."""
    time_blocks = pages.withColumns(
        {"has_gate": mentions_gate(BODY), "blocks": TIME_BLOCK.every(BODY)}
    )
    # Without gate times, the blocks start at takeoff, the second of the four MOMENTS.
    runway_only = array(lit(None), get("blocks", 0), get("blocks", 1))
    aligned_blocks = time_blocks.withColumn(
        "blocks", when(col("has_gate"), col("blocks")).otherwise(runway_only)
    )
    extractors = {
        "estimate": lambda block: _SPAN.first(ACTUAL_TIME.cut_first(block)),
        "actual": ACTUAL_TIME.first,
    }
    extracted = aligned_blocks.withColumns(
        {
            kind: transform(
                extract_texts(transform("blocks", extractor)), bare_time_text
            )
            for kind, extractor in extractors.items()
        }
    )
    time_cols, zones = {}, {}
    for (index, event), kind in product(enumerate(MOMENTS), extractors):
        time_cols[f"{event}_{kind}"], zones[event, kind] = split_clock_and_zone(
            get(kind, index)
        )
    time_strings = array_compact(
        concat(*(F.slice(kind, 1, len(MOMENTS)) for kind in extractors))
    )
    fields = time_cols | {
        "departure_timezone": zones[TAKEOFF, "actual"],
        "arrive_timezone": zones[LANDING, "actual"],
        "bad_time": exists(
            time_strings, lambda text: (text != "") & ~is_clock_and_zone(text)
        ),
    }
    return extracted.withColumns(fields).drop("blocks", *extractors)


def classify_detail_pages(pages: DataFrame) -> DataFrame:
    """Add ``body``, the time fields and ``status`` (ok, unfinished or one of ``ERROR_STATUSES``).

    ``html`` is retained only for invalid pages, so they can be quarantined.
    """
    status = (
        when(isnull(BODY), "failed")
        .when(isnull(DEPARTURE_DAY.first(BODY)), "not_loaded")
        .when(isnull(_HEADING.first(IDENT.first(BODY))), "no_ident")
        .when(col("bad_time"), "bad_time")
        .when(isnull("landing_time_actual"), "unfinished")
        .otherwise("ok")
    )
    classified = with_pushdown_barrier(with_times(_with_body(pages)), "status", status)
    return classified.withColumn(
        "html", when(col("status").isin(ERROR_STATUSES), col("html"))
    )


def parse_detail_pages(pages: DataFrame) -> DataFrame:
    """Parse every page into a full record with its status."""
    return with_summary(classify_detail_pages(pages)).drop(BODY, "has_gate", "bad_time")


def parse_valid_pages(pages: DataFrame) -> DataFrame:
    """Like ``parse_detail_pages``, but leave the summary fields of non-ok pages null to avoid the parsing cost."""
    classified = classify_detail_pages(pages).withColumn(
        BODY, expr(f"if(status = 'ok', {BODY}, NULL)")
    )
    return with_summary(classified).drop(BODY, "has_gate", "bad_time")


def quarantine_invalid_pages(classified: DataFrame, warehouse: Warehouse) -> None:
    invalid_pages = classified.filter(col("status").isin(ERROR_STATUSES))
    warehouse.quarantine(
        "detail_pages",
        invalid_pages.select("page_id", "corp", "link", "status", "html"),
        ["page_id"],
    )


def triage_detail_pages(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Classify pages, quarantine invalid ones and flag links with no ok page for refetching."""
    classified = materialize(
        classify_detail_pages(pages).select("page_id", "corp", "link", "status", "html")
    )
    quarantine_invalid_pages(classified, warehouse)
    salting = Salting.of(classified, ["link"], "page_id")
    flagged = flag_matching_rows(
        classified.drop("html"),
        classified.filter("status = 'ok'"),
        ["link"],
        "collected",
        salting,
    )
    return flagged.withColumn("refetch", ~col("collected")).drop("collected")


def extract_labels(pages: DataFrame) -> DataFrame:
    """Return one row per page and label. Duplicate labels use the value and position of the last occurrence."""

    def extract_row_texts(selector: Selector) -> Column:
        return transform(extract_texts(transform("facts", selector.first)), squeeze)

    data_rows = _with_body(pages).select("page_id", DATA_ROW.every(BODY).alias("facts"))
    extracted = data_rows.withColumns(
        {
            "labels": extract_row_texts(DATA_LABEL),
            "values": extract_row_texts(DATA_VALUE),
        }
    )
    exploded = extracted.withColumn(
        "label", explode(array_distinct(array_remove(array_compact("labels"), "")))
    )
    label = col("label")
    row_count = size("labels")
    position = row_count - array_position(reverse("labels"), label).cast("int")
    return exploded.select(
        "page_id",
        label,
        empty_to_null(get("values", position)).alias("value"),
        position.alias("position"),
        (row_count - size(array_remove("labels", label))).alias("occurrences"),
    )


def count_monitored_classes(pages: DataFrame) -> DataFrame:
    """Count the elements with each monitored CSS class and the pages missing it, per fetch date."""
    fetched_pages = _with_body(pages.filter("html IS NOT NULL"))
    element_classes = transform(
        extract_class_attributes(BODY),
        lambda class_attr: array_distinct(words(class_attr)),
    )
    page_classes = fetched_pages.select(
        to_date("fetched_at").alias("dt"), flatten(element_classes).alias("classes")
    )
    counts = {
        name: [size("classes") - size(array_remove("classes", name))]
        for name in MONITORED_CLASSES
    }
    missing_count = count_if(col("elements") == 0)
    return (
        unpivot(page_classes, ["dt"], "class_name", ["elements"], counts)
        .groupBy("dt", "class_name")
        .agg(
            count("*").alias("pages"),
            missing_count.alias("pages_without"),
            (missing_count / count("*")).alias("missing_share"),
            F.sum("elements").alias("elements"),
        )
    )


def read_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read successfully fetched detail pages from ``data_dir`` and add ``body``."""
    return _with_body(
        read_table(spark, data_dir, "detail_pages").filter("html IS NOT NULL")
    )


def detail_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flight number, aircraft, airline, distance, airports, cities and dates from fetched detail pages."""
    return with_summary(read_fetched_pages(spark, data_dir)).select(
        "page_id", "link", *SUMMARY_FIELDS
    )


def detail_page_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract scheduled and actual times from fetched detail pages, with or without gate times."""
    return with_times(read_fetched_pages(spark, data_dir)).select(
        "page_id", "has_gate", *TIME_FIELDS, "bad_time"
    )


def detail_page_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify detail pages as valid, unfinished or invalid, and flag links that need refetching."""
    pages = read_table(spark, data_dir, "detail_pages")
    return triage_detail_pages(pages, Warehouse.at(spark, warehouse_dir))


def detail_page_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract label-value pairs, such as speed or seats, from detail pages."""
    return extract_labels(read_table(spark, data_dir, "detail_pages"))


def page_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily rate of detail pages missing the elements required for parsing."""
    return count_monitored_classes(read_table(spark, data_dir, "detail_pages"))
