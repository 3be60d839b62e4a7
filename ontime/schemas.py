"""Input table schemas and the column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

AIRPORT_COLUMNS = ["airport", "code_1", "code_2"]
DEPARTURE_COLUMNS = [
    "departure_airport",
    "departure_airport_code_1",
    "departure_airport_code_2",
]
ARRIVAL_COLUMNS = [
    "arrival_airport",
    "arrival_airport_code_1",
    "arrival_airport_code_2",
]
ROUTE_COLUMNS = [*DEPARTURE_COLUMNS, *ARRIVAL_COLUMNS]

# Flight fields parsed from one row of a list page.
LIST_FIELDS = ["flight_no", "flight_type", *ROUTE_COLUMNS, "link"]

# The four timed events of a flight. Each has an ``_estimate`` and an ``_actual`` time column.
GATE_OUT, TAKEOFF, LANDING, GATE_IN = MOMENTS = [
    "leave_gate",
    "departure_time",
    "landing_time",
    "arrive_gate",
]

# Flight fields parsed from a detail page.
DETAIL_FIELDS = [
    "flight_no",
    "flight_type",
    "flight_company",
    "fly_distance",
    "departure_airport_code",
    "departure_city",
    "arrival_airport_code",
    "arrival_city",
    "departure_date",
    "leave_gate_estimate",
    "leave_gate_actual",
    "departure_time_estimate",
    "departure_time_actual",
    "departure_timezone",
    "arrival_date",
    "landing_time_estimate",
    "landing_time_actual",
    "arrive_gate_estimate",
    "arrive_gate_actual",
    "arrive_timezone",
    "link",
]


def schema_of(*columns: str | tuple[str, DataType] | StructField) -> StructType:
    """Build a schema from fields, ``(name, type)`` pairs and plain column names, which default to string type."""

    def to_struct_field(column):
        if isinstance(column, StructField):
            return column
        return (
            StructField(column, STRING)
            if isinstance(column, str)
            else StructField(*column)
        )

    return StructType([to_struct_field(column) for column in columns])


TABLE_SCHEMAS = {
    "flight_list": schema_of(
        ("row_id", LONG), "corp", ("query_date", TIMESTAMP), *LIST_FIELDS, ("sync", INT)
    ),
    "flight_info": schema_of(
        ("record_id", LONG),
        "corp",
        ("dt", DATE),
        ("fetched_at", TIMESTAMP),
        *DETAIL_FIELDS
    ),
    "list_pages": schema_of(
        ("page_id", LONG),
        "corp",
        ("query_date", TIMESTAMP),
        ("page_offset", INT),
        "html",
    ),
    "detail_pages": schema_of(
        ("page_id", LONG), "corp", "link", ("fetched_at", TIMESTAMP), "html"
    ),
    "list_files": schema_of(("file_id", LONG), "file_path", "csv_text"),
    "stored_flights": schema_of(
        "flight_id",
        "flight_no",
        "corp",
        "flight_type",
        *ROUTE_COLUMNS,
        "link",
        ("query_date", TIMESTAMP)
    ),
    "stored_airports": schema_of("apt_id", *AIRPORT_COLUMNS),
    "stored_routes": schema_of("arl_id", *ROUTE_COLUMNS),
    "carriers": schema_of("corp", ("corp_order", INT), "company"),
    "airport_zones": schema_of("airport_code", "abbrev", "zone_id"),
    "place_lookups": schema_of(("lookup_id", LONG), "ori_name", "place_id", "response"),
    "place_hours": schema_of(
        ("entry_id", LONG),
        ("weekday_text", ArrayType(STRING)),
        "hours_text",
        ("hours_number", DOUBLE),
    ),
}
