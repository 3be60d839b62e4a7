"""Test change detection for a table that keeps the first row per key, using hand-computed results."""

from datetime import date

from ontime.schemas import DATE, LONG, schema_of
from ontime.sources.changes import Changes

SCHEMA = schema_of("link", ("row_id", LONG), ("dt", DATE))
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 10, day) for day in (6, 7, 8))


def test_upserts_only_earlier_rows_and_new_keys(spark, warehouse):
    existing_rows = [
        ("stays", 1, MONDAY),
        ("repeated", 2, MONDAY),
        ("beaten", 9, TUESDAY),
        (None, 20, TUESDAY),
    ]
    upserted_rows = [
        ("beaten", 3, WEDNESDAY),
        ("new", 5, WEDNESDAY),
        (None, 19, WEDNESDAY),
    ]
    ignored_rows = [
        ("stays", 7, TUESDAY),
        ("beaten", 4, MONDAY),
        ("beaten", 8, MONDAY),
        ("new", 6, MONDAY),
    ]
    table = warehouse.table("firsts", SCHEMA, day="dt")
    table.append(spark.createDataFrame(existing_rows, SCHEMA))
    incoming_df = spark.createDataFrame(
        [*ignored_rows, existing_rows[1], *upserted_rows, *upserted_rows], SCHEMA
    )

    changes = Changes.keeping_first(
        table, table.read(), incoming_df, ["link"], ["row_id"]
    )
    expected = [(*row, -1) for row in existing_rows[2:]] + [
        (*row, 1) for row in upserted_rows
    ]
    assert sorted(map(tuple, changes.rows.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert (changes.days, changes.losing_days) == ([TUESDAY, WEDNESDAY], [TUESDAY])

    changes.commit()
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
        existing_rows[:2] + upserted_rows, key=repr
    )
    assert (
        Changes.keeping_first(
            table, table.read(), incoming_df, ["link"], ["row_id"]
        ).days
        == []
    )
