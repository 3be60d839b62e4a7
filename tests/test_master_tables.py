"""Test loading hand-written daily flight list CSVs into SQL tables."""

from datetime import datetime

from ontime.cli import main
from ontime.plans.loads.master_tables import TableNames, read_master_tables
from ontime.schemas import TABLE_SCHEMAS
from ontime.sources.csv_files import read_csv
from ontime.sources.database import Database
from tests.support.datasets import assert_same_rows, make_df, write_tables

HEADER = "link,query_date,flight_no,flight_type," + ",".join(
    f"{side}_airport{suffix}"
    for side in ["departure", "arrival"]
    for suffix in ["", "_code_1", "_code_2"]
)
FILES = {
    "20250901_BBB_FlightList.csv": [
        "/new,2025-09-02 01:00:00,BB1,A321,West Int'l,W,XW,North,N,XN",
        "/untimed,yesterday,BB2,A321,North,N,XN,South,S,XS",
        "/long,2025-09-01 01:00:00,BB3,A321,Far,F,XF,North,N,XN,one too many",
    ],
    "20250901_AAA_FlightList.csv": [
        "/later,2025-09-01 01:00:00,AA1,A321,East,E,XE,North,N,XN",
        "/untimed,2025-09-01 01:00:00,AA2,A321,North,N,XN,South,S,XS",
        "/stored,2025-09-01 01:00:00,AA3,A321,North,N,XN,South,S,XS",
    ],
    "20250901_ZZZ_FlightList.csv": [
        "/unlisted,2025-09-01 01:00:00,ZZ1,A321,Far,F,XF,North,N,XN"
    ],
    "notes.csv": [],
}
ROUTE = ["North", "N", "XN", "South", "S", "XS"]
STORED = {
    "stored_airports": ["APT041", *ROUTE[:3]],
    "stored_routes": ["ARL999", *ROUTE],
    "stored_flights": [
        "FLT_777",
        "AA0",
        "AAA",
        "A321",
        *ROUTE,
        "/stored",
        datetime(2025, 8, 1),
    ],
}


def test_master_table_load_is_idempotent(spark, warehouse, tmp_path):
    (tmp_path / "lists").mkdir()
    for name, records in FILES.items():
        (tmp_path / "lists" / name).write_text("\n".join([HEADER, *records]))
    carriers = [
        {"corp": corp, "corp_order": index}
        for index, corp in enumerate(["BBB", "AAA", "CCC"])
    ]
    path_args = [
        "--data",
        write_tables(tmp_path / "data", {"carriers": carriers}),
        "--warehouse",
        warehouse.root,
    ]
    database = Database(spark)
    table_names = TableNames("ports", "lines", "trips")
    for name, (table, row) in zip(table_names, STORED.items()):
        database.replace(
            name, make_df(spark, table, [dict(zip(TABLE_SCHEMAS[table].names, row))])
        )

    for _ in range(2):
        main(
            [
                "master-tables",
                f"{tmp_path}/lists",
                *path_args,
                "--out",
                f"{tmp_path}/csv",
                "--tables",
                *table_names,
            ]
        )
        result_df = read_master_tables(database, table_names).selectExpr(
            "id", "coalesce(airport, flight_no, departure_airport)"
        )
        assert sorted(result_df.collect()) == [
            *[
                ("APT041", "North"),
                ("APT042", "West"),
                ("APT043", "South"),
                ("APT044", "East"),
            ],
            *[("ARL1000", "West"), ("ARL1001", "East"), ("ARL999", "North")],
            *[("FLT_001", "AA0"), ("FLT_002", "BB1"), ("FLT_003", "AA1")],
        ]
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/csv/ports", TABLE_SCHEMAS["stored_airports"]),
        database.read("ports"),
    )
    for report, corp in {"skipped_carriers": "ZZZ", "missing_lists": "CCC"}.items():
        assert [row.corp for row in warehouse.read(f"reports/{report}").collect()] == [
            corp
        ]
    assert [
        warehouse.read(name).count()
        for name in ["reports/skipped_files", "quarantine/archive_records"]
    ] == [1, 1]
