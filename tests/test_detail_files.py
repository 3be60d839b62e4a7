"""Test the CSV export of detail records per day and carrier."""

from datetime import date

from ontime.cli import main
from ontime.plans.loads.detail_files import DetailFiles
from ontime.schemas import DETAIL_FIELDS
from tests.support.datasets import assert_same_rows, first_row_per_key


def expected_records(dataset):
    valid_pages = [
        page for page in dataset.answer("detail_records") if page["status"] == "ok"
    ]
    pages_by_link = {
        page["link"]: page
        for page in first_row_per_key(
            valid_pages, lambda page: page["link"], lambda page: page["page_id"]
        )
    }
    carriers = {row["corp"] for row in dataset.rows("carriers")}
    records_by_key = {}
    for record in sorted(
        dataset.rows("flight_info"), key=lambda record: record["record_id"]
    ):
        if None not in (record["link"], record["landing_time_actual"]):
            records_by_key.setdefault(
                (record["dt"], record["corp"], record["link"]), record
            )
    for row in dataset.rows("flight_list"):
        if row["corp"] in carriers and row["link"] in pages_by_link:
            records_by_key.setdefault(
                (row["query_date"].date(), row["corp"], row["link"]),
                pages_by_link[row["link"]],
            )
    return [
        {"dt": day, "corp": corp}
        | {name: record[name] or None for name in DETAIL_FIELDS}
        for (day, corp, _), record in records_by_key.items()
    ]


def test_exports_all_days(dataset):
    dataset.begin(["detail_day_files", "detail_records"])
    assert_same_rows(dataset.answer("detail_day_files"), expected_records(dataset))


def test_export_preserves_existing_rows_and_other_days(
    spark, awkward, warehouse, tmp_path
):
    output_dir = tmp_path / "details"
    output_dir.mkdir()
    for name in ["20251003_AAA_FlightsTable.csv", "20251004_AAA_FlightsTable.csv"]:
        (output_dir / name).write_text(
            "link,landing_time_actual,flight_NO\n/by-hand,12:00,NA\n"
        )
    path_args = [
        "--data",
        awkward.path,
        "--warehouse",
        warehouse.root,
        "--out",
        str(output_dir),
    ]
    for _ in range(2):
        main(
            [
                "detail-files",
                *path_args,
                "--first",
                "2025-10-04",
                "--last",
                "2025-10-04",
            ]
        )

    existing_record = dict.fromkeys(DETAIL_FIELDS) | {
        "link": "/by-hand",
        "landing_time_actual": "12:00",
        "flight_no": "NA",
    }
    expected = [
        row for row in expected_records(awkward) if row["dt"] == date(2025, 10, 4)
    ]
    expected += [
        existing_record | {"dt": date(2025, 10, day), "corp": "AAA"} for day in (3, 4)
    ]
    assert_same_rows(DetailFiles(spark, str(output_dir)).read(), expected)
    assert (
        (output_dir / "20251003_AAA_FlightsTable.csv").read_text().startswith("link,")
    )
    assert (
        (output_dir / "20251004_AAA_FlightsTable.csv")
        .read_text()
        .startswith("flight_NO,flight_type,")
    )
