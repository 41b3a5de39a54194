"""Tests for CSV schema inference and schema drift detection, using synthetic files."""

import datetime
from collections import defaultdict

from rentmart.plans import detection
from rentmart.sources.landing import land_deliveries
from rentmart.sources.warehouse import STAGING
from tests import plain_csv
from tests.support import assert_same_rows, parse_utc_timestamp, table


def is_castable(text, type_name):
    try:
        plain_csv.parse_field(text, type_name)
    except ValueError:
        return False
    return True


def get_magnitude(value):
    if isinstance(value, datetime.date):
        return (value - datetime.date(1970, 1, 1)).days
    return len(value) if isinstance(value, str) else abs(value)


def compute_expected_totals(data_dir):
    files_by_source = defaultdict(list)
    for file in plain_csv.read_delivered_files(data_dir):
        files_by_source[file["entity"], file["market"]].append(file)
    for source, files in files_by_source.items():
        well_formed_rows = [
            dict(reversed(list(zip(map(str.lower, file["header"]), record))))
            for file in files
            for record in file["records"]
            if len(record) == len(file["header"])
        ]
        types = {}
        for name in {name.lower() for file in files for name in file["header"] if name}:
            raw_values = [row[name] for row in well_formed_rows if row.get(name)]
            scores = {
                t: 100 * sum(is_castable(text, t) for text in raw_values)
                for t in detection.TYPES_BY_NAME
            }
            types[name] = next(
                (t for t in scores if scores[t] >= 99 * len(raw_values) > 0), "string"
            )
        valid_rows = [
            r
            for r in well_formed_rows
            if all(is_castable(r[n], t) for n, t in types.items() if r.get(n))
        ]
        counts = len(valid_rows), sum(len(file["records"]) for file in files) - len(
            valid_rows
        )
        for name, type_name in types.items():
            values = [
                plain_csv.parse_field(row[name], type_name)
                for row in valid_rows
                if row.get(name)
            ]
            yield *source, name, type_name, *counts, len(values), float(
                sum(map(get_magnitude, values))
            )


def test_totals_match_python_reference(spark, data_dir):
    result = detection.run_load_detected_types(spark, data_dir)
    assert_same_rows(result, list(compute_expected_totals(data_dir)))


def test_load_rejects_rare_invalid_rows_and_accepts_arbitrary_column_names(
    spark, warehouse
):
    header = "Reason,it's `a.b`,open,OPEN,,file_id\n"
    contents = [header + '1,"$1,200.00",t,x,,\n' * 99, "reason,open\nn/a,f\n1,2,3"]
    files = [
        dict(file_id=n, entity="permits", content=text)
        for n, text in enumerate(contents)
    ]
    landing = land_deliveries(
        table(spark, "csv_deliveries", files), warehouse.folder("landing")
    )
    detection.load_with_inferred_types(warehouse, landing, min_share=1)
    assert_same_rows(
        detection.load_with_inferred_types(warehouse, landing).drop("entity", "market"),
        [
            ("reason", "bigint", 99, 2, 99, 99.0),
            ("it's `a.b`", "double", 99, 2, 99, 118_800.0),
            ("open", "boolean", 99, 2, 99, 99.0),
            ("file_id", "string", 99, 2, 0, 0.0),
        ],
    )
    rejected = warehouse.read(
        STAGING, detection.get_inferred_table_name("permits", "Austin") + "_rejected"
    )
    expected_reasons = [
        (1, "reason is not a bigint"),
        (1, "3 fields where the header has 2"),
    ]
    assert_same_rows(rejected.drop("record"), expected_reasons)


def test_schema_drift_reports_time_range_and_ongoing_flag(spark):
    contents = {
        4: "listing_id,date\n1,2020-01-01",
        3: "Date,listing_id,date,note\nsoon,1,2020-01-01,x",
        2: "note,listing_id\n,1.5",
        1: "note,listing_id,date",
    }
    delivered_at = {
        file_id: parse_utc_timestamp(f"2021-10-0{5 - file_id}") for file_id in contents
    }
    files = [
        dict(
            file_id=n,
            entity="reviews",
            market=None,
            delivered_at=delivered_at[n],
            content=text,
        )
        for n, text in contents.items()
    ]
    files.append(dict(file_id=9, entity="weather", content="day"))
    assert_same_rows(
        detection.detect_csv_schema_drift(table(spark, "csv_deliveries", files)).drop(
            "entity", "market"
        ),
        [
            ("date", "case", "Date", 1, 3, delivered_at[3], delivered_at[3], False),
            ("date", "type", "string", 1, 3, delivered_at[3], delivered_at[3], False),
            ("date", "order", None, 1, 3, delivered_at[3], delivered_at[3], False),
            (
                "listing_id",
                "order",
                None,
                1,
                3,
                delivered_at[3],
                delivered_at[3],
                False,
            ),
            (
                "listing_id",
                "type",
                "double",
                1,
                2,
                delivered_at[2],
                delivered_at[2],
                False,
            ),
            ("date", "missing", None, 1, 2, delivered_at[2], delivered_at[2], False),
            ("note", "extra", None, 3, 3, delivered_at[3], delivered_at[1], True),
        ],
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert detection.run_load_detected_types(spark, empty_dir).isEmpty()
    assert detection.run_csv_layout_drift(spark, empty_dir).isEmpty()
