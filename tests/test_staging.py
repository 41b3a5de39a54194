import csv
import dataclasses
import datetime
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from rentmart.functions.parsing import MAX_QUOTED_LINE_BREAKS
from rentmart.operators.reshape import union_market_tables
from rentmart.plans import staging
from rentmart.plans.mart import build_mart_location
from rentmart.schemas import ENTITIES, LISTINGS_SCHEMA
from rentmart.sources.csv import RecordReader, load_csv
from rentmart.sources.landing import list_entity_folders, land_deliveries, list_files
from rentmart.sources.tables import read_table
from rentmart.sources.warehouse import STAGING
from tests import plain_csv
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    override_spark_conf,
    table,
)


def make_single_delivery(spark, entity, content):
    return table(
        spark, "csv_deliveries", [dict(file_id=9, entity=entity, content=content)]
    )


def get_expected_rows(data_dir, entity, schema):
    rows = [
        {**row, "entity": entity}
        for row in plain_csv.read_staged_rows(data_dir, entity)
    ]
    return collect_rows(pa.Table.from_pylist(rows, schema))


@pytest.mark.parametrize(
    ("query", "entities"),
    [
        (staging.run_load_listings_csv, ["listings"]),
        (staging.run_load_calendar_csv, ["calendar"]),
        (staging.run_load_reviews_csv, ["reviews"]),
        (staging.run_load_series_csv, staging.SERIES_ENTITIES),
    ],
)
def test_loaded_rows_match_reference_parser(spark, data_dir, query, entities):
    result = query(spark, data_dir).toArrow()
    expected = [
        row
        for name in entities
        for row in get_expected_rows(data_dir, name, result.schema)
    ]
    assert expected
    assert_same_rows(result, expected)


def test_every_record_is_loaded_or_rejected(spark, data_dir):
    assert_same_rows(
        staging.run_staging_load(spark, data_dir), plain_csv.summary(data_dir)
    )


def test_rejection_reason_counts_match_rejected_totals(spark, odd_dir):
    reasons_df = staging.run_rejection_reasons(spark, odd_dir)
    summary = plain_csv.summary(odd_dir)
    expected = [
        (entity, market, rejected)
        for entity, market, *_, rejected in summary
        if rejected
    ]
    assert_same_rows(reasons_df.groupBy("entity", "market").sum("records"), expected)
    assert ("listings", "Austin", "price is not a double", 2, 2) in collect_rows(
        reasons_df
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert staging.run_staging_load(spark, empty_dir).isEmpty()
    assert staging.run_infer_csv_types(spark, empty_dir).isEmpty()


def test_types_are_inferred_from_all_values(spark, data_dir):
    assert_same_rows(
        staging.run_infer_csv_types(spark, data_dir),
        plain_csv.infer_column_types(data_dir),
    )


def test_staging_is_idempotent_and_rejects_include_file_and_reason(spark, warehouse):
    # Synthetic file with two deliberately malformed records.
    content = "listing_id,date\n1,2020-01-01\n2,soon\n3\n"
    deliveries_df = make_single_delivery(spark, "reviews", content)
    for _ in range(2):
        (loaded_df,) = staging.stage_deliveries(warehouse, deliveries_df, "reviews")
        rejected_df = warehouse.read(STAGING, "listing_reviews_rejected")
        assert collect_rows(loaded_df.select("file_id", "market", "listing_id")) == [
            (9, "Austin", 1)
        ]
        assert_same_rows(
            rejected_df.select("file_id", "record", "reason"),
            [
                (9, "2,soon", "date is not a date"),
                (9, "3", "1 fields where the header has 2"),
            ],
        )


def test_landing_round_trip(spark, odd_dir, tmp_path):
    deliveries_df = read_table(spark, odd_dir, "csv_deliveries")
    landing_dir = land_deliveries(deliveries_df, str(tmp_path / "a landing folder"))
    landed_df = list_files(spark, [landing_dir]).select(*deliveries_df.columns)
    assert_same_rows(landed_df, deliveries_df.replace("", "\n", "content"))


def test_manually_added_file_gets_id_and_delivery_timestamp(spark, warehouse, tmp_path):
    partition_dir = tmp_path / "entity=reviews" / "market=New Town"
    partition_dir.mkdir(parents=True)
    (partition_dir / "reviews (1).csv").write_text("listing_id,date\n1,2020-01-01\n")
    (row,) = staging.load_entity(
        warehouse, str(tmp_path), ENTITIES["reviews"]
    ).collect()
    assert (row.market, row.listing_id, row.date) == (
        "New Town",
        1,
        datetime.date(2020, 1, 1),
    )
    assert row.file_id is not None and row.delivered_at is not None


@pytest.mark.parametrize("name", ["listings", "calendar"])
def test_splitting_large_files_preserves_records(spark, data_dir, tmp_path, name):
    deliveries_df = read_table(spark, data_dir, "csv_deliveries").filter(
        col("entity") == name
    )
    entity_dirs = list_entity_folders(
        spark, land_deliveries(deliveries_df, str(tmp_path)), name
    )
    whole_file_reader = staging.create_record_reader(ENTITIES[name])
    split_reader = dataclasses.replace(whole_file_reader, large_file_bytes=30)

    def collect_typed_rows(records_df):
        return collect_rows(
            whole_file_reader.validate(records_df).filter(~col("is_header"))
        )

    expected = collect_typed_rows(whole_file_reader.from_files(spark, entity_dirs))
    assert_same_rows(
        collect_typed_rows(split_reader.from_contents(deliveries_df)), expected
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert_same_rows(
            collect_typed_rows(split_reader.from_files(spark, entity_dirs)), expected
        )


@pytest.mark.parametrize("large_file_bytes", [1, 10**6])
def test_random_listings_csv_round_trip(spark, tmp_path, large_file_bytes):
    # Fuzz the titles with characters that affect CSV parsing.
    rng, expected = random.Random(6), []
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "a",
        "é",
        "\x85",
        "\N{LINE SEPARATOR}",
    ]
    for file_id in range(30):
        columns = rng.sample(["id", "name", "city", "extra"], 4)
        csv_options = dict(
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="\r\n",
        )
        with open(
            tmp_path / f"{file_id}_0.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(file, columns, **csv_options)
            writer.writeheader()
            for listing_id in range(rng.randrange(30)):
                row = {
                    name: "".join(rng.choices(tokens, k=rng.randrange(6)))
                    for name in columns
                }
                writer.writerow({**row, "id": listing_id})
                expected.append(
                    (
                        file_id,
                        listing_id,
                        row["name"] or None,
                        row["city"] or None,
                        None,
                    )
                )

    reader = RecordReader(
        ENTITIES["listings"].fields, large_file_bytes=large_file_bytes
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        records_df = reader.validate(reader.from_files(spark, [str(tmp_path)])).filter(
            "NOT is_header"
        )
        assert_same_rows(
            records_df.select("file_id", "id", "name", "city", "reason"), expected
        )


def read_in_all_modes(spark, contents, landing_dir, max_partition_bytes):
    """Return typed records from synthetic listings files read whole, from a table, and by line."""
    files = [
        dict(file_id=n, entity="listings", content=text)
        for n, text in enumerate(contents)
    ]
    deliveries_df = table(spark, "csv_deliveries", files)
    input_dirs = [land_deliveries(deliveries_df, str(landing_dir))]
    whole_file_reader = staging.create_record_reader(ENTITIES["listings"])
    split_reader = dataclasses.replace(whole_file_reader, large_file_bytes=0)

    def collect_typed_rows(records_df):
        validated_df = whole_file_reader.validate(records_df).filter("NOT is_header")
        return collect_rows(
            validated_df.selectExpr("file_id", "id", "coalesce(reason, name)", "record")
        )

    results = [
        collect_typed_rows(whole_file_reader.from_files(spark, input_dirs)),
        collect_typed_rows(whole_file_reader.from_contents(deliveries_df)),
    ]
    split_conf = {
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }
    with override_spark_conf(spark, split_conf):
        return [
            *results,
            collect_typed_rows(split_reader.from_files(spark, input_dirs)),
        ]


def test_unclosed_quote_rejects_only_affected_line(spark, tmp_path):
    unclosed_reason = "a quote is never closed"
    max_newlines = "\n" * MAX_QUOTED_LINE_BREAKS
    cases = {
        '1,"Cosy loft\n2,b\n3,c\n': [(1, unclosed_reason), (2, "b"), (3, "c")],
        '1,"Cosy\r\n2,"b, ""B"""\r\n3,"c\r\nd"\r\n': [
            (1, unclosed_reason),
            (2, 'b, "B"'),
            (3, "c\r\nd"),
        ],
        '1,55" screen\n2,"x"y\n3,""': [(1, '55" screen'), (2, '"x"y'), (3, None)],
        '1,a\n2,"cut\noff': [
            (1, "a"),
            (2, unclosed_reason),
            (None, "1 fields where the header has 2"),
        ],
        f'1,"{max_newlines}"\n2,"{max_newlines}\n3,c"': [
            (1, max_newlines),
            (2, unclosed_reason),
            (3, 'c"'),
        ],
    }
    expected = [
        (file_id, *row) for file_id, rows in enumerate(cases.values()) for row in rows
    ]
    for rows in read_in_all_modes(
        spark, [f"id,name\n{text}" for text in cases], tmp_path, 30_000
    ):
        assert_same_rows([row[:-1] for row in rows], expected)


def test_read_modes_return_same_records_for_fuzzed_input(spark, tmp_path):
    rng = random.Random(7)
    tokens = [
        '"',
        '"',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "1",
        "\N{BYTE ORDER MARK}",
    ]
    contents = ["id,name\n" + "".join(rng.choices(tokens, k=1500)) for _ in range(3)]
    whole_file_rows, table_rows, split_rows = read_in_all_modes(
        spark, contents, tmp_path, 150
    )
    assert_same_rows(table_rows, whole_file_rows)
    assert_same_rows(split_rows, whole_file_rows)


def test_reviews_and_neighbourhoods_support_quoted_newlines(spark, warehouse):
    reviews_df = make_single_delivery(
        spark, "reviews", 'listing_id,comment\n1,"nice\nplace"'
    )
    neighbourhoods_df = make_single_delivery(
        spark, "neighbourhoods", 'neighbourhood_group,neighbourhood\nG,"Old\nTown, E"'
    )
    staged_dfs = staging.stage_deliveries(
        warehouse, reviews_df.union(neighbourhoods_df), "reviews", "neighbourhoods"
    )
    assert [collect_rows(df)[0][3] for df in staged_dfs] == [1, "Old\nTown, E"]
    assert warehouse.read(STAGING, "listing_reviews_rejected").isEmpty()


def test_headers_above_broadcast_threshold_are_joined_per_chunk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rentmart.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("rentmart.sources.csv.PIECE_BYTES", 300)
    lines = ["date,listing_id", *(f",{n}" for n in range(400))]
    (tmp_path / "reviews.csv").write_text("\n".join(lines))
    reader = RecordReader(
        ENTITIES["reviews"].fields, multiline=False, large_file_bytes=30
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with override_spark_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "200", **no_broadcast_conf}
    ):
        records_df = reader.validate(reader.from_files(spark, [str(tmp_path)])).filter(
            "NOT is_header"
        )
        assert "Broadcast" not in get_physical_plan(records_df)
        assert_same_rows(
            records_df.select("listing_id", "reason"), [(n, None) for n in range(400)]
        )


def test_long_title_is_not_truncated(spark, warehouse):
    title = 'a "long",\ntitle ' * 20_000
    content = 'id,name\n1,"' + title.replace('"', '""') + '"\n2,short'
    deliveries_df = make_single_delivery(spark, "listings", content)
    (loaded_df,) = staging.stage_deliveries(warehouse, deliveries_df, "listings")
    assert_same_rows(loaded_df.select("id", "name"), [(1, title), (2, "short")])


def test_union_market_tables_handles_schema_drift(spark, tmp_path):
    (tmp_path / "Austin.csv").write_text(
        'id,name,neighbourhood\n1,"Two\n""lines""",78701\n'
    )
    (tmp_path / "Boston.csv").write_text("Neighbourhood,ID,latitude\nOld Mill,2,42.5\n")
    market_dfs = {
        file.stem: load_csv(spark, str(file), multiline=True)
        for file in tmp_path.iterdir()
    }
    assert dict(market_dfs["Austin"].dtypes)["neighbourhood"] == "int"

    listings_df = union_market_tables(market_dfs, LISTINGS_SCHEMA)
    expected_titles = [("Austin", 'Two\n"lines"'), ("Boston", None)]
    assert_same_rows(listings_df.select("market", "name"), expected_titles)
    assert_same_rows(
        build_mart_location(listings_df),
        [(1, None, "78701", None, None), (2, None, "Old Mill", 42.5, None)],
    )
