"""Row-by-row Python reference implementation of CSV loading, used to verify the Spark loads."""

from __future__ import annotations

import csv
import datetime
import io
import re
from collections import Counter

import pyarrow.parquet as pq

from rentmart.schemas import ENTITIES

BIGINT_RANGE = range(-(2**63), 2**63)


def parse_field(text: str, type_name: str):
    """Parse a non-empty field as the given type, raising ValueError if it is invalid."""
    if type_name == "string":
        return text
    if (
        type_name == "bigint"
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and int(text) in BIGINT_RANGE
    ):
        return int(text)
    if type_name == "double" and re.fullmatch(r"[-+$,.0-9]+", text):
        return float(re.sub(r"[$,]", "", text))
    if type_name == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return datetime.date.fromisoformat(text)
    if type_name == "boolean" and text.lower() in ("t", "true", "f", "false"):
        return text.lower().startswith("t")
    raise ValueError(text)


def read_delivered_files(data_dir: str) -> list[dict]:
    """Read the delivered files, adding each one's ``header`` and ``records`` as lists of fields."""
    files = pq.read_table(f"{data_dir}/csv_deliveries.parquet").to_pylist()
    for file in files:
        text = io.StringIO(file["content"].lstrip("\N{BYTE ORDER MARK}"), newline="")
        file["header"], *file["records"] = [
            fields for fields in csv.reader(text) if fields
        ] or [[]]
    return files


def parse_valid_rows(file: dict) -> list[dict]:
    """Return the file's valid records as typed rows, with the file metadata columns first."""
    metadata = {name: file[name] for name in ("file_id", "market", "delivered_at")}
    types = {f.name: f.dataType.simpleString() for f in ENTITIES[file["entity"]].fields}
    rows = []
    for record in file["records"]:
        try:
            raw_values = dict(zip(map(str.lower, file["header"]), record, strict=True))
            values = {
                n: parse_field(raw_values[n], t) if raw_values.get(n) else None
                for n, t in types.items()
            }
        except ValueError:
            continue
        rows.append(metadata | values)
    return rows


def read_staged_rows(data_dir: str, entity: str) -> list[dict]:
    files = [
        file for file in read_delivered_files(data_dir) if file["entity"] == entity
    ]
    return [row for file in files for row in parse_valid_rows(file)]


def build_load_ledger(data_dir: str) -> list[tuple]:
    """Return (file_id, entity, market, loaded, rejected) for each file of a known entity."""
    return [
        (f["file_id"], f["entity"], f["market"], loaded, len(f["records"]) - loaded)
        for f in read_delivered_files(data_dir)
        if f["entity"] in ENTITIES
        for loaded in [len(parse_valid_rows(f))]
    ]


def summary(data_dir: str) -> list[tuple]:
    """Aggregate the load ledger into (entity, market, files, loaded, rejected) tuples."""
    totals: dict[tuple, Counter] = {}
    for _, entity, market, loaded, rejected in build_load_ledger(data_dir):
        totals.setdefault((entity, market), Counter()).update(
            files=1, good=loaded, bad=rejected
        )
    return [
        (*key, counts["files"], counts["good"], counts["bad"])
        for key, counts in totals.items()
    ]


def infer_column_types(data_dir: str) -> list[tuple]:
    """Return (file_id, position, name, type, non-empty count) for every column of every file."""

    def can_parse_as(values: list[str], type_name: str) -> bool:
        try:
            return bool([parse_field(value, type_name) for value in values])
        except ValueError:
            return False

    columns = []
    for file in read_delivered_files(data_dir):
        well_formed_records = [
            record for record in file["records"] if len(record) == len(file["header"])
        ]
        for index, name in enumerate(file["header"]):
            values = [record[index] for record in well_formed_records if record[index]]
            matching_types = (
                t
                for t in ("bigint", "double", "date", "boolean")
                if can_parse_as(values, t)
            )
            columns.append(
                (
                    file["file_id"],
                    index + 1,
                    name,
                    next(matching_types, "string"),
                    len(values),
                )
            )
    return columns
