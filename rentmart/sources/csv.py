"""Read CSV files.

``load_csv`` reads files that share a layout with Spark's CSV reader. That reader applies the first
file's layout to all files and can't distinguish missing fields from trailing empty ones, so
deliveries use ``RecordReader``, which matches each file's records to its own header in a single
scan, regardless of the number of layouts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    ltrim,
    octet_length,
    regexp_extract_all,
    split,
    struct,
)
from pyspark.sql.types import StructType

from rentmart.concurrency import get_shuffle_partitions
from rentmart.functions.parsing import (
    BYTE_ORDER_MARK,
    RECORD,
    UNFINISHED_RECORD,
    split_fields_sql,
    parse,
    strip_carriage_return_sql,
)
from rentmart.operators.joins import broadcast_if_small
from rentmart.sources.landing import FILE_COLUMNS, build_file_metadata_exprs, list_files
from rentmart.sources.lines import read_lines, merge_multiline_records
from rentmart.sources.workspace import checkpoint

MEGABYTE = 1024 * 1024
LARGE_FILE_BYTES = 8 * MEGABYTE
RECORDS_PER_RUN = 1000
# A large file's header is replicated per chunk of this size to avoid skew: otherwise the header
# join could shuffle the whole file into one partition.
PIECE_BYTES = 256 * MEGABYTE
HEADER_PREFIX_CHARS = f"{BYTE_ORDER_MARK}\r\n"


def load_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Load CSV files that share a header, inferring the schema from the values.

    ``multiline`` allows line breaks inside quotes, but limits parallelism to one task per file.
    """
    return spark.read.csv(
        path, header=True, inferSchema=True, escape='"', multiLine=multiline
    )


@dataclass(frozen=True)
class RecordReader:
    """Split files into records and parse them to ``schema``, matching headers case-insensitively.

    Records are rows with the ``FILE_COLUMNS`` and:

    - ``is_header``: true for exactly one row of each file;
    - ``record``: the raw record text; empty lines are skipped;
    - ``width``: the number of fields in the file's header;
    - ``positions``: the zero-based index of each schema column in the header, or -1 if missing.

    Files above ``large_file_bytes`` are processed by multiple tasks and smaller files by a single
    task, with identical results. ``header_names`` gives the source column names if they differ
    from the schema's.
    """

    schema: StructType = field(default_factory=StructType)
    multiline: bool = True
    large_file_bytes: int = LARGE_FILE_BYTES
    header_names: Sequence[str] = ()

    @property
    def _names(self) -> Sequence[str]:
        return self.header_names or self.schema.names

    def from_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read records from the landing files at or below ``paths``."""
        return self.from_listing(list_files(spark, paths))

    def from_listing(self, files: DataFrame) -> DataFrame:
        """Read records from a ``list_files`` result. Files filtered out of it are not opened.

        Large files are read by line, so their paths are collected for Spark's text reader.
        """
        is_large = col("bytes") > self.large_file_bytes
        records = self._split_whole(files.filter(~is_large))
        large_paths = [
            file.path for file in files.filter(is_large).select("path").collect()
        ]
        if not large_paths:
            return records
        lines = read_lines(files.sparkSession, large_paths)
        return records.union(
            self._with_headers(
                merge_multiline_records(lines) if self.multiline else lines
            )
        )

    def from_contents(self, deliveries: DataFrame) -> DataFrame:
        """Extract records from rows whose ``content`` column holds an entire file."""
        is_large = octet_length("content") > self.large_file_bytes
        large_file_records = self._split_whole(deliveries.filter(is_large), spread=True)
        return self._split_whole(deliveries.filter(~is_large)).union(large_file_records)

    def validate(self, records: DataFrame) -> DataFrame:
        """Add the schema's typed columns and a rejection ``reason`` for invalid records.

        Missing columns and empty fields are null. A value that fails to parse sets ``reason``,
        so it is never silently treated as null.
        """
        value_exprs, type_checks = [], []
        for index, column in enumerate(self.schema):
            name = column.name
            type_name = column.dataType.simpleString()
            text = f"texts[{index}]"
            value_exprs.append(f"{parse(text, type_name)} AS `{name}`")
            error_message = _quote_sql_string(
                f"{self._names[index]} is not a {type_name}"
            )
            type_checks.append(
                f"if(`{name}` IS NULL AND {text} != '', {error_message}, NULL)"
            )
        # array_compact also keeps this step out of the generated method that parses the values,
        # which would otherwise grow too large for the JVM to compile.
        reason = f"""
            CASE WHEN is_unfinished THEN 'a quote is never closed'
                 WHEN found = width THEN get(array_compact(array({", ".join(type_checks)})), 0)
                 ELSE format_string('%d fields where the header has %d', found, width) END
        """
        has_unclosed_quote = (
            f"""contains(record, '"') AND record RLIKE r'{UNFINISHED_RECORD}'"""
        )
        raw_values = "transform(positions, position -> get(fields, position))"
        return (
            records.selectExpr("*", f"{split_fields_sql('record')} AS fields")
            .selectExpr("*", "size(fields) AS found", f"{raw_values} AS texts")
            .selectExpr("*", *value_exprs, f"{has_unclosed_quote} AS is_unfinished")
            .selectExpr("*", f"{reason} AS reason")
            .drop("width", "positions", "fields", "found", "texts", "is_unfinished")
        )

    def _split_whole(self, files: DataFrame, spread: bool = False) -> DataFrame:
        text = ltrim("content", lit(HEADER_PREFIX_CHARS))
        if self.multiline:
            record_array = regexp_extract_all(text, lit(RECORD), 0)
        else:
            record_array = split(text, "\n")
        files_with_layout = self._with_layout(
            files.withColumn("records", record_array), header="records[0]"
        )
        records = files_with_layout.selectExpr(
            "*", "posexplode_outer(records) AS (place, record)"
        )
        if spread:
            chunk_id = expr(f"place div {RECORDS_PER_RUN}")
            records = records.repartition(
                get_shuffle_partitions(files.sparkSession), "file_id", chunk_id
            )
        return _clean_records(records, is_header="place = 0")

    def _with_headers(self, records: DataFrame) -> DataFrame:
        text = ltrim("record", lit(HEADER_PREFIX_CHARS))
        first_lines = (
            records.filter((col("place.block") == 0) & (text != ""))
            .groupBy("path", "modified_at", "bytes")
            .agg(F.min(struct("place", text.alias("text"))).alias("first"))
            .selectExpr(
                "path",
                "bytes",
                "first",
                *build_file_metadata_exprs("path", "modified_at"),
            )
        )
        headers = self._with_layout(first_lines, header="first.text").selectExpr(
            "path",
            *FILE_COLUMNS,
            "width",
            "positions",
            "first.place AS header_place",
            f"explode(sequence(0, bytes div {PIECE_BYTES})) AS piece",
        )
        salted_records = records.selectExpr(
            "*", f"place.block div {PIECE_BYTES} AS piece"
        )
        joined = salted_records.join(
            broadcast_if_small(checkpoint(headers)), ["path", "piece"]
        )
        return _clean_records(joined, is_header="place = header_place")

    def _with_layout(self, files: DataFrame, header: str) -> DataFrame:
        actual_names = f"transform({split_fields_sql(strip_carriage_return_sql(header))}, name -> lower(name))"
        expected_names = [f"lower({_quote_sql_string(name)})" for name in self._names]
        positions = ", ".join(
            f"int(array_position(names, {name}) - 1)" for name in expected_names
        )
        return files.selectExpr("*", f"{actual_names} AS names").selectExpr(
            "*", "size(names) AS width", f"array({positions}) AS positions"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _clean_records(records: DataFrame, is_header: str) -> DataFrame:
    record = strip_carriage_return_sql("record")
    return records.filter(rf"{is_header} OR record NOT IN ('', '\r')").selectExpr(
        *FILE_COLUMNS,
        f"{is_header} AS is_header",
        f"{record} AS record",
        "width",
        "positions",
    )
