"""The landing zone for delivered CSV files awaiting ingestion.

    <landing>/entity=calendar/market=Austin/<file id>_<delivery time in epoch microseconds>.csv
    <landing>/entity=rental/<file id>_<delivery time in epoch microseconds>.csv

Any other file name ending in ``.csv`` is also accepted. In that case the file id falls back to a
hash of the path, and the delivery time to the file's modification time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    unix_micros,
    url_encode,
    when,
)

from rentmart.sources.filesystem import Folder
from rentmart.sources.tables import ALL_FILES_OPTIONS

FILE_COLUMNS = ("file_id", "entity", "market", "delivered_at")
FILE_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_entity_folders(
    spark: SparkSession, landing_dir: str, entity: str
) -> list[str]:
    """List the entity's folder, or nothing if it has no deliveries. ``landing_dir`` must exist."""
    if not Folder(spark, landing_dir).exists():
        raise FileNotFoundError(f"There is no landing folder at {landing_dir}")
    folder = f"{landing_dir}/entity={entity}"
    return [folder] if Folder(spark, folder).exists() else []


def land_deliveries(deliveries: DataFrame, landing_dir: str) -> str:
    """Write each row of ``deliveries`` as a file in the landing zone and return ``landing_dir``.

    Executors write the files directly because Spark's writers can't set file names. Writes are
    atomic and existing files are skipped, so task retries and reruns are idempotent.
    """
    folder = Folder(deliveries.sparkSession, landing_dir)
    folder.create()
    uri = re.sub(r"^s3[an]:", "s3:", folder.uri)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for subfolder, file_name, content in zip(*batch.columns, strict=True):
                parent = f"{root}/{subfolder}"
                if not filesystem.get_file_info(f"{parent}/{file_name}").is_file:
                    filesystem.create_dir(parent)
                    temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(content.as_buffer())
                    filesystem.move(temp_path, f"{parent}/{file_name}")
            yield batch.select(["name"])

    subfolder = concat_ws(
        "/", *[concat(lit(f"{key}="), url_encode(key)) for key in ("entity", "market")]
    )
    file_name = format_string("%d_%d.csv", "file_id", unix_micros("delivered_at"))
    # Spark doesn't list zero-byte files, so write an empty delivery as a single newline.
    content = when(col("content") == "", "\n").otherwise(col("content"))
    files = deliveries.select(subfolder, file_name, content).toDF(
        "subfolder", "name", "content"
    )
    files.mapInArrow(write_files, "name string").write.save(
        format="noop", mode="append"
    )
    return landing_dir


def build_file_metadata_exprs(path: str, modified_at: str) -> list[str]:
    """Build SQL expressions that derive ``FILE_COLUMNS`` from a file's URL-encoded path."""

    def parse_partition_value(key: str) -> str:
        last_match = f"try_element_at(regexp_extract_all({path}, '/{key}=([^/]*)'), -1)"
        return f"try_url_decode(replace({last_match}, '%25', '%')) AS {key}"

    def parse_file_name(group: int) -> str:
        return rf"try_cast(regexp_extract({path}, r'/(-?\d+)_(-?\d+)\.csv$', {group}) AS bigint)"

    return [
        f"coalesce({parse_file_name(1)}, xxhash64({path})) AS file_id",
        parse_partition_value("entity"),
        parse_partition_value("market"),
        f"coalesce(timestamp_micros({parse_file_name(2)}), {modified_at}) AS delivered_at",
    ]


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List CSV files recursively, one row each with ``FILE_COLUMNS``, path, size and content.

    Files are only opened if the query uses the content column.
    """
    return _with_file_metadata(
        spark.read.format("binaryFile")
        .options(**FILE_LISTING_OPTIONS)
        .load(list(paths))
    )


def watch_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream one row per landed file, with the columns of ``list_files`` except content."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**FILE_LISTING_OPTIONS)
    )
    files = reader.options(
        **ALL_FILES_OPTIONS, maxFilesPerTrigger=files_per_batch
    ).load(landing_dir)
    return _with_file_metadata(files).drop("content")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _with_file_metadata(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        *build_file_metadata_exprs(
            "_metadata.file_path", "_metadata.file_modification_time"
        ),
        "path",
        "_metadata.file_size AS bytes",
        "string(content) AS content",
    )
