"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rentmart.llm.texts import ddl_to_arrow_schema

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "count anchor part shard block host kept score topic n_tokens term position word words start "
    "probability copies representative component_id n_words spans segments row toxic piece parts"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "ÄÖ äö İı ǅ 中文 🙂🙂 a b c d \x00 e\x1cf",
    "echo " * 300,
    "x" * 3000,
    "line one\nline one\n\n\nline one\r\n \n \n",
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 2000) -> str:
    """Generate random words from syllables, skewed towards the start of the vocabulary."""
    syllables = "ba ke li mo nu pra sté vo zu dri".split()
    word_ids = [int(vocabulary ** rng.random()) for _ in range(n_words)]
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER) if lower else text
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a randomly ordered documents DataFrame with list indices as ids and conflicting columns."""
    rows = [
        (
            doc_id,
            text,
            [None, "en", "de"][doc_id % 3],
            ["a", "b", "c", None][doc_id % 4],
            None,
        )
        for doc_id, text in enumerate(texts)
    ]
    random.Random(0).shuffle(rows)
    schema = ddl_to_arrow_schema(DOCUMENTS_SCHEMA)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def with_duplicate_and_null_ids(docs: DataFrame) -> DataFrame:
    """Add rows that ``deduplicate_by_id`` drops: exact duplicates, null-text duplicates and null ids."""
    null_text_docs = docs.withColumn("text", lit(None).cast("string"))
    null_id_docs = docs.withColumn("doc_id", lit(None).cast("long"))
    return docs.union(docs).union(null_text_docs).union(null_id_docs).coalesce(3)


def load_sample_texts(
    data_dir: str, table: str = "documents", key: str = "doc_id"
) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row[key]: row["text"] for row in rows}


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect the given columns into a dict keyed by id, asserting that the ids are unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
