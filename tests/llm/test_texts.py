import pickle
import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from rentmart.llm.corpus import deduplicate_by_id
from rentmart.llm.texts import RangeHasher, _PickledByValue
from tests.support import assert_same_rows


def test_range_hashes_are_position_independent():
    hasher, other_hasher = (
        RangeHasher(np.frombuffer(text, np.uint8)) for text in (b"abcab\0", b"xxab")
    )
    bigram_hashes = hasher.sliding(2)
    assert (
        bigram_hashes[0]
        == bigram_hashes[3]
        == other_hasher.between(np.array([2]), np.array([4]))[0]
    )
    assert len({*bigram_hashes, *hasher.sliding(3)}) == 8


def test_broadcast_objects_unpickle_without_package_installed(tmp_path):
    payload = pickle.dumps(
        _PickledByValue(cloudpickle.dumps(RangeHasher(np.zeros(3, np.uint8))))
    )
    script = "import sys, pickle; sys.modules['rentmart'] = None\n"
    script += "pickle.load(sys.stdin.buffer).sliding(2)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_deduplication_keeps_max_row_per_id(spark):
    rows = [
        (1, "a", {"z": 1}),
        (1, "b", None),
        (2, None, {"a": 1}),
        (2, None, {"b": 1}),
    ]
    schema = "doc_id long, text string, `odd.name` map<string, int>"
    docs = spark.createDataFrame([*rows, (None, "c", None)], schema)
    assert_same_rows(
        list(map(tuple, deduplicate_by_id(docs).collect())), [rows[1], rows[3]]
    )
