import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsieve.llm.ragged import RaggedArray
from leadsieve.llm.shingle_sets import shingle_sets
from leadsieve.llm.tasks import SHUFFLE_CLEANUP_SETTING, slice_batches, workspace
from leadsieve.llm.text import decode_strings
from leadsieve.sources import files
from tests.llm.corpora import shingles

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0 \t\n\r\x0b\xa0😀", max_size=30), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_word_shingle_overlap(texts, width):
    hashed_sets = [
        set(row.tolist()) for row in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    reference_sets = [shingles(text, width) for text in texts]
    assert [len(left & right) for left in hashed_sets for right in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_long_thue_morse_words_do_not_collide():
    # A Thue-Morse string and its complement are known to collide under every polynomial hash modulo a power of two.
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    complement = word.translate(str.maketrans("ab", "ba"))
    assert len(set(shingle_sets(pa.array([word, complement]), 1).values.tolist())) == 2


def test_replaces_invalid_utf8_bytes():
    assert decode_strings(pa.array([b"a\xffb", None])) == ["a�b", ""]


def test_ragged_array_handles_serialization_slicing_and_empty_rows():
    rows = RaggedArray.of_lengths(
        np.array([5, 3, 5, 7], np.int32), np.array([0, 3, 0, 1, 0])
    )
    assert [
        row.tolist() for row in RaggedArray.from_binary(rows.to_binary()[1:4], np.int32)
    ] == [[5, 3, 5], [], [7]]
    assert rows.sums().tolist() == [0, 13, 0, 7, 0]
    distinct, counts = rows.counted()
    assert ([row.tolist() for row in distinct], counts.tolist()) == (
        [[], [3, 5], [], [7], []],
        [1, 2, 1],
    )


def test_slice_batches_limits_size_without_splitting_or_dropping_rows():
    batch = pa.record_batch({"text": ["ab", None, "cd", "x" * 50, "", "e"]})
    actual = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch, batch.slice(0, 0)], "text", 4)
    ]
    assert actual == [["ab", None, "cd"], ["x" * 50], ["", "e"]]


def test_workspace_deletes_tables_and_restores_config_on_exit(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with workspace(spark, "test") as materialize:
        [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
