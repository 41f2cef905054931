import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from leadsieve.errors import InputError, MissingInputError
from leadsieve.llm import jobs, simple8b
from leadsieve.llm.token_files import read_token_files, write_token_files
from leadsieve.llm.tokenizing import CachedPieceEncoder, supports_piecewise_encoding
from tests.llm.corpora import (
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*" \n\t\xa0.,'aéя7\0", "  ", "\r\n", "'s", "The", "<|endoftext|>"]
RUNS = st.lists(
    st.tuples(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        st.integers(1, 300),
    )
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@settings(deadline=None, database=None)
@given(RUNS, st.integers(0, 2000), st.integers(0, 700), st.sampled_from([4, 15, 33]))
def test_simple8b_round_trips_any_range(runs, start, count, max_slot_bits):
    values = np.array(
        [value for value, length in runs for _ in range(length % 5 or length)],
        np.uint32,
    )
    packed = simple8b.pack(values, max_slot_bits)
    assert packed.unpack().tolist() == values.tolist()
    assert (
        packed.unpack(start, start + count).tolist()
        == values[start : start + count].tolist()
    )


def test_simple8b_packs_words_densely_and_escapes_large_values():
    packed = simple8b.pack(np.array([0] * 60 + [1, 50_000, 20_000, 3], np.uint32))
    assert packed.words.tolist() == [
        2 << 60 | 2**60 - 1,
        12 << 60 | 4 << 45 | 20_001 << 30 | 0 << 15 | 2,
    ]
    assert packed.escapes.tolist() == [50_000]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, texts):
    encoder = CachedPieceEncoder(tokenizer)
    expected = [tokenizer.encode(text or "").ids for text in texts]
    for _ in ("unknown", "remembered"):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected


def test_only_plain_byte_level_tokenizers_support_piecewise_encoding(
    tokenizer, tokenizer_file
):
    assert supports_piecewise_encoding(tokenizer)
    assert not supports_piecewise_encoding(
        Tokenizer.from_file(str(Path(tokenizer_file).with_name("word_bpe_49k.json")))
    )


def test_job_round_trips_token_ids_for_every_document(spark, small_dir, tokenizer):
    expected, start = [], 0
    for row in sorted(
        read_table_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert collect_sorted_rows(jobs.tokenized_documents(spark, small_dir)) == expected


def test_edge_case_rows_stay_sorted_across_multiple_files(
    spark, tmp_path, tokenizer, tokenizer_file
):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "twice"),
        (1, "twice"),
        (2, "long, " * 60_000),
    ]
    rows += [(doc_id, f"text {doc_id}") for doc_id in range(3, 40)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows[::-1]), "tie", "ids", "start"
    )
    assert (
        write_token_files(
            docs_df, str(tmp_path), tokenizer_file, 70_000, file_text_bytes=100_000
        ).count()
        > 2
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 70_000]) for doc_id, text in rows
    ]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(ids) for _, ids in expected[:-1]]),
    ]


def test_texts_with_duplicate_id_are_ordered_deterministically(spark):
    rows = [(7, f"text {i}") for i in range(9)]
    forward_result, reversed_result = (
        collect_sorted_rows(jobs.tokenize(make_documents_df(spark, input_rows)))
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result and len(
        {row[-1] for row in forward_result}
    ) == len(rows)


def test_empty_table(spark, tmp_path, tokenizer_file):
    write_token_files(make_documents_df(spark, []), str(tmp_path), tokenizer_file, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_raises_on_incomplete_non_empty_or_corrupt_directory(
    spark, tmp_path, tokenizer_file
):
    docs_df = make_documents_df(spark, [(1, "some words")])
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(docs_df, str(tmp_path), tokenizer_file, 2)
    with pytest.raises(InputError, match="not empty"):
        write_token_files(docs_df, str(tmp_path), tokenizer_file, 2)
    # Simulate corruption by overwriting one byte.
    [path] = tmp_path.glob("*.s8b")
    path.write_bytes(path.read_bytes()[:40] + b"?" + path.read_bytes()[41:])
    with pytest.raises(PySparkException, match="damaged segment"):
        read_token_files(spark, str(tmp_path)).collect()
