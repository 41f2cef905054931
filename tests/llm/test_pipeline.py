import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from leadsieve.llm.token_files import read_token_files
from leadsieve.runtime import spill
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import apply_random_edits, random_words, with_conflicting_columns
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    # The corpus and benchmark are synthetic.
    rng = random.Random(1)
    clean_docs = [random_words(rng, 200, "aeikt") for _ in range(40)]
    benchmark_item = random_words(rng, 30, "aeikt")
    texts = [
        *map(" ".join, clean_docs),
        None,
        "12 345",
        " ".join(random_words(rng, 200, "αεικτ")),
    ]
    texts += [
        " ".join(clean_docs[0]),
        " ".join(apply_random_edits(rng, clean_docs[1], 2)),
        " ".join(benchmark_item[15:] + clean_docs[2][:9] + benchmark_item[:15]),
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id == 42 else "aa",
            "source": "ab"[doc_id % 2],
            "n_chars": 0,
        }
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [" ".join(benchmark_item)]}),
        tmp_path / "benchmark.parquet",
    )

    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(row == rows[row["doc_id"]] for output in stage_outputs for row in output)
    known_language_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        sorted(row["doc_id"] for row in output) for output in stage_outputs
    )
    assert (known_language_ids, deduplicated_ids, decontaminated_ids) == (
        [*range(40), 43, 44, 45],
        [*range(40), 45],
        [*range(40)],
    )
    counts_by_source = Counter(doc_id % 2 for doc_id in mixed_ids)
    assert counts_by_source[0] in (13, 14) and counts_by_source[1] in (26, 27)
    assert [
        row.doc_id for row in sorted(result, key=lambda row: row.start)
    ] == mixed_ids
    assert read_token_files(
        spark, str(tmp_path / "out" / "token_files")
    ).count() == len(mixed_ids)


def test_every_stage_handles_edge_case_rows_and_conflicting_columns(spark, small_dir):
    rng = random.Random(2)
    first_text, second_text, long_text = (
        " ".join(random_words(rng, count, "aeikt")) for count in (300, 300, 60_000)
    )
    valid_rows = [
        (None, first_text, None, None, None),
        (1, second_text, "aa", None, 5),
        (2, long_text, "aa", None, None),
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (3, None, "aa", "a", 0),
        (4, "", None, "a", 0),
        (None, None, None, None, None),
    ]
    docs_df = with_conflicting_columns(
        create_local_table(spark, rows, DOCUMENTS_SCHEMA),
        "key",
        "row",
        "_value",
        "score",
        "`a.b`",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_columns, docs_df = docs_df.columns, spill(
            stage(spark, docs_df, small_dir)
        )
        assert docs_df.columns == input_columns
    assert collect_sorted_rows(docs_df) == [(*row, *["mine"] * 5) for row in valid_rows]
    assert [
        row[1]
        for row in collect_sorted_rows(
            corpus_pipeline.write_tokens(spark, docs_df, small_dir), "start", "doc_id"
        )
    ] == [
        None,
        1,
        2,
    ]


def test_empty_corpus_produces_no_tokens(spark, small_dir):
    docs_df = create_local_table(spark, [], DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs_df = spill(stage(spark, docs_df, small_dir))
    assert (docs_df.columns, docs_df.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
