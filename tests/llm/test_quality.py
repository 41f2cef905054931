import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from leadsieve.llm import jobs
from leadsieve.llm.quality import (
    QualityModel,
    Training,
    fit_quality_model,
    score_quality,
)
from leadsieve.llm.quality_features import (
    STATISTICS_OFFSET,
    RAMPS_PER_STATISTIC,
    NUM_WORD_FEATURES,
    extract_document_features,
)
from leadsieve.llm.ragged import RaggedArray
from leadsieve.llm.text import HASH_BASE, splitmix64
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import (
    make_documents_df,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_features(text):
    words = text.lower().split()
    lines = list(filter(None, text.split("\n")))
    size = len(text) + 1
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    punctuation = ".,;:?'\"()-"

    def char_fraction(predicate):
        return sum(map(predicate, text)) / size

    def duplicate_fraction(items, ngram_size=1):
        return (
            1
            - len({tuple(items[i : i + ngram_size]) for i in range(len(items))})
            / len(items)
            if items
            else 0
        )

    statistics = [
        math.log(1 + len(words), 50_000),
        math.log(max(n_words / n_lines, 1), 1000),
        sum(map(len, words)) / n_words / 16,
        char_fraction(str.isalpha),
        char_fraction(str.isupper) ** 0.5,
        char_fraction(str.isdigit) ** 0.5,
        (4 * char_fraction(punctuation.__contains__)) ** 0.5,
        (
            2
            * char_fraction(
                lambda char: not (
                    char.isalnum() or char.isspace() or char in punctuation
                )
            )
        )
        ** 0.5,
        sum(line[-1] in '.?!"' for line in lines) / n_lines,
        sum(line[0].isupper() for line in lines) / n_lines,
        sum(len(line) < 30 for line in lines) / n_lines,
        duplicate_fraction(lines),
        duplicate_fraction(words),
        sum(n * (n - 1) for n in Counter(words).values()) ** 0.5 / n_words,
        duplicate_fraction(words, 2),
        duplicate_fraction(words, 5),
    ]
    hashes = [
        sum((ord(char) + 1) * HASH_BASE**i for i, char in enumerate(word)) % 2**64
        for word in words
    ]
    bucket_counts = Counter(
        (splitmix64(np.array(hashes, np.uint64)) % NUM_WORD_FEATURES).tolist()
    )
    ramps = (
        min(max(value * RAMPS_PER_STATISTIC - ramp, 0), 1)
        for value in statistics
        for ramp in range(RAMPS_PER_STATISTIC)
    )
    return {bucket: (n / n_words) ** 0.5 for bucket, n in bucket_counts.items()} | dict(
        enumerate(ramps, STATISTICS_OFFSET)
    )


def test_features_match_reference_implementation():
    rng, fragments = random.Random(2), [
        "The",
        "the",
        "mill.",
        "Über",
        "42",
        "#!",
        "(a)",
        " ",
        " ",
        " ",
        "\n",
        "\n\n",
    ]
    texts = [
        "",
        "same line\n" * 9,
        *("".join(rng.choices(fragments, k=rng.randint(1, 200))) for _ in range(30)),
    ]
    features, values = extract_document_features(pa.array(texts), [])
    for text, doc_features, doc_values in zip(
        texts, features, features.holding(values), strict=True
    ):
        assert dict(zip(doc_features.tolist(), doc_values.tolist())) == pytest.approx(
            reference_features(text), abs=1e-5
        )


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.3, (9, 5))
    values = rng.normal(size=6)
    features = np.array([0, 2, 3, 5, 7, 8])
    terms = parameters[features] * values[:, None]
    logit = (
        0.2
        + terms[:, 0].sum()
        + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
    )
    actual = QualityModel(0.2, parameters, np.zeros(9)).probabilities(
        RaggedArray(features, np.array([0, 6, 6])), values
    )
    assert actual == pytest.approx(1 / (1 + np.exp([-logit, -0.2])))


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    predictions = sorted(jobs.document_quality(spark, medium_dir).collect())
    assert [row.held_out for row in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in range(1000)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)

    flipped_labels = [
        (doc_id, label ^ predictions[doc_id].held_out)
        for doc_id, label in true_labels.items()
    ]
    create_local_table(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    stripped_docs_df = jobs.corpus_table(spark, medium_dir, "documents").drop(
        "lang", "source"
    )
    stripped_docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(jobs.document_quality(spark, str(tmp_path)).collect()) == predictions


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    rows = [
        (doc_id, ("ship", "shop")[doc_id % 2], ("sea", "town")[doc_id // 2 % 2])
        for doc_id in range(80)
    ]
    docs_df = create_local_table(spark, rows, "doc_id bigint, text string, site string")
    labels = [(doc_id, int(doc_id % 2 == doc_id // 2 % 2)) for doc_id in range(80)]
    training_config = Training(factor_learning_rate=0.1)
    model = fit_quality_model(
        docs_df,
        create_local_table(spark, labels[:40], LABELS_SCHEMA),
        ["site"],
        training_config,
    )
    assert (
        collect_sorted_rows(
            score_quality(docs_df, model), "doc_id", "int(score >= 0.5)"
        )
        == labels
    )


def test_fit_respects_max_documents(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"word{doc_id}") for doc_id in range(60)]
    )
    labels_df = create_local_table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(500)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        docs_df, labels_df, training=Training(max_documents=10, steps=5)
    )
    assert np.count_nonzero(model.parameters[:NUM_WORD_FEATURES].any(axis=1)) == 10


def test_fit_uses_every_document_in_large_sample(spark):
    texts = list(map(" ".join, zip(*[iter(random_words(random.Random(3), 1200))] * 2)))
    labels_df = create_local_table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(600)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        make_documents_df(spark, enumerate(texts)),
        labels_df,
        training=Training(steps=1),
    )
    word_features = {
        feature
        for text in texts
        for feature in reference_features(text)
        if feature < NUM_WORD_FEATURES
    }
    assert set(np.flatnonzero(model.parameters[:NUM_WORD_FEATURES, 0])) == word_features


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(1), 100_000))
    rows = [
        (None, "no id", None),
        (1, None, 0),
        (2, "", 0),
        (3, long_text, -5),
        (3, long_text, -5),
        (4, "\n\n", None),
    ]
    docs_df = create_local_table(spark, rows, "doc_id bigint, text string, n_chars int")
    docs_df = with_conflicting_columns(docs_df, "quality", "label", "score", "draw")
    labels_df = create_local_table(
        spark,
        [(None, 1), (1, 0), (1, 0), (2, None), (3, 1), (4, 0), (4, 1), (9, 1)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        docs_df, labels_df, ["n_chars"], Training(steps=20, batch_size=2)
    )
    scores = [score for _, score in collect_sorted_rows(score_quality(docs_df, model))]
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    assert scores[1] == scores[2] < 0.5 < scores[3] == scores[4]
    assert collect_sorted_rows(score_quality(docs_df.limit(0), model)) == []
    assert {
        row.score
        for row in score_quality(
            docs_df, fit_quality_model(docs_df, labels_df.limit(0))
        ).collect()
    } == {0.5}
