import math
import random
import zlib
from collections import Counter

import pytest

from leadsieve.llm import jobs, language_id
from leadsieve.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from leadsieve.llm.rows import sample_per_class
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import (
    make_documents_df,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Alphabets for synthetic languages. Language "bb" is written in two scripts, Latin and Cyrillic.
LATIN = "aeikt"
CYRILLIC = "аеикт"
OTHER_LATIN = "oumnr"
GREEK = "αεικτ"


def prose(alphabet, seed, n_words=150):
    return " ".join(random_words(random.Random(seed), n_words, alphabet))


@pytest.fixture(scope="module")
def model(spark):
    labelled_alphabets = [
        (OTHER_LATIN, "aa"),
        (LATIN, "bb"),
        (LATIN, "bb"),
        (LATIN, "bb"),
        (CYRILLIC, "bb"),
    ] * 12
    rows = [
        (doc_id, prose(alphabet, doc_id), lang)
        for doc_id, (alphabet, lang) in enumerate(labelled_alphabets)
    ]
    rows += [
        (None, prose(GREEK, 0), None),
        (70, None, "cc"),
        (71, "123", "dd"),
        *[rows[0]] * 30,
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_local_table(spark, rows, LABELLED_SCHEMA), "_share", "_draw"
        )
    )


def test_job_is_accurate_on_held_out_set_and_rejects_no_high_quality_documents(
    spark, medium_dir
):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(medium_dir, "labels")
        if row["quality"] == 1
    }
    predictions = jobs.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_langs
    }
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert all(
        0 <= row.score <= 1 and not (row.rejected and row.doc_id in high_quality_ids)
        for row in predictions
    )


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    def count_ngrams(text):
        return Counter(
            f" {text} "[max(end - size, 0) : end]
            for end in range(2, len(text) + 3)
            for size in (2, 3, 4)
        )

    def l2_normalize(vector):
        norm = math.hypot(*vector.values())
        return Counter({ngram: weight / norm for ngram, weight in vector.items()})

    def tf_idf(text):
        return l2_normalize(
            {
                ngram: n**0.5 * (1 + math.log(21 / (1 + doc_freq[ngram])))
                for ngram, n in count_ngrams(text).items()
            }
        )

    rows = [
        (doc_id, prose(alphabet, doc_id, 12), alphabet)
        for doc_id, alphabet in enumerate(["aek", "akt"] * 10)
    ]
    doc_freq = Counter(ngram for _, text, _ in rows for ngram in count_ngrams(text))
    centroids = {
        rows[i][2]: l2_normalize(sum((tf_idf(row[1]) for row in rows[i::2]), Counter()))
        for i in (0, 1)
    }
    texts = [prose(alphabet, 50, 15) for alphabet in ("aek", "akt", "aeekt", "atttx")]
    model = fit_language_model(
        create_local_table(spark, rows, LABELLED_SCHEMA), centroids_per_language=1
    )
    for text, row in zip(
        texts,
        collect_sorted_rows(
            identify_languages(make_documents_df(spark, enumerate(texts)), model)
        ),
        strict=True,
    ):
        best_match = max(
            (
                sum(weight * centroid[ngram] for ngram, weight in tf_idf(text).items()),
                lang,
            )
            for lang, centroid in centroids.items()
        )
        assert row[1:3] == (best_match[1], pytest.approx(best_match[0], abs=0.01))


def test_scores_many_languages_in_blocks_and_breaks_ties_by_first_language(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 30 * 1024 * 1024)
    rows = [
        (
            doc_id,
            prose([chr(0x4E00 + 3 * doc_id + n) for n in range(3)], doc_id, 9),
            f"l{doc_id:03}",
        )
        for doc_id in range(300)
    ]
    tied_rows = [(doc_id, "a", f"twin{doc_id}") for doc_id in range(300, 310)]
    labelled_df = create_local_table(spark, rows + tied_rows, LABELLED_SCHEMA)
    predictions = collect_sorted_rows(
        identify_languages(labelled_df, fit_language_model(labelled_df, 1)),
        "doc_id",
        "lang_pred",
    )
    assert predictions == [
        (doc_id, lang if doc_id < 300 else "twin300")
        for doc_id, _, lang in rows + tied_rows
    ]


def test_learns_centroid_per_script_and_rejects_unknown_language(spark, model):
    texts = [
        prose(alphabet, 99, 1000) for alphabet in (OTHER_LATIN, LATIN, CYRILLIC, GREEK)
    ] + ["Kite!"]
    predictions = sorted(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert set(collect_sorted_rows(model.centroids, "lang")) == {("aa",), ("bb",)}
    assert [row.lang_pred for row in predictions if not row.rejected] == [
        "aa",
        "bb",
        "bb",
        "bb",
    ]
    assert min(row.score for row in predictions[:3]) > 0.9
    assert predictions[3].rejected and predictions[3].lang_pred in ("aa", "bb")


def test_repeated_line_in_another_language_does_not_change_prediction(spark, model):
    text = prose(OTHER_LATIN, 1) + f"\n{prose(LATIN, 2, 20)}" * 20
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, text)]), model),
        "lang_pred",
        "rejected",
    ) == [("aa", False)]


def test_handles_edge_case_rows(spark, model):
    long_text = prose(LATIN, 5, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, long_text),
        (4, long_text),
        (None, prose(OTHER_LATIN, 6).upper()),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "lang", "score", "rejected"
    )
    predictions = collect_sorted_rows(identify_languages(docs_df, model))
    assert predictions[1:4] == [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)]
    assert (predictions[0][1], predictions[4][1], predictions[4]) == (
        "aa",
        "bb",
        predictions[5],
    )
    assert collect_sorted_rows(
        drop_unidentified(docs_df, model), "doc_id", "rejected"
    ) == [(None, "mine"), (4, "mine"), (4, "mine")]
    assert collect_sorted_rows(identify_languages(docs_df.limit(0), model)) == []


def test_model_fit_on_empty_table_predicts_undetermined_and_drops_no_rows(
    spark, caplog
):
    model = fit_language_model(create_local_table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "words")]), model)
    ) == [(1, "und", 0.0, True)]
    assert collect_sorted_rows(
        drop_unidentified(make_documents_df(spark, [(1, "words")]), model)
    ) == [(1, "words")]
    assert "No language could be learned" in caplog.text


def test_sample_per_class_is_capped_and_deterministic_and_keeps_all_rare_class_rows(
    spark,
):
    df = spark.range(5000).selectExpr("id", "IF(id < 7, 'rare', 'common') AS lang")
    sample = collect_sorted_rows(sample_per_class(df, "lang", ["id"], 20))
    assert [lang for _, lang in sample] == ["rare"] * 7 + ["common"] * 20
    assert (
        collect_sorted_rows(sample_per_class(df.repartition(3), "lang", ["id"], 20))
        == sample
    )
