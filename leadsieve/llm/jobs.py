"""Jobs that run the corpus operators on a directory of Parquet tables with production parameters.

The tables are ``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import MissingInputError
from leadsieve.functions.expressions import project
from leadsieve.llm import (
    chat,
    decontamination,
    hard_negatives,
    html_extraction,
    jaccard_join,
    language_id,
    mixing,
    quality,
    spelling,
    token_files,
    url_filter,
    vector_search,
    warc,
)
from leadsieve.llm.vector_blocks import quantize_vectors
from leadsieve.runtime import new_scratch_dir, spill, repartition_if_small
from leadsieve.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vector, with components quantized to 1/256."""
    vectors = quantize_vectors(corpus_table(spark, data_dir, "embeddings"), steps=256)
    return vector_search.find_top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, vector_search.SearchConfig(k=5)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain at least half of a benchmark item, with the item and the matching spans."""
    docs, benchmark = (
        corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        repartition_if_small(docs, "doc_id"), benchmark
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix whose source weights cycle through 1, 2, 3."""
    return mixing.build_mix_plan(
        repartition_if_small(corpus_table(spark, data_dir, "documents"), "doc_id")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_extraction.extract_main_text(
        repartition_if_small(corpus_table(spark, data_dir, "pages"), "page_id")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    similarity_config = jaccard_join.SimilarityConfig(shingle_words=4, threshold=0.85)
    return jaccard_join.find_similarity_components(
        corpus_table(spark, data_dir, "documents"), similarity_config
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out the labels of one third from training."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = corpus_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    model = quality.fit_quality_model(docs, labels, metadata=["n_chars"])
    scored = quality.score_quality(repartition_if_small(docs, "doc_id"), model)
    return project(
        scored,
        "doc_id",
        held_out=held_out,
        score="score",
        predicted="int(score >= 0.5)",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return the record metadata for each page."""
    warc_dir = output_dir or new_scratch_dir(spark, "warc")
    warc.write_warc(corpus_table(spark, data_dir, "pages"), warc_dir)
    payload_exprs = {
        "payload_bytes": "bigint(length(payload))",
        "payload_digest": "sha2(payload, 256)",
    }
    headers = ("page_id", "record_id", "record_type", "refers_to_record")
    records = project(warc.read_warc(spark, warc_dir), *headers, **payload_exprs)
    return warc.resolve_revisits(spill(records), tuple(payload_exprs)).select(
        "page_id", *payload_exprs, "record_type", "refers_to"
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training windows with loss masks."""
    return chat.format_conversations(corpus_table(spark, data_dir, "conversations"))


def tokenized_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files and return each document's position in them."""
    return tokenize(
        corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def tokenize(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read (doc_id, start, n_tokens, ids_crc32) back from them.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(
            f"Name the folder that holds {TOKENIZER_FILE}, or set TOKENIZER_DIR"
        )
    tokens_dir = output_dir or new_scratch_dir(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs,
        tokens_dir,
        os.path.join(tokenizer_dir, TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    tokens_df = token_files.read_token_files(docs.sparkSession, tokens_dir)
    return project(tokens_df, "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one fifth from training."""
    docs = repartition_if_small(corpus_table(spark, data_dir, "documents"), "doc_id")
    held_out = _in_fold(0, of=5)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(f"NOT {held_out}"))
    )
    return project(
        predictions,
        "doc_id",
        held_out=held_out,
        lang_pred="lang_pred",
        score="score",
        rejected="rejected",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map words to a much more frequent spelling one edit away.

    Only words with at least five letters and three occurrences are included.
    """
    docs = repartition_if_small(corpus_table(spark, data_dir, "documents"), "doc_id")
    return spelling.group_variants(spelling.extract_word_occurrences(docs))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block every page by its longest matching URL rule, falling back to the host link graph.

    ``rules_path`` is a Parquet table of (host, path, verdict) that replaces ``URL_RULES``.
    """
    rules = (
        read_table(spark, rules_path)
        if rules_path
        else url_filter.create_rule_table(spark, URL_RULES)
    )
    return url_filter.classify_urls(corpus_table(spark, data_dir, "pages"), rules)


def training_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every 100th vector.

    A hard negative has a different label and scores 80 to 100% of the positive's score.
    """
    return mine_embedding_triplets(corpus_table(spark, data_dir, "embeddings"))


def mine_embedding_triplets(embeddings: DataFrame) -> DataFrame:
    """Compute :func:`training_triplets` for any embeddings table, with components quantized to 1/256."""
    vectors = quantize_vectors(embeddings, steps=256)
    return hard_negatives.mine_hard_negatives(
        vectors.filter("vec_id % 100 = 0"), vectors
    )


def _in_fold(fold: int, of: int) -> str:
    """Build a SQL predicate that selects a fold by ``doc_id`` hash, deterministic across runs and engines."""
    return f"(crc32(binary(string(doc_id))) % {of} <=> {fold})"
