"""Pipeline that turns raw documents into token files for language model training.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``, where ``DATA_DIR`` holds ``documents.parquet`` and
``benchmark.parquet``. Each stage's output is written to Parquet and read back by the next stage, so losing an executor
recomputes at most the current stage.

Every stage processes texts without truncation, treats a null id like any other id, and returns empty output for empty
input. All stages but the last preserve their input columns, regardless of column names.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadsieve.llm import decontamination, jaccard_join, jobs, language_id, mixing
from leadsieve.runtime import build_session, repartition_if_small
from leadsieve.sources import files
from leadsieve.sources.outputs import OutputWriter

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the languages labelled in the corpus.

    Texts that are null or have no letters are also dropped. Rows with a null ``lang`` are excluded from training but
    still filtered. A corpus with no ``lang`` labels is returned unchanged, with a warning.
    """
    docs = repartition_if_small(docs, "doc_id")
    return language_id.drop_unidentified(docs, language_id.fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id in each cluster.

    Rows with the same id and text are deduplicated to one row. Texts without words are not clustered.
    """
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to source weights of 1, 2, 3, 1, 2, 3 and so on. Copies keep their id.

    A null source sorts last, a null text has size 0, and duplicate rows are all counted.
    """
    return mixing.mix_documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including copies, to token files and return their locations. Null text is treated as empty."""
    return jobs.tokenize(docs, folder)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing a table per stage and ``token_files`` to a new or empty ``output_dir``."""
    writer = OutputWriter(spark, output_dir)
    docs = jobs.corpus_table(spark, sf_dir, "documents")
    files.make_folder(spark, writer.folder)
    for name, stage in STAGES:
        stage_fn = (
            partial(stage, folder=writer.path("token_files"))
            if stage is write_tokens
            else stage
        )
        docs = writer.table(name, stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    written = run(build_session(), arguments.data_dir, arguments.output_dir)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
