"""Synthetic test corpora and pure Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leadsieve.sources.tables import create_local_table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(
    rng: random.Random, count: int, alphabet: str = "aeioubdklmnrst"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in names))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words((text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def all_links(
    sets: Mapping[int, frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    similarities = {}
    for left_id, right_id in combinations(sorted(sets), 2):
        intersection_size = len(sets[left_id] & sets[right_id])
        union_size = len(sets[left_id]) + len(sets[right_id]) - intersection_size
        if intersection_size and intersection_size >= threshold * union_size:
            similarities[left_id, right_id] = intersection_size / union_size
    return similarities


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
