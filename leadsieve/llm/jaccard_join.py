"""Exact Jaccard similarity self-join of documents over word shingles, using PartEnum signatures.

1. Signatures are computed map-side, and documents with identical shingle sets are deduplicated by digest.
2. The signatures are shuffled with only a numeric set id. Signatures shared by the same sets are merged into one
   bucket. A set remains a candidate only if it shares a quorum of its signatures; only these sets are materialized.
3. Candidate pairs are never materialized. Instead, each set is assigned to a home chunk, a partition of bounded size
   that also holds most of its candidates, and each task verifies one chunk.
4. If a set has candidates in other chunks, its sketch is shuffled to their region, a range of chunks whose sketches
   fit in one task. Its shingles are then replicated only to the chunks where the sketch cannot rule out a match.

When only the connected components are needed, most cross-chunk comparisons can be skipped: a bucket is pruned if its
sets are already connected, and otherwise only the sets outside its largest component are shuffled. While there are
many of those, large components first send a few probe sets, which merges the fragments of a cluster that spans many
chunks. This avoids quadratic work even when a third of the corpus consists of near-duplicates of one text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from leadsieve.errors import InputError
from leadsieve.functions.expressions import with_columns, project, aggregate_by
from leadsieve.functions.numeric import total
from leadsieve.llm.part_enum import PartEnum
from leadsieve.llm.rows import row_key, join_on_row_key
from leadsieve.llm.set_verification import screened_visits, verified_links
from leadsieve.llm.shingle_sets import SignatureGenerator
from leadsieve.llm.tasks import Columns, Materializer, map_groups, workspace
from leadsieve.operators.components import connected_components
from leadsieve.operators.lookups import lookup_join, filter_by_keys
from leadsieve.operators.ordering import first_per_group, top_n_per_group
from leadsieve.runtime import spill, repartition_if_small

EDGES_SCHEMA = "node bigint, other bigint, jaccard double"

# Fixed weight added to each set's shingle count, which bounds the number of sets per chunk.
PER_SET_OVERHEAD = 200
TOTAL_WEIGHT_SQL = f"sum(n_shingles + {PER_SET_OVERHEAD})"

# A sketch is at least this many times smaller than its set.
CHUNKS_PER_REGION = 16

MAX_PROBE_SETS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``chunk_shingles`` is the number of shingles a task holds in memory at a time; it never affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.chunk_shingles) < 1
            or not 0 < self.threshold <= 1
        ):
            raise InputError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row, labeling each connected component by its smallest id.

    Reads ``doc_id`` and the full ``text``, without truncation. A text shorter than one shingle counts as a single
    shingle. A text that is null or has no words has no shingles and matches nothing. Rows with duplicate ids are
    separate documents, and null ids sort first. Empty input returns no rows. Shingles are compared by 64-bit hashes.
    """
    labeled = _assign_components(docs, similarity)
    return project(
        labeled,
        doc_id="document.doc_id",
        n_shingles="n_shingles",
        component_id="first.doc_id",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives as (doc_id, other_id, jaccard), and (doc_id, representative_id) per row.

    A representative is the smallest id among documents with identical shingle sets. Each pair lists the smaller id
    first. Edge cases are handled as in :func:`find_similarity_components`.
    """
    with workspace(docs.sparkSession, "jaccard") as store:
        join = _SimilarityJoin(docs, similarity, store)
        ids = join.homes.select("node", "document.doc_id")
        pairs = (
            store(join.all_links())
            .join(ids, "node")
            .join(ids.toDF("other", "other_id"), "other")
        )
        pairs = project(pairs, "jaccard", ids="sort_array(array(doc_id, other_id))")
        members = project(
            join.members,
            doc_id="document.doc_id",
            representative_id="representative.doc_id",
        )
        return spill(
            project(pairs, doc_id="ids[0]", other_id="ids[1]", jaccard="jaccard")
        ), spill(members)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, in each component from :func:`find_similarity_components`."""
    key_stats = aggregate_by(
        _assign_components(docs, similarity),
        "document",
        is_first="min(document = first)",
        rows="count(*)",
    )
    duplicates = spill(
        project(
            key_stats.filter("rows > 1 OR NOT is_first"),
            key="document",
            value="is_first",
        )
    )
    flagged, is_first_col = join_on_row_key(docs, duplicates, "text")
    deduplicated = flagged.filter(f"{is_first_col} IS NULL")
    if not duplicates.filter("value").isEmpty():
        deduplicated = deduplicated.union(
            first_per_group(
                flagged.filter(is_first_col), ["doc_id", "text"], "to_json(struct(*))"
            )
        )
    return deduplicated.drop(is_first_col)


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (document, n_shingles, first) per row, where ``first`` is the smallest document key in its component."""
    with workspace(docs.sparkSession, "jaccard") as store:
        join = _SimilarityJoin(docs, similarity, store)
        assignments = join.homes_in(join.roots())
        first_docs = lookup_join(
            assignments,
            aggregate_by(assignments, "component", first="min(document)"),
            ["component"],
            ["node"],
        )
        labeled = lookup_join(
            join.members, first_docs.select("node", "first"), ["node"], ["serial"]
        )
        return spill(
            project(
                labeled,
                "document",
                "n_shingles",
                first="coalesce(first, representative)",
            )
        )


class _SimilarityJoin:
    """Intermediate state of the similarity self-join.

    A ``node`` identifies a distinct shingle set by the ``serial`` of its first document. ``members`` maps every
    document to its node, and ``homes`` assigns each candidate node to a chunk.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, store: Materializer
    ):
        self._threshold = similarity.exact_threshold
        self._capacity = similarity.chunk_shingles
        self._store = store
        docs = repartition_if_small(docs.select("doc_id", "text"), "doc_id")
        generator = SignatureGenerator.for_corpus(
            docs, similarity.shingle_words, PartEnum(self._threshold)
        )
        self.members = self._collapsed(
            store(
                with_columns(
                    generator.profiles(docs), serial="monotonically_increasing_id()"
                )
            )
        )
        distinct_sets = self.members.filter("node = serial")
        self._postings = store(self._shared_signatures(distinct_sets))
        self._chunks, self.homes = self._dealt(distinct_sets)
        texts = lookup_join(
            project(docs, "text", document=row_key("text")),
            self.homes,
            ["document"],
            ["document"],
        )
        texts = (
            texts.filter("node IS NOT NULL")
            .select("node", "n_shingles", "chunk", "text")
            .dropDuplicates(["node"])
        )
        self._sets = store(generator.contents(texts))

    def all_links(self) -> DataFrame:
        """Return every edge once. For a cross-chunk pair, the set in the lower-numbered chunk is the one shuffled."""
        assignments = with_columns(self.homes, component="node")
        postings = self._unsettled(self._postings, assignments)
        routes = self._screened(assignments, postings, postings).filter(
            "chunk <= destination"
        )
        return self._links_at_home(every_link=True).union(
            self._links_abroad(routes, every_link=True)
        )

    def roots(self) -> DataFrame:
        """Return (node, root) for every set that is not the smallest in its component.

        Probe rounds repeat only while each at least halves the outbound signatures of large components. The final
        round is always exhaustive.
        """
        roots = connected_components(self._store(self._links_at_home(every_link=False)))
        postings = self._postings
        signature_count = math.inf
        is_complete = self._chunks == 1
        while not is_complete:
            assignments = self.homes_in(roots)
            postings = self._unsettled(postings, assignments)
            outbound = postings.filter("component != largest.component")
            if outbound.isEmpty():
                break
            large_components = aggregate_by(
                assignments, "component", sets="count(*)"
            ).filter(f"sets > {MAX_PROBE_SETS}")
            large_outbound = outbound.join(large_components, "component", "left_semi")
            signature_count, previous_count = (
                large_outbound.selectExpr(total("signatures")).first()[0],
                signature_count,
            )
            is_complete = not self._capacity < signature_count <= previous_count / 2
            routes = (
                self._screened(assignments, outbound, postings)
                if is_complete
                else _assign_probe_sets(assignments, large_outbound)
            )
            new_edges = self._store(self._links_abroad(routes, every_link=False))
            if not new_edges.isEmpty():
                roots = connected_components(
                    new_edges.select("node", "other").union(roots)
                )
        return roots

    def homes_in(self, roots: DataFrame) -> DataFrame:
        """Return the chunk assignments with each set's ``component`` added."""
        return self._store(
            with_columns(
                self.homes.join(roots, "node", "left"), component="coalesce(root, node)"
            )
        )

    def _collapsed(self, profiles: DataFrame) -> DataFrame:
        by_digest = aggregate_by(
            profiles,
            "digest",
            twin="min(struct(document, serial))",
            copies="count(digest)",
        )
        joined = lookup_join(
            profiles,
            self._store(by_digest.filter("copies > 1").drop("copies")),
            ["digest"],
            ["serial"],
        )
        return with_columns(
            joined,
            node="coalesce(twin.serial, serial)",
            representative="coalesce(twin.document, document)",
        )

    def _shared_signatures(self, sets: DataFrame) -> DataFrame:
        """Return postings as (bucket, anchor, node, signatures). The anchor is the minimum node hash in the bucket.

        Rare signatures are shuffled once. A common one may occur in a third of all sets, so those are pre-aggregated
        to avoid skew.
        """
        aggregates = {
            "bucket": "bit_xor(xxhash64(node))",
            "anchor": "min(xxhash64(node))",
            "sets": "count(*)",
        }
        rare, common = (
            project(sets, "node", signature=f"explode({kind})")
            for kind in ("rare", "common")
        )
        rare = with_columns(
            rare,
            **{
                name: f"{sql} OVER (PARTITION BY signature)"
                for name, sql in aggregates.items()
            },
        )
        common = self._store(common)
        buckets = self._store(
            aggregate_by(common, "signature", **aggregates).filter("sets > 1")
        )
        postings = rare.unionByName(
            lookup_join(common, buckets, ["signature"], ["node"])
        ).filter("sets > 1")
        return aggregate_by(postings, "bucket", "anchor", "node", signatures="count(*)")

    def _dealt(self, sets: DataFrame) -> tuple[int, DataFrame]:
        """Partition candidate sets into chunks and return the chunk count and the assignments.

        Sets with the same minimum anchor are co-located; groups too large for one chunk are salted across several.
        """
        node_stats = aggregate_by(
            self._postings, "node", anchor="min(anchor)", signatures="sum(signatures)"
        )
        with_stats = sets.select("node", "document", "n_shingles", "quorum").join(
            node_stats.hint("merge"), "node"
        )
        candidates = self._store(with_stats.filter("signatures >= quorum"))
        n_chunks = math.ceil(
            (candidates.selectExpr(TOTAL_WEIGHT_SQL).first()[0] or 1) / self._capacity
        )
        split_counts = aggregate_by(
            candidates, "anchor", pieces=f"ceil({TOTAL_WEIGHT_SQL} / {self._capacity})"
        )
        with_splits = lookup_join(
            candidates, split_counts.filter("pieces > 1"), ["anchor"], ["node"]
        )
        chunk_sql = f"(pmod(anchor, {n_chunks}) + pmod(xxhash64(anchor, node), coalesce(pieces, 1))) % {n_chunks}"
        return n_chunks, self._store(
            project(
                with_splits, "node", "document", "n_shingles", "quorum", chunk=chunk_sql
            )
        )

    def _unsettled(self, postings: DataFrame, assignments: DataFrame) -> DataFrame:
        """Return the postings of buckets that span multiple chunks and components, with each bucket's ``largest`` component."""
        node_chunks = assignments.select("node", "chunk", "component")
        joined = self._store(
            postings.select("bucket", "node", "signatures").join(node_chunks, "node")
        )
        component_stats = aggregate_by(
            joined,
            "bucket",
            "component",
            size="count(*)",
            first="min(chunk)",
            last="max(chunk)",
        )
        is_unresolved = "count(*) > 1 AND min(first) < max(last)"
        buckets = aggregate_by(
            component_stats,
            "bucket",
            largest="max(struct(size, component, first))",
            is_open=is_unresolved,
        )
        return self._store(
            joined.join(self._store(buckets.filter("is_open")), "bucket")
        )

    def _screened(
        self, assignments: DataFrame, outbound: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Filter by sketch and return the assignments of outbound and local sets, once per ``destination`` with a possible match.

        Every shared signature of an undiscovered edge is outbound for at least one of its two sets, so one of them
        sends at least half its quorum.
        """
        region_sql = f"chunk div {CHUNKS_PER_REGION}"
        region_postings = outbound.join(
            self._store(project(postings, "bucket", place=region_sql).distinct()),
            "bucket",
        )
        remote_sets = aggregate_by(
            region_postings, "node", "place", signatures="sum(signatures)"
        ).join(assignments, "node")
        local_sets = with_columns(
            assignments.join(postings, "node", "left_semi"), place=region_sql
        )
        tiles = self._seats(
            local_sets,
            remote_sets.filter("2 * signatures >= quorum"),
            self._capacity * CHUNKS_PER_REGION,
        )
        sketches = self._sets.drop("shingles", "signatures")
        sketch_filter = partial(screened_visits, threshold=self._threshold)
        routes = _compare_in_tiles(
            tiles, sketches, sketch_filter, "node bigint, destination bigint"
        )
        return self._store(routes.distinct().join(assignments, "node"))

    def _links_at_home(self, every_link: bool) -> DataFrame:
        verify = partial(
            verified_links, threshold=self._threshold, every_link=every_link
        )
        return map_groups(
            with_columns(self._sets, component="node", visiting="false"),
            ["chunk"],
            verify,
            EDGES_SCHEMA,
        )

    def _links_abroad(self, routes: DataFrame, every_link: bool) -> DataFrame:
        routed = with_columns(routes, place="destination")
        tiles = self._seats(
            routed.filter("chunk = place"),
            routed.filter("chunk != place"),
            self._capacity,
        )
        verify = partial(
            verified_links, threshold=self._threshold, every_link=every_link
        )
        return _compare_in_tiles(tiles, self._sets, verify, EDGES_SCHEMA)

    def _seats(
        self, local_sets: DataFrame, remote_sets: DataFrame, capacity: int
    ) -> DataFrame:
        """Hash-partition the remote sets of each ``place`` into bounded tiles, replicating its local sets to every tile."""
        remote_sets = self._store(
            remote_sets.select("node", "n_shingles", "component", "place").distinct()
        )
        tile_counts = aggregate_by(
            remote_sets, "place", tiles=f"ceil({TOTAL_WEIGHT_SQL} / {capacity})"
        )
        salted = with_columns(
            remote_sets.join(tile_counts, "place"),
            tile="pmod(xxhash64(place, node), tiles)",
            visiting="true",
        )
        replicated = with_columns(
            local_sets.join(tile_counts, "place"),
            tile="explode(sequence(0, tiles - 1))",
            visiting="false",
        )
        columns = ("node", "place", "tile", "visiting", "component")
        return self._store(salted.select(*columns).union(replicated.select(*columns)))


def _compare_in_tiles(
    seats: DataFrame,
    sets: DataFrame,
    compare: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each tile, shuffling only the sets that ``seats`` assigns to a tile."""
    return map_groups(
        filter_by_keys(sets, seats.select("node")).join(seats, "node"),
        ["place", "tile"],
        compare,
        schema,
    )


def _assign_probe_sets(assignments: DataFrame, outbound: DataFrame) -> DataFrame:
    """Route every set to its own chunk, and a few per component to the largest components it shares a bucket with."""
    candidates = with_columns(outbound, destination="largest.first").filter(
        "chunk != destination"
    )
    probes = top_n_per_group(
        candidates,
        ["component"],
        "largest DESC, xxhash64(node)",
        MAX_PROBE_SETS,
        "rank",
    )
    return (
        probes.select("node", "destination")
        .join(assignments, "node")
        .unionByName(with_columns(assignments, destination="chunk"))
    )
