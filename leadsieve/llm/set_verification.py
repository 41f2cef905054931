"""Per-task set comparison: filter probe rows (``visiting``) against build rows by sketch, or verify pairs exactly."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from leadsieve.llm.ragged import RaggedArray
from leadsieve.llm.set_sketches import find_candidate_pairs
from leadsieve.llm.tasks import Columns


def screened_visits(sets: pa.Table, threshold: Fraction) -> Columns:
    """Return (node, destination), routing both rows of each pair passing the sketch filter to the build row's chunk."""
    chunks = sets["chunk"].to_numpy()
    is_candidate = np.zeros(len(sets), bool)
    rows = []
    destinations = []
    for probe_row, candidates in _unconnected_candidates(
        sets, sets["component"].to_numpy(), threshold
    ):
        candidates = candidates[chunks[candidates] != chunks[probe_row]]
        is_candidate[candidates] = True
        destinations.append(np.unique(chunks[candidates]))
        rows.append(np.full(len(destinations[-1]), probe_row))
    nodes = sets["node"].take(np.concatenate([*rows, np.flatnonzero(is_candidate)]))
    return {
        "node": nodes,
        "destination": np.concatenate([*destinations, chunks[is_candidate]]),
    }


def verified_links(sets: pa.Table, threshold: Fraction, every_link: bool) -> Columns:
    """Return (node, other, jaccard) for pairs of sets that share a signature and meet the similarity threshold.

    Build rows are compared with the probe rows, or with each other if there are none. Unless ``every_link`` is set,
    pairs already connected by their ``component`` or by the links found so far are skipped, so a cluster of
    near-duplicates costs about one comparison per member.
    """
    sizes = sets["n_shingles"].to_numpy()
    components = sets["component"].to_numpy().copy()
    signatures, shingles = (
        _OverlapCounter(RaggedArray.from_binary(sets[name], np.uint64))
        for name in ("signatures", "shingles")
    )
    numerator, denominator = threshold.as_integer_ratio()
    links = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for probe_row, candidates in _unconnected_candidates(sets, components, threshold):
        candidates = candidates[signatures.between(probe_row, candidates) > 0]
        overlaps = shingles.between(probe_row, candidates)
        union_sizes = sizes[probe_row] + sizes[candidates] - overlaps
        is_similar = overlaps * denominator >= union_sizes * numerator
        candidates = candidates[is_similar]
        links.append(
            (
                np.full(len(candidates), probe_row),
                candidates,
                (overlaps / union_sizes)[is_similar],
            )
        )
        if len(candidates) and not every_link:
            components[np.isin(components, components[candidates])] = components[
                probe_row
            ]
    probe_rows, candidates, similarities = map(np.concatenate, zip(*links))
    return {
        "node": sets["node"].take(probe_rows),
        "other": sets["node"].take(candidates),
        "jaccard": similarities,
    }


def _unconnected_candidates(
    sets: pa.Table, components: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cross-component candidate pair at most once. The caller may merge ``components`` while iterating."""
    is_probe = sets["visiting"].to_numpy()
    sketches = RaggedArray.from_binary(sets["sketch"], np.uint64)
    build_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe) if is_probe.any() else build_rows
    for probe_row, candidates in find_candidate_pairs(
        sketches, sets["n_shingles"].to_numpy(), probe_rows, build_rows, threshold
    ):
        candidates = candidates[
            (is_probe[probe_row] | (candidates > probe_row))
            & (components[candidates] != components[probe_row])
        ]
        if len(candidates):
            yield probe_row, candidates


class _OverlapCounter:
    """Computes intersection sizes between rows. Values are dictionary-encoded; those unique to one row are dropped."""

    def __init__(self, rows: RaggedArray):
        codes = pa.array(rows.values).dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes)
        self._rows = rows.holding(codes).keep(counts[codes] > 1)
        self._present = np.zeros(len(counts), bool)

    def between(self, probe_row: int, candidates: np.ndarray) -> np.ndarray:
        candidate_sets = self._rows.take(candidates)
        self._present[self._rows[probe_row]] = True
        overlaps = candidate_sets.holding(self._present[candidate_sets.values]).sums(
            np.int64
        )
        self._present[self._rows[probe_row]] = False
        return overlaps
