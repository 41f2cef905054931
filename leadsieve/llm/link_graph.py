"""Trust and distrust propagation over the host link graph, in pure Spark SQL.

Trust is personalised PageRank from the trusted seeds, on the premise that good sites rarely link to bad ones (Gyöngyi,
Garcia-Molina and Pedersen, "Combating Web Spam with TrustRank", 2004). Distrust is personalised PageRank from the
blocked seeds on the reversed graph, so it propagates to hosts that link to bad ones, never to hosts that bad ones link
to (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Each pass over the edges updates both scores.

The edges are written once, as bounded-length adjacency lists in a table bucketed by host and list number. Each pass
joins the host scores to those lists, so the edges are never shuffled again.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadsieve.errors import InputError
from leadsieve.functions.expressions import (
    with_columns,
    literal,
    explode_structs,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.functions.numeric import safe_divide, total
from leadsieve.operators.lookups import lookup_join
from leadsieve.runtime import spill, spill_measured
from leadsieve.sources.files import temporary_folder

SCORE_COLUMNS = ("trust", "distrust")

# To limit skew, a high-degree host's neighbours are salted into lists of about this length, spread across buckets.
NEIGHBOURS_PER_LIST = 10_000
NEIGHBOURS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class PropagationConfig:
    """PageRank parameters.

    ``damping`` is the fraction of its score that a host propagates. Iteration stops once the L1 change in scores is
    within ``tolerance`` times the total score.
    """

    damping: float = 0.85
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if not 0 < self.damping < 1 or not 0 < self.tolerance < 1:
            raise InputError("Damping and tolerance must lie between 0 and 1")

    @property
    def sufficient_passes(self) -> int:
        """Upper bound on the passes needed to converge: each L1 change is at most ``damping`` times the last."""
        return math.ceil(math.log(self.tolerance / 2, self.damping)) + 1


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return (host, trust, distrust) for every host in ``edges`` (source, target) or ``seeds`` (host, trust, distrust).

    Each score sums to its seed total, because mass that is not propagated teleports back to the seeds in proportion
    to their weights. A host splits its score equally among its distinct neighbours. Self-loops and edges with a null
    endpoint are ignored, duplicate seeds are summed, and a score with no seeds is 0 for every host.
    """
    forward_arc = named_struct(host="source", taker="target", forwards="true")
    reverse_arc = named_struct(host="target", taker="source", forwards="false")
    distinct_edges = (
        edges.select("source", "target").filter("source != target").distinct()
    )
    arcs = spill(distinct_edges.selectExpr(explode_structs([forward_arc, reverse_arc])))
    hosts, sums = _stored(_init_host_scores(arcs, seeds))
    with _bucketed_adjacency_lists(arcs, hosts) as adjacency_lists:
        for _ in range(propagation.sufficient_passes):
            hosts, sums = _stored(
                _propagate_once(hosts, sums, adjacency_lists, propagation.damping)
            )
            if all(
                sums[f"{score}_moved"] <= propagation.tolerance * sums[f"{score}_seed"]
                for score in SCORE_COLUMNS
            ):
                break
    return hosts.select("host", *SCORE_COLUMNS)


def _init_host_scores(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute the initial value, seed weight and out-degree (``*_takers``) for each host and score."""
    host_stats = aggregate_by(
        arcs.unionByName(
            seeds.select("host", *SCORE_COLUMNS).filter("host IS NOT NULL"),
            allowMissingColumns=True,
        ),
        "host",
        trust_takers="count_if(forwards)",
        distrust_takers="count_if(NOT forwards)",
        **{f"{score}_seed": total(f"double({score})") for score in SCORE_COLUMNS},
    )
    initial_values = {
        name: sql
        for score in SCORE_COLUMNS
        for name, sql in ((score, f"{score}_seed"), (f"{score}_moved", "0D"))
    }
    return with_columns(host_stats, **initial_values)


def _adjacency_list_count() -> str:
    return f"((trust_takers + distrust_takers) div {NEIGHBOURS_PER_LIST} + 1)"


@contextmanager
def _bucketed_adjacency_lists(arcs: DataFrame, hosts: DataFrame) -> Iterator[DataFrame]:
    """Yield a bucketed table of (host, list, takers).

    Bucketing metadata is stored only in the catalog, so the table stays registered there until the context exits.
    """
    spark = arcs.sparkSession
    table_name = f"host_links_{uuid.uuid4().hex}"
    skewed_hosts = project(hosts, "host", lists=_adjacency_list_count()).filter(
        "lists > 1"
    )
    salted_arcs = with_columns(
        lookup_join(arcs, skewed_hosts, ["host"], ["taker"]),
        list="pmod(xxhash64(taker), coalesce(lists, 1))",
    )
    num_buckets = min(arcs.count() // NEIGHBOURS_PER_BUCKET + 1, MAX_BUCKETS)
    neighbours_expr = "collect_list(struct(taker, forwards))"
    adjacency_lists = aggregate_by(
        salted_arcs.repartition(num_buckets, "host", "list"),
        "host",
        "list",
        takers=neighbours_expr,
    )
    with temporary_folder(spark, "links") as temp_dir:
        adjacency_lists.write.bucketBy(num_buckets, "host", "list").saveAsTable(
            table_name, "parquet", path=f"{temp_dir}/{table_name}"
        )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def _stored(hosts: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    sums = {
        f"{score}_{suffix}": total(f"{score}_{suffix}")
        for score in SCORE_COLUMNS
        for suffix in ("seed", "moved")
    }
    non_dangling_sums = {
        f"{score}_passed": total(f"IF({score}_takers > 0, {score}, 0)")
        for score in SCORE_COLUMNS
    }
    return spill_measured(hosts, **sums, **non_dangling_sums)


def _propagate_once(
    hosts: DataFrame, sums: dict[str, float], adjacency_lists: DataFrame, damping: float
) -> DataFrame:
    """Run one PageRank iteration. Contributions to high-degree hosts are combined map-side before the shuffle."""
    per_edge_scores = {
        score: safe_divide(score, f"{score}_takers") for score in SCORE_COLUMNS
    }
    active_hosts = with_columns(
        hosts.filter("trust + distrust > 0"),
        list=f"explode(sequence(0, {_adjacency_list_count()} - 1))",
    )
    scored_lists = adjacency_lists.join(
        project(active_hosts, "host", "list", **per_edge_scores), ["host", "list"]
    )
    contributions = project(
        scored_lists.selectExpr(*SCORE_COLUMNS, "inline(takers)"),
        host="taker",
        trust_taken="IF(forwards, trust, 0)",
        distrust_taken="IF(forwards, 0, distrust)",
    )
    agg_exprs = {}
    for score in SCORE_COLUMNS:
        teleport_fraction = 1 - damping * sums[f"{score}_passed"] / (
            sums[f"{score}_seed"] or 1
        )
        new_score = f"{literal(damping)} * {total(f'{score}_taken')} + {literal(teleport_fraction)} * max({score}_seed)"
        agg_exprs |= {
            name: f"max({name})" for name in (f"{score}_seed", f"{score}_takers")
        }
        agg_exprs |= {
            f"{score}_moved": f"abs({new_score} - max({score}))",
            score: new_score,
        }
    contributions = contributions.filter("trust_taken + distrust_taken > 0")
    return aggregate_by(
        hosts.unionByName(contributions, allowMissingColumns=True), "host", **agg_exprs
    )
