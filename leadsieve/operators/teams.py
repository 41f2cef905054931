"""Roll up metrics over the sales reporting hierarchy, with support for arbitrary depth and cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadsieve.columns import CONVERTED
from leadsieve.functions.expressions import project, aggregate_by
from leadsieve.operators.lookups import lookup_join
from leadsieve.runtime import spill


def team_priority_rollup(scorecard: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's team size and lead metrics, covering the user and all direct and indirect reports."""
    lead_metrics = {
        "lead_count": "count(*)",
        "hot_count": "count_if(priority_bucket = 'Hot')",
        "converted_count": f"count_if({CONVERTED} = 1)",
        "score_total": "sum(priority_score)",
    }
    owner_totals = aggregate_by(
        scorecard.withColumnRenamed("lead_owner_id", "id"), "id", **lead_metrics
    )
    hierarchy = project(users, "id", parent="manager_id", team_size="1L").join(
        owner_totals, "id", "left"
    )
    return project(
        subtree_totals(
            hierarchy.fillna(0, list(lead_metrics)), ["team_size", *lead_metrics]
        ).withColumnRenamed("id", "user_id"),
        "user_id",
        "team_size",
        "lead_count",
        "hot_count",
        "converted_count",
        mean_priority_score="try_divide(score_total, lead_count)",
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each measure over every node (id, parent) and all of its descendants.

    Pointer doubling keeps one row per node instead of one per (node, ancestor) pair. After k iterations, a node
    holds the total of the nodes fewer than 2^k levels below it, ``jump`` is its ancestor 2^k levels up, and
    ``lowest`` is the smallest id on that path. Once the number of jump targets stops decreasing, only nodes on
    cycles remain as targets. All nodes on a cycle share one total, covering the cycle and all of its descendants.
    """
    initial_state = spill(project(nodes, "id", *measures, jump="parent", lowest="id"))
    state, previous_target_count = initial_state, None
    while True:
        state = spill(_pointer_doubling_step(state, measures))
        progress = aggregate_by(
            state.filter("is_target"), targets="count(*)", renamed="count_if(renamed)"
        ).first()
        if progress.targets in (0, previous_target_count) and not progress.renamed:
            break
        previous_target_count = progress.targets
    cycle_totals = aggregate_by(
        initial_state.join(state.select("id", "loop"), "id").filter("loop IS NOT NULL"),
        "loop",
        **{f"loop_{name}": f"sum({name})" for name in measures},
    )
    return project(
        lookup_join(state, cycle_totals, ["loop"], ["id"]),
        "id",
        **{name: f"IF(is_target, loop_{name}, {name})" for name in measures},
    )


def _pointer_doubling_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's totals to its ``jump`` target, then double the jump distance."""
    sum_exprs = {f"more_{name}": f"sum({name})" for name in measures}
    incoming_totals = aggregate_by(
        state.filter("jump IS NOT NULL"), "jump", senders="count(*)", **sum_exprs
    )
    next_pointers = project(state, jump="id", next_jump="jump", next_lowest="lowest")
    joined = lookup_join(state, next_pointers, ["jump"], ["id"]).join(
        incoming_totals.withColumnRenamed("jump", "id"), "id", "left"
    )
    return project(
        joined,
        "id",
        **{name: f"{name} + coalesce(more_{name}, 0)" for name in measures},
        jump="next_jump",
        lowest="least(lowest, next_lowest)",
        loop="next_lowest",
        is_target="senders IS NOT NULL",
        renamed="next_lowest != lowest",
    )
