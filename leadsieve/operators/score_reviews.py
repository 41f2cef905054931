"""Break context scorecard scores down by input and compare them with a previous run."""

from pyspark.sql import DataFrame

from leadsieve.columns import LEAD_ID, RECOMMENDATION_COLUMNS
from leadsieve.errors import InputError
from leadsieve.functions.expressions import (
    function_call,
    with_columns,
    literal,
    literal_list,
    project,
    named_struct,
    map_lookup,
)
from leadsieve.functions.schema import require_columns
from leadsieve.operators.ordering import POSITION, rank_rows
from leadsieve.operators.scorecards import with_context_strengths, with_priority
from leadsieve.operators.weights import (
    BUCKET_EDGES,
    CONTEXT_SCORECARD,
    SCORE_DECIMALS,
    strength,
)
from leadsieve.sources.tables import create_local_table

# Maximum points each input can contribute to the score.
MAX_POINTS = {
    name: block.points * weight
    for block in CONTEXT_SCORECARD.blocks.values()
    for name, weight in block.weights.items()
}
POINTS_COLUMNS = {name: f"{name}_points" for name in MAX_POINTS}

TOP_INPUT_COUNT = 3


def points_per_input(features: DataFrame) -> DataFrame:
    """Return each lead's rank, score, bucket and points per input. The points sum to the score."""
    points_exprs = {
        POINTS_COLUMNS[name]: f"{literal(max_points)} * {strength(name)}"
        for name, max_points in MAX_POINTS.items()
    }
    scored = project(
        CONTEXT_SCORECARD.weigh(
            with_columns(with_context_strengths(features), **points_exprs)
        ),
        LEAD_ID,
        "priority_score",
        *points_exprs,
    )
    return project(
        with_priority(scored, [LEAD_ID]),
        LEAD_ID,
        "rank",
        "priority_score",
        "priority_bucket",
        *points_exprs,
    )


def strongest_and_weakest_inputs(points: DataFrame) -> DataFrame:
    """Return each lead's top inputs and weakest input, ranked by deviation (``edge``) from the input's mean points."""
    means = points.selectExpr(
        *(f"avg({column})" for column in POINTS_COLUMNS.values())
    ).first()
    deviations = {
        name: f"{column} - {literal(mean)}"
        for (name, column), mean in zip(POINTS_COLUMNS.items(), means, strict=True)
    }
    deviation_structs = (
        named_struct(
            lack=f"-round({deviation}, {SCORE_DECIMALS})",
            name=literal(name),
            edge=deviation,
        )
        for name, deviation in deviations.items()
    )
    top_indices = {
        (f"input_{index + 1}", f"edge_{index + 1}"): index
        for index in range(TOP_INPUT_COUNT)
    }
    output_exprs = {}
    for (name_column, deviation_column), index in {
        **top_indices,
        ("weakest_input", "weakest_edge"): len(deviations) - 1,
    }.items():
        output_exprs |= {
            name_column: f"_edges[{index}].name",
            deviation_column: f"_edges[{index}].edge",
        }
    with_deviations = with_columns(
        points, _edges=f"sort_array({function_call('array', deviation_structs)})"
    )
    return project(
        with_deviations,
        LEAD_ID,
        "rank",
        "priority_score",
        "priority_bucket",
        **output_exprs,
    )


def points_compared(points: DataFrame, rank: int, other_rank: int) -> DataFrame:
    """Compare points per input for the leads at two ranks, sorted by descending difference (first minus second)."""
    leads_by_rank = {
        row["rank"]: row
        for row in points.filter(
            f"rank IN ({literal_list([rank, other_rank])})"
        ).collect()
    }
    if missing_ranks := sorted({rank, other_rank} - leads_by_rank.keys()):
        raise InputError(f"No lead has the rank {missing_ranks[0]}")
    lead = leads_by_rank[rank]
    other_lead = leads_by_rank[other_rank]
    rows = [
        (
            name,
            lead[LEAD_ID],
            other_lead[LEAD_ID],
            lead[column],
            other_lead[column],
            lead[column] - other_lead[column],
        )
        for name, column in POINTS_COLUMNS.items()
    ]
    schema = "input string, lead_id string, other_lead_id string, points double, other_points double, difference double"
    return create_local_table(
        points.sparkSession, sorted(rows, key=lambda row: (-row[-1], row[0])), schema
    ).coalesce(1)


def priority_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the previous and current rank, score and bucket of each current lead, and its bucket movement."""
    previous_ranked = project(
        _rank_scorecard(previous, "priority_bucket"),
        LEAD_ID,
        previous_rank="rank",
        previous_score="priority_score",
        previous_bucket="priority_bucket",
    )
    bucket_delta = f"{map_lookup('priority_bucket', BUCKET_EDGES)} - {map_lookup('previous_bucket', BUCKET_EDGES)}"
    return project(
        _rank_scorecard(current, "lead_owner_id", *RECOMMENDATION_COLUMNS).join(
            previous_ranked, LEAD_ID, "left"
        ),
        LEAD_ID,
        "lead_owner_id",
        "previous_rank",
        "rank",
        "previous_score",
        "priority_score",
        "previous_bucket",
        *RECOMMENDATION_COLUMNS,
        movement=f"CASE signum({bucket_delta}) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' ELSE 'new' END",
    )


def _rank_scorecard(scorecard: DataFrame, *extra_columns: str) -> DataFrame:
    columns = (LEAD_ID, "priority_score", *extra_columns)
    projected = project(require_columns(scorecard, columns, "The scorecard"), *columns)
    return project(
        rank_rows(projected, "-priority_score", [LEAD_ID]), *columns, rank=POSITION
    )
