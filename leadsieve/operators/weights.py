"""Scorecard weights, and the mapping from a score to a priority bucket and recommended action."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leadsieve.columns import CONTEXT_FEATURES, RECENCY_SCORES, TASK_RATIOS, VELOCITIES
from leadsieve.functions.expressions import with_columns, case_when, literal, map_lookup
from leadsieve.functions.numeric import round_half_up, weighted_sum

# Scores are rounded before ranking so that floating-point error cannot break ties.
SCORE_DECIMALS = 9

# Each bucket's inclusive upper bound on a 0-100 scale, and its recommended action.
BUCKET_EDGES = {"Cold": 25, "Cool": 50, "Warm": 75, "Hot": 100}
ACTIONS = {
    "Hot": "Contact today",
    "Warm": "Follow up within 48 hours",
    "Cool": "Nurture and monitor",
    "Cold": "Add to nurture campaign",
}


def strength(feature: str) -> str:
    """Return the name of the column holding a feature's normalized score (0 to 1, higher is better)."""
    return (
        f"{feature}_context_score"
        if feature in CONTEXT_FEATURES
        else f"_{feature}_strength"
    )


@dataclass(frozen=True)
class ScoreComponent:
    """A scorecard component: its points out of 100 and its feature weights, which sum to 1."""

    points: int
    weights: Mapping[str, float]


@dataclass(frozen=True)
class Scorecard:
    """Score components keyed by output column name."""

    blocks: Mapping[str, ScoreComponent]

    @property
    def numeric_features(self) -> tuple[str, ...]:
        features = (
            feature
            for component in self.blocks.values()
            for feature in component.weights
        )
        return tuple(
            dict.fromkeys(
                feature for feature in features if feature not in CONTEXT_FEATURES
            )
        )

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add the component scores and ``priority_score``, then drop the numeric features' strength columns."""
        component_scores = {
            name: weighted_sum(
                {
                    strength(feature): weight
                    for feature, weight in component.weights.items()
                }
            )
            for name, component in self.blocks.items()
        }
        total = weighted_sum(
            {name: component.points for name, component in self.blocks.items()}
        )
        scored = with_columns(
            with_columns(df, **component_scores),
            priority_score=round_half_up(total, SCORE_DECIMALS),
        )
        return scored.drop(*map(strength, self.numeric_features))


def _equal_weights(*features: str) -> dict[str, float]:
    return dict.fromkeys(features, 1 / len(features))


# These features are inverted: fewer days give a higher score.
URGENCY_WEIGHTS = {
    "days_since_last_task_activity": 0.45,
    "days_since_last_task_created": 0.35,
    "lead_age_days": 0.20,
}

EQUAL_SCORECARD = Scorecard(
    {
        "engagement_score": ScoreComponent(
            50, _equal_weights(*TASK_RATIOS, *VELOCITIES, *RECENCY_SCORES)
        ),
        "urgency_score": ScoreComponent(30, _equal_weights(*URGENCY_WEIGHTS)),
        "activity_strength_score": ScoreComponent(
            20,
            _equal_weights(
                "task_count",
                "high_priority_task_count",
                "task_count_per_owner_day_clean",
            ),
        ),
    }
)

CONTEXT_SCORECARD = Scorecard(
    {
        "context_score": ScoreComponent(
            40, {"status": 0.45, "lead_source": 0.35, "owner_role": 0.20}
        ),
        "urgency_score": ScoreComponent(30, URGENCY_WEIGHTS),
        "engagement_score": ScoreComponent(
            20,
            {
                "task_count": 0.25,
                "high_priority_task_count": 0.20,
                "open_task_count": 0.15,
                "closed_task_count": 0.15,
                "task_activity_recency_score": 0.15,
                "task_created_recency_score": 0.10,
            },
        ),
        "activity_strength_score": ScoreComponent(
            10,
            {
                "task_velocity": 0.40,
                "high_priority_velocity": 0.25,
                "task_count_per_owner_day_clean": 0.20,
                "high_priority_task_ratio": 0.15,
            },
        ),
    }
)

RULE_SCORECARD = Scorecard(
    {
        "context_score": ScoreComponent(
            35, {"status": 0.40, "lead_source": 0.35, "owner_role": 0.25}
        ),
        "urgency_score": ScoreComponent(30, URGENCY_WEIGHTS),
        "engagement_score": ScoreComponent(
            20,
            {
                "task_count": 0.22,
                "open_task_count": 0.16,
                "closed_task_count": 0.16,
                "high_priority_task_count": 0.16,
                "task_activity_recency_score": 0.15,
                "task_created_recency_score": 0.15,
            },
        ),
        "activity_strength_score": ScoreComponent(
            15,
            {
                "task_velocity": 0.34,
                "high_priority_velocity": 0.28,
                "task_count_per_owner_day_clean": 0.20,
                "high_priority_task_count": 0.18,
            },
        ),
    }
)

# Context scores for the rule-based scorecard, keyed by lowercased category value.
FIXED_CONTEXT_SCORES = {
    "status": {"qualified": 0.90, "working": 0.75, "open": 0.65, "nurturing": 0.40},
    "lead_source": {
        "partner referral": 0.90,
        "event": 0.85,
        "inbound": 0.78,
        "web": 0.75,
        "trade show": 0.70,
        "outbound": 0.50,
    },
    "owner_role": {"ae": 0.88, "bdr": 0.72, "sdr": 0.68},
}
DEFAULT_CONTEXT_SCORE = 0.55


def with_bucket_and_action(
    scored: DataFrame, score_expr: str = "100 * priority_percentile"
) -> DataFrame:
    """Add ``priority_bucket`` and ``recommended_action`` for a standing from 0 to 100."""
    bucket = case_when(
        (f"{score_expr} <= {upper_bound}", literal(name))
        for name, upper_bound in BUCKET_EDGES.items()
    )
    return with_columns(
        with_columns(scored, priority_bucket=bucket),
        recommended_action=map_lookup("priority_bucket", ACTIONS),
    )
