"""Jobs that rank and explain unlabeled lead lists from external systems, and views on the results.

``score_lead_file`` and ``score_with_outside_model`` accept any CSV file. Jobs with a ``list_path`` parameter accept any
ranked export. The remaining jobs read the ``prospect_rows`` table from a data directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadsieve.columns import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LEAD_ID,
    RECOMMENDATION_COLUMNS,
    RANKING_COLUMNS,
    REASON_COLUMNS,
    SCORECARD_COLUMNS,
    TASK_DATES,
)
from leadsieve.functions.expressions import with_columns, project
from leadsieve.functions.schema import (
    existing_columns,
    require_columns,
    add_missing_columns,
)
from leadsieve.models.outside import OutsideModel
from leadsieve.models.selection import Model, load_model
from leadsieve.operators import scorecards, views
from leadsieve.operators.dates import standardize_dates
from leadsieve.operators.features import complete_features, prepare_model_inputs
from leadsieve.operators.headers import canonicalize_columns
from leadsieve.operators.lead_directory import MATCH_KEY, LeadDirectory
from leadsieve.operators.reasons import TOP_SIGNALS, signals_to_reasons
from leadsieve.plans.inputs import load_saved_model
from leadsieve.runtime import checkpoint, spill, spill_measured, repartition_if_small
from leadsieve.sources import files
from leadsieve.sources.csv_files import (
    FILE_ORDER,
    read_header,
    read_text_columns,
    nullify_missing_markers,
    write_csv,
)
from leadsieve.sources.outputs import OutputWriter
from leadsieve.sources.tables import create_local_table, read_table

PROSPECT_ROWS_FILE = "prospect_rows.parquet"
ROW_ID = "row_id"


def rank_lead_list(
    rows: DataFrame, row_key: Sequence[str], model: Model | None = None
) -> DataFrame:
    """Rank and explain a lead list with canonical column names, breaking ties by ``row_key``.

    The input columns come first, followed by any added features, the scores, the reasons and the rank.
    Without a model, ``model_probability`` is the priority score rescaled to [0, 1].
    """
    features = complete_features(rows)
    return _select_export_columns(
        _with_probability(
            scorecards.rank_by_rules(features, row_key), features, row_key, model
        ),
        rows,
    )


def rank_wide_list(
    rows: DataFrame, row_key: Sequence[str], model: Model | None = None
) -> DataFrame:
    """Variant of :func:`rank_lead_list` for input that is expensive to parse and may contain long text columns.

    The parsed input is materialized once in columnar format. Percentiles read only the feature columns, only the
    scores are ranked, and the text columns are joined back at the end. ``row_key`` must be unique.
    """
    features = complete_features(rows, store=spill_measured)
    scored = scorecards.rule_scores(project(features, *row_key, *FEATURES), row_key)
    scored = _with_probability(scored, features, row_key, model)
    scores = project(
        scored, *row_key, *existing_columns(scored, RANKING_COLUMNS), TOP_SIGNALS
    )
    ranked = spill(scorecards.with_priority(scores, row_key))
    return _select_export_columns(
        signals_to_reasons(features.join(ranked, list(row_key))), rows
    )


def export_ranked(ranked: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the CSV export at ``output_path`` with the rows sorted by rank, and return the input DataFrame."""
    write_csv(ranked.orderBy("rank"), output_path)
    return ranked


def read_lead_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a lead table with canonical column names, as Parquet if the file names indicate it and otherwise as CSV."""
    if not files.contains_parquet(spark, files.require_exists(spark, path)):
        return _read_lead_file(spark, path).drop(FILE_ORDER)
    return canonicalize_columns(nullify_missing_markers(read_table(spark, path)))


def score_lead_file(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    model_path: str | None = None,
    single_line: bool = False,
    rejects_path: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Rank the leads in a CSV file, adding score, next action and reasons, and optionally export the result.

    Set ``single_line`` if no field contains a line break, so the file can be split and read in parallel. Malformed
    records raise an error unless ``rejects_path`` is set, in which case they are quarantined there. ``date_formats``,
    such as ``us=MM/dd/yyyy``, are tried when parsing the last-task date columns.
    """
    model = load_model(spark, model_path) if model_path else None
    rows = repartition_if_small(
        _read_lead_file(spark, input_path, single_line, rejects_path), FILE_ORDER
    )
    ranked = rank_wide_list(
        standardize_dates(rows, TASK_DATES, date_formats), [FILE_ORDER], model
    ).drop(FILE_ORDER)
    return export_ranked(ranked, output_path) if output_path else ranked


def score_with_outside_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Rank and export a CSV file, adding each row's conversion probability from an externally trained model.

    ``model_path`` points to any fitted MLlib pipeline whose last stage is a probabilistic classifier. The model receives
    the 20 imputed features and the file's other columns. It does not affect scores or ranks.
    """
    output_path = output_path or OutputWriter(spark).path("ranked_leads")
    return score_lead_file(
        spark,
        input_path,
        output_path,
        files.require_exists(spark, model_path),
        single_line,
    )


def index_ranked_list(
    spark: SparkSession, list_path: str, directory_path: str
) -> DataFrame:
    """Index a ranked export as a :class:`LeadDirectory`, so that a lookup reads only a few row groups."""
    files.require_no_overlap(spark, directory_path, list_path)
    ranked = _read_ranked_list(spark, list_path)
    if files.exists(spark, directory_path):
        # Materialize first so that an invalid export fails before the existing index is overwritten.
        ranked = spill(ranked)
    return LeadDirectory.of(ranked).save(directory_path).leads


def look_up_scored_leads(
    spark: SparkSession,
    list_path: str,
    requests: Sequence[str],
    full_record: bool = False,
) -> DataFrame:
    """Look up rank, next action and reasons by id, name or company, without rescoring.

    ``list_path`` is a ranked export of a file or an upload, or an index built from one by ``index_ranked_list``.
    All matches are returned, and an unmatched request has ``match_no`` 0. ``full_record`` returns all stored columns.
    """
    directory = LeadDirectory.load(spark, list_path) or LeadDirectory.of(
        spill(_read_ranked_list(spark, list_path))
    )
    matches = views.with_display_name(
        directory.look_up(create_local_table(spark, zip(requests), "request string"))
    )
    matches = with_columns(matches, display_name="IF(match_no > 0, display_name, NULL)")
    if full_record:
        return matches
    matches = with_columns(
        add_missing_columns(matches, (ROW_ID, *views.LEAD_IDENTITY_COLUMNS)),
        row_id=f"try_cast({ROW_ID} AS BIGINT)",
    )
    return project(matches, *MATCH_KEY, ROW_ID, *views.LOOKUP_COLUMNS)


def open_scored_leads(
    spark: SparkSession, list_path: str, requests: Sequence[str]
) -> DataFrame:
    """Unpivot each lead matched by ``look_up_scored_leads`` into one row per non-empty field."""
    matches = look_up_scored_leads(spark, list_path, requests, full_record=True)
    return views.unpivot_non_empty_fields(
        matches, matches.columns[len(MATCH_KEY) :], *MATCH_KEY
    )


def review_ranked_list(
    spark: SparkSession,
    list_path: str,
    output_dir: str | None = None,
    bucket: str = views.ALL_BUCKETS,
    search: str = "",
    size: int = views.DEFAULT_LIST_SIZE,
    rank: int = 1,
) -> DataFrame:
    """Write the bucket counts, a shortlist and one lead's details for a ranked export, without rescoring.

    The export can come from a file or an upload bundle. Returns the highest-scoring row per lead, with the row count
    of its bucket and its position on the shortlist.
    """
    ranked = spill(_read_ranked_list(spark, list_path))
    deduplicated = spill(
        project(
            views.best_row_per_lead(
                add_missing_columns(ranked, views.LEAD_IDENTITY_COLUMNS)
            ),
            *views.REVIEW_COLUMNS,
        )
    )
    reports = OutputWriter(spark, output_dir).reports(
        {
            "bucket_counts": lambda: checkpoint(views.bucket_counts(ranked)),
            "shortlist": lambda: checkpoint(
                views.shortlist_from_deduplicated(deduplicated, bucket, search, size)
            ),
            "lead_detail": lambda: views.lead_detail(
                ranked, rank, ["display_name", *ranked.columns]
            ),
        }
    )
    return views.with_bucket_count_and_position(
        deduplicated, reports["bucket_counts"], reports["shortlist"]
    )


def complete_prospect_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 canonical features for each prospect, deriving missing columns and imputing missing values."""
    return project(
        complete_features(_read_prospects(spark, data_dir, LEAD_ID)),
        ROW_ID,
        LEAD_ID,
        *FEATURES,
    )


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prospects using fixed context weights and percentiles computed within the list."""
    scored = _score_prospects(spark, data_dir)
    scores = project(scored, ROW_ID, *existing_columns(scored, SCORECARD_COLUMNS))
    return project(
        scorecards.with_priority(scores, [ROW_ID]), ROW_ID, *SCORECARD_COLUMNS
    )


def rule_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's three strongest signals relative to the rest of the list."""
    return project(
        signals_to_reasons(_score_prospects(spark, data_dir)), ROW_ID, *REASON_COLUMNS
    )


def priority_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prospect rows in total and per priority bucket, including duplicate leads."""
    scores = _score_prospects(spark, data_dir).select(ROW_ID, "priority_score")
    return views.bucket_counts(scorecards.with_priority(scores, [ROW_ID]))


def score_prospects_with_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank the prospects by rule score and add the conversion probability from a saved linear model."""
    ranked = rank_lead_list(
        _read_prospects(spark, data_dir, LEAD_ID),
        [ROW_ID],
        load_saved_model(spark, data_dir, model_path),
    )
    return project(
        ranked,
        ROW_ID,
        "rank",
        LEAD_ID,
        "priority_score",
        "priority_bucket",
        "model_probability",
    )


def best_row_per_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prospects, keeping the highest-scoring row per lead, and add a display name."""
    deduplicated = views.best_row_per_lead(_rank_prospects(spark, data_dir))
    return project(
        deduplicated,
        ROW_ID,
        "rank",
        *views.LEAD_IDENTITY_COLUMNS,
        "display_name",
        "priority_score",
        "priority_bucket",
    )


def lead_shortlist(
    spark: SparkSession,
    data_dir: str,
    bucket: str = "Hot",
    search: str = "Inc.",
    size: int = views.DEFAULT_LIST_SIZE,
) -> DataFrame:
    """Return the top leads in a bucket that match a search string; by default, hot leads at incorporated companies."""
    return views.shortlist(_rank_prospects(spark, data_dir), bucket, search, size)


def lead_detail(spark: SparkSession, data_dir: str, rank: int = 1) -> DataFrame:
    """Return the fields, scores and explanation of the lead at the given rank."""
    return views.lead_detail(_rank_prospects(spark, data_dir), rank)


def _with_probability(
    scored: DataFrame, features: DataFrame, row_key: Sequence[str], model: Model | None
) -> DataFrame:
    if model is None:
        return with_columns(scored, model_probability="priority_score / 100")
    if isinstance(model, OutsideModel):
        probabilities = model.probabilities(features, row_key).withColumnRenamed(
            "probability", "model_probability"
        )
        return scored.join(probabilities, list(row_key))
    # Expose only the features to built-in models, so that they cannot overwrite the list's own columns.
    inputs = prepare_model_inputs(
        project(scored, *row_key, *FEATURES, _scored="struct(*)")
    )
    predictions = model.predict(inputs, row_key).selectExpr(
        "_scored.*", "probability AS _probability"
    )
    return with_columns(predictions, model_probability="_probability")


def _select_export_columns(ranked: DataFrame, rows: DataFrame) -> DataFrame:
    return project(ranked, *dict.fromkeys([*rows.columns, *FEATURES, *RANKING_COLUMNS]))


def _read_ranked_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranked export, preserving text verbatim and casting the rank, numeric features and scores to numbers."""
    raw = read_text_columns(spark, path, read_header(spark, path)).drop(FILE_ORDER)
    require_columns(raw, (*FEATURES, *RANKING_COLUMNS), f"The ranked list {path}")
    numeric_cols = (
        name
        for name in (*FEATURES, *RANKING_COLUMNS)
        if name not in (*CATEGORICAL_FEATURES, *RECOMMENDATION_COLUMNS, *REASON_COLUMNS)
    )
    return with_columns(
        raw,
        **{
            name: f"{'bigint' if name == 'rank' else 'double'}({name})"
            for name in numeric_cols
        },
    )


def _read_lead_file(
    spark: SparkSession,
    path: str,
    single_line: bool = False,
    rejects_path: str | None = None,
) -> DataFrame:
    """Read a CSV file with canonical column names. If it has a ``row_id`` column, that defines the row order."""
    headers = read_header(spark, path)
    raw = nullify_missing_markers(
        read_text_columns(spark, path, headers, single_line, rejects_path)
    )
    rows = canonicalize_columns(raw, headers, kept=[FILE_ORDER])
    sort_key = f"struct(try_cast({ROW_ID} AS BIGINT) AS number, {ROW_ID}, {FILE_ORDER})"
    return (
        with_columns(rows, **{FILE_ORDER: sort_key}) if ROW_ID in rows.columns else rows
    )


def _read_prospects(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    """Read the scoring inputs and the columns in ``kept``. Long free-text columns are pruned from the scan."""
    raw = repartition_if_small(
        read_table(spark, f"{data_dir}/{PROSPECT_ROWS_FILE}"), ROW_ID
    )
    rows = add_missing_columns(canonicalize_columns(nullify_missing_markers(raw)), kept)
    return project(
        rows,
        *existing_columns(rows, dict.fromkeys([ROW_ID, *kept, *FEATURES, *TASK_DATES])),
    )


def _score_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.rule_scores(
        complete_features(_read_prospects(spark, data_dir)), [ROW_ID]
    )


def _rank_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_lead_list(
        _read_prospects(spark, data_dir, *views.LEAD_IDENTITY_COLUMNS), [ROW_ID]
    )
