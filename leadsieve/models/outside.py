"""Load and apply an externally trained classifier, saved with its preprocessing as an MLlib pipeline."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    Binarizer,
    Bucketizer,
    FeatureHasher,
    ImputerModel,
    Interaction,
    OneHotEncoderModel,
    RFormulaModel,
    StringIndexerModel,
    TargetEncoderModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel, TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from leadsieve.columns import CATEGORICAL_FEATURES, LEAD_ID
from leadsieve.errors import MissingColumnError, UnusableModelError
from leadsieve.functions.expressions import with_columns, project, quoted
from leadsieve.functions.parsing import TRUE_VALUES, to_flag, to_number
from leadsieve.functions.schema import text_columns
from leadsieve.runtime import checkpoint_measured
from leadsieve.sources import files
from leadsieve.sources.tables import create_local_table, write_table

SAVED_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (PipelineModel, CrossValidatorModel, TrainValidationSplitModel)
}

# Subdirectory for this library's copy of a pipeline, inside a directory that the library may overwrite.
PIPELINE_COPY_DIR = "_pipeline"

INPUT_PARAMETERS = ("inputCol", "inputCols")
OUTPUT_PARAMETERS = (
    "outputCol",
    "outputCols",
    "rawPredictionCol",
    "probabilityCol",
    "predictionCol",
)

# Stages that require numeric inputs, which arrive as strings when read from CSV.
NUMERIC_STAGES = (
    Binarizer,
    Bucketizer,
    ImputerModel,
    Interaction,
    OneHotEncoderModel,
    TargetEncoderModel,
    VectorAssembler,
)

SPARK_ERRORS = (Py4JJavaError, PySparkException)


@dataclass(frozen=True)
class OutsideModel:
    """A fitted pipeline with a probabilistic classifier. It is only used for inference and is never refitted."""

    pipeline: PipelineModel

    def __post_init__(self) -> None:
        if not any(map(_gives_probabilities, _flatten_stages(self.pipeline))):
            raise UnusableModelError(
                "The pipeline has no classifier that gives probabilities"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutsideModel | None":
        """Load the MLlib pipeline, or the best model of a tuning run, at ``path``. Return None if there is no MLlib model."""
        model_dir = next(
            (
                candidate
                for candidate in (path, f"{path}/{PIPELINE_COPY_DIR}")
                if files.exists(spark, f"{candidate}/metadata")
            ),
            None,
        )
        if model_dir is None:
            return None
        try:
            class_name = (
                spark.read.json(f"{model_dir}/metadata", "class string")
                .selectExpr("max(class)")
                .first()[0]
                or ""
            )
            if class_name.rpartition(".")[2] not in SAVED_MODEL_CLASSES:
                raise UnusableModelError(
                    f"{path} holds {class_name or 'no model'}, not a fitted pipeline with preprocessing"
                )
            model = SAVED_MODEL_CLASSES[class_name.rpartition(".")[2]].load(model_dir)
        except (*SPARK_ERRORS, ImportError) as error:
            raise UnusableModelError(
                f"The model in {path} cannot be loaded: {_get_root_cause_message(error)}"
            ) from error
        return cls(PipelineModel([model]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path``."""
        write_table(
            create_local_table(
                spark, [(stage.uid,) for stage in self._stages], "stage string"
            ).coalesce(1),
            path,
        )
        PipelineModel(self._stages).save(f"{path}/{PIPELINE_COPY_DIR}")

    def predict(
        self, df: DataFrame, key_columns: Sequence[str] = (LEAD_ID,)
    ) -> DataFrame:
        """Add the ``probability`` column, leaving the other input columns unchanged."""
        packed_df = with_columns(df.drop("probability"), _row="struct(*)")
        return self.probabilities(packed_df, ["_row"]).select("_row.*", "probability")

    def probabilities(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return a checkpointed table of ``key_columns`` and the ``probability`` of label 1. The model may read any column.

        String columns are parsed where a stage requires numeric input, with boolean flags as 1 and 0. Raise an error if
        a required column is missing, or if the model fails on a row, drops one or returns no valid probability for it.
        """
        class_probabilities = vector_to_array(
            col(quoted(self._stages[-1].getProbabilityCol()))
        )
        try:
            positive_probability = get(class_probabilities, self._place_of_label_1(df))
            predictions_df = self._transformed(df.drop(self._raw_label)).withColumn(
                "probability", positive_probability
            )
            checkpointed_df, metrics = checkpoint_measured(
                project(predictions_df, *key_columns, "probability"),
                rows="count(*)",
                valid="count_if(probability <= 1)",
            )
        except SPARK_ERRORS as error:
            raise UnusableModelError(
                f"The model cannot score this list: {_get_root_cause_message(error)}"
            ) from error
        if not metrics["rows"] == metrics["valid"] == (input_count := df.count()):
            raise UnusableModelError(
                f"The model gives {metrics['valid']} probabilities for {input_count} rows"
            )
        return checkpointed_df

    @property
    def _stages(self) -> list[Transformer]:
        """The stages up to and including the last classifier. Later stages only map its prediction to a string label."""
        stages = list(_flatten_stages(self.pipeline))
        while not _gives_probabilities(stages[-1]):
            stages.pop()
        return stages

    @property
    def _raw_label(self) -> str:
        """The name of the original training label column, before an RFormula or StringIndexer encoded it."""
        label_column = self._stages[-1].getLabelCol()
        for stage in reversed(self._stages):
            if isinstance(stage, RFormulaModel) and stage.getLabelCol() == label_column:
                label_column = (
                    stage.getFormula().partition("~")[0].strip(" `") or label_column
                )
            elif isinstance(stage, StringIndexerModel):
                output_to_input = dict(
                    zip(
                        _columns(stage, OUTPUT_PARAMETERS),
                        _columns(stage, INPUT_PARAMETERS),
                    )
                )
                label_column = output_to_input.get(label_column, label_column)
        return label_column

    def _place_of_label_1(self, df: DataFrame) -> int:
        """Return the positive class index. Pipelines that index labels (usually by frequency) list them in schema metadata."""
        labeled_df = self._transformed(with_columns(df, **{self._raw_label: "1D"}))
        metadata = labeled_df.schema[self._stages[-1].getLabelCol()].metadata
        labels = metadata.get("ml_attr", {}).get("vals", ("0", "1"))
        positive_indices = [
            index
            for index, label in enumerate(labels)
            if label.lower().removesuffix(".0") in TRUE_VALUES
        ]
        if len(positive_indices) != 1:
            raise UnusableModelError(
                f"It is not clear which of the model's labels {', '.join(labels)} is 1"
            )
        return positive_indices[0]

    def _transformed(self, df: DataFrame) -> DataFrame:
        """Apply each stage in order, first dropping existing columns whose names collide with its outputs."""
        label_column = self._raw_label
        for stage in self._stages:
            input_columns = [
                name
                for name in _columns(stage, INPUT_PARAMETERS)
                if name != label_column
            ]
            if missing_columns := [
                name for name in input_columns if name not in df.columns
            ]:
                raise MissingColumnError(
                    f"The list lacks the columns {', '.join(missing_columns)}, which the model needs"
                )
            df = with_columns(
                df,
                **{
                    name: _to_numeric_input(quoted(name))
                    for name in _find_string_columns_to_cast(stage, df)
                },
            )
            formula_output_params = (
                ("featuresCol", "labelCol") if isinstance(stage, RFormulaModel) else ()
            )
            output_columns = set(
                _columns(stage, OUTPUT_PARAMETERS + formula_output_params)
            ).difference(input_columns, [label_column])
            df = stage.transform(df.drop(*output_columns))
        return df


def _flatten_stages(stage: Transformer) -> Iterator[Transformer]:
    if isinstance(stage, PipelineModel):
        for nested_stage in stage.stages:
            yield from _flatten_stages(nested_stage)
    elif isinstance(stage, CrossValidatorModel | TrainValidationSplitModel):
        yield from _flatten_stages(stage.bestModel)
    else:
        yield stage


def _find_string_columns_to_cast(stage: Transformer, df: DataFrame) -> list[str]:
    """Find string inputs that must be numeric. FeatureHasher accepts both and records no types, so infer them from the data."""
    input_columns = (
        _get_formula_numeric_columns(stage)
        if isinstance(stage, RFormulaModel)
        else _columns(stage, INPUT_PARAMETERS)
    )
    string_columns = [name for name in text_columns(df) if name in input_columns]
    if isinstance(stage, FeatureHasher):
        categorical_columns = (
            *CATEGORICAL_FEATURES,
            *_columns(stage, ["categoricalCols"]),
        )
        return _find_numeric_columns(
            df, [name for name in string_columns if name not in categorical_columns]
        )
    return string_columns if isinstance(stage, (*NUMERIC_STAGES, RFormulaModel)) else []


def _get_formula_numeric_columns(formula: RFormulaModel) -> list[str]:
    """Return the columns that a formula uses without indexing. Its internal stages are not exposed in the Python API."""
    numeric_stage_names = {stage.__name__ for stage in NUMERIC_STAGES}
    stages = (
        java_stage
        for java_stage in formula._java_obj.pipelineModel().stages()
        if java_stage.getClass().getSimpleName() in numeric_stage_names
    )
    return [name for stage in stages for name in stage.getInputCols()]


def _find_numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    checks = [
        f"bool_and({column} IS NULL OR {to_number(column)} IS NOT NULL)"
        for column in map(quoted, columns)
    ]
    return list(compress(columns, df.selectExpr(*checks).first())) if columns else []


def _to_numeric_input(string_expr: str) -> str:
    return f"coalesce({to_number(string_expr)}, double({to_flag(string_expr)}))"


def _gives_probabilities(stage: Transformer) -> bool:
    return stage.hasParam("probabilityCol") and stage.hasParam("labelCol")


def _columns(stage: Transformer, param_names: Sequence[str]) -> list[str]:
    """Return the columns named by these stage params. A multi-column param overrides its single-column default."""
    param_values = {
        name: stage.getOrDefault(name)
        for name in param_names
        if stage.hasParam(name) and stage.isDefined(name)
    }
    effective_values = (
        value for name, value in param_values.items() if f"{name}s" not in param_values
    )
    return [
        column
        for value in effective_values
        for column in ([value] if isinstance(value, str) else value)
    ]


def _get_root_cause_message(error: Exception) -> str:
    """Return the first line of the root cause's message, without the JVM stack trace."""
    cause = getattr(error, "java_exception", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    return (
        str(error if cause is None else cause.getMessage()).strip().partition("\n")[0]
    )
