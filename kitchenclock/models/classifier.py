"""Train, save and apply a logistic regression classifier."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenclock.sources.storage import materialize


def train_classifier(
    examples: DataFrame,
    feature_cols: Sequence[str],
    fallback_expr: str,
    model_path: str,
) -> None:
    """Fit a classifier on the boolean ``label`` column and save it to a new path.

    If either class is missing from the examples, the saved model evaluates the SQL expression ``fallback_expr``
    instead. The L2 penalty represents a fixed prior, so it decreases as the number of examples grows.
    """
    examples = materialize(
        examples.select(*feature_cols, F.col("label").cast("double"))
    )
    n_examples, n_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < n_positive < n_examples:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        stages = [assembler, LogisticRegression(regParam=2 / n_examples, tol=1e-4)]
    else:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({fallback_expr}) AS chance FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(examples).save(model_path)


def with_predicted_probability(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``chance``, the saved model's positive-class probability. ``df`` must contain the feature columns."""
    scored = PipelineModel.load(model_path).transform(df)
    probability = (
        F.col("chance")
        if "chance" in scored.columns
        else vector_to_array(F.col("probability"))[1]
    )
    return scored.select(*df.columns, probability.alias("chance"))
