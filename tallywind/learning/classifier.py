"""Training, persistence and scoring for the shared logistic regression classifier."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.sources.tables import draft_of, publish

REG_PARAM = 0.01
TOLERANCE = 1e-4


def build_feature_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named SQL expressions to double feature columns, replacing nulls with zero."""
    return [
        F.expr(f"coalesce(double({expression}), 0d)").alias(name)
        for name, expression in expressions.items()
    ]


def one_hot(column: str, categories: Sequence[str]) -> dict[str, str]:
    """Return a one-hot SQL expression per category. Unlisted values encode as all zeros."""
    return {f"is_{category}": f"{column} = '{category}'" for category in categories}


@dataclass(frozen=True)
class ModelStore:
    """A model's storage path, and whether to retrain it or reuse the saved model."""

    path: str
    retrain: bool = True

    def obtain(
        self,
        train_df: DataFrame,
        feature_cols: Iterable[str],
        label_col: str,
        classes: int = 2,
    ) -> PipelineModel:
        """Train and save the model if ``retrain``; otherwise load it without reading the data."""
        spark = train_df.sparkSession
        if not self.retrain:
            return PipelineModel.read().session(spark).load(self.path)
        model = train(train_df, list(feature_cols), label_col, classes)
        with draft_of(spark, self.path) as staging_path:
            model.write().session(spark).save(staging_path)
            publish(spark, staging_path, self.path)
        return model


def train(
    train_df: DataFrame, feature_cols: list[str], label_col: str, classes: int
) -> PipelineModel:
    """Fit a logistic regression that predicts ``label_col``, a zero-based class index.

    One all-zero placeholder row is added per class. This has a negligible effect on real data, but
    keeps the model well-defined when a class is missing or the training set is empty.
    """
    placeholders = train_df.sparkSession.range(classes, numPartitions=1).selectExpr(
        *(f"0d AS {name}" for name in feature_cols), f"int(id) AS {label_col}"
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(labelCol=label_col, regParam=REG_PARAM, tol=TOLERANCE),
    ]
    return Pipeline(stages=stages).fit(
        train_df.select(*feature_cols, label_col).unionByName(placeholders)
    )


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``score`` column with the predicted probability of class 1."""
    return model.transform(df).withColumn(
        "score", vector_to_array(F.col("probability"))[1]
    )
