"""Price models on MLlib: linear least squares, random forest, boosted trees.

Every model is a ``PipelineModel`` of a ``VectorAssembler`` over the four
features (an explicit list, so keys never become features) and a regressor.
``predict`` answers every row: rows with a missing feature get placeholder
inputs and a NULL prediction instead of failing the job or being dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal import schemas as S

_FEATURES_COL = "_features"
_PREDICTION_COL = "_prediction"


def _pipeline(regressor, features: Sequence[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol=_FEATURES_COL, handleInvalid="error")
    return Pipeline(stages=[assembler, regressor])


def _labelled(train: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    return train.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_label"))


def fit_linear(train: DataFrame, features: Sequence[str] = S.FEATURES, label: str = S.LABEL) -> PipelineModel:
    """Ordinary least squares with intercept on unscaled features, no regularisation.

    The normal-equation solver aggregates the small Gram matrix in one pass
    over the data; only that matrix reaches the driver.
    """
    lr = LinearRegression(
        featuresCol=_FEATURES_COL,
        labelCol="_label",
        predictionCol=_PREDICTION_COL,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    return _pipeline(lr, features).fit(_labelled(train, features, label))


def fit_random_forest(
    train: DataFrame,
    features: Sequence[str] = S.FEATURES,
    label: str = S.LABEL,
    num_trees: int = 100,
    max_depth: int = 10,
    seed: int = S.SEED,
) -> PipelineModel:
    """Bootstrapped trees that consider every feature at each split."""
    rf = RandomForestRegressor(
        featuresCol=_FEATURES_COL,
        labelCol="_label",
        predictionCol=_PREDICTION_COL,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
    )
    return _pipeline(rf, features).fit(_labelled(train, features, label))


def fit_gradient_boosting(
    train: DataFrame,
    features: Sequence[str] = S.FEATURES,
    label: str = S.LABEL,
    max_iter: int = 100,
    max_depth: int = 3,
    step_size: float = 0.05,
    seed: int = S.SEED,
) -> PipelineModel:
    """Squared-loss boosting of shallow trees.

    MLlib fits each stage to twice the residual, so a step of 0.05 moves the
    fit as far as a learning rate of 0.1 on the plain residual.
    """
    gbt = GBTRegressor(
        featuresCol=_FEATURES_COL,
        labelCol="_label",
        predictionCol=_PREDICTION_COL,
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        lossType="squared",
        seed=seed,
    )
    return _pipeline(gbt, features).fit(_labelled(train, features, label))


def predict(
    model: PipelineModel, df: DataFrame, output: str = "predicted_price", features: Sequence[str] = S.FEATURES
) -> DataFrame:
    """Add the model's prediction as ``output``; NULL where a feature is missing."""
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    original = df.columns
    staged = df.withColumn("_complete", complete)
    for f in features:
        staged = staged.withColumn(f"_orig_{f}", F.col(f)).withColumn(
            f, F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        )
    scored = model.transform(staged)
    restored = [F.col(f"_orig_{c}").alias(c) if c in features else F.col(c) for c in original]
    return scored.select(*restored, F.when(F.col("_complete"), F.col(_PREDICTION_COL)).alias(output))


def linear_terms(spark: SparkSession, model: PipelineModel, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """The fitted intercept and coefficients as rows (term, coefficient)."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def save_model(model: PipelineModel, uri: str) -> str:
    """Save to any Hadoop URI (local path, HDFS, object store); returns the URI.

    An existing model at ``uri`` is never replaced: saving there fails.
    """
    model.write().save(uri)
    return uri


def load_model(uri: str) -> PipelineModel:
    """Load a model saved with ``save_model``."""
    return PipelineModel.load(uri)
