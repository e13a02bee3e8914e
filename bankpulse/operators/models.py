"""Boosted-tree models over categorical features, trained on weighted cells.

Rows sharing every feature value are indistinguishable to a tree, so training rows are first
reduced to (feature cell, label) with a count used as the sample weight. For a binary label the
log loss over the cells equals the loss over the rows; for a numeric label each cell carries its
mean label, and the weighted squared error differs from the row-level one by a constant. Trees are
therefore grown on at most (number of feature cells x 2) rows however many subjects there are, and
scoring is an ordinary distributed ``transform``. The cell table is checkpointed before fitting:
the indexer, the assembler and every boosting round then read those few rows instead of
re-deriving them from the fact tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# Text standing for a missing category, so NULL is a level of its own.
MISSING = "(missing)"
FEATURES = ("channel", "country", "device", "age_band")


def _prepared(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({f"_f_{f}": F.coalesce(F.col(f).cast("string"), F.lit(MISSING)) for f in features})


def _stages(features: Sequence[str], estimator) -> Pipeline:
    cols = [f"_f_{f}" for f in features]
    idx = StringIndexer(inputCols=cols, outputCols=[f"{c}_i" for c in cols], handleInvalid="keep",
                        stringOrderType="alphabetAsc")
    vec = VectorAssembler(inputCols=[f"{c}_i" for c in cols], outputCol="_features")
    return Pipeline(stages=[idx, vec, estimator])


def _enough_rows(cells: DataFrame, features: Sequence[str]) -> tuple[DataFrame, int]:
    """Cells split into equal-weight copies when there are fewer cells than a feature has levels, and the bins to use.

    Tree metadata caps the number of bins at the number of training rows, and a categorical
    feature needs a bin per level. Copies of one cell share every feature value, so no split can
    separate them, and their weights add up to the cell's: the fitted model is the same.
    """
    cols = [f"_f_{f}" for f in features]
    stats = cells.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_distinct(c).alias(c) for c in cols]).first()
    need = max([stats[c] for c in cols] + [1]) + 2
    rows = stats["_rows"]
    if rows == 0 or rows >= need:
        return cells, max(256, need)
    copies = -(-need // rows)
    return (cells.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
            .withColumn("_w", F.col("_w") / F.lit(float(copies))).drop("_copy")), max(256, need)


def fit_classifier(train: DataFrame, label: str, features: Sequence[str] = FEATURES, max_iter: int = 30,
                   max_depth: int = 3, step: float = 0.1, seed: int = 7) -> PipelineModel:
    """Gradient-boosted classifier of a 0/1 label on categorical features."""
    prep = _prepared(train, features)
    cells = prep.groupBy(*[f"_f_{f}" for f in features], F.col(label).cast("double").alias("_y")).agg(
        F.count(F.lit(1)).cast("double").alias("_w"))
    cells, bins = _enough_rows(cut_lineage(cells), features)
    gbt = GBTClassifier(featuresCol="_features", labelCol="_y", weightCol="_w", maxIter=max_iter, maxDepth=max_depth,
                        stepSize=step, maxBins=bins, seed=seed, minInstancesPerNode=1)
    return _stages(features, gbt).fit(cells)


def fit_regressor(train: DataFrame, label: str, features: Sequence[str] = FEATURES, max_iter: int = 30,
                  max_depth: int = 3, step: float = 0.1, seed: int = 7) -> PipelineModel:
    """Gradient-boosted regressor of a numeric label on categorical features (squared error)."""
    prep = _prepared(train, features)
    cells = prep.groupBy(*[f"_f_{f}" for f in features]).agg(
        F.avg(F.col(label).cast("double")).alias("_y"), F.count(F.lit(1)).cast("double").alias("_w"))
    cells, bins = _enough_rows(cut_lineage(cells), features)
    gbt = GBTRegressor(featuresCol="_features", labelCol="_y", weightCol="_w", maxIter=max_iter, maxDepth=max_depth,
                       stepSize=step, maxBins=bins, seed=seed)
    return _stages(features, gbt).fit(cells)


def predict_probability(model: PipelineModel, df: DataFrame, out: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """``df`` with the predicted probability of the positive class in ``out``."""
    scored = model.transform(_prepared(df, features))
    keep = df.columns
    return scored.select(*keep, vector_to_array("probability")[1].alias(out))


def predict_value(model: PipelineModel, df: DataFrame, out: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """``df`` with the model's prediction in ``out``."""
    scored = model.transform(_prepared(df, features))
    return scored.select(*df.columns, F.col("prediction").alias(out))
