"""Label prediction from consumption-only daily features (Spark ML).

Each connection is described by the means of its daily global features and
peak count over its complete days (optionally also over winter days).  A
standardised logistic regression is trained on the training connections and
scores the held-out ones.  Labels (and anything derived from them) are never
inputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .daily import GLOBAL_FEATURES

MEAN_INPUTS = GLOBAL_FEATURES + ["peak_count"]
WINTER_MONTHS = (12, 1, 2)


def connection_profiles(features: DataFrame, winter: bool = False) -> DataFrame:
    """One row per connection: mean of each input feature over its complete days."""
    aggs = [F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in MEAN_INPUTS]
    if winter:
        is_winter = F.month("date").isin(*WINTER_MONTHS)
        aggs += [F.avg(F.when(is_winter, F.col(c).cast("double"))).alias(f"winter_{c}") for c in MEAN_INPUTS]
    return features.groupBy("unique_id").agg(*aggs)


def is_test_connection(unique_id: F.Column) -> F.Column:
    """Held-out connections: ids ending in 0 or 1."""
    return F.substring(unique_id, -1, 1).isin("0", "1")


def train_and_score(profiles: DataFrame, labels: DataFrame, max_iter: int = 200, reg: float = 0.01) -> DataFrame:
    """Fit on training connections, score the test connections.

    ``labels`` is (unique_id, label).  Returns unique_id, label, probability,
    predicted (probability >= 0.5).  With no training row, or a single training
    class, the probability is the training share of positives (0.5 without any).
    """
    data = profiles.join(labels, "unique_id")
    inputs = [c for c in profiles.columns if c != "unique_id"]
    train = data.where(~is_test_connection(F.col("unique_id")))
    test = data.where(is_test_connection(F.col("unique_id")))
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("p"),
                      F.countDistinct("label").alias("classes")).first()
    if stats["n"] == 0 or stats["classes"] < 2:
        prior = float(stats["p"]) if stats["p"] is not None else 0.5
        scored = test.withColumn("probability", F.lit(prior))
    else:
        # Columns that are NULL for every training row cannot be imputed; they are left out.
        present = train.agg(*[F.count(c).alias(c) for c in inputs]).first()
        usable = [c for c in inputs if present[c] > 0]
        filled = [f"{c}_f" for c in usable]
        pipeline = Pipeline(stages=[
            Imputer(inputCols=usable, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=max_iter, regParam=reg),
        ])
        model = pipeline.fit(train.withColumn("label_d", F.col("label").cast("double")))
        scored = model.transform(test.withColumn("label_d", F.col("label").cast("double"))) \
            .withColumn("probability", vector_to_array("probability")[1])
    return scored.select("unique_id", F.col("label").cast("int").alias("label"), "probability",
                         (F.col("probability") >= 0.5).alias("predicted"))


def label_counts(labels: DataFrame) -> dict[str, int]:
    """Connections and positives among the training and the test connections of ``labels``."""
    test = is_test_connection(F.col("unique_id"))
    positive = F.col("label") == 1
    row = labels.agg(
        F.count_if(~test).alias("train_connections"), F.count_if(test).alias("test_connections"),
        F.count_if(~test & positive).alias("train_positives"), F.count_if(test & positive).alias("test_positives"),
    ).first()
    return row.asDict()


def area_under_roc(scores: DataFrame) -> float:
    """Share of (positive, negative) pairs that ``probability`` ranks rightly, equal scores counting half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
    return evaluator.evaluate(scores.withColumn("label", F.col("label").cast("double")))
