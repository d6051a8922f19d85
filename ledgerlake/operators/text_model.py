"""The expense category classifier that reads a receipt's text.

Words of company, total and address are counted, weighted by how rare they are, and scored
by a multinomial logistic regression.  All stages are MLlib's, so training runs on the
executors and scoring inside the JVM.  Equal texts are trained once with their number as
weight, which keeps very common receipts from filling one partition.

Training rows are dealt and sorted by their content into a number of partitions that follows
from their count alone, so the order of the input and session settings don't matter.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.categorize import MODEL_ERROR, UNCATEGORIZED
from ledgerlake.operators.entities import classifier_text, resolve_entities
from ledgerlake.operators.ml import label_indexer
from ledgerlake.session import work_dir

WORD_FEATURES = 1 << 14


def labelled_texts(current: DataFrame) -> DataFrame:
    """``(document_id, text, category)`` of the current documents that have entities and a category."""
    return (
        current.where(~F.col("category").isin(UNCATEGORIZED, MODEL_ERROR))
        .select("document_id", classifier_text(F.col("entities")).alias("text"), "category")
        .where("text is not null")
    )


def fit_text_model(examples: DataFrame, word_features: int = WORD_FEATURES) -> PipelineModel | None:
    """Fit the classifier on ``(text, category)``; None when there are no examples."""
    counted = examples.groupBy("text", "category").agg(F.count("*").cast("double").alias("weight")).checkpoint()
    texts = counted.count()
    if not texts:
        return None
    labels = label_indexer(counted)
    columns = ["text", "category", "weight"]
    train = counted.repartition(1 + math.isqrt(texts) // 32, "text", "category").sortWithinPartitions(*columns).persist()
    stages = [
        labels,
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=word_features),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight", family="multinomial", regParam=0.01, maxIter=50),
        IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels.labels),
    ]
    try:
        fitted = Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()
    # A stored model has no training summary, which for two categories can't always be sent to tasks.
    path = work_dir(examples.sparkSession, "models/category_text_fit", fresh=True)
    fitted.write().save(path)
    return PipelineModel.load(path)


def predict_categories(texts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``texts`` with ``predicted_category`` and its ``score`` from 0 to 1; both null without a model."""
    if model is None:
        return texts.select("*", F.lit(None).cast("string").alias("predicted_category"), F.lit(None).cast("double").alias("score"))
    # The first stage numbers known categories, which new texts don't have.
    scored = PipelineModel(model.stages[1:]).transform(texts)
    return scored.select(*texts.columns, "predicted_category", F.array_max(vector_to_array("probability")).alias("score"))


def categorize_texts(replies: DataFrame, model: PipelineModel) -> DataFrame:
    """Extractor replies with ``entities``, ``text`` and the ``category`` that the trained model gives them.

    Replies without entities stay ``Uncategorized``.
    """
    _, entities = resolve_entities(F.col("response"))
    texts = replies.withColumn("entities", entities).withColumn("text", classifier_text(F.col("entities")))
    found = predict_categories(texts.withColumn("text", F.coalesce("text", F.lit(""))), model)
    category = F.when(F.coalesce(F.cardinality("entities"), F.lit(0)) == 0, UNCATEGORIZED).otherwise(F.col("predicted_category"))
    return found.withColumn("category", category).drop("predicted_category", "score")
