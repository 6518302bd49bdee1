"""Topic classification of message files from labelled examples.

Labels come from the category table (top category 2 holds topics). A file's
topic is its most frequently chosen topic category (ties to the smaller
number). Features are hashed term counts of the subject and the cleaned body,
so no vocabulary has to be collected; the model is multinomial naive Bayes,
trained in a single aggregation pass, which keeps training linear in the
data and distributed. Prediction is a narrow map over all files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC = 2


def topic_labels(categories: DataFrame) -> DataFrame:
    """(path, label): each labelled file's most frequently chosen topic."""
    topics = (
        categories.where(F.col("top_category") == TOPIC)
        .select("path", "category", "frequency")
        .distinct()
    )
    best = topics.groupBy("path").agg(
        F.max(F.struct("frequency", (-F.col("category")).alias("neg_category"))).alias("b")
    )
    return best.select("path", (-F.col("b.neg_category")).cast("double").alias("label"))


def message_texts(parsed: DataFrame) -> DataFrame:
    """(path, text): subject and cleaned body of parsed message files."""
    text = F.concat_ws(
        "\n",
        F.coalesce(F.col("header.subject.text"), F.lit("")),
        F.coalesce(F.col("body.text"), F.lit("")),
    )
    return parsed.select("path", text.alias("text"))


def topic_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True
            ),
            StopWordsRemover(inputCol="tokens", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
            NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features"),
        ]
    )


MAX_CLASSES = 10_000


@dataclass(frozen=True)
class TopicModel:
    """The fitted pipeline and the topic of each of its class indices (the
    classifier numbers the distinct training labels in ascending order)."""

    pipeline: PipelineModel
    classes: tuple[int, ...]


def train_topic_model(texts: DataFrame, labels: DataFrame) -> TopicModel:
    """Fit the pipeline on the labelled texts."""
    train = texts.join(labels, "path")
    found = train.select("label").distinct().limit(MAX_CLASSES + 1).collect()
    if len(found) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct topics")
    classes = tuple(sorted(int(r["label"]) for r in found))
    return TopicModel(topic_pipeline().fit(train), classes)


def predict_topics(
    model: TopicModel, texts: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """(path, predicted_topic, probability[, label]) for every text."""
    scored = model.pipeline.transform(texts)
    topics = F.array(*[F.lit(c) for c in model.classes])
    out = scored.select(
        "path",
        F.element_at(topics, F.col("prediction").cast("int") + 1).alias("predicted_topic"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    if labels is not None:
        out = out.join(labels, "path", "left").withColumn("label", F.col("label").cast("int"))
    return out


def message_topic_classifier(parsed: DataFrame, categories: DataFrame) -> DataFrame:
    """Learn topics from the labelled files and predict one for every file.

    ``parsed`` holds message files parsed by the ingestion (path, header,
    body); the result has the predicted topic, its probability and the known
    label where there is one.
    """
    texts = message_texts(parsed)
    labels = topic_labels(categories)
    model = train_topic_model(texts, labels)
    return predict_topics(model, texts, labels)
