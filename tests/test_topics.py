"""The topic classifier beats chance by a wide margin on held-out files."""

from __future__ import annotations

from pyspark.sql import functions as F

from mailscope.operators import ingest as ig
from mailscope.operators import topics as tp
from mailscope.sources.archive import read_table

from .conftest import folder


def test_held_out_accuracy(spark):
    data = folder("sf0.1")
    rules = ig.load_parser_rules(read_table(spark, data, "parser_rules"))
    parsed = ig.parse_messages(read_table(spark, data, "mail_files"), rules)
    texts = tp.message_texts(parsed)
    labels = tp.topic_labels(read_table(spark, data, "mail_categories"))
    labelled = texts.join(labels, "path")
    train, test = labelled.randomSplit([0.8, 0.2], seed=7)
    model = tp.train_topic_model(train.drop("label"), labels)
    scored = tp.predict_topics(model, test.drop("label"), labels)
    accuracy = scored.agg(F.avg((F.col("predicted_topic") == F.col("label")).cast("double"))).first()[0]
    # Eight topics: chance is 12.5%.
    assert accuracy > 0.6


def test_every_file_gets_a_topic(spark):
    data = folder("sf0.01")
    rules = ig.load_parser_rules(read_table(spark, data, "parser_rules"))
    parsed = ig.parse_messages(read_table(spark, data, "mail_files"), rules)
    out = tp.message_topic_classifier(parsed, read_table(spark, data, "mail_categories"))
    assert out.count() == parsed.count()
    assert out.where(F.col("predicted_topic").isNull()).count() == 0
    assert out.where(~F.col("predicted_topic").between(1, 8)).count() == 0
