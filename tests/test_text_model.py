"""Category models on made-up receipts: the kind of shop decides the category."""

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerlake.operators import text_model

KINDS = {"Cafe": "Meals", "Rail": "Transport", "Clinic": "Healthcare"}
LINES = "document_id string, category string, entities map<string,struct<S:string,L:array<struct<S:string>>>>"


def receipts(n, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rng.choice(list(KINDS))
        rows.append((f"{rng.choice(['Orlam', 'Brandle', 'Zenmar'])} {kind} {rng.randint(1, 99)}.50 {i % 7} Juno Road", KINDS[kind]))
    return rows


def test_learns_the_kind_of_shop(spark):
    rows = receipts(300)
    train = spark.createDataFrame(rows, "text string, category string")
    model = text_model.fit_text_model(train)
    held_out = spark.createDataFrame([(*r, i) for i, r in enumerate(receipts(100, 2))], "text string, category string, n int")
    found = {r.n: r for r in text_model.predict_categories(held_out, model).collect()}
    assert all(r.predicted_category == r.category and 0.5 < r.score <= 1 for r in found.values())

    random.Random(3).shuffle(rows)
    again = text_model.fit_text_model(spark.createDataFrame(rows, "text string, category string").repartition(5))
    for r in text_model.predict_categories(held_out, again).collect():
        assert r.predicted_category == found[r.n].predicted_category and abs(r.score - found[r.n].score) < 1e-9


def test_few_or_no_examples(spark):
    texts = spark.createDataFrame([("Orlam Cafe",), ("",)], "text string")
    none = text_model.fit_text_model(spark.createDataFrame([], "text string, category string"))
    assert none is None
    assert {(r.predicted_category, r.score) for r in text_model.predict_categories(texts, none).collect()} == {(None, None)}
    one = text_model.fit_text_model(spark.createDataFrame([("Orlam Cafe", "Meals")] * 3, "text string, category string"))
    assert {(r.predicted_category, r.score) for r in text_model.predict_categories(texts, one).collect()} == {("Meals", 1.0)}


def test_categorizes_replies(spark):
    model = text_model.fit_text_model(spark.createDataFrame(receipts(200), "text string, category string"))
    replies = spark.createDataFrame([("a", '{"company": ["Pasquine", "Rail"]}'), ("b", '{"entities": {}}'), ("c", None)], "s3_key string, response string")
    assert {r.s3_key: r.category for r in text_model.categorize_texts(replies, model).collect()} == {"a": "Transport", "b": "Uncategorized", "c": "Uncategorized"}


def test_two_categories_after_an_observed_query(spark):
    spark.range(3).observe(Observation("rows"), F.count("*")).collect()
    rows = [r for r in receipts(200) if r[1] != "Meals"]
    examples = spark.createDataFrame(rows, "text string, category string")
    found = text_model.predict_categories(examples, text_model.fit_text_model(examples)).collect()
    assert all(r.category == r.predicted_category for r in found)
