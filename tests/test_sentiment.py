from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from streamwright.operators import sentiment
from streamwright.operators.sentiment import (apply_sentence_model, classify, score_sentences_with_model,
                                              scores_from_classes, sentences,
                                              train_sentence_model)
from streamwright.plans.posts import all_posts, post_sentiment_model
from streamwright.tables import read_table


def test_sentences_and_classes_on_made_up_posts(spark):
    # made-up posts for the test
    docs = spark.createDataFrame([
        ("p1", "I love this. It is great!\nbad day?"),
        ("p2", "   ...   "),
        ("p3", "v2.0 is out... really good!!"),
        ("p4", "terrible terrible terrible awful"),
    ], "post_id string, text string")
    lex = spark.createDataFrame([("love", 2), ("great", 1), ("bad", -1), ("good", 1), ("terrible", -2),
                                 ("awful", -2)], "word string, polarity int")
    got = {(r.post_id, r.sentence_no): r.sentence for r in sentences(docs).collect()}
    assert got == {("p1", 0): "I love this.", ("p1", 1): "It is great!", ("p1", 2): "bad day?",
                   ("p3", 0): "v2.0 is out...", ("p3", 1): "really good!!", ("p4", 0): "terrible terrible terrible awful"}
    classes = classify(docs, lex)
    got = {(r.post_id, r.sentence_no): r.sentence_class for r in classes.collect()}
    assert got == {("p1", 0): 4, ("p1", 1): 3, ("p1", 2): 1, ("p2", None): None, ("p3", 0): 2, ("p3", 1): 3,
                   ("p4", 0): 0}
    scores = {r.post_id: r.score for r in scores_from_classes(classes).collect()}
    assert scores == {"p1": 8 / 3, "p2": -1.0, "p3": 2.5, "p4": 0.0}


def test_scores_with_carried_columns_need_no_sort_of_all_words(spark):
    # made-up posts for the test
    docs = spark.createDataFrame([("p1", "good day. bad bad day", ["#a", "#b"]), ("p2", "...", ["#a"])], "post_id string, text string, tags array<string>")
    lex = spark.createDataFrame([("good", 1), ("bad", -1)], "word string, polarity int")
    scores = scores_from_classes(classify(docs, lex, carry=["tags"]), carry=["tags"])
    assert {(r.post_id, r.score, *r.tags) for r in scores.collect()} == {("p1", 1.5, "#a", "#b"), ("p2", -1.0, "#a")}
    assert "SortAggregate" not in scores._jdf.queryExecution().executedPlan().toString()


def test_model_learns_what_people_say_about_sentences(spark, sf001):
    labels = (read_table(spark, sf001, "sentiment_labels").where("sentiment between 0 and 4")
              .selectExpr("cast(sentence_id AS string) AS post_id", "0 AS sentence_no", "sentence", "sentiment AS sentence_class"))
    kept_out = F.pmod(F.hash("sentence"), F.lit(10)) == 0
    predicted = apply_sentence_model(train_sentence_model(labels.where(~kept_out)), labels.where(kept_out))
    both = predicted.withColumnRenamed("sentence_class", "predicted").join(labels.drop("sentence_no"), "post_id")
    total, right, equal, different = both.agg(F.count(F.lit(1)), F.count_if(F.col("predicted") == F.col("sentence_class")),
                                              F.count_distinct("sentence"), F.count_distinct("sentence", "predicted")).first()
    assert total > 300 and right >= 0.65 * total
    assert equal == different


def test_a_callers_model_replaces_the_lexicon_scorer(spark):
    docs = spark.createDataFrame([("p1", "Short one. A much longer second sentence here!")],
                                 "post_id string, text string")

    def by_length(texts):
        return (texts.str.len() > 12).astype("int32") * 4

    got = {r.sentence_no: r.sentence_class
           for r in score_sentences_with_model(sentences(docs), by_length).collect()}
    assert got == {0: 0, 1: 4}


def test_every_post_sentence_gets_a_class(spark, sf001):
    found = post_sentiment_model(spark, sf001)
    assert found.columns == ["post_id", "sentence_no", "sentence_class"]
    texts = all_posts(spark, sf001, ["text"])
    assert found.count() == sentences(texts).count() == found.where("sentence_class between 0 and 4").count()


def test_network_learns_from_all_sentences_a_part_at_a_time(spark, monkeypatch):
    # made-up sentences for the test
    labels = spark.range(600).selectExpr("concat(if(id % 2 = 0, 'good', 'awful'), ' day ', id % 9) AS sentence", "id % 2 * 4 AS sentence_class")
    monkeypatch.setattr(sentiment, "SENTENCES_AT_ONCE", 200)
    sizes, fit = [], MultilayerPerceptronClassifier.fit
    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", lambda self, rows: sizes.append(rows.count()) or fit(self, rows))
    model = train_sentence_model(labels)
    assert len(sizes) == 3 and sum(sizes) == 600 and max(sizes) < 300
    found = apply_sentence_model(model, labels.selectExpr("sentence AS post_id", "0 AS sentence_no", "sentence"))
    assert found.where("sentence_class <> if(post_id LIKE 'good%', 0, 4)").count() == 0
