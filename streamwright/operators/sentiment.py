"""Lexicon sentiment: sentences, sentence classes, document scores and labels.

A sentence's class is 2 plus the summed polarity of its words found in the lexicon,
clamped to 0..4; a document's score is the unweighted mean of its sentence classes, or
-1 when it has no sentence. The lexicon is a small table joined by broadcast once its
size has been checked. A caller's model can replace the scorer through ``mapInPandas``
(:func:`score_sentences_with_model`), or a small neural network can be trained on Spark
(:func:`train_sentence_model`).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_non_alnum, trim_space

# Cut after '.', '!' or '?' when white space or the end follows, and at every newline.
SENTENCE_BREAK = r"(?<=[.!?])(?=\s|$)|\n"
_HAS_WORD_CHAR = r"[\p{L}\p{N}]"

#: Score ranges and their labels: [0,1) .. [4,5); anything else is not understood.
LABELS = [(0, 1, "VERY_NEGATIVE"), (1, 2, "NEGATIVE"), (2, 3, "NEUTRAL"),
          (3, 4, "POSITIVE"), (4, 5, "VERY_POSITIVE")]
NOT_UNDERSTOOD = "NOT_UNDERSTOOD"


def _sentence_array(text: Column) -> Column:
    pieces = F.split(text, SENTENCE_BREAK, -1)
    return F.filter(F.transform(pieces, lambda p: trim_space(p)), lambda p: p.rlike(_HAS_WORD_CHAR))


def sentences(docs: DataFrame, id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """(id, sentence_no, sentence): trimmed pieces holding a letter or digit, numbered from 0."""
    return docs.select(id_col, F.posexplode(_sentence_array(F.col(text_col))).alias("sentence_no", "sentence"))


def classify(docs: DataFrame, lexicon: DataFrame, id_col: str = "post_id", text_col: str = "text",
             carry: list[str] = ()) -> DataFrame:
    """Sentence classes of every document in one pass over the documents.

    Returns (id, sentence_no, sentence_class, *carry); a document without any sentence keeps
    one row whose sentence_no and class are null, so document scores need no second read of
    the documents. ``carry`` names per-document columns passed through unchanged. Spark
    broadcasts the lexicon if it is small in bytes.

    Of a sentence's words, only its first and those in the lexicon are summed up. ``carry`` belongs to the keys, as
    Spark would sort all words, each with a copy of ``carry``, to pick its first value.
    """
    carry = list(carry)
    lex = lexicon.select("word", "polarity")
    sents = docs.select(id_col, *carry,
                        F.posexplode_outer(_sentence_array(F.col(text_col))).alias("sentence_no", "sentence"))
    words = (sents.select(id_col, *carry, "sentence_no",
                          F.posexplode_outer(F.split(F.lower("sentence"), r"\s+", -1)).alias("_at", "w"))
             .select(id_col, *carry, "sentence_no", "_at", strip_non_alnum("w").alias("word")))
    summed = (words.join(lex, "word", "left").where("polarity is not null or coalesce(_at, 0) = 0")
              .groupBy(id_col, "sentence_no", *carry).agg(F.sum("polarity").alias("_p")))
    clamped = F.least(F.greatest(F.lit(2) + F.coalesce("_p", F.lit(0)), F.lit(0)), F.lit(4)).cast("int")
    return summed.select(id_col, "sentence_no",
                         F.when(F.col("sentence_no").isNotNull(), clamped).alias("sentence_class"), *carry)


def scores_from_classes(classes: DataFrame, id_col: str = "post_id", carry: list[str] = ()) -> DataFrame:
    """(id, score, *carry) from :func:`classify` output: mean class, or -1.0 without sentences."""
    carry = list(carry)
    return (classes.groupBy(id_col, *carry).agg(F.avg("sentence_class").alias("_m"))
            .select(id_col, F.coalesce("_m", F.lit(-1.0)).cast("double").alias("score"), *carry))


def score_sentences_with_model(sents: DataFrame, predict: Callable, id_col: str = "post_id") -> DataFrame:
    """Sentence classes from a caller's model.

    ``predict`` maps a pandas Series of sentences to a Series of classes 0..4. The model is
    loaded by ``predict`` on first use in each task (cache it at module level), and rows
    reach it in Arrow batches.
    """
    def run(batches):
        for pdf in batches:
            out = pdf[[id_col, "sentence_no"]].copy()
            out["sentence_class"] = predict(pdf["sentence"]).astype("int32")
            yield out

    schema = f"{id_col} string, sentence_no int, sentence_class int"
    return sents.mapInPandas(run, schema)


def label(score: Column) -> Column:
    """The six-way sentiment label of a score."""
    expr = None
    for lo, hi, name in LABELS:
        cond = (score >= lo) & (score < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(NOT_UNDERSTOOD))


def sentence_words_array(sentence: Column) -> Column:
    """The scorer's words of a sentence as an array (lower-cased, outer punctuation removed)."""
    words = F.transform(F.split(F.lower(sentence), r"\s+", -1), lambda w: strip_non_alnum(w))
    return F.filter(words, lambda w: F.length(w) > 0)


#: Words that turn the one after them around.
NEGATIONS = ("not", "no", "never")


def negated_words(sentence: Column) -> Column:
    """The words of a sentence, each joined with a negation that stands right before it: ``not good`` is one word."""
    words = sentence_words_array(sentence)
    joined = F.transform(F.arrays_zip(F.concat(F.array(F.lit("")), words).alias("before"), words.alias("word")),
                         lambda p: F.when(p["before"].isin(*NEGATIONS), F.concat_ws(" ", p["before"], p["word"])).otherwise(p["word"]))
    return F.filter(joined, lambda w: w.isNotNull())


#: Labelled sentences that the network learns from at a time. MLlib keeps each as a dense row of 16 kB, so these take 1.6 GB of all executors.
SENTENCES_AT_ONCE = 100_000


def train_sentence_model(labelled: DataFrame, label_col: str = "sentence_class", num_features: int = 1 << 11,
                         hidden: tuple = (16,), max_iter: int = 40, seed: int = 7):
    """Train a small neural network (multilayer perceptron) that maps a sentence to a class 0..4.

    ``labelled`` holds ``sentence`` and ``label_col``; words, with their negations, are hashed into
    ``num_features`` buckets. Training is distributed by MLlib (gradients are aggregated
    across partitions). All sentences teach, in random parts of about ``SENTENCES_AT_ONCE``: the first part takes up to
    ``max_iter`` steps, and each further one goes on from the weights so far with a quarter of them. So memory doesn't grow with the labels.
    """
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import HashingTF

    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    network = MultilayerPerceptronClassifier(layers=[num_features, *hidden, 5], maxIter=max_iter, seed=seed,
                                             labelCol="label", featuresCol="features")
    data = labelled.select(negated_words(F.col("sentence")).alias("words"),
                           F.col(label_col).cast("double").alias("label")).persist()
    try:
        parts = -(-data.count() // SENTENCES_AT_ONCE)
        model = None
        for part in data.randomSplit([1.0] * parts, seed) if parts > 1 else [data]:
            if model is not None:
                network.setInitialWeights(model.weights).setMaxIter(max(1, max_iter // 4))
            model = network.fit(hashing.transform(part))
        return PipelineModel([hashing, model])
    finally:
        data.unpersist()


def apply_sentence_model(model, sents: DataFrame, id_col: str = "post_id") -> DataFrame:
    """(id, sentence_no, sentence_class) predicted by a model from :func:`train_sentence_model`."""
    scored = model.transform(sents.select(id_col, "sentence_no", negated_words(F.col("sentence")).alias("words")))
    return scored.select(id_col, F.col("sentence_no").cast("int"), F.col("prediction").cast("int").alias("sentence_class"))
