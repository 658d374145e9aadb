"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)``. Its result is written as Parquet and read again as
the next one's documents, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwright.llm.exact_dedup import drop_copies
from streamwright.llm.language_id import UNKNOWN, identify_languages, train_language_model
from streamwright.llm.packing import pack_documents
from streamwright.llm.repeated_passages import remove_repeats
from streamwright.llm.shingle_join import drop_near_duplicates
from streamwright.session import run_folder
from streamwright.tables import read_table


def _apart(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Do ``work`` on documents whose other columns are out of its way, whatever they are called; gives back all columns."""
    other = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in used}
    return work(docs.withColumnsRenamed(other)).select([F.col(other.get(c, c)).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter; fill in the language where it is missing and any document tells one."""
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _apart(docs, ["text", "lang"], lambda known: identify_languages(known, model).where(F.col("lang_pred") != UNKNOWN)
                  .withColumn("lang", F.coalesce("lang", "lang_pred")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the newest document."""
    return drop_copies(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, keep one."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of over 50 words that also stand elsewhere; drop documents of which nothing is left."""
    def cut(known: DataFrame) -> DataFrame:
        changed = F.col("n_removed") > 0
        return (remove_repeats(known, as_text=True, words=51).where("n_removed = 0 or kept <> ''")
                .withColumn("n_chars", F.when(changed, F.char_length("kept")).otherwise(F.col("n_chars")).cast("long"))
                .withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text"))))

    return _apart(docs, ["text", "n_chars"], cut)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_one_copy),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``.

    Documents with a null or blank text have no language and go in the first stage; a null language is filled in, other nulls stay.
    Of repeated rows one stays. Further columns pass unchanged through all stages but packing. An empty table gives an empty result.
    """
    docs, path = read_table(spark, folder, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return STAGES[-1][1](spark, docs, folder)
