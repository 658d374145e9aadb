"""Jobs that apply the corpus operators to whole tables. Each takes ``(spark, folder)`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwright.llm.byte_bpe import decode_documents, encode_documents
from streamwright.llm.embedding_dedup import link_near_vectors
from streamwright.llm.exact_dedup import group_copies
from streamwright.llm.language_id import identify_languages, train_language_model
from streamwright.llm.licenses import known_digests, scan_licenses
from streamwright.llm.main_text import extract_main_text
from streamwright.llm.packing import pack_documents
from streamwright.llm.repeated_passages import remove_repeats
from streamwright.llm.sharding import shard_documents
from streamwright.llm.shingle_join import group_near_duplicates
from streamwright.llm.url_rules import judge_urls
from streamwright.tables import read_table

SHARDS = 24

#: Host, path and verdict of the addresses that a crawl keeps or leaves out.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("net", "/fr/", "block")]


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible shuffle of all documents into 24 shards whose row counts differ by at most one."""
    placed = shard_documents(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the rows with its text stays (texts compare without the case of A-Z)."""
    found = group_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more, linked into groups."""
    return link_near_vectors(read_table(spark, folder, "embeddings"), threshold=0.93)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), capacity=4096, end_id=1)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents consist of or name in a line or sentence of their own."""
    return scan_licenses(read_table(spark, folder, "documents"), known_digests(spark))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents' byte-level ids, and of the bytes that these decode to."""
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.75 or more on five-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents"), words=5, percent=75)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are held out."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"))
    model = train_language_model(docs.where("not held_out"))
    return (identify_languages(docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also start elsewhere."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every web page is allowed, and by which rule."""
    judged = judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
    return judged.select("page_id", "host", "path", "rule", "verdict")
