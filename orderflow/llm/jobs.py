"""Jobs over the tables of a folder, each a function of ``(spark, source_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderflow.llm import embeddings, language, lines, mixing, repeats, simhash, toxicity
from orderflow.llm.bpe import Tokenizer
from orderflow.llm.exact import exact_copies
from orderflow.llm.search import ranked_documents

#: Expected severity from which a document counts as toxic: as likely above the lowest grade as not.
TOXIC_SEVERITY = 0.5


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def tokenizer(spark: SparkSession) -> Tokenizer:
    """The byte-level BPE vocabulary ``byte_bpe_50k`` in the folder that TOKENIZER_DIR names."""
    return Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def with_severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their expected ``severity``, learned from the labelled ones."""
    model = toxicity.fit_severity(docs, labels.select("doc_id", F.col("toxic").alias("grade")))
    return docs.withColumn("severity", toxicity.severity(F.col("text"), model))


def toxic_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of every document and whether it counts as toxic."""
    scored = with_severity(documents(spark, source_dir), read_table(spark, source_dir, "labels"))
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_SEVERITY).alias("toxic"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from those that a checksum of their id does not hold out."""
    docs = documents(spark, source_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    identifier = language.fit_identifier(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.language(F.col("text"), identifier).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur again."""
    return repeats.without_repeated_passages(documents(spark, source_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with one occurrence of every group of like lines."""
    return lines.without_repeated_lines(documents(spark, source_dir))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.near_duplicate_groups(documents(spark, source_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.plan_mix(documents(spark, source_dir)).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    tokens = tokenizer(spark).with_tokens(documents(spark, source_dir).select("doc_id", "text"), decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of near copies of every embedding."""
    return embeddings.near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_copies(documents(spark, source_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(documents(spark, source_dir), read_table(spark, source_dir, "benchmark"))
