"""Corpus jobs with their production settings: (spark, folder of tables) → result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm import (collocations, decontamination, embedding_links, line_templates, mixing, packing, quality, shingle_join,
                             token_alignment, token_store, toxicity, url_rules, web_archive)
from stationlake.llm.labelled import in_fold
from stationlake.llm.url_rules import Rule
from stationlake.session import new_path

SEQUENCE_TOKENS = 2048
CAPTURED = "2024-01-01T00:00:00Z"
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), SEQUENCE_TOKENS, end_id=0)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids in document order and read each document's back from the files."""
    path = new_path(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path, end_id=2)
    return token_store.read_documents(spark, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files and list the captures that are read back from them."""
    archives, captures = new_path(spark, "archives"), new_path(spark, "captures")
    web_archive.write_archives(_table(spark, folder, "pages"), archives, CAPTURED)
    found = web_archive.assemble_captures(web_archive.read_records(spark, archives, keep_blocks=False))
    page = F.regexp_extract(F.col("metadata")[0]["block"].cast("string"), r"^page: (-?\d+)", 1).try_cast("long")
    found = found.select("capture_id", page.alias("page_id"), "response.payload_bytes", "response.payload_digest",
                         F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("repeats"))
    found.write.parquet(captures)
    found = spark.read.schema(found.schema).parquet(captures)
    first = found.where("record_type = 'response'").select(F.col("capture_id").alias("repeats"), F.col("page_id").alias("refers_to"))
    return found.join(first, "repeats", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


#: Folds of the toxicity labels and the one that isn't learned from.
TOXICITY_FOLDS, TOXICITY_FOLD = 5, 0
#: The same for the quality labels.
QUALITY_FOLDS, QUALITY_FOLD = 4, 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a grammar that never saw the held-out fold's labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    grammar = toxicity.fit_grammar(docs, labels, TOXICITY_FOLDS, TOXICITY_FOLD)
    scored = docs.select("doc_id", in_fold("doc_id", TOXICITY_FOLDS, TOXICITY_FOLD).alias("held_out"),
                         toxicity.toxicity("text", grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a network that never saw the held-out fold's labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    network = quality.fit_quality(docs, labels, QUALITY_FOLDS, QUALITY_FOLD)
    scored = docs.select("doc_id", in_fold("doc_id", QUALITY_FOLDS, QUALITY_FOLD).alias("held_out"),
                         quality.quality("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, by cosine of at least 0.95."""
    return embedding_links.link_embeddings(_table(spark, folder, "embeddings"), 0.95)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: four-word shingles, 85 % of the union in common."""
    return shingle_join.link_documents(_table(spark, folder, "documents"), words=4, percent=85)


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that many documents share."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or paraphrased, with the item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Weights of the sources in the order of their names, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    docs = _table(spark, folder, "documents")
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS))
    return mixing.mix_sources(docs, docs.select("source").distinct().select("source", weight.alias("weight")), share=1.5)


def best_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two or three words in each language."""
    return collocations.collocations(_table(spark, folder, "documents"), longest=3, least=10, through=50, top=2000)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte and the piece vocabulary match in every document."""
    return token_alignment.align_tokens(_table(spark, folder, "documents"))
