"""A training corpus from raw documents, in stages that write Parquet and read what the stage before wrote.

Toxic documents go first. Then lines that many documents share are taken out, one document of
each near-duplicate class is kept, documents that hold benchmark items go, and what is left
is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.decontamination import drop_leaks
from stationlake.llm.jobs import SEQUENCE_TOKENS, TOXICITY_FOLD, TOXICITY_FOLDS
from stationlake.llm.line_templates import drop_recurring_lines
from stationlake.llm.packing import pack_documents
from stationlake.llm.shingle_join import drop_near_duplicates
from stationlake.llm.toxicity import fit_grammar, toxicity
from stationlake.session import new_path

#: Documents with at least this probability of being toxic are rejected.
TOXIC = 0.5


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, fitted on the ``labels`` table, doesn't reject."""
    grammar = fit_grammar(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), TOXICITY_FOLDS, TOXICITY_FOLD)
    return docs.where(toxicity("text", grammar) < TOXIC)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without the lines that many of them share; ``n_chars`` follows the text."""
    kept = drop_recurring_lines(docs).select(docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class with at least 80 % of the five-word shingles in common."""
    return drop_near_duplicates(docs, words=5, percent=80)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences."""
    return pack_documents(docs, SEQUENCE_TOKENS, end_id=0)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_recurring_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path, result = new_path(spark, "stage"), stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
