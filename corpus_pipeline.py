"""Clean a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables that a stage needs
besides the documents, and returns the documents that it keeps with the same columns; the last
returns packed sequences. Every stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.llm import decontamination, packing, repeated_lines, simhash, toxicity
from coldtrace.session import write_once
from coldtrace.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below 0.5 for toxicity, learnt from the ``labels`` table."""
    score = "toxicity_of_text"
    scored = toxicity.toxicity_scores(docs, read_table(spark, folder, "labels"), name=score)
    return scored.filter(F.col(score) < 0.5).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete line runs that an earlier place holds, and documents of which nothing is left."""
    cut = repeated_lines.without_repeated_runs(docs, count="n_lines_removed")
    kept = cut.filter("n_lines_removed = 0 or trim(text) <> ''")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no passage of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token sequences of power-of-two lengths without padding."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_once(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
