"""Corpus jobs ``(spark, folder) -> DataFrame`` over ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.llm import (
    dataset_manifest,
    decontamination,
    licences,
    neighbours,
    packing,
    repeated_bytes,
    repeated_lines,
    secrets,
    simhash,
    streaming_bpe,
    toxicity,
    vector_codes,
)
from coldtrace.session import write_once
from coldtrace.sources.tables import read_table


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its 64-bit SimHash in hex and its near-duplicate component."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces of training sequences, with a checksum of their tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), packing.tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "context_size", "step_group",
    )


def repeated_line_runs_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line runs that an earlier place already holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_lines.without_repeated_runs(docs, count="n_lines_removed")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out labels."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), labels, ~held_out())
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark text, with the text's id."""
    docs, benchmark = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontamination.benchmark_leaks(docs, benchmark)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, and all spans with a digest of the patterns'."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secrets.KINDS]
    base = F.filter(spans, lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", *counts[:3], F.sha2(secrets.joined_spans(base), 256).alias("base_sha256"),
        secrets.joined_spans(spans).alias("spans"), counts[3],
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def licences_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a known licence notice, with the licence."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    cut = repeated_bytes.without_repeated_bytes(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokens_and_back(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every whole document, with digests of its token ids and of the text that they decode to."""
    path = packing.tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = streaming_bpe.decode_column(streaming_bpe.encode_column(docs, path), path)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four codebook indexes, with its error and the summed error of its label."""
    rows = vector_codes.integer_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    codebooks = vector_codes.fit_codebooks(rows)
    coded = write_once(vector_codes.with_codes(rows, codebooks).select("vec_id", "label", "code", "error"), "codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    entries = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(entries), 256).alias("codebooks_sha256"),
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest, tried on a copy of which half the texts lost their line ends."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copy = {"copied_leaf": dataset_manifest.row_digest([*columns[:-1], text])}
    proven = dataset_manifest.manifest(read_table(spark, folder, "documents"), columns, carry=copy)
    siblings = F.transform("proof", lambda level: F.concat(level["before"], level["after"]))
    folded = proven.withColumn("folded_root", dataset_manifest.fold("copied_leaf"))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
