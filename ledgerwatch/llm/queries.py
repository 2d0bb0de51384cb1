"""Queries over the tables of a corpus folder, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import (
    decontamination,
    fingerprints,
    licences,
    mixing,
    ngram_join,
    packing,
    phrases,
    repeats,
    secrets,
    sharding,
    toxicity,
    url_filter,
    whitening,
)

SEQUENCE_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put documents into eight shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.order_key(text, F.col("doc_id")).alias("key"),
    )
    return sharding.shard_by_size(rows, n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are 90% alike."""
    return ngram_join.ngram_components(read(spark, data_dir, "documents"), n=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut runs of fifty words that an earlier document holds; report what is left."""
    kept = repeats.remove_repeats(read(spark, data_dir, "documents"), min_words=50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select(
        "doc_id",
        "n_words",
        removed.alias("n_removed"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
        "removed",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into as few training sequences as possible."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(
        read(spark, data_dir, "documents"), path, SEQUENCE_TOKENS, with_ids=False
    )
    return packing.pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * SEQUENCE_TOKENS).alias("start"),
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark passages that documents hold."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.contaminated(read(spark, data_dir, "documents"), benchmark)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence notices that documents hold."""
    return licences.find_licences(read(spark, data_dir, "documents"))


def _joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    )


def exposed_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the credentials in each document and count those of known forms."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_joined(known).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List toxic documents with the probabilities of the classifier chain."""
    labels = read(spark, data_dir, "labels")
    return toxicity.toxic_documents(read(spark, data_dir, "documents"), labels)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents, and see how like they stay when their last third is replaced.

    The replacement is the start of the next document in descending order of ids.
    """
    docs = read(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    docs = fingerprints.fingerprints(docs, "text", "fingerprint")
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    following = fingerprints.with_next(docs, "doc_id", F.struct("text", "fingerprint"), "next")
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = following.select(
        "doc_id",
        "n_chars",
        "fingerprint",
        F.concat(
            F.substr("text", F.lit(1), F.col("n_chars").cast("int") - cut),
            F.substr("next.text", F.lit(1), cut),
        ).alias("edited"),
        F.col("next.fingerprint").alias("next_fingerprint"),
    )
    edited = fingerprints.fingerprints(edited, "edited", "edited_fingerprint")
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the address of every page."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources of all documents by weight; report how many words each document gives."""
    sizes = read(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
    )
    documents, mix = mixing.mix(sizes, weights=(3, 1, 2), share=1.5, most=2)
    taken = mix.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the phrases of two and three words that belong together in each language."""
    return phrases.collocations(read(spark, data_dir, "documents"), longest=3, least=10, top=2000)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all embeddings on their 16 leading components, each with variance 1."""
    found = whitening.whitened(read(spark, data_dir, "embeddings"), components=16)
    return found.withColumnRenamed("vector_id", "vec_id")
