"""Jobs over the corpus tables of one folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm import (
    centroid_clusters,
    content_dedup,
    cotraining,
    decontamination,
    jaccard_join,
    license_scan,
    mixing,
    repeated_passages,
    secret_scan,
    sharding,
    token_shards,
    toxicity,
)
from hazardlens.llm.common import text_or_empty
from hazardlens.session import read_table, scratch_path

SHARDS = 40


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones by two classifiers that teach each other."""
    docs = read_table(spark, folder, "documents")
    return cotraining.quality(docs, cotraining.co_train(docs, read_table(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.taken_words(mixing.mix_sources(read_table(spark, folder, "documents")))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order, and list where each sequence stands.

    The vocabulary comes from the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_shards.write_token_shards(read_table(spark, folder, "documents"), ranks,
                                           scratch_path(spark, "token-shards"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by shared word triples, at a similarity of 0.9 or more."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"), percent=90, width=3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    grammar = toxicity.learn_grammar(docs, labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(grammar).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that earlier ones have."""
    return repeated_passages.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a fifth of its words edited."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal content, and the one of each that stays."""
    return content_dedup.content_groups(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.encode(text_or_empty(), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (sharding.shard_documents(docs, SHARDS, tie_break=("size", "text_crc32"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, by phrase and by notice."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: how many of each strong kind, and where all of them stand."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_scan.secrets().alias("found"))

    def of(kinds: list[str]) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in secret_scan.STRONG]
    strong = listed(of(list(secret_scan.STRONG)))
    return found.select("doc_id", *counts, F.sha2(strong.cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every complete embedding, with the squared distances summed up."""
    assigned, clusters = centroid_clusters.cluster_vectors(read_table(spark, folder, "embeddings"))
    inertia = clusters.agg(F.sum("cluster_inertia").alias("inertia"))
    named = clusters.crossJoin(inertia).withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")
    # One row per centroid: always small.
    return (assigned.join(F.broadcast(named), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
