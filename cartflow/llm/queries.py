"""The training-data operators as reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import (
    centroids, decontamination, language, mixing, modeling, neighbours, personal, quality, repeats, secrets, simhash,
)
from cartflow.llm.common import held_out, stored
from cartflow.sources.tables import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest doc_id it is linked to."""
    found = simhash.groups(read_table(spark, tables_dir, "documents"), words=3, bits=3)
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("group").alias("component_id"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    sized = stored(mixing.sizes(read_table(spark, tables_dir, "documents")), "sizes")
    rows = mixing.with_rates(sized, mixing.rates(sized, mixing.cycled(3, 1, 2), share=1.5, most=2.0))
    times = mixing.copies(F.col("key"))
    return rows.select(F.col("key").alias("doc_id"), "source", "size", "source_size", "target",
                       times.alias("copies"), (F.col("size") * times).cast("long").alias("taken"))


def _counted(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: the number of spans of each of ``kinds``, a hash of where these are, and the places of all spans."""
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", *(s[k] for k in ("kind", "start", "end")))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(said(base), 256).alias("base_sha256"), said("spans").alias("spans"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of secrets of the three base kinds, and where all secrets are."""
    return _counted(secrets.find_secrets(read_table(spark, tables_dir, "documents")), ("assign", "access", "hex"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of addresses, cards and phone numbers, and where all personal data is."""
    docs = read_table(spark, tables_dir, "documents")
    return _counted(personal.find(docs, personal.fit(docs)), personal.BASE)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's text, with the place of the best match per item."""
    return decontamination.leaks(read_table(spark, tables_dir, "documents"),
                                 read_table(spark, tables_dir, "benchmark")).drop("key")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality score, whether it is accepted, and whether it was held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.score(docs, quality.fit(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the language of its text, and whether it was held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    return language.identify(docs, language.fit(docs)).select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many stood in a repeated passage, and a hash of the rest."""
    return repeats.drop_repeats(read_table(spark, tables_dir, "documents")).select(
        F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 probability under the corpus model and under plain word counts."""
    docs = read_table(spark, tables_dir, "documents")
    out = held_out(F.col("doc_id"), 7)
    model, counts = modeling.train(docs.where(~out))
    return modeling.score(docs, model, counts).withColumn("held_out", out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its cluster of 16, the distance from the centroid, and how tight clusters are."""
    return centroids.with_inertia(centroids.cluster(read_table(spark, tables_dir, "embeddings")))
