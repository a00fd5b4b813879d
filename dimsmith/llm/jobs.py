"""The text operators over a source folder, with production settings: each
takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimsmith.llm import (
    bpe,
    clustering,
    decontamination,
    langid,
    line_dedup,
    near_dedup,
    quality,
    substring_dedup,
    toxicity,
    url_filters,
    warc,
)
from dimsmith.llm.common import new_folder, stored, table


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return bpe.token_digests(table(spark, source_dir, "documents"), bpe.ranks_path())


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    folder = new_folder(spark, "archives")
    warc.write_archives(table(spark, source_dir, "pages"), folder)
    records = stored(warc.read_records(spark, folder, with_payload=False), "warc-records")
    return warc.captured_pages(warc.assemble(records))


#: Hosts and path beginnings that pages are taken from, or not.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return url_filters.judge_urls(table(spark, source_dir, "pages"), url_filters.rule_table(spark, URL_RULES))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    return quality.judge(table(spark, source_dir, "documents"))


def identified_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model, limits = langid.train(docs.where("not held_out"))
    return langid.identify(docs.select("doc_id", "text", "held_out"), model, limits).drop("text")


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = substring_dedup.remove_repeats(table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontamination.overlaps(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words."""
    return near_dedup.near_duplicates(table(spark, source_dir, "documents"), n=2)


def without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.remove_lines(table(spark, source_dir, "documents").select("doc_id", "text"))


def scored_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, source_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = table(spark, source_dir, "labels").where(~held_out)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def clustered_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every vector, how far vectors lie from their centroids and
    a digest of the centroid."""
    found = stored(clustering.cluster_vectors(table(spark, source_dir, "embeddings")), "clustered-vectors")
    sums = found.groupBy("cluster", "centroid").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.select(
        "cluster",
        "cluster_inertia",
        F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),  # one row for each cluster
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return found.drop("centroid").join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", *sums.columns[1:])
