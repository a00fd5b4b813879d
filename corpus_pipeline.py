"""From raw documents to token ids: quality rules, line and document dedup,
benchmark decontamination and tokenization.

Each stage takes the session, its documents and the source folder, and returns
a DataFrame. ``run`` writes what each stage keeps to the shared folder and
reads it for the next one, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm import bpe, decontamination, line_dedup, near_dedup, quality
from dimsmith.llm.common import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that no quality rule rejects."""
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents less the lines of earlier ones; one of which no word is
    left goes."""
    cut = line_dedup.remove_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]") | (F.col("n_removed") == 0))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.remove_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, source_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    ranks = bpe.read_ranks(bpe.ranks_path())
    # Few remembered pieces: executors still hold memory of the stages before.
    coded = bpe.decode(bpe.encode(docs, ranks, remembered=50_000), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("intact"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
