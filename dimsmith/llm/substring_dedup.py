"""Removal of long passages that an earlier document already has.

Every document is cut into blocks of ``BLOCK`` words, and the blocks are
indexed. Any passage of ``WINDOW`` words holds at least one whole block of each
document it stands in, so all documents probe the index with every run of
``BLOCK`` words. Around blocks that more than one document has, each run of
``WINDOW`` words looks for the first document with the same run; runs that
overlap make up the maximal repeats.

No pairs of documents are formed: the work grows with the words, however many
documents share a passage. Runs are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from dimsmith.llm.common import stored
from dimsmith.llm.hashing import WordHasher, hash_filter, may_hold

WINDOW, BLOCK = 50, 25
PLACES = "array<struct<hash:long,place:int>>"


def lists(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Rows of (hashes, places) as an Arrow array of lists of structs."""
    ends = np.cumsum([0] + [len(h) for h, _ in rows]).astype(np.int32)
    hashes = np.concatenate([h for h, _ in rows] or [np.zeros(0, np.uint64)]).view(np.int64)
    places = np.concatenate([p for _, p in rows] or [np.zeros(0)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(hashes), pa.array(places)], ["hash", "place"]))


def encoded(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode()


@F.arrow_udf(StructType().add("n_words", IntegerType()).add("whole", LongType()).add("blocks", ArrayType(LongType())))
def _cut(texts: pa.Array) -> pa.Array:
    """Number of words, a hash of all of them, and the hashes of the blocks."""
    hasher, rows = WordHasher(), []
    for text in texts:
        words = hasher.words(encoded(text))
        whole = hasher.runs(words, len(words)) if len(words) else np.zeros(1, np.uint64)
        rows.append((len(words), int(whole.view(np.int64)[0]), hasher.runs(words, BLOCK)[::BLOCK].view(np.int64)))
    kind = pa.struct([("n_words", pa.int32()), ("whole", pa.int64()), ("blocks", pa.list_(pa.int64()))])
    return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind[k].type) for k in range(3)], ["n_words", "whole", "blocks"])


def repeated_runs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For documents (doc_id, text): the copies, whose whole word sequence is
    that of an earlier document, as (doc_id, copy); and for the others, where
    runs of WINDOW words start that an earlier document has, as (doc_id,
    places)."""
    context = docs.sparkSession.sparkContext
    cut = stored(docs.select("doc_id", _cut("text").alias("cut")).select("doc_id", "cut.*"), "blocks")
    long = cut.where(F.col("n_words") >= WINDOW)
    same = long.groupBy("whole", "n_words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = long.join(same.where("first < last"), ["whole", "n_words"]).where("doc_id > first").select("doc_id", F.lit(True).alias("copy"))
    firsts = context.broadcast(hash_filter(same.select(F.xxhash64("first").alias("id")), "id"))
    blocks = long.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("blocks").alias("hash"))
    indexed = context.broadcast(hash_filter(blocks, "hash"))

    @F.arrow_udf(PLACES)
    def probe(texts: pa.Array, ids: pa.Array) -> pa.Array:
        """Runs of BLOCK words, other than the document's blocks, that may be indexed."""
        hasher, rows = WordHasher(), []
        is_first = may_hold(firsts.value, ids.fill_null(0).to_numpy().view(np.uint64))
        for text, first in zip(texts, is_first):
            runs = hasher.runs(hasher.words(encoded(text) if first else b""), BLOCK)
            found = may_hold(indexed.value, runs)
            found[::BLOCK] = False
            places = np.flatnonzero(found)
            rows.append((runs[places], places))
        return lists(rows)

    probes = docs.select("doc_id", F.explode(probe("text", F.xxhash64("doc_id"))).alias("run")).select("doc_id", "run.hash")
    met = blocks.withColumn("block", F.lit(True)).unionByName(probes.withColumn("block", F.lit(False)))
    met = met.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.bool_or("block").alias("block"))
    shared = context.broadcast(hash_filter(met.where("block and first < last"), "hash"))

    @F.arrow_udf(PLACES)
    def around(texts: pa.Array, ids: pa.Array) -> pa.Array:
        """Runs of WINDOW words in which each block of the document is shared."""
        hasher, rows = WordHasher(), []
        is_first = may_hold(firsts.value, ids.fill_null(0).to_numpy().view(np.uint64))
        for text, first in zip(texts, is_first):
            words = hasher.words(encoded(text) if first else b"")
            blocks = may_hold(shared.value, hasher.runs(words, BLOCK)[::BLOCK])
            starts = np.arange(max(len(words) - WINDOW + 1, 0))
            if not blocks.any():
                starts = starts[:0]
            block = -(-starts // BLOCK)  # the first whole block in each run; a second one only fits exactly behind it
            second = np.where(starts % BLOCK == 0, block + 1, block)
            places = starts[blocks[block] & blocks[second]]
            rows.append((hasher.runs(words, WINDOW)[places], places))
        return lists(rows)

    runs = docs.select("doc_id", F.explode(around("text", F.xxhash64("doc_id"))).alias("run")).select("doc_id", "run.*")
    runs = stored(runs, "runs")
    first = runs.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    later = runs.join(first, "hash").where("doc_id > first").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    return copies, later


@F.arrow_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", StringType()))
def _without(texts: pa.Array, places: pa.Array, copies: pa.Array) -> pa.Array:
    """The words left over, joined by one space."""
    rows = []
    for text, starts, copy in zip(texts, places, copies):
        words = encoded(text).split()
        gone = np.zeros(len(words) + 1, np.int64)
        if copy.as_py():
            gone[0] = 1
        elif starts.is_valid:
            starts = starts.values.to_numpy()
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + WINDOW, -1)
        left = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
        kept = words if len(left) == len(words) else [words[i] for i in left]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(left), "kept": b" ".join(kept).decode()})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``n_words``, ``n_removed`` and
    ``kept``, the words left when every word is gone that lies in a run of
    WINDOW words which a document with a smaller id has as well.

    Runs are judged on the texts as given. A NULL text has no words. Rows that
    share an id count as one document and are cut alike; a row without an id
    is left whole. Other columns are ignored."""
    docs = docs.select("doc_id", "text")
    copies, later = repeated_runs(docs)
    marks = copies.withColumn("places", F.lit(None).cast("array<int>")).unionByName(later.withColumn("copy", F.lit(False)))
    marks = marks.groupBy("doc_id").agg(F.bool_or("copy").alias("copy"), F.flatten(F.collect_list("places")).alias("places"))
    return docs.join(marks, "doc_id", "left").select("doc_id", _without("text", "places", "copy").alias("cut")).select("doc_id", "cut.*")
