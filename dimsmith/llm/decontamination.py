"""Training documents that hold passages of benchmark items, a few changed
words included.

Spaced seeds find the places: each mask hashes the words at its selected
positions among ``SPAN`` and ignores the others, so that a run with a changed
word still has the hash of the benchmark's run under the masks that skip it.
Hashes of both sides are joined, and around each hit the words on both sides
are compared one by one. Items too short for a mask have one hash of all their
words instead, which documents hold only where those words stand unchanged.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from dimsmith.llm.hashing import WORD_FACTOR, WordHasher, hash_filter, may_hold, mix

# Positions that count are 1. Whichever two of COMPARED words are changed, one
# of the masks fits somewhere among them and skips the changed ones; so does one
# among SPAN words with a single changed word.
MASKS = ("111011011", "110110111", "011101110", "101111101", "111001111", "111010111")
SPAN = 9
#: What each mask multiplies the words at its positions with before it adds them.
FACTORS = np.array([[pow(WORD_FACTOR, k + 1, 1 << 64) * int(used) for k, used in enumerate(mask)] for mask in MASKS], np.uint64)
#: Words compared around a hit, and how many of them must be equal.
COMPARED, EQUAL = 13, 11
#: Items of fewer words match nothing: any text may hold them by chance.
SHORTEST = 3
#: Anything but letters and digits parts words; case doesn't count.
PARTING = re.compile(r"[\W_]+")
#: Scripts written without spaces, in which each character counts as a word:
#: Thai and Lao, Burmese, Khmer, kana, Han.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
HITS = "array<struct<hash:long,place:int,n:int,around:array<int>>>"


def plain_words(text: str | None) -> bytes:
    """A text as lower-case words with spaces between them."""
    text = PARTING.sub(" ", text or "").lower()
    data = text.encode()
    # These scripts begin where UTF-8 needs three bytes, the first from 0xE0 on.
    if text.isascii() or np.frombuffer(data, np.uint8).max() < 0xE0:
        return data
    return UNSPACED.sub(r" \g<0> ", text).encode()


def seeds(df: DataFrame, key: str, known: np.ndarray | None = None, lengths: tuple[int, ...] = ()) -> DataFrame:
    """For each text of ``df`` (key, text), the hashes at each place, with the
    number of words ``n`` they span and the words around them. Places before and
    after the text have word 0.

    Without ``known``, a text of SHORTEST to SPAN - 1 words has one hash of all of
    them. With it, only hashes that filter may hold are returned, and runs of as
    many words as ``lengths`` names have hashes too, each where it first stands."""
    shared = df.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf(HITS)
    def found(texts: pa.Array) -> pa.Array:
        hasher, rows = WordHasher(), []
        side = COMPARED - 1
        for text in texts:
            words = hasher.words(plain_words(text.as_py()))
            hits = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), SPAN)]
            if len(words) >= SPAN:
                hashes = mix(FACTORS @ np.lib.stride_tricks.sliding_window_view(words, SPAN).T).reshape(-1)
                kept = np.arange(len(hashes)) if shared.value is None else np.flatnonzero(may_hold(shared.value, hashes))
                hits.append((hashes[kept], kept % (len(words) - SPAN + 1), SPAN))
            elif shared.value is None and len(words) >= SHORTEST:
                hits.append((hasher.runs(words, len(words)), np.zeros(1, np.int64), len(words)))
            for n in lengths:
                hashes, place = np.unique(hasher.runs(words, n), return_index=True)
                kept = may_hold(shared.value, hashes)
                hits.append((hashes[kept], place[kept], n))
            hashes, place = (np.concatenate([hit[i] for hit in hits]) for i in (0, 1))
            spanned = np.repeat([hit[2] for hit in hits], [len(hit[0]) for hit in hits])
            padded = np.concatenate((np.zeros(side, np.uint32), (words >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.zeros(side + SPAN, np.uint32)))
            around = padded[place[:, None] + np.arange(SPAN + 2 * side)]
            rows.append((hashes.view(np.int64), place.astype(np.int32), spanned.astype(np.int32), around.view(np.int32)))
        around = pa.ListArray.from_arrays(
            pa.array(np.arange(sum(len(r[1]) for r in rows) + 1, dtype=np.int32) * (SPAN + 2 * side)),
            pa.array(np.concatenate([r[3].reshape(-1) for r in rows] + [np.zeros(0, np.int32)])),
        )
        column = lambda i, kind: pa.array(np.concatenate([*(r[i] for r in rows), np.zeros(0, kind)]))
        inner = pa.StructArray.from_arrays([column(0, np.int64), column(1, np.int32), column(2, np.int32), around], ["hash", "place", "n", "around"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(r[1]) for r in rows]).astype(np.int32)), inner)

    return df.select(key, F.explode(found("text")).alias("seed")).select(key, "seed.*")


@F.arrow_udf(IntegerType())
def equal_words(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """The most equal words in COMPARED aligned ones that hold the hit, or in
    the whole item where it is shorter."""
    width = SPAN + 2 * (COMPARED - 1)
    a = ours.flatten().to_numpy().reshape(-1, width)
    b = theirs.flatten().to_numpy().reshape(-1, width)
    same = np.cumsum(np.pad((a == b) & (b != 0), ((0, 0), (1, 0))), axis=1)
    best = (same[:, COMPARED:] - same[:, :-COMPARED]).max(axis=1)
    # A shorter item needs the same share of its own words.
    short = np.minimum((b != 0).sum(axis=1), COMPARED)
    return pa.array((best + np.where(best * COMPARED >= short * EQUAL, COMPARED - short, 0)).astype(np.int32))


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items found in each document: doc_id, item_id, ``place``,
    the word of the document where the first verified seed starts, and
    ``equal``, the most equal words among COMPARED aligned ones.

    A document and an item overlap where at least EQUAL of COMPARED aligned
    words are equal, or that share of an item's words if it has fewer. Of an item
    of fewer than SPAN words, all words must be there in order. Items of fewer than
    SHORTEST words match nothing, as do NULL and empty texts; texts of any length
    are searched whole. An empty table on either side gives no rows. Repeated rows
    add nothing; other columns are ignored."""
    items = seeds(benchmark.select("item_id", "text"), "item_id")
    lengths = tuple(sorted(r.n for r in items.where(F.col("n") < SPAN).select("n").distinct().collect()))
    hits = seeds(docs.select("doc_id", "text"), "doc_id", hash_filter(items, "hash"), lengths)
    items = items.select("item_id", "hash", F.col("around").alias("theirs"))
    met = hits.join(items, "hash").select("doc_id", "item_id", "place", equal_words("around", "theirs").alias("equal"))
    return met.where(F.col("equal") >= EQUAL).groupBy("doc_id", "item_id").agg(F.min("place").alias("place"), F.max("equal").alias("equal"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that overlap with no benchmark item, columns
    unchanged; rows without an id stay."""
    return docs.join(overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
