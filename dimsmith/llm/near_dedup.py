"""Groups of near-duplicate documents by the Jaccard similarity of their
word shingles.

One hash function orders all shingles, and a document's sketch is its KEPT
smallest hashes. Documents meet in the inverted lists of retained values, of
which each enters its rarest ones. Documents that meet a list's first document
often form a bundle, inside which similarities are worked out block by block
on full shingle sets without writing out pairs. Pairs that meet across bundles
are estimated from the union of their sketches and then confirmed on full sets.
Documents with equal sets are taken together before all this.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dimsmith.llm.components import connected_components
from dimsmith.llm.common import scratch, stored
from dimsmith.llm.hashing import WordHasher, hash_filter, may_hold

#: Hashes in a sketch, and how many of them, rarest first, enter lists. At a
#: similarity of 0.8 some 7 to 13 of 64 differ, give or take 3. Pairs of which
#: more than LISTED - SHARED differ can be missed: at worst, fewer than one in
#: 10 million.
KEPT, LISTED = 64, 36
#: Sets that differ and are 0.8 alike share this many shingles at least.
SHARED = 4
#: How far below its expectation an estimate may lie: standard errors allowed.
#: With fewer, estimates would miss more pairs than the lists do.
ERRORS = 6
#: Sizes of sets fall into classes, each reaching this many times as far as the last.
CLASS = 1.05
#: A retained value is rarer than another if fewer of these counts reach it;
#: with each, the log2 of the bits in its filter.
RARITY = ((2, 28), (8, 26), (64, 24), (512, 22), (4096, 20), (32768, 20))
#: Documents, and shingles, in a block of a bundle.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 20
#: Stores rows under a name and reads them back.
Keep = Callable[[DataFrame, str], DataFrame]


def shingles(hasher: WordHasher, text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of runs of ``n`` words, A to Z lower-cased;
    with fewer words, of all of them together."""
    words = hasher.words((text or "").encode().lower())
    return np.unique(hasher.runs(words, min(n, len(words)))) if len(words) else words


def _sketches(n: int):
    @F.arrow_udf("n_shingles long, whole long, sketch array<long>")
    def sketched(texts: pa.Array) -> pa.Array:
        hasher, rows = WordHasher(), []
        for text in texts:
            found = shingles(hasher, text.as_py(), n)
            whole = hasher.runs(found, len(found)).view(np.int64)[0] if len(found) else 0
            rows.append((len(found), int(whole), found[:KEPT].view(np.int64)))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["n_shingles", "whole", "sketch"])

    return sketched


def _listed(sketches: DataFrame, keep: Keep) -> DataFrame:
    """The stored ids and sizes of ``sketches`` with ``listed``: the rarest retained
    values, without those that no other document has; rows with none are left out."""
    counts = sketches.select(F.explode("sketch").alias("value")).groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    counts = keep(counts, "retained")
    filters = sketches.sparkSession.sparkContext.broadcast([hash_filter(counts.where(F.col("n") >= least), "value", size) for least, size in RARITY])

    @F.arrow_udf("array<long>")
    def rarest(values: pa.Array) -> pa.Array:
        flat = values.flatten().to_numpy().view(np.uint64)
        common = sum(may_hold(f, flat).astype(np.int8) for f in filters.value)
        rows, at = [], 0
        for size in values.value_lengths().to_pylist():
            own, level = flat[at : at + size], common[at : at + size]
            first = np.lexsort((own, level))[:LISTED]
            rows.append(own[first][level[first] > 0].view(np.int64))
            at += size
        return pa.array(rows, pa.list_(pa.int64()))

    found = keep(sketches.select("doc_id", "n_shingles", rarest("sketch").alias("listed")).where(F.size("listed") > 0), "listed")
    filters.destroy()  # nothing reads it once the rows are stored
    return found


def alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For sets of hashes, which pairs have a Jaccard similarity of ``percent``
    or more, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, value = owner[count[value] > 1], value[count[value] > 1]
    _, value = np.unique(value, return_inverse=True)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        a, b = np.searchsorted(value, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], value[a:b] - start] = 1
        both += part @ part.T
    both = both.astype(np.int64)
    np.fill_diagonal(both, sizes)  # hashes that one set alone has were left out
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def _linked(percent: int):
    @F.arrow_udf("array<struct<a:long,b:long>>")
    def linked(blocks: pa.Array) -> pa.Array:
        """For each block of (doc_id, hashes), every linked document with the
        first one it is connected with."""
        rows = []
        for block in blocks:
            ids = block.values.field("doc_id").to_numpy()
            links = alike([x.values.to_numpy() for x in block.values.field("hashes")], percent)
            first = np.arange(len(ids))
            while True:
                after = np.where(links, first, len(ids)).min(axis=1)
                if (after == first).all():
                    break
                first = after
            rows.append([{"a": int(ids[i]), "b": int(ids[j])} for i, j in enumerate(first) if i != j])
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return linked


@F.arrow_udf(DoubleType())
def _estimate(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """The similarity of two sets: the share of the smallest hashes of their
    union that both sketches retain."""
    found = []
    for a, b in zip(ours, theirs):
        a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
        union = np.union1d(a, b)[: max(len(a), len(b))]
        found.append(float(np.isin(union, np.intersect1d(a, b)).mean()))
    return pa.array(found, pa.float64())


def _sets(docs: DataFrame, wanted: DataFrame, n: int, keep: Keep) -> DataFrame:
    """The stored full shingle sets (doc_id, hashes) of the wanted documents, and
    of a few others that pass for one: what is joined to them leaves those out."""
    ids = docs.sparkSession.sparkContext.broadcast(hash_filter(wanted.select(F.xxhash64("doc_id").alias("id")), "id", 26))

    @F.arrow_udf("array<long>")
    def full(texts: pa.Array, keys: pa.Array) -> pa.Array:
        hasher = WordHasher()
        may = may_hold(ids.value, keys.to_numpy().view(np.uint64))
        return pa.array([shingles(hasher, t.as_py(), n).view(np.int64) if m else None for t, m in zip(texts, may)], pa.list_(pa.int64()))

    sets = docs.select("doc_id", full("text", F.xxhash64("doc_id")).alias("hashes")).where("hashes is not null")
    found = keep(sets, "sets")
    ids.destroy()
    return found


def _least_common(percent: int, larger: Column, smaller: Column) -> Column:
    """How many listed values two sets of these sizes have in common, at the
    least, if they are similar. The rest of the larger sketch is what they may
    differ in, give or take ERRORS standard errors."""
    same = percent / (100 + percent) * (larger + smaller) / larger
    kept = F.least(larger, F.lit(KEPT))
    differ = kept * (1 - same) + ERRORS * F.sqrt(kept * same * (1 - same))
    return F.greatest(F.lit(SHARED), F.least(larger, F.lit(LISTED)) - differ)


def _shared(listed: DataFrame, percent: int) -> DataFrame:
    """The rows of ``listed`` that may be similar to one of another bundle, with
    only the values that can show it, and ``least``, how many of them such a pair
    has in common. Documents are told apart by the class of their size: the more
    alike two sizes are, the more values similar sets share."""
    ratio = 100 / percent
    reach = math.ceil(math.log(ratio) / math.log(CLASS))
    size = F.floor(F.log("n_shingles") / math.log(CLASS)).cast("int")
    entries = listed.select("doc_id", "bundle", "n_shingles", size.alias("size"), F.explode("listed").alias("value"))
    sizes = entries.groupBy("value", "size").agg(F.min("bundle").alias("low"), F.max("bundle").alias("high"), F.count("*").alias("n"))
    values = sizes.groupBy("value").agg(F.collect_list(F.struct("size", "low", "high")).alias("sizes"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
    values = values.where("low < high").select("value", "n", "sizes")

    # How many classes away the documents of other bundles with a value are.
    others = F.filter("sizes", lambda s: (F.abs(s["size"] - F.col("size")) <= reach) & ((s["low"] != F.col("bundle")) | (s["high"] != F.col("bundle"))))
    steps = F.transform(others, lambda s: F.abs(s["size"] - F.col("size")))
    met = entries.join(values, "value").select("doc_id", "bundle", "n_shingles", F.struct("n", "value", steps.alias("steps")).alias("entry")).where(F.size("entry.steps") > 0)
    met = met.groupBy("doc_id", "bundle", "n_shingles").agg(F.sort_array(F.collect_list("entry")).alias("entries")).where(F.size("entries") >= SHARED)

    def least(step: int) -> Column:
        most = min(ratio, CLASS ** (step + 1))
        n = F.col("n_shingles")
        return F.least(_least_common(percent, n, n / most), _least_common(percent, n * most, n))

    def enough(step: int) -> Column:
        found = F.size(F.filter("entries", lambda e: F.array_contains(e["steps"], step)))
        return F.when(found >= least(step), F.struct(F.lit(step).alias("step"), F.ceil(least(step)).cast("int").alias("least")))

    met = met.withColumn("open", F.array_compact(F.array(*map(enough, range(reach + 1))))).where(F.size("open") > 0)
    kept = F.filter("entries", lambda e: F.arrays_overlap(e["steps"], F.col("open.step")))
    return met.select("doc_id", "bundle", "n_shingles", F.transform(kept, lambda e: e["value"]).alias("listed"), F.array_min("open.least").alias("least"))


def _candidates(sketches: DataFrame, percent: int, keep: Keep, store: Keep) -> tuple[DataFrame, DataFrame]:
    """What has to be compared on full sets: the members (doc_id, bundle,
    n_shingles) of bundles, and pairs (a, b) across them. ``store`` is for these,
    ``keep`` for what leads to them."""
    listed = _listed(sketches, keep)
    entries = listed.select("doc_id", F.explode("listed").alias("value"))
    heads = entries.groupBy("value").agg(F.min("doc_id").alias("head"))
    met = entries.join(heads, "value").groupBy("doc_id", "head").agg(F.count("*").alias("n")).where(F.col("n") >= SHARED)
    bundles = met.groupBy("doc_id").agg(F.max_by("head", F.struct("n", -F.col("head"))).alias("bundle"))
    listed = keep(listed.join(bundles, "doc_id", "left").withColumn("bundle", F.coalesce("bundle", "doc_id")), "bundled")

    # All lists have one order, rarest first, so that ``least`` common values leave
    # one before the last ``least`` - 1 of either list.
    shared = keep(_shared(listed, percent), "shared")
    across = shared.withColumn("value", F.explode(F.slice("listed", F.lit(1), F.greatest(F.size("listed") - F.col("least") + 1, F.lit(0)))))
    a, b = across.alias("a"), across.alias("b")
    common = F.array_intersect("a.listed", "b.listed")
    larger, smaller = (f("a.n_shingles", "b.n_shingles") for f in (F.greatest, F.least))
    once = (F.size(common) >= _least_common(percent, larger, smaller)) & (F.element_at(common, 1) == F.col("a.value"))
    apart = (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.bundle") != F.col("b.bundle")) & (100 * smaller >= percent * larger)
    pairs = a.join(b, (F.col("a.value") == F.col("b.value")) & apart & once)
    pairs = keep(pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")), "met")
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"{side}_sketch")), side)
    likely = _estimate("a_sketch", "b_sketch") >= percent / 100 - ERRORS * (percent / 100 * (1 - percent / 100) / KEPT) ** 0.5
    return store(listed.select("doc_id", "bundle", "n_shingles"), "members"), store(pairs.where(likely).select("a", "b"), "pairs")


def _links(docs: DataFrame, members: DataFrame, pairs: DataFrame, n: int, percent: int, keep: Keep) -> DataFrame:
    """Edges (a, b) that connect the same documents as all pairs with a
    similarity of ``percent`` or more would."""
    sizes = members.groupBy("bundle").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where("n > 1")
    parts = F.greatest(F.ceil(F.col("n") / BLOCK_DOCS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    members = members.select("doc_id", "bundle").join(sizes.select("bundle", parts.alias("parts")), "bundle")
    wanted = members.select("doc_id").union(pairs.select("a")).union(pairs.select("b"))
    sets = _sets(docs, wanted, n, keep)

    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    placed = members.withColumn("part", part).select("doc_id", "bundle", "part", other)
    blocks = placed.join(sets, "doc_id").groupBy("bundle", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    blocks = blocks.agg(F.collect_list(F.struct("doc_id", "hashes")).alias("block"))
    inside = blocks.select(F.explode(_linked(percent)("block")).alias("edge")).select("edge.*")

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("hashes").alias(f"{side}_set")), side)
    shared = F.size(F.array_intersect("a_set", "b_set"))
    confirmed = pairs.where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")
    return inside.unionByName(confirmed)


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (integer doc_id, text): ``n_shingles``, the size
    of its set of ``n``-word shingles; ``component_id``, the smallest id that it
    is connected with through pairs of a Jaccard similarity of ``percent`` or
    more; and ``kept``, whether that is its own.

    A text with fewer words is one shingle; a NULL text or one without words
    has none and is linked with nothing. Rows that share an id are linked
    alike; rows without an id keep a NULL component. Other columns are
    ignored."""
    docs, spark = docs.select("doc_id", "text"), docs.sparkSession
    with scratch(spark, "candidates") as store:
        with scratch(spark, "first-sketches") as keep:
            with scratch(spark, "sketches") as brief:
                sketches = brief(docs.select("doc_id", _sketches(n)("text").alias("s")).select("doc_id", "s.*"), "all")
                sizes = stored(sketches.drop("sketch"), "set-sizes")
                equal = sizes.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"))
                firsts = sketches.drop("whole").join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                firsts = keep(firsts.dropDuplicates(["doc_id"]), "firsts")
            members, pairs = _candidates(firsts, percent, keep, store)
        components = connected_components(_links(docs, members, pairs, n, percent, store))
    equal = equal.join(components.withColumnRenamed("node", "first"), "first", "left")
    equal = equal.select("whole", "n_shingles", F.coalesce("component", "first").alias("component"))
    found = sizes.join(equal, ["whole", "n_shingles"], "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def remove_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group;
    columns unchanged. Rows without an id stay."""
    copies = near_duplicates(docs, n, percent).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
