"""Removal of lines that repeat or nearly repeat an earlier line.

Lines are sets of shingles, and similar sets are found by an exact join:
shingles are ordered by how rare they are in the whole corpus, and two sets
with a Jaccard similarity of SIMILAR fifths or more must share one among the
first few of each. Those that only one line has there lead to nothing and are
left out first. Sizes and positions rule out most of what meets, and the rest
is compared in full. Equal lines are taken together before the join.

Everything is a DataFrame expression. Shingles, and lines, are told apart by
56 and 64 bits of their hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimsmith.llm.common import let, runs, scratch, stored

SHINGLE = 5
#: The least similarity, in fifths.
SIMILAR = 4
#: log2 of the number of counters for shingles: a table of 256 KB.
COUNTERS = 18
#: log2 of the bits that tell which lines take part in a comparison: 512 KB.
LINE_BITS = 22
#: The log2 of the most lines that are counted together for one shingle.
COUNTED = 20
#: White space that lines can hold.
SPACES = " \t\r\x0b\x0c"
HASH = (1 << 56) - 1
#: Column for the lines that go, named so that no column of a table clashes.
GONE = "__gone_lines"
#: Stores rows under a name and reads them back.
Keep = Callable[[DataFrame, str], DataFrame]


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """The lines that hold a word, without white space around them, and a hash
    of each."""
    rows = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split(text, "\n")).alias("line", "content"))
    # Trimming takes longer than looking whether there is anything to trim.
    padded = reduce(or_, (F.startswith("content", F.lit(c)) | F.endswith("content", F.lit(c)) for c in SPACES))
    trimmed = F.when(padded, F.btrim("content", F.lit(SPACES))).otherwise(F.col("content"))
    rows = rows.select("doc_id", "line", trimmed.alias("content")).where("content != ''")
    return rows.withColumn("key", F.xxhash64("content"))


def _words(content: Column) -> Column:
    """The words of a line; a split at one plain character needs no pattern."""
    spaced = reduce(lambda text, c: F.replace(text, F.lit(c), F.lit(" ")), SPACES[1:], content)
    return F.array_remove(F.split(spaced, " "), "")


def _shingles(content: Column) -> Column:
    return let(_words(content), lambda w: runs(w, SHINGLE))


def _packed(cells: DataFrame, size: int, keep: Keep) -> Column:
    """A value of ``size`` bytes from cells (at, byte); others are 0. It is read
    from a stored row, as a literal would fill each plan's description."""
    zeros = cells.sparkSession.range(size).select(F.col("id").alias("at"), F.lit(0).alias("byte"))
    dense = cells.select(F.col("at").cast("long"), F.col("byte").cast("int")).union(zeros).groupBy("at").agg(F.max("byte").alias("byte"))
    parts = dense.groupBy(F.shiftright("at", 10).alias("part")).agg(F.array_sort(F.collect_list(F.struct("at", "byte"))).alias("cells"))
    text = F.array_join(F.transform("cells.byte", lambda b: F.lpad(F.hex(b), 2, "0")), "")
    joined = parts.select("part", text.alias("text")).agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts"))
    return keep(joined.select(F.unhex(F.array_join("parts.text", "")).alias("bytes")), "table").scalar()


def _byte(table: Column, at: Column) -> Column:
    return F.conv(F.hex(table.substr(at.cast("int") + 1, F.lit(1))), 16, 10).cast("int")


def _commonness(lines: DataFrame, keep: Keep) -> Column:
    """For each counter, 32 more than the log2 of how many shingles it has."""
    # One row for each shingle: hashed in compiled code, unlike those of an array.
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0)))).alias("start")
    shingle = F.xxhash64(*(F.get("words", F.col("start") + k) for k in range(SHINGLE)))
    rows = lines.select(_words(F.col("content")).alias("words")).select("words", starts)
    counts = rows.groupBy(F.shiftrightunsigned(shingle, 64 - COUNTERS).alias("at")).agg(F.count("*").alias("n"))
    return _packed(counts.select("at", (F.floor(F.log2("n")) + 32).alias("byte")), 1 << COUNTERS, keep)


def _ordered(content: Column, commonness: Column) -> Column:
    """The distinct shingles of a line, rarest first."""

    def ranked(h: Column) -> Column:
        level = F.ascii(commonness.substr(F.shiftrightunsigned(h, 64 - COUNTERS).cast("int") + 1, F.lit(1)).cast("string"))
        return F.shiftleft(level.cast("long"), 56).bitwiseOR(h.bitwiseAND(F.lit(HASH)))

    return F.sort_array(F.array_distinct(F.transform(_shingles(content), ranked)))


def _fits(a: str, b: str) -> Column:
    """Whether sizes, and the places of a shingle that two lines share, leave
    room for a similarity of SIMILAR fifths."""
    (n, at), (m, to) = ((F.col(f"{side}.n"), F.col(f"{side}.at")) for side in (a, b))
    most = F.least(n - at, m - to)  # shared from here on; places start at 0
    return (5 * F.least(n, m) >= SIMILAR * F.greatest(n, m)) & ((5 + SIMILAR) * most >= SIMILAR * (n + m))


def _confirmed(lines: DataFrame, pairs: DataFrame, keep: Keep) -> DataFrame:
    """The ``key`` of each line that is similar to an earlier one of ``pairs``
    (earlier, later), on full sets of shingles."""
    pairs = keep(pairs.distinct(), "pairs")
    keys = pairs.select(F.explode(F.array("earlier", "later")).alias("key")).distinct()
    at, bit = F.shiftrightunsigned("key", 67 - LINE_BITS), F.expr(f"shiftleft(1, int(shiftrightunsigned(key, {64 - LINE_BITS}) & 7))")
    table = _packed(keys.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("byte")), 1 << (LINE_BITS - 3), keep)
    taking_part = lines.where(_byte(table, at).bitwiseAND(bit) != 0).select("key", "content")
    full = taking_part.join(keys, "key", "left_semi").dropDuplicates(["key"])
    full = keep(full.select("key", F.array_distinct(_shingles(F.col("content"))).alias("set")), "sets")
    for side in ("earlier", "later"):
        pairs = pairs.join(full.select(F.col("key").alias(side), F.col("set").alias(f"{side}_set")), side)
    shared = F.size(F.array_intersect("earlier_set", "later_set"))
    similar = (5 + SIMILAR) * shared >= SIMILAR * (F.size("earlier_set") + F.size("later_set"))
    return pairs.where(similar).select(F.col("later").alias("key")).distinct()


def _shared(entries: DataFrame) -> DataFrame:
    """The ``entries`` (shingle, key and others) whose shingle another line has
    too. A shingle's first byte bounds how many lines have it; those of too many
    lines to count in one task stay uncounted."""
    common = F.shiftright("shingle", 56) - 32 >= COUNTED
    group = Window.partitionBy("shingle", F.when(common, F.col("key")).otherwise(0))
    return entries.withColumn("met", F.count("*").over(group)).where((F.col("met") > 1) | common).drop("met")


def similar_lines(lines: DataFrame, keep: Keep = stored) -> DataFrame:
    """The keys of lines that an earlier, different line is similar to.

    Lines first meet only the earliest line of their size that has one of their
    shingles. Those similar to it are settled, so that the many variants of a
    line don't all meet each other; the others meet every earlier line."""
    commonness = _commonness(lines, keep)
    n = F.size("ordered")
    reach = n - F.ceil(n * SIMILAR / 5).cast("int") + 1
    ordered = lines.withColumn("commonness", commonness).withColumn("ordered", _ordered(F.col("content"), F.col("commonness")))
    sets = ordered.select("key", "doc_id", "line", n.alias("n"), F.slice("ordered", F.lit(1), reach).alias("prefix"))
    sets = keep(sets.groupBy("key").agg(F.min(F.struct("doc_id", "line", "n", "prefix")).alias("first")), "prefixes")
    entries = _shared(sets.select("key", F.col("first.n").alias("n"), F.posexplode("first.prefix").alias("at", "shingle")))
    places = sets.select("key", F.struct("first.doc_id", "first.line").alias("place"))
    entries = keep(entries.join(places, "key"), "entries")

    heads = entries.groupBy("shingle", "n").agg(F.min(F.struct("place", "key", "at")).alias("head"), F.count("*").alias("met")).where("met > 1")
    heads = keep(heads.select("shingle", "n", "head.*"), "heads")
    a, b = heads.alias("a"), entries.alias("b")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.n") == F.col("b.n")) & (F.col("a.key") != F.col("b.key")) & _fits("a", "b"))
    pair = F.col("a.key").alias("earlier"), F.col("b.key").alias("later")
    settled = keep(_confirmed(lines, met.select(*pair), keep), "settled")

    a, b = entries.alias("a"), entries.join(settled, "key", "left_anti").alias("b")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.place") < F.col("b.place")) & _fits("a", "b"))
    return settled.union(_confirmed(lines, met.select(*pair), keep))


def remove_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with ``text`` less its
    later lines, and with ``n_removed``, their number.

    A line goes if a line before it, by doc_id and place, has the same text or
    a similarity of four fifths or more; all lines are judged as they were
    given, kept or not. Lines without a word stay. A NULL text stays NULL, and
    rows without an id stay as they are. Rows that share an id are cut alike. A
    column ``n_removed`` of the input is replaced."""
    lines = _lines(docs.select("doc_id", F.col(text).alias(text)), text)
    with scratch(docs.sparkSession, "lines") as keep:
        keys = keep(lines.select("doc_id", "line", "key"), "keys")
        first = keys.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
        similar = keep(similar_lines(lines, keep), "similar").withColumn("similar", F.lit(True))
        marked = first.join(similar, "key", "left").where("n > 1 or similar")
        later = keys.join(marked, "key").where(F.coalesce("similar", F.struct("doc_id", "line") > F.col("first")))
        gone = stored(later.groupBy("doc_id").agg(F.collect_set("line").alias(GONE)), "gone-lines")
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(GONE, i))
    cut = F.when(F.col(GONE).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.size(GONE), F.lit(0))
    return docs.drop("n_removed").join(gone, "doc_id", "left").withColumns({text: cut, "n_removed": F.greatest(removed, F.lit(0)).cast("long")}).drop(GONE)
