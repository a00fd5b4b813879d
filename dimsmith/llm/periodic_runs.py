"""Stretches of a text in which the same words come again and again.

A run is a stretch of words with period q (words q apart are the same) that is
at least ``TIMES`` periods and ``SHORTEST`` words long and ends where the next
word breaks the period. All runs of a text are found, in a time that hardly
grows faster than the text.

Short periods are tried one by one. For longer ones, each scale (4, 8, 16, ...
words) picks places by the smallest hash of the windows around them, so that
equal surroundings have their places picked alike. In a run, a picked place has
its like one period on; places nearby with equal surroundings therefore propose
the periods, which are then extended as far as they hold. Windows that have a
much shorter period themselves would be picked too often or not at all; they
are left out, because a smaller scale has found their run already.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from dimsmith.llm.hashing import MIX, WORD_FACTOR, WordHasher, mix

SHORTEST, TIMES = 24, 3
#: The first scale; periods below twice of it are tried one by one.
SCALE = 4
#: Texts are put together up to this many words, so that short ones cost little.
TOGETHER = 1 << 17
HIGHEST = np.uint64(0xFFFFFFFFFFFFFFFF)

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Stretches:
    """Compares stretches of one sequence of words at a constant cost."""

    def __init__(self, words: np.ndarray) -> None:
        self.size = len(words)
        one = np.ones(1, np.uint64)
        up, down = (np.full(self.size, f, np.uint64) for f in (WORD_FACTOR, pow(WORD_FACTOR, -1, 1 << 64)))
        self.up, self.down = (np.cumprod(np.concatenate((one, f))) for f in (up, down))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * self.up[:-1])))

    def windows(self, length: int) -> np.ndarray:
        """A hash of each window, by where it starts."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.down[: self.size - length + 1])

    def _same(self, start: np.ndarray, end: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether words start..end come again ``shift`` words later."""
        here, there = self.sums[end] - self.sums[start], self.sums[end + shift] - self.sums[start + shift]
        return here * self.up[shift] == there

    def extended(self, place: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretch around each place whose words are those ``shift`` later,
        by bisection."""
        start, low = place.copy(), np.zeros_like(place)
        end, high = place.copy(), self.size - shift
        for _ in range(self.size.bit_length()):
            middle = (low + start) // 2
            same = self._same(middle, place, shift)
            start, low = np.where(same, middle, start), np.where(same, low, middle + 1)
            low = np.minimum(low, start)
            middle = (end + high + 1) // 2
            same = self._same(place, middle, shift)
            end, high = np.where(same, middle, end), np.where(same, high, middle - 1)
            high = np.maximum(high, end)
        return start, end


def _short(words: np.ndarray, period: int) -> Runs:
    """Stretches of a short period, of at least TIMES periods."""
    same = np.flatnonzero(words[period:] == words[:-period])
    breaks = np.flatnonzero(np.diff(same) != 1)
    start, end = same[np.r_[0, breaks + 1]] if len(same) else same, same[np.r_[breaks, -1]] + 1 if len(same) else same
    long = end - start >= (TIMES - 1) * period
    start, end = start[long], end[long] + period
    return start, end, np.full(len(start), period)


def _picked(stretches: Stretches, scale: int, found: Runs) -> np.ndarray:
    """Places whose choice depends on the next 2 * scale words alone, at least
    one in any ``scale`` places unless all windows there have a short period."""
    windows = stretches.windows(scale)
    start, end, period = found
    periodic = (TIMES * period <= scale) & (end - start >= scale)
    if periodic.any():
        depth = np.bincount(start[periodic], minlength=len(windows) + 1) - np.bincount(end[periodic] - scale + 1, minlength=len(windows) + 1)
        windows[np.cumsum(depth)[:-1] > 0] = HIGHEST
    least, width = windows, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    return np.flatnonzero(((windows[: len(least)] == least) | (windows[scale:] == least)) & (least != HIGHEST))


def _proposed(stretches: Stretches, scale: int, found: Runs) -> Runs:
    """Stretches with a period of 2 * scale up to 4 * scale words, and some that
    have a shorter one."""
    places = _picked(stretches, scale, found)
    around = stretches.windows(2 * scale)[places]
    pairs = [(np.zeros(0, int), np.zeros(0, int))]
    for ahead in range(1, len(places)):
        period = places[ahead:] - places[:-ahead]
        near = period < 4 * scale
        if not near.any():
            break
        alike = np.flatnonzero(near & (period >= 2 * scale) & (around[ahead:] == around[:-ahead]))
        pairs.append((places[alike], period[alike]))
    place, period = (np.concatenate(p) for p in zip(*pairs))
    start, end = stretches.extended(place, period)
    long = end - start >= (TIMES - 1) * period
    rows = np.unique(np.stack((start[long], end[long] + period[long], period[long])), axis=1)
    return rows[0], rows[1], rows[2]


def find_runs(words: np.ndarray, longest: int | None = None) -> Runs:
    """Start, length and period of every run in a sequence of word hashes, by
    start, then period. ``longest`` bounds the length of a run."""
    longest = len(words) if longest is None else longest
    found = tuple(np.concatenate(p) for p in zip(*(_short(words, p) for p in range(1, min(2 * SCALE, len(words))))))
    if not found:
        return (np.zeros(0, int),) * 3
    stretches, scale = Stretches(words), SCALE
    while 2 * TIMES * scale <= longest:
        found = tuple(np.concatenate(p) for p in zip(found, _proposed(stretches, scale, found)))
        scale *= 2
    start, end, period = (f[np.lexsort((found[2], found[1], found[0]))] for f in found)
    # A multiple of a run's period gives the same stretch again.
    first = np.r_[True, (np.diff(start) != 0) | (np.diff(end) != 0)][: len(start)]
    start, end, period = (f[first & (end - start >= SHORTEST)] for f in (start, end, period))
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


RUN = StructType().add("start", IntegerType()).add("length", IntegerType()).add("period", IntegerType())
RESULT = StructType().add("n_words", LongType()).add("runs", ArrayType(RUN)).add("kept", StringType())


@F.arrow_udf(RESULT)
def _collapsed(texts: pa.Array) -> pa.Array:
    """Runs of each text and the words left over."""
    hasher = WordHasher()
    words = [(text.as_py() or "").encode().split() for text in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    runs: list[Runs] = [(np.zeros(0, int),) * 3] * len(words)
    order, at = np.argsort(n_words, kind="stable"), 0
    while at < len(order):  # texts of similar length together, each behind a word that nothing else has
        upto = at + 1 + int(np.searchsorted(np.cumsum(n_words[order[at + 1 :]] + 1), TOGETHER))
        group = order[at:upto]
        starts = np.cumsum(n_words[group] + 1) - n_words[group]
        ends = mix((np.arange(len(group)) + (1 << 32)).astype(np.uint64) * MIX)
        parts = [part for i, end in zip(group, ends) for part in (np.array([end]), hasher.words(b" ".join(words[i])))]
        start, length, period = find_runs(np.concatenate(parts), int(n_words[group[-1]]))
        text = np.searchsorted(starts, start, side="right") - 1
        for k in np.unique(text):
            runs[group[k]] = start[text == k] - starts[k], length[text == k], period[text == k]
        at = upto
    kept = []
    for own, (start, length, period) in zip(words, runs):
        if len(start):
            depth = np.bincount(start + period, minlength=len(own) + 1) - np.bincount(start + length, minlength=len(own) + 1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
        kept.append(b" ".join(own).decode())
    fields = [pa.array(np.concatenate(f).astype(np.int32)) for f in zip(*runs)] or [pa.array([], pa.int32())] * 3
    offsets = pa.array(np.cumsum([0] + [len(r[0]) for r in runs]).astype(np.int32))
    lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(n_words), lists, pa.array(kept, pa.string())], ["n_words", "runs", "kept"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``n_words``, its ``runs`` (start,
    length, period; in words, by start, then period) and ``kept``, the words
    left when each run keeps its first period only, joined by one space.

    A NULL or empty text has no words and no runs. Rows are judged on their own,
    so repeated ids and rows without one do no harm, and an empty table gives an
    empty one. A text is handled as a whole, however long: it needs about
    200 bytes of memory a word. Other columns are ignored."""
    return docs.select("doc_id", _collapsed("text").alias("found")).select("doc_id", "found.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document, the number of runs, the run with the most periods (the
    first of equal ones) and digests of all runs and of the words left over."""
    more = lambda a, b: a["length"].cast("long") * b["period"] > b["length"].cast("long") * a["period"]
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = collapse_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"most.{name}").cast("long").alias(name) for name in ("start", "length", "period")),
        F.expr("1000L * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
