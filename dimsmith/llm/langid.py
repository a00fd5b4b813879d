"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the letters of its
texts. The models share sorted arrays of n-gram hashes, with one column of log
probabilities for each language, so that one search serves all of them. A text
gets the language with the lowest cross-entropy by character. How far a text
may lie from its language is calibrated on texts kept out of the counts.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
SPACE = 32
#: How strongly a lead in cross-entropy (nats by character) moves the score.
SHARPNESS = 20.0
MIX = np.uint64(0x9E3779B97F4A7C15)


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def letters(text: str | None, is_letter: np.ndarray) -> np.ndarray:
    """Code points of the lower-case letters, with one space for each run of
    anything else, and around the text. Empty if there is no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    known = is_letter[codes]
    if not known.any():
        return codes[:0]
    codes = np.concatenate(([SPACE], np.where(known, codes, SPACE), [SPACE])).astype(np.uint32)
    return codes[np.concatenate(([True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)))]


def hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` characters."""
    size = len(codes) - n + 1
    total = np.zeros(max(size, 0), np.uint64)
    for k in range(n if size > 0 else 0):
        total = (total ^ (total >> np.uint64(29))) * MIX + codes[k : k + size] + np.uint64(1)
    return total * MIX


@dataclass
class Model:
    """Languages; by n-gram length from 1: sorted hashes, log probabilities of
    the last character, and log weights for falling back from the n-gram as a
    context; the log probability of an unseen character."""

    languages: list[str]
    keys: list[np.ndarray]
    probabilities: list[np.ndarray]
    fallbacks: list[np.ndarray]
    unseen: float

    def cross_entropies(self, codes: np.ndarray) -> np.ndarray:
        """For each language, nats by character."""
        total = np.zeros(len(self.languages))
        ends = np.arange(1, len(codes))  # the first space is given
        for n in range(ORDER, 0, -1):
            wanted = ends[ends >= n - 1]
            keys = self.keys[n - 1]
            of_run = hashes(codes, n)
            runs = of_run[wanted - n + 1]
            at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            seen = keys[at] == runs
            total += np.bincount(at[seen], minlength=len(keys)) @ self.probabilities[n - 1] if len(runs) > len(keys) else self.probabilities[n - 1][at[seen]].sum(0)
            left = wanted[~seen]
            if n > 1:
                contexts, known = hashes(codes, n - 1)[left - n + 1], self.keys[n - 2]
                at = np.minimum(np.searchsorted(known, contexts), len(known) - 1)
                total += self.fallbacks[n - 2][at[known[at] == contexts]].sum(0)
            else:
                total += len(left) * self.unseen
            ends = np.concatenate((ends[ends < n - 1], left))
        return -total / (len(codes) - 1)


def estimate(counts: list[tuple[str, str, int]]) -> Model:
    """Models from (language, n-gram of ORDER characters, count)."""
    languages = sorted({language for language, _, _ in counts})
    probability: dict[str, list[dict[str, float]]] = {}
    weight: dict[str, list[dict[str, float]]] = {}
    characters = {c for _, gram, _ in counts for c in gram}
    for language in languages:
        by_order: list[dict[str, int]] = [{} for _ in range(ORDER)]
        by_order[-1] = {gram: n for of, gram, n in counts if of == language}
        for n in range(ORDER - 1, 0, -1):  # in how many contexts a shorter n-gram ends a longer one
            shorter: dict[str, int] = defaultdict(int)
            for gram in by_order[n]:
                shorter[gram[1:]] += 1
            by_order[n - 1] = shorter
        probability[language], weight[language] = [], []
        below = {"": 1.0 / (len(characters) + 1)}
        for grams in by_order:
            totals: dict[str, int] = defaultdict(int)
            kinds: dict[str, int] = defaultdict(int)
            for gram, n in grams.items():
                totals[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            spare = {context: DISCOUNT * kinds[context] / totals[context] for context in totals}
            below = {
                gram: (n - DISCOUNT) / totals[gram[:-1]] + spare[gram[:-1]] * below[gram[1:] if len(gram) > 1 else ""]
                for gram, n in grams.items()
            }
            probability[language].append(below)
            weight[language].append(spare)

    unseen = 1.0 / (len(characters) + 1)

    def interpolated(language: str, gram: str) -> float:
        """The probability of a gram's last character, also where the language
        never had the gram."""
        if not gram:
            return unseen
        n = len(gram) - 1
        if gram in probability[language][n]:
            return probability[language][n][gram]
        return weight[language][n].get(gram[:-1], 1.0) * interpolated(language, gram[1:])

    keys, probabilities, fallbacks = [], [], []
    for n in range(ORDER):
        grams = sorted({gram for language in languages for gram in probability[language][n]})
        found = np.array([hashes(np.array([ord(c) for c in gram], np.uint32), n + 1)[0] for gram in grams], np.uint64)
        order = np.argsort(found)
        keys.append(found[order])
        probabilities.append(np.log([[interpolated(x, gram) for x in languages] for gram in grams])[order])
        after = [weight[x][n + 1] if n + 1 < ORDER else {} for x in languages]
        fallbacks.append(np.log([[w.get(gram, 1.0) for w in after] for gram in grams])[order])
    return Model(languages, keys, probabilities, fallbacks, float(np.log(unseen)))


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each language (lang, text) has each n-gram of ORDER letters."""

    def counted(batches):
        table = letter_table()
        for batch in batches:
            found: dict[tuple[str, str], int] = defaultdict(int)
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                clean = letters(text, table).tobytes().decode("utf-32-le")
                for i in range(len(clean) - ORDER + 1):
                    found[language, clean[i : i + ORDER]] += 1
            rows = [(language, gram, n) for (language, gram), n in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))], ["lang", "gram", "n"])

    return texts.select("lang", "text").mapInArrow(counted, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def score(model: Model, docs: DataFrame, text: str = "text") -> Column:
    """A struct for a text column: ``lang``, ``score``, the model's share for
    that language among all, and ``entropy``, nats by character."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("entropy", pa.float64())])

    @F.arrow_udf("lang string, score double, entropy double")
    def scored(texts: pa.Array) -> pa.Array:
        rows, known, table = [], Model(**shared.value), letter_table()
        for value in texts:
            codes = letters(value.as_py(), table)
            if not len(codes) or not known.languages:
                rows.append({"lang": "und", "score": 0.0, "entropy": None})
                continue
            entropies = known.cross_entropies(codes)
            best = int(entropies.argmin())
            share = 1.0 / np.exp(-SHARPNESS * (entropies - entropies[best])).sum()
            rows.append({"lang": known.languages[best], "score": float(share), "entropy": float(entropies[best])})
        return pa.array(rows, kind)

    return scored(text)


def train(docs: DataFrame, texts_by_language: int = 1000) -> tuple[Model, dict[str, float]]:
    """A model from labelled texts (doc_id, text, lang), and the highest
    cross-entropy accepted for each language.

    At most ``texts_by_language`` texts of a language are used, those with the
    smallest hash of ``doc_id``; every fifth of them is kept out of the counts
    and sets the limit that 99 in 100 of those texts stay under. Rows with a
    NULL language are ignored."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = docs.where("lang is not null").select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= texts_by_language)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.select("lang", "text", (F.col("place") % 5 == 0).alias("kept_out"))
    model = estimate([tuple(row) for row in count_grams(texts.where("not kept_out")).toLocalIterator()])
    entropies = texts.where("kept_out").select("lang", score(model, texts).alias("own"))
    limits = entropies.groupBy("lang").agg(F.percentile("own.entropy", F.lit(0.99)).alias("most")).collect()
    return model, {row.lang: row.most for row in limits if row.most is not None}


def identify(docs: DataFrame, model: Model, limits: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``. A text
    that is NULL or has no letter is ``und``, with score 0, not accepted; so is
    every text if the model has no language. ``accepted`` is false for texts
    that lie further from their language than calibration allows."""
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else F.create_map().cast("map<string,double>")
    found = docs.withColumn("lang_found", score(model, docs, text))
    accepted = F.coalesce(F.col("lang_found.entropy") <= limit[F.col("lang_found.lang")], F.lit(False))
    return found.withColumns(
        {"lang_pred": F.col("lang_found.lang"), "score": F.col("lang_found.score"), "accepted": accepted}
    ).drop("lang_found")
