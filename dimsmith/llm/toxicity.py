"""Toxicity of texts, by a classifier that doesn't mind whom a text is about.

A text is described by the share of its words that are, or begin with, each of
the strings that best tell toxic texts from others, and a logistic regression
weighs them. Texts that insult a group name it, so the names of groups alone
would come to count as insults. To prevent that, names in labelled sentences
are swapped for others of their kind, and the training adds a cost for every
change of a score that a swap brings about.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, MapType

from dimsmith.llm.common import stored
from dimsmith.llm.hashing import BYTE_FACTOR, WordHasher, mix

#: log2 of the number of different hashes.
WIDTH = 20
#: Lengths in bytes of the word beginnings that count beside whole words.
BEGINNINGS = (4, 6, 8)
#: A string that makes up 1 / SHARE of the words, or more, has the value 1.
SHARE = 50
#: Value of the feature that all texts have; large, so that its weight costs little.
CONSTANT = 10.0
#: Names of groups that may stand for each other in a sentence.
IDENTITIES = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "european", "american", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "healthy"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)
NEXT = {name: group[(i + 1) % len(group)] for group in IDENTITIES for i, name in enumerate(group)}
NAME = re.compile(rf"\b({'|'.join(NEXT)})\b")
SENTENCE = re.compile(r"[^.!?\n]+")
VALUES = MapType(IntegerType(), DoubleType())


@dataclass(frozen=True)
class Model:
    """Hashes of the strings that count, their weights, and what all texts get."""

    hashes: np.ndarray
    weights: np.ndarray
    constant: float


class Describer(WordHasher):
    """Hashed words and word beginnings of a text, with their values. Words are
    unbroken runs of letters, digits and anything beyond ASCII."""

    def __init__(self) -> None:
        super().__init__()
        self.space[:128] = [not chr(c).isalnum() for c in range(128)]

    def strings(self, text: str) -> tuple[np.ndarray, int]:
        """The hashes, repeated as often as they occur, and the number of words."""
        raw = np.frombuffer(text.lower().encode(), np.uint8)
        if not len(raw):
            return np.zeros(0, np.int32), 0
        up, down = self._powers(BYTE_FACTOR, len(raw))
        edges = np.flatnonzero(np.diff(self.space[raw], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.values[raw] * up)))
        hashes = [(sums[ends] - sums[starts]) * down[starts]]
        for n in BEGINNINGS:
            begin = starts[ends - starts >= n]
            hashes.append((sums[begin + n] - sums[begin]) * down[begin] + np.uint64(n))
        return (mix(np.concatenate(hashes)) >> np.uint64(64 - WIDTH)).astype(np.int32), len(starts)

    def described(self, text: str) -> dict[int, float]:
        found, n_words = self.strings(text)
        at, count = np.unique(found, return_counts=True)
        return dict(zip(at.tolist(), np.minimum(1, SHARE * count / max(n_words, 1)).tolist()))

    def change(self, sentence: str) -> dict[int, float]:
        """What changes when the names of groups are swapped."""
        here, there = self.described(sentence), self.described(NAME.sub(lambda m: NEXT[m[0]], sentence))
        return {k: here.get(k, 0.0) - there.get(k, 0.0) for k in here.keys() | there.keys() if here.get(k) != there.get(k)}


def _sparse(rows: list[dict[int, float]]) -> pa.Array:
    return pa.array([list(row.items()) for row in rows], pa.map_(pa.int32(), pa.float64()))


@F.arrow_udf(VALUES)
def _described(texts: pa.Array) -> pa.Array:
    describer = Describer()
    return _sparse([describer.described(text.as_py() or "") for text in texts])


@F.arrow_udf(ArrayType(VALUES))
def _changes(texts: pa.Array) -> pa.Array:
    """A change for each sentence that names a group."""
    describer = Describer()
    sentences = [[s for s in SENTENCE.findall((text.as_py() or "").lower()) if NAME.search(s)] for text in texts]
    ends = np.cumsum([0] + [len(row) for row in sentences]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _sparse([describer.change(s) for row in sentences for s in row]))


def telling_strings(texts: DataFrame, n: int) -> np.ndarray:
    """Hashes of the ``n`` strings whose mean value differs most between toxic
    texts and others, for its variance. Only they come to the driver."""
    of = lambda label: F.sum(F.when(F.col("label") == label, F.col("weight")).otherwise(0))
    toxic, other = texts.agg(of(1), of(0)).first()
    values = texts.select("label", "weight", F.explode("own").alias("hash", "value"))
    part = lambda label, total: F.sum(F.when(F.col("label") == label, F.col("weight") * F.col("value")).otherwise(0)) / total
    means = values.groupBy("hash").agg(part(1, toxic).alias("toxic"), part(0, other).alias("other"))
    spread = (F.col("toxic") * toxic + F.col("other") * other + 3) / (toxic + other)
    best = means.orderBy(-F.pow(F.col("toxic") - F.col("other"), F.lit(2)) / spread, "hash").limit(n)
    return np.sort(np.array([r.hash for r in best.collect()], np.int32))


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 10_000, strings: int = 512, fairness: float = 1.0, strength: float = 1e-4) -> Model:
    """A model of texts (doc_id, text) and their labels (doc_id, toxic).

    About ``texts_per_label`` of each label are used, picked by a hash of the
    id, and ``strings`` of their strings. ``fairness`` weighs the cost of a score
    that changes with a swapped name, ``strength`` that of large weights. Rows
    whose label or id is NULL are ignored; both labels must occur."""
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("label"))
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if set(counts) != {0.0, 1.0}:
        raise ValueError("labels must be 0 and 1, and both must occur")
    share = F.when(F.col("label") == 1, texts_per_label / counts[1.0]).otherwise(texts_per_label / counts[0.0])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    # Each text stands for those of its label that aren't picked.
    picked = labels.where(place < share).select("doc_id", "label", F.greatest(F.lit(1.0), 1 / share).alias("weight"))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # about 2 * texts_per_label rows
    texts = stored(texts.select("label", "weight", _described("text").alias("own"), _changes("text").alias("changes")), "labelled-texts")
    hashes = telling_strings(texts, strings)

    @F.arrow_udf(ArrayType(DoubleType()))
    def chosen(values: pa.Array) -> pa.Array:
        rows = np.zeros((len(values), len(hashes)))
        at = np.searchsorted(hashes, values.keys.to_numpy())
        known = hashes[np.minimum(at, len(hashes) - 1)] == values.keys.to_numpy()
        row = np.repeat(np.arange(len(values)), np.diff(values.offsets.to_numpy()))
        rows[row[known], at[known]] = values.items.to_numpy()[known]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(hashes)), pa.array(rows.ravel()))

    vector = lambda column, constant: array_to_vector(F.concat(chosen(column), F.array(F.lit(constant)))).alias("features")
    own = texts.select("label", "weight", vector("own", CONSTANT))
    # Both labels at once: this costs least where the change adds nothing to a score.
    changes = texts.select("weight", F.explode("changes").alias("change")).withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
    changes = changes.select("label", (F.col("weight") * fairness).alias("weight"), vector("change", 0.0))
    # Without any change, all rows would share the constant, and the fit ignores such a feature.
    none = F.array_repeat(F.lit(0.0), len(hashes) + 1)
    blank = texts.sparkSession.range(2).select(F.col("id").cast("double"), F.lit(1.0), array_to_vector(none))
    fit = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, regParam=strength, maxIter=40)
    *weights, constant = fit.fit(own.union(changes).union(blank)).coefficients.toArray()
    return Model(hashes, np.array(weights), constant * CONSTANT)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the ``score`` of each ``text``, from 0 to 1, higher where
    toxicity is likelier. It replaces a column of that name; all others stay.

    Texts are judged whole, however long. A NULL text is judged like an empty
    one: by how common toxic texts are. Rows are judged on their own, so
    repeated ones get equal scores, and an empty table gives an empty one."""

    @F.arrow_udf(DoubleType())
    def rate(texts: pa.Array) -> pa.Array:
        describer, sums = Describer(), np.full(len(texts), model.constant)
        place = np.full(1 << WIDTH, -1, np.int32)
        place[model.hashes] = np.arange(len(model.hashes))
        for i, text in enumerate(texts):
            found, n_words = describer.strings(text.as_py() or "")
            at = place[found]
            count = np.bincount(at[at >= 0], minlength=len(model.hashes))
            sums[i] += np.minimum(1, SHARE * count / max(n_words, 1)) @ model.weights
        return pa.array(1 / (1 + np.exp(-sums)))

    return docs.withColumn("score", rate("text"))
