"""Quality rules over whole texts, tried in the cheapest order.

Every rule is a condition on measures of the text. A document goes as soon as
one rule rejects it, so the order changes the work and never the result. The
order comes from a sample: the share of texts a rule rejects, divided by the
time it takes.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.common import let, runs, words

WINDOW = 5
Measures = dict[str, Column]


def _repeated_words(word: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice."""
    def covered(places: Column) -> Column:
        """Words under windows that begin at these ordered places."""
        gaps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, n: total + n)

    def repeated(pairs: Column) -> Column:
        def place(x: Column, i: Column) -> Column:
            before, after = F.get(pairs, i - 1)["window"], F.get(pairs, i + 1)["window"]
            return F.when((x["window"] == before) | (x["window"] == after), x["place"])

        return let(F.sort_array(F.array_compact(F.transform(pairs, place))), covered)

    def over(windows: Column) -> Column:
        pairs = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(F.sort_array(pairs), repeated))

    return F.when(F.size(word) < WINDOW, 0).otherwise(let(runs(word, WINDOW), over))


def measures(text: Column) -> Measures:
    """What the rules look at, for a text column; a NULL text has no words.
    Windows are compared by 64-bit hashes."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = {
        "n_words": F.size(words(text)),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": let(words(text), _repeated_words),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }
    return {name: value.cast("long") for name, value in measured.items()}


def base_rules(m: Measures) -> Measures:
    """Too few words, or over a fifth of them in repeated windows."""
    return {"short": m["n_words"] < 10, "repetitive": 100 * m["n_repeat_words"] > 20 * m["n_words"]}


def text_rules(m: Measures) -> Measures:
    """Symbol noise, shouting, and pages made of the same few lines."""
    return {
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "capitals": 2 * m["n_capitals"] > m["word_chars"],
        "repeated_lines": (m["n_lines"] >= 5) & (10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    }


def cheapest_order(docs: DataFrame, rules: Measures, sample_rows: int = 500) -> list[str]:
    """Rule names by rejections for each second, highest first, on the first
    ``sample_rows`` rows that Spark finds: a bounded read at any table size."""
    rows = docs.take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, docs.schema) if rows else docs.limit(0)
    value = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("int"))).first()[0] or 0.0
        value[name] = share / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-value[name], name))


def passes(rules: Measures, order: list[str]) -> Column:
    """True where no rule rejects; later rules only run on what earlier ones
    let through."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], False).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, columns unchanged. A NULL or
    empty text has too few words and goes. An empty table stays empty."""
    m = measures(F.col(text))
    rules = base_rules(m) | text_rules(m)
    return docs.where(passes(rules, cheapest_order(docs.select(text), rules)))


def judge(docs: DataFrame) -> DataFrame:
    """The measures and verdict of every document."""
    m = measures(F.col("text"))
    names = {name: F.col(name) for name in m}
    rules = text_rules(names)
    order = cheapest_order(docs.select("text"), text_rules(m))
    base = base_rules(names)
    return (
        docs.select("doc_id", *(value.alias(name) for name, value in m.items()))
        .withColumn("base_failed", base["short"] | base["repetitive"])
        .withColumn("kept", ~F.col("base_failed") & passes(rules, order))
    )
