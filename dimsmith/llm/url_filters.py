"""Allow and block decisions for page urls.

Listed rules decide first. Where no rule fits, the host's standing in the link
graph does: trust flows from hosts whose pages are allowed along their links
(personalised PageRank), and distrust flows backwards, from hosts whose pages
are blocked to the hosts that link to them. Trust is shared out among the hosts
that a host links to. Distrust isn't: it depends on where a host's own links
lead, however many others link there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.common import ascii_lower, stored

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """Rules such as ``{"example.com/en/": "block"}`` as a table (rule, verdict)."""
    return spark.createDataFrame(list(rules.items()), "rule string, verdict string")


def with_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with host and path) and the longest rule that fits, with its
    verdict; both NULL where none does. A rule fits its host and all
    subdomains, for paths that start with its own. Rules are looked up once
    for each distinct host."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    split = rules.select(
        F.substring_index("rule", "/", 1).alias("parent"),
        F.struct(F.length("rule").alias("n"), "rule", "verdict", F.expr("substr(rule, instr(rule, '/'))").alias("path")).alias("entry"),
    )
    of_host = (
        pages.select("host").distinct().select("host", F.explode(parents).alias("parent"))
        .join(split, "parent").groupBy("host").agg(F.collect_list("entry").alias("entries"))
    )
    best = F.array_max(F.filter("entries", lambda e: F.col("path").startswith(e["path"])))
    found = pages.join(of_host, "host", "left").withColumn("best", best)
    return found.withColumns({"rule": F.col("best.rule"), "listed": F.col("best.verdict")}).drop("entries", "best")


def host_links(pages: DataFrame) -> DataFrame:
    """Number of links from each host to each other host (source, target, n)."""
    targets = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINKED_HOST), F.lit(1)))
    links = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).withColumn("target", ascii_lower(F.col("target")))
    return links.where("source != target and source != ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Standing of each host (host, trust, distrust) from its own seed (host,
    trust, distrust) and the links. A host passes on ``damping`` of its
    trust in shares to the hosts it links to. Its distrust is its seed or, if
    that is more, ``damping`` of the mean distrust of the hosts it links to,
    each counted by its links. Ends when no score changes by more than
    ``tolerance`` of itself plus one. It always does, since a round passes on at
    most ``damping`` of what the round before changed."""
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    flow = lambda kind, host, target: F.struct(F.col(host).alias("host"), F.lit(kind).alias("kind"), F.col(target).alias("target"), (F.col("n") / F.col("total")).alias("share"))
    flows = links.join(total, "source").select(F.inline(F.array(flow("trust", "source", "target"), flow("distrust", "target", "source"))))
    flows = stored(flows, "link-flows")
    own = stored(seeds.unpivot("host", ["trust", "distrust"], "kind", "score"), "link-seeds")
    scores, change = own, 0.0 if flows.isEmpty() else 1.0
    while change > tolerance:
        moved = flows.join(scores, ["host", "kind"]).select(F.col("target").alias("host"), "kind", (F.col("share") * F.col("score") * damping).alias("moved"))
        both = own.unionByName(moved, allowMissingColumns=True).groupBy("host", "kind")
        both = both.agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("seed"), F.coalesce(F.sum("moved"), F.lit(0.0)).alias("moved"))
        score = F.when(F.col("kind") == "trust", F.col("seed") + F.col("moved")).otherwise(F.greatest("seed", "moved"))
        after = stored(both.select("host", "kind", score.alias("score")), "link-scores")
        change = after.join(scores.withColumnRenamed("score", "old"), ["host", "kind"], "left")
        change = change.agg(F.max(F.abs(F.col("score") - F.coalesce("old", F.lit(0.0))) / (1 + F.col("score")))).first()[0] or 0.0
        scores = after
    score_of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(score_of("trust"), score_of("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame, block_from: float = 0.5, reprieve: float = 0.25) -> DataFrame:
    """A verdict for each row of ``pages`` (page_id, url, html).

    A host's seeds are the shares of its pages that rules allow and block, so
    that an unlinked host is judged by its own pages. Pages without a rule are
    blocked if their host's distrust reaches a threshold. That is ``block_from``
    for a host without trust and rises with trust by less than ``reprieve``:
    trusted links excuse a host with some links to blocked hosts, but not one
    that has no others. A url that is NULL or has no ``://`` has empty host and
    path and is allowed. Repeated rows are judged alike; an empty table stays
    empty; other columns are ignored.
    """
    parts = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = with_rule(parts.drop("html"), rules)
    share = lambda verdict: F.avg(F.when(F.col("listed") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    standing = propagate(seeds, host_links(parts.select("host", "html")))
    bad = F.col("distrust") >= block_from + reprieve * F.col("trust") / (1 + F.col("trust"))
    return ruled.join(standing, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"
    )
