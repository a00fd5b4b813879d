from __future__ import annotations

import uuid

import pytest

from dimsmith.llm import common, line_dedup, near_dedup, substring_dedup
from dimsmith.llm.components import connected_components
from dimsmith.llm.hashing import WordHasher
from tests.llm import plain


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicate_groups_equal_all_pairs(docs, texts, n):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, n).collect()}
    assert {i: r.component_id for i, r in got.items()} == plain.components(texts, n)
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_one_of_each_group_stays(docs, texts):
    kept = near_dedup.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, first in plain.components(texts, 5).items() if i == first}


def test_many_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 7)
    texts = {i: " ".join(f"w{k}" if k not in (i, i + 40) else f"new{i}" for k in range(100)) for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, 2).collect()} == plain.components(texts, 2)


@pytest.mark.parametrize("more", [25, 31])
def test_similar_sets_whose_smallest_hashes_differ_most(spark, more):
    """One set holds the other, and all that it has more comes first."""
    hasher = WordHasher()
    words = sorted((f"w{i}" for i in range(5 * more)), key=lambda w: near_dedup.shingles(hasher, w, 1)[0])
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[more:]))], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs, 1).collect()} == {1}


def test_near_duplicate_search_deletes_its_intermediate_rows(docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "new_folder", lambda spark, name: f"{tmp_path}/{name}-{uuid.uuid4().hex}")
    found = near_dedup.near_duplicates(docs)
    files = [p.relative_to(tmp_path).parts[0] for p in tmp_path.rglob("*.parquet") if p.is_file()]
    assert {f.rpartition("-")[0] for f in files} == {"set-sizes", "edges"}
    assert {r.doc_id: r.component_id for r in found.collect()} == plain.components(texts, 5)


def test_chance_matches_of_unlike_documents_are_not_compared(spark):
    """Documents that share a few rare values with one another, but too few for
    their sizes, and two that are alike but lie in different bundles."""
    row = lambda i, bundle, n, values: (i, bundle, n, values)
    few = [row(i, i, 300, [10 * min(i, j) + max(i, j) for j in range(8) if j != i]) for i in range(8)]
    alike = [row(i, i, 300 + i, list(range(1000, 1030))) for i in (20, 21)]
    listed = spark.createDataFrame(few + alike, "doc_id long, bundle long, n_shingles long, listed array<long>")
    found = near_dedup._shared(listed, 80).collect()
    assert {r.doc_id: sorted(r.listed) for r in found} == {i: list(range(1000, 1030)) for i in (20, 21)}
    assert all(r.least > near_dedup.SHARED for r in found)


def test_passages_of_earlier_documents_go(docs, texts):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    left = plain.without_passages(texts, substring_dedup.WINDOW)
    assert {i: r.kept for i, r in got.items()} == {i: " ".join(w) for i, w in left.items()}
    assert all(r.n_words - r.n_removed == len(left[i]) for i, r in got.items())


def test_similar_later_lines_go(docs, texts):
    got = line_dedup.remove_lines(docs)
    assert got.columns == ["doc_id", "text", "first", "n_removed"] or set(got.columns) == {*docs.columns, "n_removed"}
    assert {r.doc_id: r.text for r in got.collect()} == plain.without_lines(texts)


def test_columns_that_the_line_removal_uses_itself(docs, texts):
    own = ["gone", "key", "line", "content", "similar", "first", "n", "n_removed"]
    got = line_dedup.remove_lines(docs.selectExpr("doc_id", "text", *(f"'x' as {c}" for c in own)))
    rows = got.collect()
    assert {r.doc_id: r.text for r in rows} == plain.without_lines(texts)
    assert all(r[c] == "x" for r in rows for c in own[:-1])


def test_line_removal_deletes_its_intermediate_rows(docs, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "new_folder", lambda spark, name: f"{tmp_path}/{name}-{uuid.uuid4().hex}")
    left = line_dedup.remove_lines(docs)
    files = [p.relative_to(tmp_path).parts[0] for p in tmp_path.rglob("*.parquet") if p.is_file()]
    assert {f.rpartition("-")[0] for f in files} == {"gone-lines"}
    assert left.count() == docs.count()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


@pytest.mark.parametrize("operator", [near_dedup.near_duplicates, near_dedup.remove_near_duplicates, substring_dedup.remove_repeats, line_dedup.remove_lines])
def test_empty_tables_and_missing_ids(spark, docs, operator):
    assert operator(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (None, None), (3, "a b c")], "doc_id long, text string")
    assert operator(rows).count() == 3
