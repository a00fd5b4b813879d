from __future__ import annotations

import hashlib
import re
import time
from itertools import combinations

import pyarrow as pa
import pytest
import tiktoken

from dimsmith.llm import bpe, chat, decontamination, langid, quality
from tests.llm import plain


def test_token_ids_are_those_of_the_reference_encoder(docs, texts):
    ranks = bpe.read_ranks(bpe.ranks_path())
    encoder = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert {r.doc_id: r.token_ids for r in got} == {i: encoder.encode_ordinary(t or "") for i, t in texts.items()}
    assert all(bytes(r.decoded).decode() == (texts[r.doc_id] or "") for r in got)


def test_tokens_are_joined_without_a_python_object_for_each():
    table = pa.array([b"a", b"bc", None], pa.binary())
    rows = pa.array([[0, 1, 1], None, [], [1]], pa.list_(pa.int32()))
    assert bpe.joined(rows, table).to_pylist() == [b"abcbc", b"", b"", b"bc"]
    assert bpe.joined(rows.slice(3), table).to_pylist() == [b"bc"]
    with pytest.raises(ValueError, match="without a token"):
        bpe.joined(pa.array([[2]], pa.list_(pa.int32())), table)

    many = pa.array([[0, 1] * 500] * 2000, pa.list_(pa.int32()))
    start = time.process_time()
    bpe.joined(many, table)
    middle = time.process_time()
    many.to_pylist()
    assert middle - start < time.process_time() - middle


@pytest.mark.parametrize("piece", ["a" * 300, "ab" * 400, "é漢" * 90, " " * 99, "thation" * 30])
def test_long_pieces_merge_alike(piece):
    ranks = bpe.read_ranks(bpe.ranks_path())
    encoder = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    assert bpe.merge(piece.encode(), ranks) == encoder.encode_ordinary(piece)


def test_measures_of_whole_texts(docs, texts):
    for r in quality.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words = plain.WORD.findall(text)
        lines = [x for x in text.split("\n") if plain.WORD.search(x)]
        repeated = plain.repeated_words(words)
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))


def test_the_order_of_rules_does_not_change_what_stays(docs):
    from pyspark.sql import functions as F

    m = quality.measures(F.col("text"))
    rules = quality.base_rules(m) | quality.text_rules(m)
    results = [{r.doc_id for r in docs.where(quality.passes(rules, order)).collect()} for order in (list(rules), list(rules)[::-1])]
    assert results[0] == results[1] == {r.doc_id for r in quality.keep_good(docs).collect()}
    assert quality.keep_good(docs.limit(0)).count() == 0


# Made up for this test: texts that hold the template's own control strings.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "<\\s> and <\\\\/s>\n"),
    (2, 0, "od%d\n<s>", None),
    (2, None, None, "é</s"),
    (3, 0, "assistant", ""),
    (None, 0, "user", "x"),
    (4, 0, "assistant", "same"),
    (4, 0, "assistant", "same"),
]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        spoken = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(spoken.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_benchmark_passages_with_a_changed_word_are_found(spark):
    item = [f"word{i}" for i in range(40)]
    changed = [w if i % 12 != 5 else "other" for i, w in enumerate(item)]
    filler = [f"text{i}" for i in range(30)]
    rows = [
        (1, " ".join(filler + item + filler)),
        (2, " ".join(filler + changed).upper().replace(" ", ", ")),
        (3, " ".join(filler)),
        (4, " ".join(item[:6] + filler)),
        (5, None),
        (6, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (8, "word1 word2"), (7, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.overlaps(docs, items).collect()} == {(1, 9), (2, 9)}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {3, 4, 5, 6}
    assert decontamination.overlaps(docs, items.limit(0)).count() == 0


def test_any_two_changed_words_of_a_short_passage_are_skipped(spark):
    item = [f"item{k}" for k in range(15)]
    docs = []
    for changed in combinations(range(decontamination.COMPARED), decontamination.COMPARED - decontamination.EQUAL):
        passage = [f"new{k}" if k in changed else item[k + 1] for k in range(decontamination.COMPARED)]
        docs.append((len(docs), " ".join(["before", *passage, "after"])))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.equal) for r in found} == {(i, 1, decontamination.EQUAL) for i, _ in docs}


def test_short_items_and_scripts_without_spaces(spark):
    items = [
        (1, "What colour has the sky today?"),
        (2, "日本の首都はどこですか"),
        (3, "長い質問の例として富士山の高さは何メートルですか"),
        (4, "two words"),
        (5, "กรุงเทพ"),
        (6, "what colour is it"),
    ]
    rows = [
        (1, "He asked: what COLOUR has the sky today"),
        (2, "what colour has the sea today"),
        (3, "問い:日本の首都はどこですか。答え:東京"),
        (4, "日本の昔の首都はどこですか"),
        (5, "さて長い質問の例として富士山の広さは何メートルですかと聞いた"),
        (6, "only two words here"),
        (7, "กรุงเทพ"),
        (8, " ".join(["what colour is it"] * 500 + [f"w{i}" for i in range(20_000)])),
        (9, "what colour"),
    ]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, hash string, place int")
    benchmark = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string")
    got = {(r.doc_id, r.item_id) for r in decontamination.overlaps(docs, benchmark).collect()}
    assert got == {(1, 1), (3, 2), (5, 3), (7, 5), (8, 6)}
    left = decontamination.remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 4, 6, 9}


def test_held_out_languages(spark, small_dir):
    from dimsmith.llm import jobs

    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    held_out = [r for r in jobs.identified_languages(spark, small_dir).collect() if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held_out) >= 0.97 * len(held_out) > 20


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "12 !?", None), (4, None, "en"), (5, "und der hund", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in langid.identify(docs, *langid.train(docs)).collect()}
    assert (got[3].lang_pred, got[4].lang_pred, got[3].score) == ("und", "und", 0.0)
    assert {r.lang_pred for r in langid.identify(docs, *langid.train(docs.limit(0))).collect()} == {"und"}


def test_pieces_are_cut_alike_in_every_script(spark):
    ranks = bpe.read_ranks(bpe.ranks_path())
    encoder = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["a  b 　c", "it's 12½ ١x  \n\n y ", "漢字かな 한국어", "é 😀😀 \x1c\x1d​.", "\x85  _'ll", "<|endoftext|> $$$"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.text: r.token_ids for r in bpe.encode(rows, ranks).collect()} == {t: encoder.encode_ordinary(t) for t in texts}
