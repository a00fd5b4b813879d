"""Byte-level BPE: texts to token ids and back, as the ranks of a vocabulary
define them.

A text is cut by the split pattern. Each distinct piece is a byte array over
which ranked merges are folded, lowest rank first, until no adjacent pair has
a rank; a task keeps what it has worked out, as most pieces come back often.
Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are cut before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for Spark, where \s only stands for ASCII white space.
SPACES = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPARK_PATTERN = PATTERN.replace(r"\S", f"[^{SPACES}]").replace(r"[^\s", f"[^{SPACES}").replace(r"\s", f"[{SPACES}]")
#: Pieces a Python worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Pieces of more bytes are merged through a heap.
LONG_PIECE = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of base64 and rank by line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def ranks_path(folder: str | None = None) -> str:
    """The default rank file in ``folder``, or in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    none = len(ranks) + 1
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges in n log n steps: a heap of (rank, place) over parts
    linked by where each one ends."""
    n = len(piece)
    ends, starts = list(range(1, n + 1)), list(range(-1, n))  # by start: its end; by end: the start of the part before

    def rank(i: int) -> int | None:
        return ranks.get(piece[i : ends[ends[i]]]) if ends[i] < n else None

    heap = [(r, i) for i in range(n) if (r := rank(i)) is not None]
    heapq.heapify(heap)
    while heap:
        r, i = heapq.heappop(heap)
        if ends[i] < 0 or rank(i) != r:
            continue
        gone = ends[i]
        ends[i], ends[gone] = ends[gone], -1
        if ends[i] < n:
            starts[ends[i]] = i
        for j in (starts[i], i):
            if j >= 0 and (r := rank(j)) is not None:
                heapq.heappush(heap, (r, j))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids", remembered: int = REMEMBERED) -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids`` (which
    replaces one of that name). A NULL or empty text has no ids. Strings of
    special tokens are ordinary text. Each Python worker keeps the ids of up to
    ``remembered`` pieces, which takes about 250 bytes for each."""
    # Beside the ranks, what each Python worker already knows.
    shared = docs.sparkSession.sparkContext.broadcast((ranks, {}))

    @F.arrow_udf("array<int>")
    def encoded(rows: pa.Array) -> pa.Array:
        table, known = shared.value
        pieces = rows.flatten().dictionary_encode()
        merged = []
        for piece in pieces.dictionary.to_pylist():
            found = known.get(piece)
            if found is None:
                if len(known) >= remembered:
                    known.clear()
                found = merge(piece.encode(), table)
                if len(piece) <= LONG_PIECE:
                    known[piece] = found
            merged.append(found)
        ids = pa.array(merged, pa.list_(pa.int32())).take(pieces.indices)
        # A text ends where its last piece ends.
        ends = np.concatenate(([0], np.cumsum(rows.value_lengths().to_numpy())))
        ends = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy())))[ends]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.flatten())

    cut = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPARK_PATTERN), F.lit(0))
    return docs.withColumn(ids, encoded(cut))


def joined(rows: pa.Array, table: pa.Array) -> pa.Array:
    """For each list of ids, the bytes of its tokens, which ``table`` holds by id."""
    tokens = table.take(rows.flatten())
    if tokens.null_count:
        raise ValueError("ids without a token")
    ends = np.concatenate(([0], np.cumsum(rows.value_lengths().fill_null(0).to_numpy())))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), b"")


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that the ids stand for in column ``data``
    (which replaces one of that name); NULL ids give no bytes."""
    by_id = {rank: token for token, rank in ranks.items()}
    table = pa.array([by_id.get(i) for i in range(max(by_id, default=-1) + 1)], pa.binary())
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        return joined(rows, shared.value)

    return tokens.withColumn(data, decoded(ids))


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """For each document: number of tokens, SHA-256 of its ids in decimal with
    one space between, and SHA-256 of the bytes decoded from them."""
    ranks = read_ranks(ranks_file)
    rows = decode(encode(docs.select("doc_id", "text"), ranks), ranks)
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
