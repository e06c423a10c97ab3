"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one valid last token: the one with
which the encoding of that prefix ends. It is found from the last tokens of
shorter prefixes, because a token may follow another only if merging would
never have crossed the border between them. Appended bytes therefore leave all
stored tokens valid, and an edit needs new ones only from its place until the
tokens agree with the old ones again.
"""

from __future__ import annotations

import base64
import os
import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.llm.rows import free_name, read_corpus_table

#: Pieces of a text that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded words and token pairs that a worker remembers; memory, not results, depends on it.
REMEMBERED = 300_000
#: Rows encoded before they are passed on.
SLICE_ROWS = 500
NEVER = sys.maxsize


class BytePairEncoder:
    """Tokens are byte strings with a rank (their id); lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._edges: dict[int, tuple[list, list] | None] = {}
        self._follows: dict[int, bool] = {}
        self._prefixes: dict[bytes, list[int]] = {}

    def _merge_edges(self, rank: int) -> tuple[list, list] | None:
        """The parts at the right and the left edge of a token while it is merged.

        Each is (part, rank at which it formed, rank at which it is absorbed),
        latest first. None if merging its bytes never gives the whole token.
        """
        if rank not in self._edges:
            token = self.token[rank]
            parts = [token[i : i + 1] for i in range(len(token))]
            left, right = [(parts[0], -1)], [(parts[-1], -1)]
            while len(parts) > 1:
                ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
                lowest = min(ranks)
                if lowest == NEVER:
                    break
                at = ranks.index(lowest)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    left.append((parts[0], lowest))
                if at == len(parts) - 1:
                    right.append((parts[-1], lowest))
            self._edges[rank] = (_with_ends(right), _with_ends(left)) if len(parts) == 1 else None
        return self._edges[rank]

    def _may_follow(self, first: int, second: int) -> bool:
        """Whether encoding the two tokens' bytes together gives just these tokens.

        The edges are walked back in time from the finished tokens. `first` is
        negative at the start of a text, where only the token itself counts.
        """
        after = self._merge_edges(second)
        if first < 0 or after is None:
            return after is not None
        rights, lefts = self._merge_edges(first)[0], after[1]
        i = j = 0
        while True:
            (a, a_formed, a_absorbed), (b, b_formed, b_absorbed) = rights[i], lefts[j]
            # Of equal ranks the leftmost pair merges first: a with what precedes it, then a with b.
            crossing = self.ranks.get(a + b, NEVER)
            if crossing < a_absorbed and crossing <= b_absorbed:
                return False
            if a_formed > b_formed:
                i += 1
            elif b_formed >= 0:
                j += 1
            else:
                return True

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The rank of the last token of each prefix; those in `known` are taken as they are."""
        last = list(known or ())
        ranks, lengths, follows = self.ranks, self.lengths, self._follows
        for end in range(len(last) + 1, len(data) + 1):
            # One token is valid. It is most often the last one with a byte more, or that byte alone.
            start, others = end - 1 - lengths[last[-1]] if last else 0, None
            while True:
                rank = ranks.get(data[start:end])
                if rank is not None:
                    pair = (last[start - 1] if start else -1) << 32 | rank
                    valid = follows.get(pair)
                    if valid is None:
                        if len(follows) >= REMEMBERED:
                            follows.clear()
                        valid = follows[pair] = self._may_follow(pair >> 32, rank)
                    if valid:
                        last.append(rank)
                        break
                if others is None:
                    start, others = end - 1, iter(range(end - 2, -1, -1))
                else:
                    start = next(others)
        return last

    def replace(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Put `new` in place of data[start:end]; returns the bytes and their last tokens.

        Prefixes before the edit keep theirs. After it, once the last tokens of
        as many prefixes as the longest token has bytes agree with the old
        ones, all later ones agree too.
        """
        edited, moved = data[:start] + new + data[end:], len(new) - (end - start)
        result, agreed = last[:start], start + len(new)
        while len(result) < len(edited):
            result = self.last_tokens(edited[: len(result) + self.longest], result)
            while agreed < len(result) and result[agreed:] != last[agreed - moved : len(result) - moved]:
                agreed += 1
            if len(result) - agreed >= self.longest:
                return edited, result + last[len(result) - moved :]
        return edited, result

    def encode(self, data: bytes) -> list[int]:
        """The ranks of the tokens. Words that begin alike share the work for what they share."""
        if data in self.ranks:
            return [self.ranks[data]]
        known = None
        for cut in range(min(len(data) - 1, 32) & ~3, 0, -4):
            if known := self._prefixes.get(data[:cut]):
                break
        last = self.last_tokens(data, known)
        if len(self._prefixes) >= REMEMBERED:
            self._prefixes.clear()
        for cut in range(4 + (len(known) if known else 0), min(len(data), 33), 4):
            self._prefixes[data[:cut]] = last[:cut]
        found, end = [], len(data)
        while end:
            found.append(last[end - 1])
            end -= self.lengths[found[-1]]
        return found[::-1]


def _with_ends(edge: list[tuple[bytes, int]]) -> list[tuple[bytes, int, int]]:
    absorbed = [formed for _, formed in edge[1:]] + [NEVER]
    return [(part, formed, end) for (part, formed), end in zip(edge, absorbed, strict=True)][::-1]


class TextEncoder:
    """Encodes texts to packed 32-bit ids, remembering the words it has seen."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.encoder = BytePairEncoder(ranks)
        self.tokens_by_id = np.full(max(ranks.values()) + 1, b"", object)
        self.tokens_by_id[list(ranks.values())] = list(ranks)
        self.split = regex.compile(split)
        self.space_run = regex.compile(r"\s\s|^\s|\s$")
        self.words = _Remembered(lambda word: self._pieces(" " + word))
        self.pieces = _Remembered(self._piece)

    def _piece(self, piece: str) -> bytes:
        ids = self.encoder.encode(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers.

        A space that stands alone always starts a new piece, so a text without
        runs of white space is encoded word by word.
        """
        if self.space_run.search(text):
            return self._pieces(text)
        first, *others = text.split(" ")
        return self._pieces(first) + b"".join(map(self.words.__getitem__, others))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.tokens_by_id[np.frombuffer(ids, "<u4")])


class _Remembered(dict):
    """Computes missing values; forgets all of them when there are too many."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self.compute(key)
        if len(key) <= 64:
            self[key] = value
        return value


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenise(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """Add the columns n_tokens, token_ids (packed, 32 bits each) and, if asked, decoded (bytes)."""
    names = [free_name(docs, name) for name in ("n_tokens", "token_ids", "decoded")[: 2 + decode]]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, a few megabytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        for batch in (whole.slice(at, SLICE_ROWS) for whole in batches for at in range(0, whole.num_rows, SLICE_ROWS)):
            texts = batch.column(batch.schema.get_field_index("text"))
            ids = [encoder.encode(text.as_py() or "") for text in texts]
            new = [
                pa.array([len(one) // 4 for one in ids], pa.int64()),
                pa.array(ids, pa.binary()),
            ]
            if decode:
                new.append(pa.array(map(encoder.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *names])

    added = [T.StructField(name, T.BinaryType() if at else T.LongType()) for at, name in enumerate(names)]
    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, *added]))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """For every row: doc_id, n_tokens and the SHA-256 of its ids and of the decoded text.

    A NULL or empty text has no tokens.
    """
    return tokenise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ranks, decode=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def byte_bpe_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(read_corpus_table(spark, data_dir, "documents"), ranks)
