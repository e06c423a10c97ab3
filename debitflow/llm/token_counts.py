"""Count word pieces in linear time, without building them.

A word is cut greedily: each piece is the longest one in the vocabulary that
fits. The vocabulary is a trie. Where a word leaves it, a failure link leads to
the node at which matching goes on, and a number stored with it says how many
pieces are complete by then. Each character is therefore looked at once, plus
one step per link.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.llm.rows import read_corpus_table

#: Stands before the first character of a word in vocabulary and text.
WORD_START = "▁"
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED = 500_000
ROOT, NOWHERE = 0, -1


class PieceCounter(dict):
    """Maps a word to its number of pieces, or to 0 if it can't be cut.

    Words are remembered as they come; `REMEMBERED` bounds the memory.
    """

    def __init__(self, pieces: list[str]) -> None:
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        complete = set()
        for piece in pieces:
            node = ROOT
            for character in piece:
                if character not in self.children[node]:
                    self.children[node][character] = len(self.children)
                    self.children.append({})
                node = self.children[node][character]
            complete.add(node)
        self.link, self.popped = [NOWHERE] * len(self.children), [0] * len(self.children)
        waiting = deque([ROOT])
        while waiting:
            parent = waiting.popleft()
            for character, node in self.children[parent].items():
                waiting.append(node)
                if node in complete:  # the longest piece so far is all there is to cut off
                    self.link[node], self.popped[node] = ROOT, 1
                    continue
                target, count = self.link[parent], self.popped[parent]
                while target != NOWHERE and character not in self.children[target]:
                    count += self.popped[target]
                    target = self.link[target]
                if target != NOWHERE:
                    self.link[node], self.popped[node] = self.children[target][character], count

    def count(self, word: str) -> int:
        node, count = ROOT, 0
        for character in WORD_START + word:
            while character not in self.children[node]:
                count += self.popped[node]
                node = self.link[node]
                if node == NOWHERE:
                    return 0
            node = self.children[node][character]
        while node != ROOT:
            count += self.popped[node]
            node = self.link[node]
            if node == NOWHERE:
                return 0
        return count

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self.count(word)
        if len(word) <= 64:
            self[word] = count
        return count

    def tables(self) -> tuple[list[dict[str, int]], list[int], list[int]]:
        """The automaton as plain lists, which workers can read without this package."""
        return self.children, self.link, self.popped

    @classmethod
    def from_tables(cls, tables: tuple[list[dict[str, int]], list[int], list[int]]) -> PieceCounter:
        counter = cls([])
        counter.children, counter.link, counter.popped = tables
        return counter


def read_pieces(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """doc_id, n_words, n_tokens and n_unknown for every row.

    Words are separated by white space. A word that can't be cut into pieces is
    one unknown token. A NULL or empty text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces).tables())  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter.from_tables(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                counts = [counter[word] for word in (text.as_py() or "").split()]
                unknown = counts.count(0)
                rows.append((len(counts), sum(counts) + unknown, unknown))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in columns)],
                names=["doc_id", "n_words", "n_tokens", "n_unknown"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the word pieces of every document."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), pieces)
