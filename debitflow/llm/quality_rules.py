"""Quality rules: reject documents whose rule statistics are anomalous.

Every whole text is measured once: words, characters in words, symbols,
repeated lines and repeated three-word windows. Two fixed rules reject short
and highly repetitive texts. The others are judged by an isolation forest on
the statistics as shares, so that long documents are not unusual for their
length. The forest and its threshold are learned from labelled documents:
the threshold separates good from bad ones best among those that reject at
most a given share of the good ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.llm.isolation import IsolationForest
from debitflow.llm.rows import read_corpus_table
from debitflow.llm.words import run_hashes

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def text_statistics(data: bytes) -> tuple[int, ...]:
    """The values of STATISTICS for one UTF-8 text.

    n_repeat_words counts the words covered by a three-word window that
    occurs at least twice, its first occurrence included.
    """
    n_words, windows = run_hashes(data, 3)
    without_spaces = data.translate(None, SPACES)
    characters = np.frombuffer(without_spaces, np.uint8)
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    repeat_words = 0
    if n_words > 3:
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        covered = np.zeros(n_words, bool)
        starts = np.concatenate((order[1:][same], order[:-1][same]))
        for offset in range(3):
            covered[starts + offset] = True
        repeat_words = int(covered.sum())
    return (
        n_words,
        int(np.count_nonzero((characters & 0xC0) != 0x80)),
        len(without_spaces) - len(without_spaces.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeat_words,
        len(lines),
    )


def _measure(batch: pa.RecordBatch) -> np.ndarray:
    """One row of STATISTICS for each document of the batch; NULL counts as empty."""
    texts = batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())
    rows = [text_statistics(text.as_py() or b"") for text in texts]
    return np.array(rows, np.int64).reshape(-1, len(STATISTICS))


def _base_failed(stats: np.ndarray) -> np.ndarray:
    n_words, repeat_words = stats[:, 0], stats[:, 4]
    return (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * n_words)


def _shares(stats: np.ndarray) -> np.ndarray:
    """Characters, symbols and repeated words per word, repeated lines per line."""
    n_words, word_chars, symbols, dup_lines, repeat_words, lines = stats.T
    per = np.maximum(np.stack([n_words, n_words, lines, n_words]), 1)
    return (np.stack([word_chars, symbols, dup_lines, repeat_words]) / per).T


@dataclass
class QualityModel:
    """A forest and the anomaly above which a document is rejected."""

    forest: IsolationForest | None
    threshold: float = 1.0

    def keeps(self, stats: np.ndarray) -> np.ndarray:
        passed = ~_base_failed(stats)
        if self.forest is not None and len(stats):
            passed &= self.forest.score(_shares(stats)) <= self.threshold
        return passed


def _threshold(scores: np.ndarray, good: np.ndarray, max_good_loss: float) -> float:
    """The cut with the best separation that rejects at most that share of good rows."""
    cuts = np.unique(scores)
    cuts = (cuts + np.append(cuts[1:], cuts[-1])) / 2
    good_loss = 1 - np.searchsorted(np.sort(scores[good]), cuts, "right") / max(good.sum(), 1)
    caught = 1 - np.searchsorted(np.sort(scores[~good]), cuts, "right") / max((~good).sum(), 1)
    gain = np.where(good_loss <= max_good_loss, caught - good_loss, -1.0)
    return float(cuts[np.argmax(gain)])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 8192,
    trees: int = 200,
    sample_size: int = 256,
    max_good_loss: float = 0.01,
    seed: int = 7,
) -> QualityModel:
    """Learn the forest and its threshold from documents labelled 1 (good) or 0.

    At most `max_labelled` labels are used, chosen by a hash of their id, so
    the rows brought to the driver are bounded. Labels that are NULL are
    ignored. Without both kinds of labels only the fixed rules apply.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_labelled)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array(column) for column in _measure(batch).T]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("quality")], names=[*STATISTICS, "quality"])

    schema = ", ".join(f"{name} long" for name in STATISTICS) + ", quality int"
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen.select("doc_id", F.col("quality").cast("int"))), "doc_id")
        .mapInArrow(measure, schema)
        .toPandas()
        .sort_values([*STATISTICS, "quality"])
    )
    stats, good = labelled[list(STATISTICS)].to_numpy(np.int64), labelled["quality"].to_numpy() == 1
    judged = ~_base_failed(stats)
    shares, good = _shares(stats[judged]), good[judged]
    if not good.any() or good.all():
        return QualityModel(None)
    forest = IsolationForest.fit(shares, good, trees, sample_size, seed)
    return QualityModel(forest, _threshold(forest.score(shares), good, max_good_loss))


def quality_verdicts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The statistics and the verdict for every document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = _measure(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(column) for column in stats[:, :5].T),
                    pa.array(_base_failed(stats)),
                    pa.array(model.keeps(stats)),
                ],
                names=["doc_id", *STATISTICS[:5], "base_failed", "kept"],
            )

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS[:5])
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(judge, f"{schema}, base_failed boolean, kept boolean")


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that pass, with all their columns; nothing is shuffled."""
    return docs.mapInArrow(_filter_by(model), docs.schema)


def _filter_by(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.keeps(_measure(batch))))

    return keep


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: word, symbol and repetition counts, and whether it is kept.

    A NULL or empty text has no words and fails the fixed rules. Repeated rows
    get equal verdicts. Ties at the threshold are kept.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality_verdicts(docs, fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels")))
