"""Language identification with string kernels.

A text is the set of its letter n-grams of several lengths (a blended
spectrum, by presence). The kernel of two texts is the size of what they share
over the geometric mean of their sizes. A bounded sample of landmark texts
approximates it (Nystroem), and one ridge regression per language is learned in
that space. As the kernel is linear in the n-grams of the text that is scored,
landmarks and regressions fold into one matrix, and a batch of documents is
scored by one matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.llm.rows import read_corpus_table
from debitflow.llm.words import mix64

UNDETERMINED = "und"
LENGTHS = (1, 2, 3)
BUCKETS = 1 << 14
BLOCK = 1 << 20
BATCH = 256
_OTHER = re.compile(r"[\W\d_]+")


def ngrams_present(text: str | None) -> np.ndarray | None:
    """Which hashed n-grams the letters of a text hold; None without a letter.

    Everything between letters counts as one space.
    """
    text = text or ""
    # Signs such as ½ and ² count as word characters, but do not make a text.
    if not any(map(str.isalpha, text)):
        return None
    present = np.zeros(BUCKETS, bool)
    for start in range(0, len(text), BLOCK):
        letters = _OTHER.sub(" ", text[max(0, start - 2) : start + BLOCK].lower())
        codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        if not (codes != 32).any():
            continue
        rolled = np.zeros(len(codes), np.uint64)
        for length in range(1, max(LENGTHS) + 1):
            rolled = rolled[: len(codes) - length + 1] << np.uint64(21) | codes[length - 1 :]
            if length in LENGTHS:
                present[mix64(rolled + np.uint64(length)) & np.uint64(BUCKETS - 1)] = True
    return present if present.any() else None


@dataclass
class LanguageModel:
    """Weights of each n-gram for each language."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, present: np.ndarray, languages: np.ndarray, landmarks: int, ridge: float, seed: int) -> LanguageModel:
        names = sorted(set(languages))
        if not names:
            return cls([], np.zeros((BUCKETS, 0), np.float32))
        rows = present / np.sqrt(present.sum(axis=1, keepdims=True))
        chosen = np.random.default_rng(seed).permutation(len(rows))[:landmarks]
        values, vectors = np.linalg.eigh(rows[chosen] @ rows[chosen].T)
        strong = values > 1e-6 * values.max()
        to_space = vectors[:, strong] / np.sqrt(values[strong])
        space = rows @ rows[chosen].T @ to_space
        wanted = (languages[:, None] == np.array(names)).astype(float)
        regressions = np.linalg.solve(space.T @ space + ridge * np.eye(space.shape[1]), space.T @ wanted)
        return cls(names, (rows[chosen].T @ to_space @ regressions).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its regression value within 0 to 1."""
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for start in range(0, len(texts), BATCH):
            sets = [(i, ngrams_present(texts[i])) for i in range(start, min(start + BATCH, len(texts)))]
            sets = [(i, present) for i, present in sets if present is not None]
            if not sets or not self.languages:
                continue
            present = np.stack([one for _, one in sets]).astype(np.float32)
            values = present @ self.weights / np.sqrt(present.sum(axis=1, keepdims=True))
            best = values.argmax(axis=1)
            for (i, _), language, row in zip(sets, best, values, strict=True):
                found[i], scores[i] = self.languages[language], min(max(float(row[language]), 0.0), 1.0)
        return found, scores


def held_out() -> Column:
    """A quarter of the documents, chosen by id, that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_language_model(
    docs: DataFrame, per_language: int = 500, landmarks: int = 400, ridge: float = 0.1, seed: int = 5
) -> LanguageModel:
    """Learn from documents with a language that are not held out.

    About `per_language` documents of each language are used, chosen by a hash
    of their id, so the n-gram sets brought to the driver are bounded; whole
    texts never are.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    counts = labelled.groupBy("lang").count()
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngrams_present(text.as_py()) for text in batch.column("text")]
            packed = [None if one is None else np.packbits(one).tobytes() for one in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(packed, pa.binary())], names=["doc_id", "lang", "present"]
            )

    sample = (
        labelled.select("doc_id", "lang", "text")
        .join(F.broadcast(counts), "lang")
        .where(draw * F.col("count") < per_language)
        .select("doc_id", "lang", "text")
        .mapInArrow(measure, "doc_id long, lang string, present binary")
        .where("present is not null")
        .toPandas()
        .sort_values(["doc_id", "lang", "present"])
    )
    bits = np.frombuffer(b"".join(sample["present"]), np.uint8).reshape(len(sample), BUCKETS // 8)
    return LanguageModel.fit(np.unpackbits(bits, axis=1), sample["lang"].to_numpy(str), landmarks, ridge, seed)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row, from its whole text alone."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.string()), pa.array(scores)],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text").mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; `und` where the text has no letter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_language(docs, fit_language_model(docs.withColumn("doc_id", F.col("doc_id").cast("long"))))
