"""The corpus pipeline on made-up documents: what each stage removes, adds and leaves alone."""

from __future__ import annotations

import os

import numpy as np
import pytest
from plain import prose

import corpus_pipeline
from debitflow.llm.byte_bpe import RANK_FILE, read_ranks

DOCS = "doc_id long, text string, lang string, source string, n_chars int, gone string"
CLEAN = 60


def _rows():
    clean = [(i, prose(i, 120 + i), "en", "abc"[i % 3], None, "x") for i in range(CLEAN)]
    copies = [(100 + i, clean[0][1].replace(" ", "  "), "en", None, 1, None) for i in range(4)]
    near = [(200 + i, f"{clean[1][1]} tail{i}", None, "a", 1, None) for i in range(4)]
    junk = [(300 + i, "### $$$ buy now " * 60, "en", "b", 1, None) for i in range(20)]
    odd = [(400, None, None, None, None, None), (401, "", "en", "a", 0, None), (None, prose(999, 150), "en", "c", 1, None), clean[2]]
    return clean, copies, near, junk, odd


@pytest.fixture()
def folder(spark, tmp_path):
    clean, copies, near, junk, odd = _rows()
    spark.createDataFrame(clean + copies + near + junk + odd, DOCS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(row[0], 1, 0) for row in clean[::2]] + [(row[0], 0, 0) for row in junk[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        result = spark.read.parquet(str(tmp_path / name))
        assert result.columns == docs.columns
        docs, ids[name] = result, [row.doc_id for row in result.collect()]
    clean = set(range(CLEAN))
    kept = set(ids["quality_rules"])
    assert not kept & {*range(300, 320), 400, 401} and len(kept & clean) >= 0.9 * CLEAN
    assert not set(ids["exact_dedup"]) & set(range(100, 104)) or 0 not in kept
    assert set(ids["exact_dedup"]) & clean == kept & clean and ids["exact_dedup"].count(2) <= 1
    assert len(set(ids["near_dedup"]) & {1, *range(200, 204)}) == 1
    assert set(ids["near_dedup"]) & clean - {1} == kept & clean - {1}
    assert max(ids["source_mix"].count(doc_id) for doc_id in set(ids["source_mix"])) <= 2


def test_tokens_decode_to_the_texts(spark, folder):
    pieces = {rank: piece for piece, rank in read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).items()}
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    encoded = corpus_pipeline.run(spark, folder)
    (tokens,) = (name for name, kind in encoded.dtypes if kind == "binary")
    rows = encoded.collect()
    assert rows
    for row in rows:
        assert b"".join(pieces[token] for token in np.frombuffer(row[tokens], "<u4").tolist()).decode() == texts[row.doc_id]


def test_no_documents(spark, folder, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "empty/documents.parquet"))
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(str(tmp_path / "empty/labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
