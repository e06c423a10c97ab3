"""Tokenisers against public libraries, archives as a round trip, languages on held-out rows."""

from __future__ import annotations

import hashlib
import os
import pickle
import random

import numpy as np
import pytest
from plain import prose
from pyspark.sql import functions as F

from debitflow.llm import byte_bpe, language_id, token_counts, warc


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


PARTS = ["a", "the", " the", " ", "  ", "\n", "\t", "é", "日本", "23", "'s", "'", "!", "🎉", "==", "\x85", "　", "x" * 40]


def test_byte_bpe_equals_tiktoken(make_docs, odd_rows, ranks):
    import tiktoken

    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    rows = odd_rows + [(100 + i, "".join(draw.choices(PARTS, k=draw.randint(0, 12))), None, None) for i in range(2000)]
    found = sorted(map(tuple, byte_bpe.token_digests(make_docs(rows), ranks).collect()), key=str)
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(plain.encode_ordinary(text or ""), "<u4")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), (text or "").encode())]
        expected.append((doc_id, len(ids), *digests))
    assert found == sorted(expected, key=str)


def test_edits_keep_what_they_do_not_change(ranks):
    encoder, draw = byte_bpe.BytePairEncoder(ranks), random.Random(2)
    data = prose(1, 100).encode()
    last = encoder.last_tokens(data)
    for _ in range(60):
        start = draw.randrange(len(data))
        data, last = encoder.replace(data, last, start, min(len(data), start + draw.randint(0, 9)), draw.choice(PARTS).encode())
        assert last == encoder.last_tokens(data)
    assert encoder.last_tokens(data + b" and more", last) == encoder.last_tokens(data + b" and more")


def greedy(word: str, pieces: set[str]) -> int:
    word, count = token_counts.WORD_START + word, 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 0
        word, count = word[size:], count + 1
    return count


def test_piece_counts_equal_greedy_cutting(make_docs, odd_rows):
    draw = random.Random(3)
    for _ in range(40):
        pieces = {"▁"} | {"".join(draw.choices("▁abc", k=draw.randint(1, 5))) for _ in range(15)}
        counter = token_counts.PieceCounter(sorted(pieces))
        words = ["".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(200)]
        assert [counter[word] for word in words] == [greedy(word, pieces) for word in words]
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    known, found = set(pieces), token_counts.count_tokens(make_docs(odd_rows[:8] + odd_rows[10:]), pieces).collect()
    texts = [(row[1] or "").split() for row in odd_rows[:8] + odd_rows[10:]]
    counts = [[greedy(word, known) for word in words] for words in texts]
    ids = [row[0] for row in odd_rows[:8] + odd_rows[10:]]
    expected = [(doc_id, len(c), sum(max(n, 1) for n in c), c.count(0)) for doc_id, c in zip(ids, counts, strict=True)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_piece_tables_need_no_package(make_docs):
    # Workers without the package must be able to read what is broadcast to them.
    tables = token_counts.PieceCounter(["▁a", "b"]).tables()
    assert b"debitflow" not in pickle.dumps(tables)
    assert token_counts.PieceCounter.from_tables(pickle.loads(pickle.dumps(tables)))["abb"] == 3
    assert token_counts.count_tokens(make_docs([]), ["▁a"]).count() == 0


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    page = "<p>" + "same page " * 200
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 50
    rows = [(i, f"http://h/{i}", page) for i in range(6)] + [(7, None, None), (8, "u", ""), (None, "u", page), (9, "a\r\nb", tricky)]
    rows += [(10, "u", "short")] * 2 + [(5, "http://h/5", page)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), str(tmp_path / "w"))
    captures = warc.assemble_captures(warc.read_archives(spark, str(tmp_path / "w")))
    found = [
        (r.metadata.get("page-id"), r.response.kind, r.metadata.get("refers-to-page"), r.response.payload, r.response.payload_digest)
        for r in captures.where(F.col("request").isNotNull()).collect()
    ]
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == page and page_id != 5
        number = None if page_id is None else str(page_id)
        payload = None if revisit else data
        expected.append((number, "revisit" if revisit else "response", "5" if revisit else None, payload, hashlib.sha1(data).hexdigest()))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_captures_of_other_writers_are_assembled_whole(spark, tmp_path):
    """Records made up for the test: linked in chains, with repeated headers and several of a kind."""
    records = [
        ("response", "a:response", {"WARC-Concurrent-To": "<a:request-1>"}, b"HTTP/1.1 200 OK\r\n\r\nbody"),
        ("request", "a:request-1", {}, b""),
        ("metadata", "a:metadata-1", {"WARC-Concurrent-To": "<a:response>"}, b"n: 1\r\n"),
        ("metadata", "a:metadata-2", {"WARC-Concurrent-To": "<a:request-1>"}, b"n: 2\r\n"),
        # Header names ignore case, so this record names two others.
        ("request", "a:request-2", {"WARC-Concurrent-To": "<a:metadata-2>", "warc-concurrent-to": "<a:elsewhere>"}, b""),
        ("response", "b:response", {}, b"HTTP/1.1 200 OK\r\n\r\nalone"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(warc._record(*record) for record in records))
    found = {r.capture: r for r in warc.assemble_captures(warc.read_archives(spark, str(tmp_path))).collect()}
    assert sorted(found) == ["a:response", "b:response"]
    whole, alone = found["a:response"], found["b:response"]
    assert (whole.request.record_id, whole.response.payload, whole.metadata) == ("a:request-1", b"body", {"n": "1"})
    assert [(r.record_id, r.fields) for r in whole.others] == [("a:metadata-2", {"n": "2"}), ("a:request-2", None)]
    assert (alone.request, alone.response.payload, alone.metadata, alone.others) == (None, b"alone", None, [])


def test_languages_of_held_out_rows(make_docs, odd_rows):
    """Invented words from different letter groups stand for languages."""
    draw, rows = random.Random(4), []
    syllables = {"xx": ["ka", "to", "mi", "ra"], "yy": ["sch", "ung", "ein", "ra"], "zz": ["ção", "lhe", "ou", "mi"]}
    for i in range(900):
        lang = draw.choice(sorted(syllables))
        rows.append((i, " ".join("".join(draw.choices(syllables[lang], k=2)) for _ in range(draw.randint(5, 60))), lang, "a"))
    docs = make_docs(rows)
    model = language_id.fit_language_model(docs, per_language=100, landmarks=60)
    truth = {row[0]: row[2] for row in rows}
    held = [r for r in language_id.identify_language(docs, model).collect() if r.held_out]
    assert len(held) > 150
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    odd = language_id.identify_language(make_docs(odd_rows), model).collect()
    texts = [row[1] or "" for row in odd_rows]
    assert sum(r.lang_pred == "und" for r in odd) == sum(not any(c.isalpha() for c in text) for text in texts)
    assert all(0 <= r.score <= 1 for r in odd)
    assert language_id.fit_language_model(make_docs([])).languages == []
