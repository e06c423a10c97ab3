"""Exact, near-duplicate and line deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from plain import prose, word_list

from debitflow.llm import ngram_join
from debitflow.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from debitflow.llm.overlap_search import linked_sets


def run_set(text: str | None, size: int = 5) -> frozenset:
    words = word_list((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def similar(a: frozenset, b: frozenset, percent: int = 75) -> bool:
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def expected_components(rows) -> Counter:
    sets, part = [run_set(row[1]) for row in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similar(sets[i], sets[j]) and part[i] != part[j]:
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    smallest = {}
    for p, row in zip(part, rows, strict=True):
        if row[0] is not None:
            smallest[p] = min(row[0], smallest.get(p, row[0]))
    return Counter((row[0], len(s), smallest.get(p)) for row, s, p in zip(rows, sets, part, strict=True))


def edited_copies(count: int, words: int, seed: int) -> list[str]:
    """Copies of one text with more and more words replaced."""
    draw, copies = random.Random(seed), []
    for edits in range(count):
        text = prose(seed, words).split()
        for _ in range(edits // 2):
            text[draw.randrange(words)] = f"e{draw.randrange(10**6)}"
        copies.append(" ".join(text))
    return copies


def near_copy_rows() -> list[tuple]:
    passage = prose(77, 60)
    texts = edited_copies(25, 150, 3) + edited_copies(12, 20, 4) + edited_copies(12, 7, 5)
    texts += [f"{prose(100 + i, 80)} {passage}" for i in range(30)]  # share a passage, nothing else
    texts += [text.upper() for text in texts[:3]]
    random.Random(9).shuffle(texts)
    return [(i, text, "en", "a") for i, text in enumerate(texts)]


def test_near_duplicates_equal_brute_force(make_docs, odd_rows):
    for rows in (near_copy_rows(), odd_rows):
        found = ngram_join.similar_documents(make_docs(rows)).select("doc_id", "n_shingles", "component_id").collect()
        assert Counter(map(tuple, found)) == expected_components(rows)


def test_large_groups_are_searched_in_blocks(make_docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_RUNS", 500)
    rows = near_copy_rows()
    found = ngram_join.similar_documents(make_docs(rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected_components(rows)


def test_long_texts_are_linked_with_copies_cut_short(make_docs):
    texts = []
    for seed in (291, 374, 962, 2537):  # the smallest hashes of these texts fall mostly into the part cut off
        text = prose(seed, 1000)
        texts += [text, " ".join(text.split()[:752])]
    rows = [(i, text, "en", "a") for i, text in enumerate(texts)]
    found = ngram_join.similar_documents(make_docs(rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected_components(rows)
    assert len({row.component_id for row in found}) == 4


def test_sketches_of_similar_sets_are_near_whatever_their_sizes():
    draw = np.random.default_rng(5)
    for size in (8, 100, 3000):
        distances = []
        for _ in range(200):
            members = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
            part = np.sort(draw.permutation(members)[: 3 * size // 4])
            distances.append(int(np.bitwise_count((ngram_join._sketch(members) ^ ngram_join._sketch(part)).view(np.uint64)).sum()))
        assert 30 < np.mean(distances) < 34  # an eighth of 256 bits
        assert max(distances) < 64 < ngram_join._near_bits(75)


def test_one_near_copy_of_each_group_stays(make_docs, odd_rows):
    rows = near_copy_rows()
    kept = ngram_join.drop_near_duplicates(make_docs(rows)).collect()
    assert sorted(r.doc_id for r in kept) == sorted({c for _, _, c in expected_components(rows)})
    odd = ngram_join.drop_near_duplicates(make_docs(odd_rows))
    assert odd.columns == ["doc_id", "text", "lang", "source"]
    assert [r.doc_id for r in odd.collect() if run_set(r.text) == run_set(odd_rows[0][1])] == [1]


def test_overlap_search_finds_all_links():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 60, draw.integers(1, 40))).astype(np.uint64) for _ in range(150)]
    found = linked_sets(sets, 60)
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if similar(frozenset(a), frozenset(b), 60):
                part = [part[j] if p == part[i] else p for p in part]
    assert len(set(zip(found.tolist(), part, strict=True))) == len(set(part)) == len(set(found.tolist()))


def test_exact_duplicates(make_docs, odd_rows):
    rows = odd_rows + [(20 + i, "long " * 3000 + str(i % 2), "en", "a") for i in range(4)]
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "") for row in rows]
    ids = {}
    for row, text in zip(rows, normal, strict=True):
        ids.setdefault(text, []).append(row[0])
    first = {text: min((i for i in group if i is not None), default=None) for text, group in ids.items()}
    found = duplicate_groups(make_docs(rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (row[0], first[text], len(ids[text]), hashlib.sha256(text.encode()).hexdigest()) for row, text in zip(rows, normal, strict=True)
    )
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({r.text_sha256: 1 for r in found})
    kept = drop_exact_duplicates(make_docs(rows)).collect()
    assert Counter(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in kept) == Counter(dict.fromkeys(ids, 1))
