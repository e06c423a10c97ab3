"""The Merkle manifest against a tree built whole, in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from debitflow.llm import merkle

ROWS = "doc_id long, source string, lang string, n_chars long, text string, n_chars_there long, tree int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, n_chars: int | None) -> str:
    values = (row[0], row[1], row[2], n_chars, row[4])
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root and, for each node, the siblings before and after it on every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            start = i - i % merkle.WIDTH
            way.append((nodes[start:i], nodes[i + 1 : start + merkle.WIDTH]))
        nodes = [sha(*nodes[i : i + merkle.WIDTH]) for i in range(0, len(nodes), merkle.WIDTH)]
        at = [i // merkle.WIDTH for i in at]
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[3]))):
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: proofs([leaf(r, r[3]) for r in trees[lang]]) for lang in langs}
    root, above = proofs([built[lang][0] for lang in langs])
    result = []
    for lang, lang_way in zip(langs, above, strict=True):
        subroot, ways = built[lang]
        for row, way in zip(trees[lang], ways, strict=True):
            folded = leaf(row, row[5])
            for before, after in way + lang_way:
                folded = sha(*before, folded, *after)
            proof = sha(*(s for before, after in way + lang_way for s in before + after))
            result.append((row[0], leaf(row, row[3]), subroot, root, proof, folded, folded == root))
    return sorted(result, key=str)


@pytest.mark.parametrize(("width", "levels"), [(2, 12), (2, 2), (3, 1)])
def test_manifest_equals_whole_tree(make_docs, monkeypatch, width, levels):
    monkeypatch.setattr(merkle, "WIDTH", width)
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i, "s", ("en", "de", "é", "zh", None)[i % 7 % 5], i, f"text {i}", i + (i % 3 == 0), 1) for i in range(45)]
    rows += [(None, None, None, None, None, None, None), (None, "", "xx", 3, "", 4, 2), (50, "s", "en", 9, "é " * 50_000, 9, 2)]
    rows += [rows[3], rows[3]]  # repeated rows are leaves of their own
    found = merkle.merkle_manifest(make_docs(rows, ROWS), received={"n_chars": "n_chars_there"}).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)
    assert {r.verified for r in found} == {True, False}


def test_unchanged_and_empty_tables(make_docs):
    rows = [(1, "s", "en", 4, "text", 0, 1)]
    (one,) = merkle.merkle_manifest(make_docs(rows, ROWS)).collect()
    assert one.verified and one.leaf == one.subroot == one.root == one.folded_root
    assert merkle.merkle_manifest(make_docs([], ROWS)).count() == 0
