"""Quality statistics, the source mix and sharding."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from plain import prose, word_list

from debitflow.llm import language_id, quality_rules
from debitflow.llm.mixing import mix, take_mix
from debitflow.llm.sharding import assign_shards, document_shards, lookup_table, write_shards


def statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = word_list(text), [line for line in text.split("\n") if word_list(line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(covered),
    )


def labelled_rows(count: int, seed: int):
    """Invented prose (good) and the same with symbols after most words (bad)."""
    draw, docs, labels = random.Random(seed), [], []
    for i in range(count):
        bad = i % 8 == 0
        words = prose(seed + i, draw.randint(60, 300)).split()
        text = " ".join(w + draw.choice(["***", "$$$", ""]) if bad else w for w in words)
        docs.append((i, text, "en", "a"))
        labels.append((i, 0 if bad else 1, 0))
    return docs, labels


def test_quality_statistics(make_docs, odd_rows):
    rows = odd_rows + [(30, "a b c d a b c\na b c d a b c\nx & y\n\n", None, None), (31, "same " * 60, None, None)]
    found = quality_rules.quality_verdicts(make_docs(rows), quality_rules.QualityModel(None)).collect()
    expected = []
    for row in rows:
        stats = statistics(row[1])
        failed = stats[0] < 50 or 100 * stats[4] > 50 * stats[0]
        expected.append((row[0], *stats, failed, not failed))
    assert Counter(map(tuple, found)) == Counter(expected)


def test_forest_rejects_junk_it_has_not_seen(spark, make_docs):
    docs, labels = labelled_rows(600, 1)
    model = quality_rules.fit_quality_model(make_docs(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    unseen, truth = labelled_rows(400, 5000)
    kept = {r.doc_id for r in quality_rules.keep_good_documents(make_docs(unseen), model).collect()}
    good = {i for i, quality, _ in truth if quality}
    assert len(good - kept) <= 0.03 * len(good)
    assert len(kept - good) <= 0.03 * (len(truth) - len(good))


def water_levels(sizes: list[int], weights: list[float], total: float, epochs: float) -> list[float]:
    held: set[int] = set()
    while True:
        rest = total - sum(epochs * sizes[i] for i in held)
        free = sum(w for i, w in enumerate(weights) if i not in held)
        targets = [epochs * s if i in held else rest * w / free for i, (s, w) in enumerate(zip(sizes, weights, strict=True))]
        above = {i for i, t in enumerate(targets) if t > epochs * sizes[i]} - held
        if not above:
            return targets
        held |= above


def test_mix_reaches_its_targets(make_docs):
    draw, rows = random.Random(3), []
    for source, count in (("a", 400), ("b", 60), ("z", 30), ("é", 150), (None, 90)):
        rows += [(len(rows) + i, prose(i, draw.randint(1, 200)), "en", source) for i in range(count)]
    found = mix(make_docs(rows), (3, 1, 2), 1.5).collect()
    sizes = {s: sum(len(word_list(r[1])) for r in rows if r[3] == s) for s in ("a", "b", "z", "é", None)}
    targets = dict(zip(sizes, water_levels(list(sizes.values()), [3, 1, 2, 3, 1], 1.5 * sum(sizes.values()), 2), strict=True))
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(targets[source])
        assert max(r.copies for r in own) <= 2
        assert sum(r.size * r.copies for r in own) == pytest.approx(targets[source], abs=10)
    again = mix(make_docs(rows).repartition(7), (3, 1, 2), 1.5).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in found}
    taken = Counter(r.doc_id for r in take_mix(make_docs(rows), (3, 1, 2), 1.5).collect())
    assert taken == Counter({r.doc_id: r.copies for r in found if r.copies})


def test_mix_of_odd_rows(make_docs, odd_rows):
    named = make_docs([(*row, 7) for row in odd_rows], "doc_id long, text string, lang string, source string, SIZE int")
    found = mix(named, (3, 1, 2), 1.5)
    assert found.columns == ["doc_id", "text", "lang", "source", "SIZE", "_size", "source_size", "target", "copies"]
    assert found.count() == len(odd_rows)
    assert mix(make_docs([]), (1,), 1.0).count() == 0


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(50)]
    owners = lookup_table(names)
    assert np.ptp(np.bincount(owners)) <= 1
    fewer = lookup_table(names[:-1])
    stay = owners != 49
    assert (fewer[stay] == owners[stay]).mean() > 0.95
    with pytest.raises(ValueError):
        lookup_table([])


def test_every_row_gets_a_shard(make_docs, odd_rows):
    found = assign_shards(make_docs(odd_rows), ["x", "y", "z"]).collect()
    assert len(found) == len(odd_rows)
    assert len({(r.doc_id, r.shard) for r in found}) == len({r.doc_id for r in found})


def test_shards_hold_whole_documents(spark, make_docs, odd_rows, sf0001, scratch):
    docs = make_docs(odd_rows)
    for number, rows in enumerate((docs, docs.limit(0))):
        stored = write_shards(rows, ["01", "02", "03"], f"{scratch}/{number}")
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, assign_shards(rows, ["01", "02", "03"]).collect()))
    placed = document_shards(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    files = placed.inputFiles()
    assert all("/shard=shard-" in file for file in files)
    assert Counter(map(tuple, spark.read.parquet(*files).select(documents.columns).collect())) == Counter(map(tuple, documents.collect()))
    assert placed.count() == documents.count()


def test_number_signs_are_no_letters():
    assert [language_id.ngrams_present(text) is None for text in ("½ ²", "٣ Ⅷ ①", "", None, "½ a", "ж")] == [True] * 4 + [False] * 2
