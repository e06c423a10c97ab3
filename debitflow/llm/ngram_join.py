"""Near-duplicate documents: an exact join on the Jaccard similarity of word runs.

Texts are lower-cased (A-Z) and become sets of hashed five-word runs. Two
documents are linked when their sets are similar enough; linked documents
form components. The work grows with the documents and their real copies:

1. Equal sets become one. A set is represented by its smallest members, as
   many as guarantee one in common with every similar set (for long texts the
   64 smallest: similar sets share none of them with a probability below
   4**-64).
2. Inverted lists of these members, spread over all tasks, find sets that may
   be similar: a 256-bit sketch of the complete set travels with each entry, and
   entries of one list are joined only if their sketches are near. Similar sets
   of any two sizes have sketches further apart as rarely as keys collide. Members
   that very many sets have, such as those of passages found everywhere, are
   left out for sets that have enough others.
3. The groups found are searched exactly on the complete sets (see
   `overlap_search`). A group too large for one task is searched block
   against block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import shared_root
from debitflow.llm.components import components
from debitflow.llm.overlap_search import linked_sets
from debitflow.llm.rows import read_corpus_table, remove_rows, text_key
from debitflow.llm.words import mix64, run_hashes

SMALLEST = 64
SKETCH_BITS = 256
#: In a list with this many unlike entries, entries this close stand for each other.
MANY_LEADERS, SAME_BITS = 2048, 20
COMMON_SLOTS = 1 << 16
#: Word runs that one task searches at a time.
BLOCK_RUNS = 4_000_000

#: Each bit of a sketch orders the members in its own way.
_draw = np.random.default_rng(20240702)
_FACTORS = _draw.integers(0, 1 << 31, SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _draw.integers(0, 1 << 32, SKETCH_BITS, dtype=np.uint32)
_PLACES = np.arange(SKETCH_BITS, dtype=np.uint64) << np.uint64(32)


def _run_set(text: bytes | None, words: int) -> np.ndarray:
    return np.unique(run_hashes((text or b"").lower(), words)[1])


def _set_key(members: np.ndarray) -> int:
    """A 64-bit key of a sorted set, mixed with each member's place."""
    if not len(members):
        return 0
    places = np.arange(1, len(members) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(mix64(np.array([np.bitwise_xor.reduce(mix64(members + places))]))[0].view(np.int64))


def _sketch(members: np.ndarray) -> np.ndarray:
    """256 bits, each a hash of the member that comes first in the bit's own order.

    Two sets have the same first member with a probability equal to their Jaccard
    similarity, whatever their sizes; otherwise half of the bits differ.
    """
    first = np.full(SKETCH_BITS, (1 << 32) - 1, np.uint32)
    values = (members >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 128):  # small blocks stay in the processor's cache
        ranks = values[start : start + 128, None] * _FACTORS
        ranks += _OFFSETS
        np.minimum(first, ranks.min(axis=0), out=first)
    return np.packbits((mix64(_PLACES | first) & np.uint64(1)).astype(bool)).view(np.int64)


def _near_bits(percent: int) -> int:
    """The distance that sketches of similar sets exceed with a probability of at most 2**-64."""
    differs = (100 - percent) / 200
    bits, beyond = SKETCH_BITS, 0.0
    while bits > 0:
        beyond += comb(SKETCH_BITS, bits) * differs**bits * (1 - differs) ** (SKETCH_BITS - bits)
        if beyond > 2**-64:
            break
        bits -= 1
    return bits


def _features(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, smallest, sketches = [], [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                members = _run_set(text.as_py(), words)
                needed = len(members) - -(-percent * len(members) // 100) + 1 if len(members) else 0
                sizes.append(len(members))
                keys.append(_set_key(members))
                smallest.append(members[: min(needed, SMALLEST)].view(np.int64))
                sketches.append(_sketch(members))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(smallest, pa.list_(pa.int64())),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_key", "n_runs", "set_key", "smallest", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text").mapInArrow(
        measure,
        "doc_id long, text_key long, n_runs long, set_key long, smallest array<long>, sketch array<long>",
    )


def _common_slots(sets: DataFrame) -> np.ndarray:
    """Which of 65,536 hash slots hold a member that very many sets have.

    The other members fill the slots evenly, so one in common to many sets
    stands out as soon as it exceeds a few times the square root of a slot's
    mean. The counts brought to the driver are one per slot.
    """
    slot = F.col("member").bitwiseAND(COMMON_SLOTS - 1)
    rows = sets.select(F.explode("smallest").alias("member")).groupBy(slot.alias("slot")).count().collect()
    counts = np.zeros(COMMON_SLOTS)
    for row in rows:
        counts[row["slot"]] = row["count"]
    typical = np.median(counts)
    return counts > typical + 8 * np.sqrt(typical + 4) + 32


def _list_entries(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """An entry for each set and member by which it can be found."""
    packed = np.packbits(common)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.unpackbits(packed).astype(bool)
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("smallest")
            members = lists.flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            rare = ~is_common[members & (COMMON_SLOTS - 1)]
            all_of = np.bincount(row, minlength=batch.num_rows)
            rare_of = np.bincount(row[rare], minlength=batch.num_rows)
            # Short texts need all their members, others at least half of them.
            used = rare | ((2 * rare_of < all_of) | (all_of < SMALLEST))[row]
            sketches = batch.column("sketch").flatten().to_numpy().reshape(-1, 4)[row[used]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(members[used]),
                    pa.array(batch.column("set_key").to_numpy()[row[used]]),
                    *(pa.array(np.ascontiguousarray(part)) for part in sketches.T),
                ],
                names=["member", "set_key", "s0", "s1", "s2", "s3"],
            )

    return sets.mapInArrow(entries, "member long, set_key long, s0 long, s1 long, s2 long, s3 long")


class _ListJoiner:
    """Joins the near entries of one inverted list, in the order they come.

    Keeps the entries that are unlike all before (leaders) and emits just
    enough pairs to connect what is near, never all pairs.
    """

    def __init__(self, near_bits: int) -> None:
        self.near_bits = near_bits
        self.keys, self.part = np.empty(16, np.int64), np.empty(16, np.int64)
        self.sketches, self.n = np.empty((16, 4), np.int64), 0

    def add(self, key: int, sketch: np.ndarray, pairs: list[tuple[int, int]]) -> None:
        n = self.n
        bits = np.bitwise_count((self.sketches[:n] ^ sketch).view(np.uint64)).sum(axis=1)
        same = SAME_BITS if n > MANY_LEADERS else 0
        near = np.flatnonzero(bits <= self.near_bits + same)
        joined, first = np.unique(self.part[near], return_index=True)
        pairs.extend((key, int(self.keys[near[i]])) for i in first)
        if len(joined) > 1:
            self.part[:n][np.isin(self.part[:n], joined)] = joined[0]
        if len(near) and bits[near].min() <= same:
            return
        if n == len(self.keys):
            self.keys, self.part = np.resize(self.keys, 2 * n), np.resize(self.part, 2 * n)
            self.sketches = np.resize(self.sketches, (2 * n, 4))
        self.keys[n], self.sketches[n], self.part[n] = key, sketch, joined[0] if len(joined) else n
        self.n += 1


def _possible_links(entries: DataFrame, near_bits: int) -> DataFrame:
    """Pairs (a, b) of sets that connect all sets which may be similar."""

    def join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, joiner, waiting = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            member, key = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sketches = np.stack([batch.column(i).to_numpy() for i in range(2, 6)], axis=1)
            pairs: list[tuple[int, int]] = []
            starts = np.flatnonzero(np.concatenate(([True], member[1:] != member[:-1])))
            ends = np.append(starts[1:], len(member))
            # Lists with one entry join nothing; the first and the last may go on in other batches.
            several = (ends - starts > 1) | (starts == 0) | (ends == len(member))
            for start, end in zip(starts[several], ends[several], strict=True):
                if member[start] != last:
                    last, joiner, waiting = member[start], None, None
                for i in range(start, end):
                    if joiner is None and waiting is None:
                        waiting = (key[i], sketches[i])
                        continue
                    if joiner is None:
                        joiner = _ListJoiner(near_bits)
                        joiner.add(int(waiting[0]), waiting[1], pairs)
                    joiner.add(int(key[i]), sketches[i], pairs)
            found = np.array(pairs, np.int64).reshape(-1, 2)
            found = np.unique(np.sort(found, axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], names=["a", "b"])

    grouped = entries.repartition("member").sortWithinPartitions("member", "set_key")
    return grouped.mapInArrow(join_lists, "a long, b long")


def _search_groups(docs: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each group, from their texts."""
    members = sets.join(groups, sets.set_key == groups.node).select("set_key", "n_runs", "text_key", "component")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_runs") / BLOCK_RUNS).alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    # A set meets every block once: its own block with each other one.
    placed = (
        members.join(blocks, "component")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "set_key",
            "component",
            F.col("text_key").alias("wanted"),
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
    )
    texts = docs.select(text_key().alias("key_of_text"), "text")
    located = (
        placed.join(texts, F.col("wanted") == F.col("key_of_text"))
        .select("component", "low", "high", "set_key", "text")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high", "set_key")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, keys, found = None, [], []

        def finish() -> pa.RecordBatch:
            roots = linked_sets(found, percent) if len(found) > 1 else np.zeros(len(found), np.int64)
            own = np.array(keys, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(own), pa.array(own[roots])], names=["a", "b"])

        for batch in batches:
            places = zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True)
            for (component, low, high, key), text in zip(places, batch.column("text").cast(pa.large_binary()), strict=True):
                if group != (component, low, high):
                    if keys:
                        yield finish()
                    group, keys, found = (component, low, high), [], []
                if not keys or keys[-1] != key:  # rows with one text come together
                    keys.append(key)
                    found.append(_run_set(text.as_py(), words))
        if keys:
            yield finish()

    return located.mapInArrow(search, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """For every row: doc_id, text_key, n_shingles and the component it belongs to.

    Documents are linked when 100 * intersection >= percent * union of their
    sets of distinct word runs. A text with fewer words is one run; one without
    words has none, is linked with nothing and has a NULL `component`.
    `component_id` is the smallest doc_id of the component, NULL only if all
    its ids are.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    rows = _features(docs, words, percent).checkpoint()
    sets = (
        rows.where("n_runs > 0")
        .groupBy("set_key")
        .agg(F.min(F.struct("text_key", "n_runs", "smallest", "sketch")).alias("one"))
        .select("set_key", "one.*")
    )
    entries = _list_entries(sets.select("set_key", "smallest", "sketch"), _common_slots(sets))
    groups = components(_possible_links(entries, _near_bits(percent)))
    links = components(_search_groups(docs, sets.select("set_key", "text_key", "n_runs"), groups, words, percent))
    labelled = rows.join(links, rows.set_key == links.node, "left").select(
        "doc_id",
        "text_key",
        F.col("n_runs").alias("n_shingles"),
        F.when(F.col("n_runs") > 0, F.coalesce("component", "set_key")).alias("component"),
    )
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        "component",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """One document of each component (the smallest doc_id), with all its columns.

    Documents without words stay.
    """
    pairs = (
        similar_documents(docs, percent, words)
        .where("component is not null")
        .groupBy("component", "doc_id", "text_key")
        .agg(F.count("*").alias("copies"))
        .checkpoint()
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = pairs.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("pairs"))
    judged = pairs.join(first.where("pairs > 1"), "component", "left").withColumn(
        "kept", F.col("first").isNull() | (F.col("first") == order)
    ).checkpoint()
    return remove_rows(docs, judged.where("not kept"), judged.where("kept and copies > 1"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of five-word runs and its group of near copies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return similar_documents(docs).select("doc_id", "n_shingles", "component_id")
