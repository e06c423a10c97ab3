"""Near-duplicate documents by one-permutation min-hashing.

Texts are lower-cased (A-Z) and become sets of hashed four-word runs.

1. The range of hashes is cut into bins, and a set's signature is its smallest
   hash in each. An empty bin borrows from the first filled one in an order of its own,
   so that two sets agree in a bin with the probability of their Jaccard similarity,
   however small they are (optimal densification).
2. Sets that agree in all bins of a band share a bucket. At the limit of 80%
   a pair shares none of the 32 buckets with a probability of 5 * 10**-8. Within a
   bucket, sets whose sketches are near are tied to one centre: a star of n - 1 edges
   instead of all pairs. Large buckets are searched in pieces first, then across them.
3. Stars that touch form groups, and only there are complete sets compared. Most sets
   are linked to their group's centre; the few others are compared with everyone.

No step holds an unbounded bucket or group: buckets are dealt out and cut in order of
their sketches, and large groups are spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import shared_root
from debitflow.llm.components import components
from debitflow.llm.rows import broadcast_if_small, read_corpus_table, text_key
from debitflow.llm.words import mix64, run_hashes

BINS = 256
BANDS, ROWS = 32, 4
#: Sets of one bucket that one task compares with each other by their sketches at a time.
BUCKET_BLOCK = 2048
#: Word runs that one task searches at a time.
GROUP_RUNS = 4_000_000

_draw = np.random.default_rng(20240703)
#: For each bin, the order in which it looks for a filled one.
_LENDERS = np.argsort(_draw.random((BINS, BINS)), axis=1)
_MIXERS = _draw.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _draw.integers(0, 1 << 63, BINS, dtype=np.uint64)
_EDGES = np.arange(1, BINS, dtype=np.uint64) << np.uint64(56)

FEATURES = "doc_id long, text_key long, n_runs long, set_key long, buckets array<long>, sketch array<long>"


def _run_set(text: bytes | None, words: int) -> np.ndarray:
    return np.unique(run_hashes((text or b"").lower(), words)[1])


def signature(members: np.ndarray) -> np.ndarray:
    """The smallest member in each bin of a sorted, non-empty set; empty bins borrow one."""
    starts = np.concatenate(([0], np.searchsorted(members, _EDGES)))
    filled = np.append(starts[1:], len(members)) > starts
    source = np.arange(BINS)
    orders = _LENDERS[~filled]
    source[~filled] = orders[np.arange(len(orders)), filled[orders].argmax(axis=1)]
    return members[starts[source]]


def _buckets(signed: np.ndarray) -> np.ndarray:
    bands = signed[: BANDS * ROWS].reshape(BANDS, ROWS)
    return mix64((bands * _MIXERS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _sketch(signed: np.ndarray) -> np.ndarray:
    """One bit of each bin's member: bits of two sets differ half as often as their bins."""
    return np.packbits((mix64(signed ^ _PLACES) & np.uint64(1)).astype(bool)).view(np.int64)


def _set_key(members: np.ndarray) -> int:
    places = np.arange(1, len(members) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(mix64(np.array([np.bitwise_xor.reduce(mix64(members + places))]))[0].view(np.int64))


def _near_bits(percent: int) -> int:
    """The distance that sketches of linked sets exceed with a probability below 2**-40."""
    differs, beyond, bits = (100 - percent) / 200, 0.0, BINS
    while beyond <= 2**-40 and bits > 0:
        beyond += comb(BINS, bits) * differs**bits * (1 - differs) ** (BINS - bits)
        bits -= 1
    return bits + 1


def _features(docs: DataFrame, words: int) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, buckets, sketches = [], [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                members = _run_set(text.as_py(), words)
                signed = signature(members) if len(members) else None
                sizes.append(len(members))
                keys.append(None if signed is None else _set_key(members))
                buckets.append(None if signed is None else _buckets(signed))
                sketches.append(None if signed is None else _sketch(signed))
            lists = pa.list_(pa.int64())
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(buckets, lists), pa.array(sketches, lists)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), *columns],
                names=["doc_id", "text_key", "n_runs", "set_key", "buckets", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text").mapInArrow(measure, FEATURES)


def _near_parts(sketches: np.ndarray, near_bits: int) -> np.ndarray:
    """For each sketch the first one that it is connected to through near ones."""
    part, waiting = np.arange(len(sketches)), np.arange(len(sketches))
    while len(waiting):
        first, frontier = waiting[0], [waiting[0]]
        waiting = waiting[1:]
        while frontier and len(waiting):
            bits = np.bitwise_count((sketches[waiting] ^ sketches[frontier.pop()]).view(np.uint64)).sum(axis=1)
            near = waiting[bits <= near_bits]
            part[near] = first
            frontier.extend(near)
            waiting = waiting[bits > near_bits]
    return part


def _stars(sets: DataFrame, near_bits: int) -> DataFrame:
    """Edges (a, b) from a centre to the near sets of its bucket, or of a piece of it.

    A row without b names a bucket; one that was searched in pieces is named several times.
    """
    # Each bucket is ordered by another part of the sketches, so large ones are cut in different places.
    words = [F.get("sketch", F.pmod(F.col("band") + i, F.lit(4))).alias(f"s{i}") for i in range(4)]
    entries = sets.select("set_key", "sketch", F.posexplode("buckets").alias("band", "bucket")).select("bucket", "set_key", *words)
    ordered = entries.repartitionByRange("bucket", "s0").sortWithinPartitions("bucket", "s0", "set_key")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 6), np.int64)
        for batch in batches:
            held = np.concatenate((held, np.stack([column.to_numpy() for column in batch.columns], axis=1)))
            # The last bucket may go on in the next batch.
            last = int(np.searchsorted(held[:, 0], held[-1, 0])) if len(held) else 0
            ready = last if len(held) - last < BUCKET_BLOCK else len(held)
            yield _edges(held[:ready], near_bits)
            held = held[ready:]
        yield _edges(held, near_bits)

    return ordered.mapInArrow(join, "a long, b long")


def _edges(entries: np.ndarray, near_bits: int) -> pa.RecordBatch:
    bucket, keys, sketches = entries[:, 0], entries[:, 1], np.ascontiguousarray(entries[:, 2:])
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(entries) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(entries)))
    centre = np.repeat(starts, sizes)
    far = np.bitwise_count((sketches ^ sketches[centre]).view(np.uint64)).sum(axis=1) > near_bits
    # The first and the last bucket may go on elsewhere.
    named = list(np.unique(bucket[[0, -1]])) if len(entries) else []
    # Where some sets are far from the first, others may connect them or form stars of their own.
    for start in np.unique(centre[far]):
        end = start + sizes[np.searchsorted(starts, start)]
        if end - start > BUCKET_BLOCK:
            named += [bucket[start]] * 2
        for at in range(start, end, BUCKET_BLOCK):
            block = slice(at, min(end, at + BUCKET_BLOCK))
            centre[block] = at + _near_parts(sketches[block], near_bits)
    pairs = np.stack((keys[centre], keys), axis=1)
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    ends = pa.array([*pairs[:, 1].tolist(), *[None] * len(named)], pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(np.append(pairs[:, 0], np.array(named, np.int64))), ends], names=["a", "b"])


def _near(one: str, other: str, near_bits: int) -> Column:
    """Whether two sketches are near."""
    return sum(F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(BINS // 64)) <= near_bits


def near_groups(sets: DataFrame, near_bits: int) -> DataFrame:
    """(node, component) for all sets that near sets of shared buckets connect."""
    found = _stars(sets, near_bits).checkpoint()
    edges = found.where("b is not null")
    cut = found.where("b is null").groupBy(F.col("a").alias("bucket")).count().where("count > 1").select("bucket").checkpoint()
    if cut.isEmpty():
        return components(edges)
    entries = sets.select("set_key", "sketch", F.explode("buckets").alias("bucket")).join(broadcast_if_small(cut), "bucket").checkpoint()
    # The pieces of a bucket are tied through one centre, as far as their sets are near it.
    centres = entries.groupBy("bucket").agg(F.min(F.struct("set_key", "sketch")).alias("centre"), F.ceil(F.count("*") / BUCKET_BLOCK).alias("blocks")).checkpoint()
    placed = entries.join(broadcast_if_small(centres), "bucket")
    edges = edges.union(placed.where(_near("sketch", "centre.sketch", near_bits)).select("centre.set_key", "set_key"))
    groups = components(edges)
    # Whoever is not in the largest part of the bucket then is compared with everyone in it, block by block.
    parted = placed.join(groups, F.col("set_key") == F.col("node"), "left").select("bucket", "blocks", "set_key", "sketch", F.coalesce("component", "set_key").alias("part"))
    parted = parted.checkpoint()
    parts = parted.groupBy("bucket", "part").count().groupBy("bucket").agg(F.max_by("part", F.struct("count", "part")).alias("largest")).checkpoint()
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    guests = parted.join(broadcast_if_small(parts), "bucket").where("part <> largest").withColumn("block", _blocks(block, F.lit(True))).alias("guest")
    hosts = parted.withColumn("block", block).alias("host")
    same_block = (F.col("guest.bucket") == F.col("host.bucket")) & (F.col("guest.block") == F.col("host.block"))
    apart = F.col("guest.part") != F.col("host.part")
    across = guests.join(hosts, same_block & apart & _near("guest.sketch", "host.sketch", near_bits)).select(F.col("guest.part").alias("a"), F.col("host.part").alias("b"))
    across = across.distinct().checkpoint()
    return groups if across.isEmpty() else components(edges.union(across))


def linked_parts(sets: list[np.ndarray], part: np.ndarray, percent: int) -> np.ndarray:
    """Join the parts of sets that are similar enough; `part` numbers each set's part.

    The first set of the largest part is compared with all others, then every set that is
    not in its part by then. Sets within that part need no comparison.
    """
    part = part.copy()
    sizes = np.array([len(members) for members in sets])
    owner, members = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(members, kind="stable")
    owner, members = owner[order], members[order]
    centre = int(np.flatnonzero(part == np.bincount(part).argmax())[0])
    for query in [centre, *range(len(sets))]:
        if query != centre and part[query] == part[centre]:
            continue
        first, last = np.searchsorted(members, sets[query]), np.searchsorted(members, sets[query], "right")
        lengths = last - first
        at = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(owner[at], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes + sizes[query] - shared)
        part[np.isin(part, part[linked])] = part[query]
    return part


def _confirm(docs: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the similar sets of each place, found on complete sets.

    `placed` has set_key, part (sets known to be connected share it), the row that holds
    the text (of_id, of_text), and the place: group, low and high.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    place = ["group", "low", "high"]
    located = (
        texts.join(broadcast_if_small(placed.checkpoint()), (F.col("text_key") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_id")))
        .select(*place, "set_key", "part", "text")
        .repartition(*place)
        .sortWithinPartitions(*place, F.col("set_key") != F.col("group"), "set_key")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, keys, parts, sets = None, [], [], []

        def finish() -> pa.RecordBatch:
            _, first, number = np.unique(np.array(parts, np.int64), return_index=True, return_inverse=True)
            own = np.array(keys, np.int64)
            joined = linked_parts(sets, first[number], percent) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(own), pa.array(own[joined])], names=["a", "b"])

        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(5)]
            for *where, key, part, text in zip(*columns, batch.column("text").cast(pa.large_binary()), strict=True):
                if where != here:
                    if keys:
                        yield finish()
                    here, keys, parts, sets = where, [], [], []
                if not keys or keys[-1] != key:  # rows that repeat id and text come together
                    keys.append(key)
                    parts.append(part)
                    sets.append(_run_set(text.as_py(), words))
        if keys:
            yield finish()

    return located.mapInArrow(search, "a long, b long")


def _blocks(block: Column, wanted: Column) -> Column:
    """The own block, or all blocks of the group where `wanted`."""
    return F.explode(F.when(wanted, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(block)))


def _links(docs: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) for all sets that are linked with another."""
    members = sets.join(groups, sets.set_key == groups.node).select("set_key", "n_runs", "of_id", "of_text", F.col("component").alias("group"))
    members = members.checkpoint()
    sizes = members.groupBy("group").agg(F.ceil(F.sum("n_runs") / GROUP_RUNS).alias("blocks")).where("blocks > 1")
    sizes = sizes.withColumnRenamed("group", "of_group").checkpoint()
    blocked = members.join(broadcast_if_small(sizes), F.col("group") == F.col("of_group"), "left")
    blocked = blocked.withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long"))).drop("of_group")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    is_centre = F.col("set_key") == F.col("group")
    placed = blocked.select("*", F.col("set_key").alias("part"), _blocks(block, is_centre).alias("low"), F.lit(0).cast("long").alias("high"))
    links = _confirm(docs, placed, words, percent).where("a <> b").checkpoint()
    joined = components(links)
    if sizes.isEmpty():
        return joined
    # Groups in several blocks: whoever is not in the largest part yet is compared with all blocks.
    spread = blocked.where("blocks > 1").join(joined, F.col("set_key") == F.col("node"), "left").drop("node")
    spread = spread.withColumn("part", F.coalesce("component", "set_key")).drop("component").checkpoint()
    parts = spread.groupBy("group", "part").count().groupBy("group").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    judged = spread.join(F.broadcast(parts) if parts.count() <= 500_000 else parts, "group").withColumn("apart", F.col("part") != F.col("largest"))
    apart = judged.where("apart")
    hosts = judged.join(apart.select("group", block.alias("high")).distinct(), "group").withColumn("low", block)
    guests = apart.withColumn("high", block).select("*", _blocks(block, F.lit(True)).alias("low"))
    columns = ["group", "low", "high", "set_key", "part", "of_id", "of_text"]
    placed = hosts.select(*columns).union(guests.select(*columns)).distinct()
    return components(links.union(_confirm(docs, placed, words, percent)))


def minhash_duplicates(docs: DataFrame, percent: int = 80, words: int = 4) -> DataFrame:
    """For every row: doc_id, n_shingles, component_id and kept.

    Documents are linked when 100 * intersection >= percent * union of their sets of
    distinct word runs; links are confirmed on the complete sets. A text with fewer words
    is one run. One without words has none and is linked with nothing. `component_id` is
    the smallest doc_id that links lead to, NULL only if all ids there are. `kept` holds
    for rows whose doc_id it is; rows that repeat the id are all kept.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    rows = _features(docs, words).checkpoint()
    one = F.min(F.struct("text_key", "doc_id", "n_runs", "buckets", "sketch")).alias("one")
    sets = rows.where("n_runs > 0").groupBy("set_key").agg(one).select("set_key", "one.*").checkpoint()
    groups = near_groups(sets, _near_bits(percent))
    places = sets.select("set_key", "n_runs", F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text"))
    joined = _links(docs, places, groups, words, percent)
    labelled = rows.join(joined, rows.set_key == joined.node, "left").select(
        "doc_id", F.col("n_runs").alias("n_shingles"), F.coalesce("component", "set_key").alias("component")
    )
    smallest = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest_id"))
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its number of four-word runs and its group of near copies."""
    return minhash_duplicates(read_corpus_table(spark, data_dir, "documents"))
