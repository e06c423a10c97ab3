"""A Merkle manifest of a corpus: one digest for everything, one proof per row.

Every row is a leaf. The leaves of a language, by doc_id, form a tree whose
parents hash a run of consecutive children; the trees of all languages form one
more tree above. A row received elsewhere is checked by folding its leaf
up to the root with the siblings on its way, without any other row.

Trees are built in pieces. A piece is a run of consecutive nodes small enough
for one task; its top is a node of the next tier, so a few tiers cover any number
of rows. On the way down every piece gets the siblings above it. Within a piece
each parent keeps a copy of its running SHA-256 state before every child: to
fold, a task resumes that state with the new child and the siblings to its right,
and never hashes those to its left again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitflow.config import shared_root
from debitflow.llm.rows import broadcast_if_small

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a parent, and levels of parents in one piece of a tree.
WIDTH, LEVELS = 2, 12

State = type(hashlib.sha256())
NODE = "tree string, place long, nodes long, digest string"
#: Siblings on the way to the root: before and after the path's node, one entry per level.
WAY = "lefts array<string>, rights array<string>"


def leaf_digest(columns: Mapping[str, Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its value, or `-` if NULL."""

    def coded(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(coded(columns[name]) for name in FIELDS)), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds `place`, the row's number within its tree, and `nodes`, the tree's size.

    Rows are dealt out in order; only one count per task and tree is added up
    to know where each task's rows begin, so no tree has to fit in one task.
    """

    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, place = None, -1
        for batch in batches:
            places = []
            for value in batch.column("tree").to_pylist():
                place = place + 1 if value == tree and place >= 0 else 0
                tree = value
                places.append(place)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], names=[*batch.schema.names, "place"])

    fields = ", ".join(f"{name} {kind}" for name, kind in leaves.dtypes)
    dealt = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = dealt.mapInArrow(count_up, f"{fields}, place long").withColumn("task", F.spark_partition_id()).checkpoint()
    counts = placed.groupBy("tree", "task").agg(F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    starts = counts.select(F.col("tree").alias("of_tree"), F.col("task").alias("of_task"), before.alias("start"), F.sum("rows").over(tree).alias("nodes"))
    return (
        placed.join(starts, placed.tree.eqNullSafe(starts.of_tree) & (placed.task == starts.of_task))
        .withColumn("place", F.col("place") + F.col("start"))
        .drop("of_tree", "of_task", "start", "task")
    )


def _parents(digests: list[str], states: list[list[State]] | None = None) -> list[str]:
    """The next level of a tree; `states` gets the running state before each child."""
    parents = []
    for start in range(0, len(digests), WIDTH):
        running = hashlib.sha256()
        kept = []
        for child in digests[start : start + WIDTH]:
            if states is not None:
                kept.append(running.copy())
            running.update(child.encode())
        parents.append(running.hexdigest())
        if states is not None:
            states.append(kept)
    return parents


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each piece together; rows come sorted by tree and place."""
    size = WIDTH**LEVELS
    piece, key = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if piece and key != (row["tree"], row["place"] // size):
                yield piece
                piece = []
            key = row["tree"], row["place"] // size
            piece.append(row)
    if piece:
        yield piece


def _by_piece(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", F.floor(F.col("place") / WIDTH**LEVELS)).sortWithinPartitions("tree", "place", "digest")


def _levels_left(nodes: int) -> int:
    """How many levels of parents a piece gets: fewer in a tree that ends before."""
    levels = 0
    while nodes > 1 and levels < LEVELS:
        nodes = -(-nodes // WIDTH)
        levels += 1
    return levels


def _next_tier(nodes: DataFrame) -> DataFrame:
    """The top of each piece, as a node of the tier above."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            digests, levels = [row["digest"] for row in piece], _levels_left(piece[0]["nodes"])
            for _ in range(levels):
                digests = _parents(digests)
            size = WIDTH**LEVELS
            top = (piece[0]["tree"], piece[0]["place"] // size, -(-piece[0]["nodes"] // size), digests[0])
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(top, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=["tree", "place", "nodes", "digest"])

    return _by_piece(nodes.select("tree", "place", "nodes", "digest")).mapInArrow(reduce, NODE)


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and all tiers above them; in the last one every tree is one node."""
    tiers = [leaves.checkpoint()]
    while not tiers[-1].where("nodes > 1").isEmpty():
        tiers.append(_next_tier(tiers[-1]).checkpoint())
    return tiers


class _Piece:
    """One piece of a tree with the way from its top to the root above it."""

    def __init__(self, rows: list[dict]) -> None:
        above = rows.pop(0) if rows[0]["digest"] is None else {"lefts": [], "rights": []}
        self.below: list[tuple[list[str], list[list[State]]]] = []
        digests = [row["digest"] for row in rows]
        for _ in range(_levels_left(rows[0]["nodes"])):
            states: list[list[State]] = []
            parents = _parents(digests, states)
            self.below.append((digests, states))
            digests = parents
        self.lefts, self.rights = above["lefts"], above["rights"]
        # Above the piece all its rows share one way: the left siblings are hashed once.
        self.above = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(self.lefts, self.rights, strict=True)]

    def path(self, at: int) -> tuple[list[str], list[str]]:
        """The siblings of a node and of those above it, level by level."""
        lefts, rights = [], []
        for digests, _ in self.below:
            start = at - at % WIDTH
            lefts.append("".join(digests[start:at]))
            rights.append("".join(digests[at + 1 : start + WIDTH]))
            at //= WIDTH
        return lefts + self.lefts, rights + self.rights

    def fold(self, at: int, digest: str) -> str:
        """The root that follows if the node had this digest."""
        for digests, states in self.below:
            state = states[at // WIDTH][at % WIDTH].copy()
            state.update((digest + "".join(digests[at + 1 : at - at % WIDTH + WIDTH])).encode())
            digest, at = state.hexdigest(), at // WIDTH
        for before, after in self.above:
            state = before.copy()
            state.update(digest.encode() + after)
            digest = state.hexdigest()
        return digest


def _pieces_with_way(nodes: DataFrame, above: DataFrame | None) -> DataFrame:
    """Nodes by piece; the way above a piece comes once, as a row without digest before its nodes."""
    if above is not None:
        first_place = (F.col("place") * WIDTH**LEVELS).alias("place")
        nodes = nodes.unionByName(above.select("tree", first_place, "lefts", "rights"), allowMissingColumns=True)
    else:
        none = F.lit(None).cast("array<string>")
        nodes = nodes.withColumn("lefts", none).withColumn("rights", none)
    return _by_piece(nodes)


def _ways(tiers: list[DataFrame], above: DataFrame | None) -> DataFrame | None:
    """The way to the root from every node of the first of these tiers, found from the last one down."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches):
            piece = _Piece(rows)
            lefts, rights = zip(*(piece.path(at) for at in range(len(rows))), strict=True)
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["tree"] for row in rows], pa.string()),
                    pa.array([row["place"] for row in rows], pa.int64()),
                    pa.array(lefts, texts),
                    pa.array(rights, texts),
                ],
                names=["tree", "place", "lefts", "rights"],
            )

    for tier in reversed(tiers):
        nodes = tier.select("tree", "place", "nodes", "digest")
        above = _pieces_with_way(nodes, above).mapInArrow(describe, f"tree string, place long, {WAY}").checkpoint()
    return above


def merkle_manifest(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """For every row its leaf, its tree's subroot, the root, and the check of a received copy.

    `received` names columns of `docs` that hold fields as they arrived elsewhere
    (for instance {"n_chars": "n_chars_there"}); other fields count as unchanged.
    `folded_root` follows from the received leaf and the original siblings, and
    `verified` tells whether it is the root. `proof_sha256` is the digest of all
    siblings from the leaf to the root, left to right on each level.

    Leaves of one language are ordered by doc_id (NULL first), then digest;
    languages in UTF-8 order, NULL first. An empty table has no rows and no root.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    columns = {name: F.col(name) for name in FIELDS}
    copies = columns | {name: F.col(other) for name, other in (received or {}).items()}
    changed = F.lit(False)
    for name in received or {}:
        changed = changed | ~columns[name].eqNullSafe(copies[name])
    leaves = docs.select(
        F.col("lang").cast("string").alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(columns).alias("digest"),
        F.when(changed, leaf_digest(copies)).alias("received"),
    )
    tiers = _tiers(_numbered(leaves, ["doc_id", "digest"]))
    subroots = tiers[-1].select(F.col("tree").alias("lang"), F.col("digest").alias("subroot"))
    languages = _tiers(_numbered(subroots.select(F.lit("").alias("tree"), "lang", F.col("subroot").alias("digest")), ["lang"]))
    top = languages[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")
    # The way above a language's whole tree is that of its subroot among the languages.
    numbers = languages[0].select("lang", F.col("place").alias("number"))
    above = _ways(languages, None).join(numbers, F.col("place") == F.col("number"))
    above = _ways(tiers[1:], above.select(F.col("lang").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "doc_id", "leaf", "proof_sha256", "folded_root"]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for rows in _pieces(batches):
            piece, found = _Piece(rows), []
            for at, row in enumerate(rows):
                proof = "".join(left + right for left, right in zip(*piece.path(at), strict=True))
                folded = piece.fold(at, row["received"] or row["digest"])
                found.append((row["tree"], row["doc_id"], row["digest"], hashlib.sha256(proof.encode()).hexdigest(), folded))
            columns = zip(zip(*found, strict=True), kinds, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], names=names)

    checked = _pieces_with_way(tiers[0], above).mapInArrow(
        check, "lang string, doc_id long, leaf string, proof_sha256 string, folded_root string"
    )
    of_lang = broadcast_if_small(subroots.withColumnRenamed("lang", "of_lang"))
    return checked.join(of_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
