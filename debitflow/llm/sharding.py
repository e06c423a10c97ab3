"""Even and stable sharding through a lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns; each claims the first free slot in its order. A
document's key picks a slot, so it is placed by one lookup. Shards get equal
shares to within one slot, and adding or removing a shard moves few others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitflow.config import new_run_dir
from debitflow.llm.rows import free_name, read_corpus_table

#: A prime; about a thousand slots for each of 64 shards.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that owns each slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "little") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "little") % (slots - 1) + 1 for d in digests]
    owner, taken = [-1] * slots, 0
    while True:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            taken += 1
            if taken == slots:
                return np.array(owner, np.int32)


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id") -> DataFrame:
    """Add `slot` and `shard` to every row; equal keys go together, also NULL ones.

    The table is broadcast: its size is fixed. An existing column of one of
    these names is kept, and the new one gets a leading underscore.
    """
    slot, shard = free_name(docs, "slot"), free_name(docs, "shard")
    table = pd.DataFrame({slot: np.arange(SLOTS, dtype=np.int32), shard: np.array(shards, object)[lookup_table(shards)]})
    placed = docs.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int"))
    table = docs.sparkSession.createDataFrame(table, f"`{slot}` int, `{shard}` string")
    return placed.join(F.broadcast(table), slot).select(*docs.columns, slot, shard)


def write_shards(docs: DataFrame, shards: list[str], path: str) -> DataFrame:
    """Write one folder per shard and return the rows as they are read from there.

    Adaptive execution splits large shards over several files.
    """
    placed = assign_shards(docs, shards)
    name = placed.columns[-1]
    placed.hint("rebalance", name).write.partitionBy(name).parquet(path)
    # With the schema given, a table without rows can be read and names like "01" stay text.
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to one of 64 shards by its id, and return where each one is."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = [f"shard-{number:02d}" for number in range(64)]
    return write_shards(docs, shards, f"{new_run_dir(spark, 'shards')}/documents").select("doc_id", "slot", "shard")
