"""The keyed payments table: a Parquet dataset whose transaction_id is kept
unique by every load.

Each load writes its accepted rows as partition load_batch=<id> with a
dynamic overwrite, and reads the stored keys of every other batch. Replaying
a batch id therefore replaces that batch's own output instead of adding to
it, which makes a retried or replayed micro-batch harmless.

Every file of the table carries a Bloom filter of its keys. A small batch looks its
keys up by value, so only files that may hold one of them are read, however
many loads the table has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.operators.payments import reject_reason, split_feed
from debitflow.schemas import PAYMENT, PAYMENT_COLUMNS
from debitflow.sinks.paths import table_exists

BATCH_COLUMN = "load_batch"
# Up to this many keys, of up to 255 characters each, are looked up by value.
LOOKUP_KEYS = 1_000
# Longer lists of values are not checked against the files' Bloom filters.
LIST_LENGTH = 10
# At most this many keys are broadcast.
BROADCAST_KEYS = 200_000
REJECTS = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


def ensure_keyed_table(spark: SparkSession, path: str, schema: T.StructType = PAYMENT) -> None:
    """Create the empty keyed table if it does not exist."""
    if not table_exists(spark, path):
        spark.createDataFrame([], _stored(schema)).write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType = PAYMENT, with_batch: bool = False) -> DataFrame:
    df = spark.read.schema(_stored(schema)).parquet(path)
    return df if with_batch else df.select(*schema.fieldNames())


def key_filter_options(keys: int) -> dict[str, str]:
    """Parquet options for files with up to `keys` keys: a filter that is wrong for one key in a million."""
    column = "transaction_id"
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.expected.ndv#{column}": str(max(keys, 1)),
        f"parquet.bloom.filter.fpp#{column}": "0.000001",
        "parquet.bloom.filter.max.bytes": str(1 << 27),
    }


def stored_keys_of(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The keys of a batch that are stored already.

    `batch` holds distinct keys. Few keys are looked up by value, which skips the files
    that hold none of them. Up to BROADCAST_KEYS are sent to the tasks that read the
    stored keys, which then stay where they are; a larger batch is joined through a
    shuffle.
    """
    count = batch.count()
    stored = stored.select("transaction_id")
    if count <= LOOKUP_KEYS:
        keys = [row["transaction_id"] for row in batch.collect()]
        lists = [F.col("transaction_id").isin(keys[i : i + LIST_LENGTH]) for i in range(0, count, LIST_LENGTH)]
        return stored.where(any_of(lists))
    return stored.join(F.broadcast(batch) if count <= BROADCAST_KEYS else batch, "transaction_id", "left_semi")


def any_of(conditions: list[Column]) -> Column:
    """Whether one of the conditions holds, as a balanced tree, which stays shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    half = len(conditions) // 2
    return any_of(conditions[:half]) | any_of(conditions[half:])


def insert_unique(
    spark: SparkSession, batch: DataFrame, table_path: str, rejects_path: str, batch_id: int
) -> None:
    """Load one batch of feed rows into the keyed table.

    The first valid row per new key is appended; every other row goes to the
    rejects table with its reason. Rejects are written first, then the
    accepted rows, both as partition load_batch=batch_id.
    """
    ensure_keyed_table(spark, table_path)
    stored = read_keyed(spark, table_path, with_batch=True).where(F.col(BATCH_COLUMN) != F.lit(batch_id))
    keys = batch.where(reject_reason().isNull()).select("transaction_id").distinct().persist()
    held = stored_keys_of(keys, stored).persist()
    accepted, rejected = split_feed(batch, held)
    tag = F.lit(batch_id).cast("long").alias(BATCH_COLUMN)
    (
        rejected.select(*REJECTS.fieldNames(), tag)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(rejects_path)
    )
    (
        accepted.select(*PAYMENT_COLUMNS, tag)
        .write.mode("overwrite")
        .options(**key_filter_options(keys.count()))
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(table_path)
    )
    held.unpersist()
    keys.unpersist()


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], REJECTS)
    return spark.read.schema(_stored(REJECTS)).parquet(path).select(*REJECTS.fieldNames())
