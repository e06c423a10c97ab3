"""Keep every raw change message in the lake before the broker drops it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from debitflow.schemas import TABLES
from debitflow.streaming.common import run_to_end

MESSAGE = TABLES["payment_changes"]
#: Folders of the archive; the topic is kept in the files too, since a folder name can't hold every text.
STORED = T.StructType([*MESSAGE.fields, T.StructField("of_topic", T.StringType()), T.StructField("arrival_date", T.DateType())])


def archive_messages(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of messages to the archive below `root`, unchanged.

    Files become part of the archive when their batch is committed, so a batch repeated
    after a stop leaves no message twice. By default the query takes all that is
    there and stops; `trigger` holds other arguments of DataStreamWriter.trigger.
    """
    placed = messages.select(*MESSAGE.fieldNames(), F.col("topic").alias("of_topic"), F.to_date("arrived_at").alias("arrival_date"))
    query = (
        placed.writeStream.format("parquet")
        .partitionBy("of_topic", "arrival_date")
        .option("checkpointLocation", f"{root}/checkpoints/archive")
        .trigger(**(trigger or {"availableNow": True}))
        .start(f"{root}/archive")
    )
    if not (trigger or {}).get("processingTime"):
        run_to_end(query)
    return query


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived messages with their arrival date; a filter on it reads only those folders."""
    return spark.read.schema(STORED).parquet(f"{root}/archive").drop("of_topic")


def archive_report(archive: DataFrame) -> DataFrame:
    """Messages, tombstones, offsets and bytes of each topic partition and arrival date."""
    return archive.groupBy("topic", "part_no", "arrival_date").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value").cast("long")), F.lit(0)).alias("value_bytes"),
    )
