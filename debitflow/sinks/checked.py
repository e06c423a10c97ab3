"""Validated and quarantined rows of an extract, written in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_checked(checked: DataFrame, root: str) -> DataFrame:
    """Write rows with a NULL `reason` to the validated table and the others
    to the quarantine table; returns the quarantined rows as read back.

    Both tables come from a single scan of the input: the rows are written
    once, partitioned by outcome (<root>/outcome=validated and
    <root>/outcome=quarantine).
    """
    spark = checked.sparkSession
    outcome = F.when(F.col("reason").isNull(), "validated").otherwise("quarantine")
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(root)
    stored = T.StructType(list(checked.schema.fields) + [T.StructField("outcome", T.StringType())])
    back = spark.read.schema(stored).parquet(root)
    return back.where(F.col("outcome") == "quarantine").select(*checked.columns)
