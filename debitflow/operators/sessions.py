"""Sessions: a user's payments without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30


def payer_sessions(accepted: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """user_id, session_start, session_end, payments, countries and ip_addresses.

    A pause of more than `pause_minutes` starts a new session. Payments without a user
    or a time are left out.

    Payments within one slot as long as the pause always belong together. So they are
    summed per slot first, and only slots are put in order: a user has at most 48 of
    them a day with the default pause, however many payments they make. Distinct values are counted per
    session by a hash of the value too, so one endless session is shared by all tasks.
    """
    pause = pause_minutes * 60_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("timestamp"))
    payments = accepted.where("user_id is not null and timestamp is not null")
    places = (
        payments.withColumn("slot", micros - F.pmod(micros, F.lit(pause)))
        .groupBy("user_id", "slot", "country", "ip_address")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"))
        .checkpoint()  # read twice below
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    slots = places.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    paused = F.coalesce(F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first")) > pause, F.lit(True))
    started = slots.withColumn("start", F.when(paused, F.col("first")))
    # Starts only grow, so the greatest one so far is that of the present session.
    sessions = started.select("user_id", "slot", F.max("start").over(in_order).alias("session_start"))
    return (
        places.join(sessions, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("n").alias("payments"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct("ip_address").alias("ip_addresses"),
        )
    )
