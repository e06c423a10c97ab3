"""Change events of the payments table and the replica built from them.

Message format (JSON in `value`, optionally wrapped as {"payload": ...}):
  before, after   payment rows; amount as decimal text, timestamp as epoch
                  microseconds of the zoneless time
  op              'c' create, 'r' snapshot read, 'u' update, 'd' delete
  source.lsn      log position, increasing per key; a redelivery repeats it
  ts_ms           commit time in epoch milliseconds
A NULL value is a tombstone following a delete and carries no event.

A message decodes into an event when its value is valid JSON with a known
op, a log position and a key: after.transaction_id for c/r/u (which also
need an after row), before.transaction_id, else the message key's, for d.

The replica keeps, per key, the event with the greatest log position; a
delete leaves the key absent. Taking the maximum by position (max_by, which
combines map-side) makes arrival order irrelevant: a late older event never
revives or overwrites a newer state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from debitflow.schemas import PAYMENT, PAYMENT_COLUMNS

OPS = ["c", "r", "u", "d"]

# Row fields as encoded in messages: amount as text, timestamp as epoch micros.
_ENCODED_TYPES = {"amount": T.StringType(), "timestamp": T.LongType()}
_ROW = T.StructType(
    [T.StructField(f.name, _ENCODED_TYPES.get(f.name, f.dataType)) for f in PAYMENT.fields]
)
_ENVELOPE_FIELDS = [
    T.StructField("before", _ROW),
    T.StructField("after", _ROW),
    T.StructField("op", T.StringType()),
    T.StructField("source", T.StructType([T.StructField("lsn", T.LongType())])),
    T.StructField("ts_ms", T.LongType()),
]
ENVELOPE = T.StructType(_ENVELOPE_FIELDS)
MESSAGE = T.StructType(_ENVELOPE_FIELDS + [T.StructField("payload", ENVELOPE)])
KEY = T.StructType([T.StructField("transaction_id", T.StringType())])

# The typed payment row kept in replica states.
ROW_TYPED = PAYMENT


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def _typed_row(row: F.Column) -> F.Column:
    """A payment row with amount as decimal and timestamp as zoneless time."""
    fields = []
    for name in PAYMENT_COLUMNS:
        v = row[name]
        if name == "amount":
            v = v.try_cast(T.DecimalType(18, 2))
        elif name == "timestamp":
            v = F.timestamp_add("MICROSECOND", v, _epoch())
        fields.append(v.alias(name))
    return F.when(row.isNotNull(), F.struct(*fields))


def _opened(messages: DataFrame) -> DataFrame:
    """Messages with their event (`_env`), with or without its wrapper, and the key of `msg_key`."""
    msg = F.from_json(F.col("value"), MESSAGE)
    env = F.when(msg["payload"].isNotNull(), msg["payload"]).otherwise(
        F.struct(*[msg[f.name].alias(f.name) for f in _ENVELOPE_FIELDS])
    )
    return messages.withColumn("_env", env).withColumn("_key", F.from_json(F.col("msg_key"), KEY)["transaction_id"])


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded event fields and a `kind`:
    'tombstone', 'malformed_json', 'not_change_event' or 'event'.

    Added columns: transaction_id, op, lsn, ts_ms, row (the typed after row).
    """
    valid_json = F.try_parse_json(F.col("value")).isNotNull()
    parsed = _opened(messages)
    op = F.col("_env.op")
    tid = F.when(op == "d", F.coalesce(F.col("_env.before.transaction_id"), F.col("_key"))).otherwise(
        F.col("_env.after.transaction_id")
    )
    is_event = (
        op.isin(*OPS)
        & F.col("_env.source.lsn").isNotNull()
        & tid.isNotNull()
        & ((op == "d") | F.col("_env.after").isNotNull())
    )
    kind = (
        F.when(F.col("value").isNull(), "tombstone")
        .when(~valid_json, "malformed_json")
        .when(F.coalesce(is_event, F.lit(False)), "event")
        .otherwise("not_change_event")
    )
    out = parsed.select(
        *messages.columns,
        kind.alias("kind"),
        tid.alias("transaction_id"),
        op.alias("op"),
        F.col("_env.source.lsn").alias("lsn"),
        F.col("_env.ts_ms").alias("ts_ms"),
        _typed_row(F.col("_env.after")).alias("row"),
    )
    return out


def decode_events(messages: DataFrame) -> DataFrame:
    """Decoded change events: part_no, msg_offset, transaction_id, op, lsn,
    ts_ms, row."""
    c = classify_messages(messages)
    return c.where(F.col("kind") == "event").select(
        "part_no", "msg_offset", "arrived_at", "transaction_id", "op", "lsn", "ts_ms", "row"
    )


def row_events(messages: DataFrame) -> DataFrame:
    """Events that tell the state of a payment: transaction_id, op, lsn, ts_ms, row.

    Less is asked of an event than in decode_events: a known op and a log position in
    valid JSON, and a key in after, before or the message key, whichever comes first.
    """
    key = F.coalesce("_env.after.transaction_id", "_env.before.transaction_id", "_key")
    known = F.col("_env.op").isin(*OPS) & F.col("_env.source.lsn").isNotNull() & F.try_parse_json("value").isNotNull()
    return (
        _opened(messages)
        .where(known & key.isNotNull())
        .select(
            key.alias("transaction_id"),
            F.col("_env.op").alias("op"),
            F.col("_env.source.lsn").alias("lsn"),
            F.col("_env.ts_ms").alias("ts_ms"),
            _typed_row(F.col("_env.after")).alias("row"),
        )
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages with a value that cannot be decoded, with the reason."""
    c = classify_messages(messages)
    return c.where(F.col("kind").isin("malformed_json", "not_change_event")).select(
        "part_no", "msg_offset", "msg_key", F.col("kind").alias("reason")
    )


def latest_states(events: DataFrame) -> DataFrame:
    """Per key, the state at its greatest log position, delete markers kept.

    Columns: transaction_id, lsn, deleted, row. This is the replica's stored
    form: keeping positions and delete markers lets later (or late) events be
    applied correctly.
    """
    return events.groupBy("transaction_id").agg(
        F.max_by(F.struct("lsn", "op", "row"), F.col("lsn")).alias("s")
    ).select(
        "transaction_id",
        F.col("s.lsn").alias("lsn"),
        (F.col("s.op") == "d").alias("deleted"),
        F.col("s.row").alias("row"),
    )


def apply_changes(state: DataFrame, events: DataFrame) -> DataFrame:
    """Merge new events into a stored replica state (same columns as
    latest_states); the greatest log position per key wins."""
    as_events = state.select(
        "transaction_id", "lsn", F.when(F.col("deleted"), "d").otherwise("u").alias("op"), "row"
    )
    return latest_states(as_events.unionByName(events.select("transaction_id", "lsn", "op", "row")))


def live_rows(state: DataFrame) -> DataFrame:
    """The replica's visible rows: the twelve payment columns of live keys."""
    return state.where(~F.col("deleted")).select(
        "transaction_id", *[F.col(f"row.{c}").alias(c) for c in PAYMENT_COLUMNS if c != "transaction_id"]
    )


def version_history(events: DataFrame) -> DataFrame:
    """Every version of every payment with the time span in which it was valid.

    A key's events follow each other by log position, whatever order they arrived
    in; redeliveries count once. Each event but a delete starts a version, which ends
    with the key's next event. The events of a key are shuffled once, and read in order
    by one task.
    """
    by_position = Window.partitionBy("transaction_id").orderBy("lsn")
    once = events.withColumn("before", F.lag("lsn").over(by_position)).where(~F.col("lsn").eqNullSafe(F.col("before")))
    starts = F.count_if(F.col("op") != "d").over(by_position.rowsBetween(Window.unboundedPreceding, 0))
    numbered = once.select("*", starts.cast("int").alias("version_no"), F.lead("ts_ms").over(by_position).alias("until_ms"))
    fields = [F.col(f"row.{c}").alias(c) for c in PAYMENT_COLUMNS if c != "transaction_id"]
    spans = [F.timestamp_add("MILLISECOND", F.col(ms), _epoch()).alias(name) for ms, name in (("ts_ms", "valid_from"), ("until_ms", "valid_to"))]
    return numbered.where(F.col("op") != "d").select("transaction_id", *fields, "version_no", *spans)


#: Offsets per range when the order of a partition's events is judged.
RANGE = 100_000


def stream_health(events: DataFrame) -> DataFrame:
    """Per topic partition: messages, tombstones, undecodable, events,
    redeliveries and events arriving after a later position of their key.

    `events` holds part_no, msg_offset, kind, transaction_id and lsn, and is
    read several times. An event is out of order if its key had a greater position
    before. Offsets are cut into ranges: the greatest position of a key in each
    range is found first, then that of all ranges before, and only then are the events
    of a range judged. So no task gets more than one range of a key at a time.
    """
    counts = events.groupBy("part_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("kind") == "tombstone").alias("tombstones"),
        F.count_if(F.col("kind").isin("malformed_json", "not_change_event")).alias("malformed"),
        F.count_if(F.col("kind") == "event").alias("events"),
    )
    keyed = events.where(F.col("kind") == "event").select(
        "part_no", "transaction_id", F.floor(F.col("msg_offset") / RANGE).alias("range"), "msg_offset", "lsn"
    )
    positions = keyed.groupBy("part_no", "transaction_id", "lsn").agg(F.count(F.lit(1)).alias("n"))
    repeated = positions.groupBy("part_no").agg(F.sum(F.col("n") - 1).alias("redeliveries"))

    key = ["part_no", "transaction_id"]
    ranges = keyed.groupBy(*key, "range").agg(F.max("lsn").alias("greatest"))
    ranges_before = Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    entered = ranges.withColumn("entered", F.max("greatest").over(ranges_before)).where(F.col("entered").isNotNull()).drop("greatest")
    events_before = Window.partitionBy(*key, "range").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    judged = keyed.withColumn("earlier", F.max("lsn").over(events_before)).join(entered, [*key, "range"], "left")
    late = judged.groupBy("part_no").agg(F.count_if(F.col("lsn") < F.greatest("earlier", "entered")).alias("out_of_order"))
    found = counts.join(repeated, "part_no", "left").join(late, "part_no", "left")
    return found.select(*counts.columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("redeliveries", "out_of_order")))


def key_lifecycle(events: DataFrame) -> DataFrame:
    """Per key: creates, updates, deletes, first and last position, last op
    and whether it is live; redeliveries collapse on (key, position)."""
    once = events.select("transaction_id", "lsn", "op").dropDuplicates(["transaction_id", "lsn"])
    return once.groupBy("transaction_id").agg(
        F.count_if(F.col("op").isin("c", "r")).alias("creates"),
        F.count_if(F.col("op") == "u").alias("updates"),
        F.count_if(F.col("op") == "d").alias("deletes"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.max_by("op", "lsn").alias("last_op"),
    ).withColumn("live", F.col("last_op") != "d")


def replica_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys added, removed or changed between two replica snapshots (their
    visible rows); NULLs compare equal."""
    b = before.select("transaction_id", F.struct(*[c for c in PAYMENT_COLUMNS if c != "transaction_id"]).alias("b"))
    a = after.select("transaction_id", F.struct(*[c for c in PAYMENT_COLUMNS if c != "transaction_id"]).alias("a"))
    j = b.join(a, "transaction_id", "full_outer")
    change = (
        F.when(F.col("b").isNull(), "added")
        .when(F.col("a").isNull(), "removed")
        .when(~F.col("a").eqNullSafe(F.col("b")), "changed")
    )
    return j.select("transaction_id", change.alias("change")).where(F.col("change").isNotNull())
