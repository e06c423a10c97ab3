"""Structured Streaming jobs: the payment feed, per-minute payment totals,
the change-event replica and the daily mart driven by landing files.

Every job writes through foreachBatch with outputs keyed by the micro-batch
id and replaced on replay, so a batch that is retried after a failure or a
restart replaces its own output instead of adding to it; progress lives in
the query's checkpoint folder.
"""
