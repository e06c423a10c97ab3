"""Users with a large share of a day's payments."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from debitflow.operators.payments import heavy_payers


def test_heavy_payers_are_counted_exactly(spark):
    draw, rows = random.Random(7), []
    for day in range(1, 4):
        # Made-up skewed users: a few heavy ones among many light ones.
        users = draw.choices(["hot", f"warm{day}", "mild", "cold", None], [20, 6, 3, 66, 5], k=6000)
        rows += [(dt.datetime(2024, 7, day, 5), f"cold{draw.randrange(3000)}" if user == "cold" else user) for user in users]
    rows += [(None, "hot")] * 50
    found = heavy_payers(spark.createDataFrame(rows, "timestamp timestamp_ntz, user_id string"), 0.02).collect()
    expected = {}
    for day in range(1, 4):
        counts = Counter(user for time, user in rows if user and time and time.day == day)
        expected |= {(dt.date(2024, 7, day), user): n for user, n in counts.items() if n >= 0.02 * counts.total()}
    assert {(r.pay_date, r.user_id): r.payments for r in found} == expected
    assert {user for _, user in expected} >= {"hot", "mild"}
