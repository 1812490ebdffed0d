"""Segment moves and state comparison against plain loops over small made-up histories."""

import datetime
import json
import random

import pytest

from ordertide.operators import events as ev

EVENTS = "user_id long, offset long, partition int, timestamp timestamp, gap decimal(18,6)"
DAY = datetime.datetime(2026, 3, 1, 12)


def _segment(gaps):
    mean = sum(gaps) / len(gaps)
    return "frequent" if mean <= 10 else "regular" if mean <= 25 else "at_risk"


def _moves(rows):
    moved, history = set(), {}
    for user, _, _, time, gap in sorted(rows, key=lambda r: (r[1], r[2])):
        if gap is None:
            continue
        gaps = history.setdefault(user, [])
        before = _segment(gaps) if gaps else None
        gaps.append(gap)
        if before and before != _segment(gaps):
            moved.add((time.date(), before, _segment(gaps), user))
    counts = {}
    for day, before, after, _ in moved:
        counts[day, before, after] = counts.get((day, before, after), 0) + 1
    return counts


@pytest.mark.parametrize("block", [1, 7, 65536])
def test_moves_match_a_loop_whatever_the_block(spark, block):
    draw = random.Random(4)
    rows = [(draw.choice([1, 1, 1, 2, 3]), i // 2, i % 2, DAY + datetime.timedelta(hours=i),
             draw.choice([None, 1, 9, 30, 60])) for i in range(200)]
    frame = spark.createDataFrame([(*r[:4], None if r[4] is None else ev_decimal(r[4])) for r in rows], EVENTS)
    found = {tuple(r)[:3]: r.customers for r in ev.segment_transitions(frame, block).collect()}
    assert found == _moves(rows)


def ev_decimal(number):
    from decimal import Decimal
    return Decimal(number)


def _messages(spark, events, first_offset):
    # Order messages made up for this test.
    rows = [(str(u).encode(), json.dumps({"user_id": u, "order_number": n, "days_since_prior_order": gap}).encode(),
             "orders", 0, first_offset + i, DAY + datetime.timedelta(days=i), 0) for i, (u, n, gap) in enumerate(events)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestamp_type int")


def test_only_customers_who_disagree_are_reported(spark):
    schema = "user_id long, order_count long, last_order_number int, gap_sum decimal(28,6), gap_count long"
    zero = ev_decimal(0)
    streamed = spark.createDataFrame([(1, 2, 2, zero, 1), (2, 3, 3, zero, 1), (3, 1, 1, zero, 0)], schema)
    history = spark.createDataFrame([(1, 2, 2, zero, 1), (2, 3, 4, zero, 1), (4, 1, 1, zero, 0)], schema)
    found = {r.user_id: r for r in ev.state_differences(streamed, history).collect()}
    assert set(found) == {2, 3, 4}
    assert (found[2].streamed_last_order_number, found[2].history_last_order_number) == (3, 4)
    assert found[3].history_order_count is None and found[4].streamed_gap_sum is None
