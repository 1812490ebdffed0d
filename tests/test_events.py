"""Order events: each malformed message gets its reason; the stream equals the batch."""

import json

from pyspark.sql import functions as F

from ordertide.operators import events
from ordertide.sources.tables import ORDER_MESSAGES

BASE = {"user_id": 1, "order_number": 2, "days_since_prior_order": 7.0}


def _with(**changes):
    event = dict(BASE)
    for key, value in changes.items():
        if value is ...:
            event.pop(key)
        else:
            event[key] = value
    return json.dumps(event).encode()


# (message value, expected reason); the values are made up for this test.
CASES = [
    (_with(days_since_prior_order=None), None),
    (_with(days_since_prior_order=0), None),
    (_with(days_since_prior_order=365), None),
    (_with(user_id=-1), None),
    (_with(days_since_prior_order=...), None),
    (b"{bad", "unreadable_json"),
    (b"", "unreadable_json"),
    (b"\xff\xfe{}", "unreadable_json"),
    (b"[1]", "unreadable_json"),
    (b"null", "unreadable_json"),
    (None, "unreadable_json"),
    (b'{"user_id": 1, "order_number": 2, "days_since_prior_order": NaN}', "unreadable_json"),
    (_with(user_id="1"), "invalid_user_id"),
    (b'{"user_id": 1.0, "order_number": 2}', "invalid_user_id"),
    (_with(user_id=None), "invalid_user_id"),
    (_with(user_id=...), "invalid_user_id"),
    (_with(user_id=True), "invalid_user_id"),
    (_with(order_number=0), "invalid_order_number"),
    (_with(order_number="2"), "invalid_order_number"),
    (_with(order_number=...), "invalid_order_number"),
    (_with(days_since_prior_order=-1), "gap_out_of_range"),
    (_with(days_since_prior_order=365.5), "gap_out_of_range"),
    (_with(days_since_prior_order="7"), "gap_out_of_range"),
    (_with(user_id="x", order_number=0), "invalid_user_id"),
]


def _messages(spark, values, start=0):
    rows = [(b"1", v, "orders", 0, start + i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, ORDER_MESSAGES)
    return df.withColumn("timestamp", F.current_timestamp())


def test_each_message_gets_its_reason(spark):
    values = [v for v, _ in CASES]
    got = {r.offset: r.reason for r in events.validate_order_events(_messages(spark, values)).collect()}
    for i, (value, reason) in enumerate(CASES):
        assert got[i] == reason, (value, got[i], reason)


def test_missing_gap_is_a_null_gap_and_payload_is_repaired(spark):
    df = events.validate_order_events(_messages(spark, [_with(days_since_prior_order=...), b"\xff{"]))
    rows = {r.offset: r for r in df.collect()}
    assert rows[0].reason is None and rows[0].gap is None
    assert rows[1].payload == "�{"


def test_every_message_is_either_counted_or_a_dead_letter(spark):
    validated = events.validate_order_events(_messages(spark, [v for v, _ in CASES]))
    counts = events.ingest_counts(validated).first()
    assert counts.accepted + counts.rejected == len(CASES)
    assert events.dead_letters(validated).count() == counts.rejected
    state = events.running_customer_state(events.accepted_events(validated))
    assert state.agg(F.sum("order_count")).first()[0] == counts.accepted


def test_encoded_events_round_trip(spark):
    from decimal import Decimal
    from ordertide.sources.tables import ORDERS
    orders = spark.createDataFrame([(1, 5, "prior", 1, 0, 8, None), (2, 5, "prior", 2, 3, 9, Decimal("7.5"))], ORDERS)
    encoded = {r.order_id: (r.key, json.loads(r.value)) for r in events.encode_order_events(orders).collect()}
    assert encoded[1] == ("5", {"order_id": 1, "user_id": 5, "order_number": 1, "order_dow": 0,
                                "order_hour_of_day": 8, "days_since_prior_order": None})
    assert encoded[2][1]["days_since_prior_order"] == 7.5
    msgs = events.order_event_messages(orders).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
        F.col("order_id").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    assert events.validate_order_events(msgs).where("reason IS NULL").count() == 2


def _event(number, gap):
    return json.dumps({"order_id": number, "user_id": 1, "order_number": number,
                       "order_dow": 0, "order_hour_of_day": 1, "days_since_prior_order": gap}).encode()


def test_stream_equals_batch_on_the_exported_topic(spark, small_dir):
    from ordertide.plans import events as plans
    batch = sorted(map(tuple, plans.running_customer_state(spark, small_dir).collect()))
    streamed = sorted(map(tuple, plans.ingest_order_stream(spark, small_dir).collect()))
    assert batch == streamed


def test_progress_grows_batch_by_batch(spark, small_dir, tmp_path):
    from ordertide.plans import events as plans
    total = plans.ingest_counts(spark, small_dir).first()
    for _ in range(2):  # the second run finds nothing new
        rows = plans.ingest_progress(spark, small_dir, str(tmp_path), batches=3).orderBy("batch_id").collect()
        assert len(rows) == 3
        for i, r in enumerate(rows):
            assert r.total_accepted == sum(x.accepted for x in rows[:i + 1])
            assert r.total_rejected == sum(x.rejected for x in rows[:i + 1])
        assert (rows[-1].total_accepted, rows[-1].total_rejected) == tuple(total)


def test_pretty_printed_and_padded_messages_are_valid(spark):
    # Message values made up for this test.
    pretty = json.dumps(dict(BASE), indent=2).encode()
    padded = b"\n  " + json.dumps(dict(BASE, note="x" * 5000)).encode()
    got = [r.reason for r in events.validate_order_events(_messages(spark, [pretty, padded])).orderBy("offset").collect()]
    assert got == [None, None]
