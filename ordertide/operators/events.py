"""Order events: encoding, decoding, validation and per-customer state.

An order event is a keyed message whose value is a flat JSON object with
``order_id, user_id, order_number, order_dow, order_hour_of_day`` and
``days_since_prior_order``.  Validation needs each value's JSON type (a
quoted ``"1"`` or ``1.0`` is not an integer user id), which ``from_json``
would hide by turning wrong types into NULL.  Values are therefore parsed to
Spark's VARIANT type, which keeps the JSON type of every field.

Every function here works the same on a batch and on a streaming DataFrame.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.columns import exact_mean, round_half_up, utc_day
from ordertide.sources.tables import GAP_SUM_TYPE, GAP_TYPE

EVENT_FIELDS = ["order_id", "user_id", "order_number", "order_dow",
                "order_hour_of_day", "days_since_prior_order"]

# Rejection reasons, in the order the rules are checked.
UNREADABLE_JSON = "unreadable_json"
INVALID_USER_ID = "invalid_user_id"
INVALID_ORDER_NUMBER = "invalid_order_number"
GAP_OUT_OF_RANGE = "gap_out_of_range"

# Cadence segments by mean gap in days: at most 10, at most 25, above.
FREQUENT, REGULAR, AT_RISK = "frequent", "regular", "at_risk"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def order_cohort(orders: DataFrame, max_user_id: int = 200) -> DataFrame:
    """The six event fields of orders whose customer id is at most ``max_user_id``."""
    return orders.where(F.col("user_id") <= max_user_id).select(*EVENT_FIELDS)


def order_event_messages(orders: DataFrame) -> DataFrame:
    """Keyed messages of order rows, with the user and order number kept for ordering.

    Key is the user id as text; value is the JSON object of the six event
    fields.  Ids and slots are JSON integers; the gap is a JSON number or an
    explicit ``null`` (never omitted).
    """
    value = F.to_json(
        F.struct(F.col("order_id"), F.col("user_id"), F.col("order_number"),
                 F.col("order_dow"), F.col("order_hour_of_day"),
                 F.col("days_since_prior_order").cast("double").alias("days_since_prior_order")),
        {"ignoreNullFields": "false"})
    return orders.select("order_id", "user_id", "order_number",
                         F.col("user_id").cast("string").alias("key"), value.alias("value"))


def encode_order_events(orders: DataFrame) -> DataFrame:
    """One ``(order_id, key, value)`` message per order row, repeated rows kept."""
    return order_event_messages(orders).select("order_id", "key", "value")


def order_for_publish(messages: DataFrame, user: str = "user_id",
                      number: str = "order_number") -> DataFrame:
    """Cluster each user's messages in one partition, in order-number order.

    A range exchange on the user keeps every user in one output partition
    (so a writer emits their events in order), while splitting the key space
    evenly; the sort happens within partitions only.
    """
    return messages.repartitionByRange(user).sortWithinPartitions(user, number)


def decode_order_events(messages: DataFrame) -> DataFrame:
    """Parse each message value into a VARIANT column ``event``.

    ``readable`` is false, and ``reason`` ``unreadable_json``, when the value
    is NULL or empty, not UTF-8, not JSON (``NaN`` included), or not a JSON
    object.  ``payload`` keeps the text with invalid bytes replaced.  A
    parsed value is an object exactly when its first non-blank character is
    ``{``, which is much cheaper to test than deriving the value's schema.
    """
    text = F.col("value").cast("string")
    parsed = F.when(F.is_valid_utf8(text), F.try_parse_json(text))
    is_object = F.col("event").isNotNull() & text.rlike(r"^\s*\{")
    return (messages
            .withColumn("event", parsed)
            .withColumn("readable", F.coalesce(is_object, F.lit(False)))
            .withColumn("reason", F.when(~F.col("readable"), F.lit(UNREADABLE_JSON)))
            .withColumn("payload", F.make_valid_utf8(text)))


def rejection_reason(user_id: Column, order_number: Column, gap: Column) -> Column:
    """First failing rule for the three checked fields of a readable event, NULL when valid.

    Each argument is the field's VARIANT value (NULL when the key is
    missing).  User id: a JSON integer (negative allowed).  Order number: a
    JSON integer of at least 1 that fits an int.  Gap: absent, null, or a
    number in 0..365 inclusive.  Other fields are not checked.
    """
    uid_t = F.schema_of_variant(user_id)
    num_t = F.schema_of_variant(order_number)
    gap_t = F.schema_of_variant(gap)
    number = F.try_variant_get(order_number, "$", "bigint")
    gap_value = F.try_variant_get(gap, "$", "double")
    gap_is_number = gap_t.isin("BIGINT", "DOUBLE", "FLOAT") | gap_t.startswith("DECIMAL")
    return (F.when(~F.coalesce(uid_t.isin(*_INTEGER_TYPES), F.lit(False)), F.lit(INVALID_USER_ID))
            .when(~F.coalesce(num_t.isin(*_INTEGER_TYPES) & (number >= 1)
                              & (number <= 2147483647), F.lit(False)),
                  F.lit(INVALID_ORDER_NUMBER))
            .when(gap_t.isNotNull() & (gap_t != "VOID")
                  & ~F.coalesce(gap_is_number & gap_value.between(0, 365), F.lit(False)),
                  F.lit(GAP_OUT_OF_RANGE)))


def validate_order_events(messages: DataFrame) -> DataFrame:
    """Decode each message and give it a rejection reason, or NULL when valid.

    Rows also carry the typed fields ``user_id``, ``order_number`` and
    ``gap`` (a missing gap key is a NULL gap); they are meaningful on valid
    rows.

    The checked fields come out of a one-element ``inline`` generator.  A
    filter on ``reason`` (keeping valid events, or rejected ones) then stays
    above the generator instead of being pushed below the projection, where
    the optimizer would inline the whole JSON parse into the filter and parse
    every message twice.
    """
    d = decode_order_events(messages)
    ev = F.col("event")
    keep = [c for c in d.columns if c != "reason"]
    fields = d.select(*d.columns,
                      F.try_variant_get(ev, "$.user_id", "variant").alias("_uid"),
                      F.try_variant_get(ev, "$.order_number", "variant").alias("_num"),
                      F.try_variant_get(ev, "$.days_since_prior_order", "variant").alias("_gap"))
    uid, num, gap = F.col("_uid"), F.col("_num"), F.col("_gap")
    checked = F.struct(
        F.coalesce(F.col("reason"), rejection_reason(uid, num, gap)).alias("reason"),
        F.try_variant_get(uid, "$", "bigint").alias("user_id"),
        F.try_variant_get(num, "$", "int").alias("order_number"),
        F.try_variant_get(gap, "$", "double").try_cast(GAP_TYPE).alias("gap"))
    return fields.select(*keep, F.inline(F.array(checked)))


def accepted_events(validated: DataFrame) -> DataFrame:
    """Valid events only, as (user_id, order_number, gap)."""
    return validated.where(F.col("reason").isNull()).select("user_id", "order_number", "gap")


def dead_letters(validated: DataFrame) -> DataFrame:
    """Rejected events with reason, original text and arrival time."""
    return (validated.where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "payload",
                    F.col("timestamp").alias("received_at")))


def _number_by_value(node: Column) -> Column:
    """A JSON number, or text that writes one in digits, as a decimal; NULL for anything else."""
    kind, text = F.schema_of_variant(node), F.try_variant_get(node, "$", "string")
    number = kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    written = (kind == "STRING") & text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
    return F.when(number | written, text.try_cast("decimal(38,18)"))


def recovered_events(letters: DataFrame) -> DataFrame:
    """Dead letters that are valid once their numbers are read by value.

    ``"7"``, ``"7.0"`` and ``7.0`` all count as 7; nothing else is repaired.
    Returns ``partition, offset, user_id, order_number, gap``.
    """
    event = F.try_parse_json("payload")
    fields = (letters.where(F.col("reason") != UNREADABLE_JSON).select("partition", "offset", event.alias("event"))
              .select("partition", "offset", *[F.try_variant_get("event", f"$.{field}", "variant").alias(name)
                                               for name, field in (("user", "user_id"), ("number", "order_number"),
                                                                   ("gap", "days_since_prior_order"))]))
    no_gap = F.col("gap").isNull() | (F.schema_of_variant("gap") == "VOID")
    values = fields.select("partition", "offset", *[_number_by_value(F.col(c)).alias(c) for c in ("user", "number", "gap")],
                           F.coalesce(no_gap, F.lit(True)).alias("no_gap"))
    whole = [F.col(c) == F.floor(c) for c in ("user", "number")]
    return (values.where(reduce(and_, whole) & F.col("user").try_cast("bigint").isNotNull()
                         & F.col("number").between(1, 2147483647) & (F.col("no_gap") | F.col("gap").between(0, 365)))
            .select("partition", "offset", F.col("user").cast("bigint").alias("user_id"),
                    F.col("number").cast("int").alias("order_number"), F.col("gap").cast(GAP_TYPE).alias("gap")))


def running_customer_state(valid: DataFrame, gap: str = "gap") -> DataFrame:
    """Per user: events, highest order number, gap sum (0 if none), gap count.

    The four aggregates commute, so any order or batching of the same events
    gives the same rows; on a stream the same expression is kept in the
    state store.  A repeated event counts again.
    """
    g = F.col(gap)
    return (valid.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.max("order_number").alias("last_order_number"),
                 F.coalesce(F.sum(g), F.lit(0)).cast(GAP_SUM_TYPE).alias("gap_sum"),
                 F.count(g).alias("gap_count")))


def state_and_rejections(validated: DataFrame) -> DataFrame:
    """One row per customer and one for all rejected messages, from a single pass.

    Columns ``accepted``, ``user_id``, ``messages`` and ``gap_sum``.
    """
    accepted = F.col("reason").isNull()
    return (validated.groupBy(accepted.alias("accepted"), F.when(accepted, F.col("user_id")).alias("user_id"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.when(accepted, F.col("gap"))).alias("gap_sum")))


def backfill_events(orders: DataFrame) -> DataFrame:
    """Order history rows as valid events, under the stream's validation rules.

    Rows with a NULL user, an order number missing or below 1, or a gap
    outside 0..365 are left out, as the stream would reject them.
    """
    gap = F.col("days_since_prior_order")
    return (orders.where(F.col("user_id").isNotNull() & (F.col("order_number") >= 1)
                         & (gap.isNull() | gap.between(0, 365)))
            .select("user_id", "order_number", gap.alias("gap")))


def state_differences(streamed: DataFrame, history: DataFrame) -> DataFrame:
    """Customers whose two states differ in any value, or whom only one side has.

    Each value appears once per side, prefixed ``streamed_`` and ``history_``; a
    side that lacks the customer has NULL in all of them.
    """
    values = ["order_count", "last_order_number", "gap_sum", "gap_count"]

    def side(state: DataFrame, name: str) -> DataFrame:
        return state.select("user_id", *[F.col(v).alias(f"{name}_{v}") for v in values])

    same = reduce(and_, [F.col(f"streamed_{v}").eqNullSafe(F.col(f"history_{v}")) for v in values])
    return (side(streamed, "streamed").join(side(history, "history"), "user_id", "full").where(~same)
            .select("user_id", *[f"{name}_{v}" for v in values for name in ("streamed", "history")]))


def segment_transitions(valid: DataFrame, block: int = 65536) -> DataFrame:
    """Distinct customers who moved between two cadence segments, per UTC day.

    ``valid`` holds valid events with ``user_id, offset, partition, timestamp,
    gap``.  A customer's events apply by offset, then partition; a move is an
    event that changes the segment they had before it.

    Running totals are taken in two steps, so that a customer with very many events
    is spread over tasks: totals of each block of offsets, added up over the
    earlier blocks, then running totals within a block.
    """
    gaps = (valid.where(F.col("gap").isNotNull())
            .select("user_id", "offset", "partition", "timestamp", "gap",
                    F.floor(F.col("offset") / block).alias("block")))
    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (gaps.groupBy("user_id", "block").agg(F.sum("gap").alias("s"), F.count(F.lit(1)).alias("n"))
              .select("user_id", "block", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("sum_before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("count_before")))
    so_far = (Window.partitionBy("user_id", "block").orderBy("offset", "partition", "timestamp", "gap")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (gaps.join(before, ["user_id", "block"])
               .select("user_id", "timestamp", "gap",
                       (F.col("sum_before") + F.sum("gap").over(so_far)).alias("gap_sum"),
                       (F.col("count_before") + F.count(F.lit(1)).over(so_far)).alias("gap_count")))
    previous = segment_of(F.col("gap_sum") - F.col("gap"), F.col("gap_count") - 1)
    return (running.where(F.col("gap_count") > 1)
            .select("user_id", utc_day("timestamp").alias("day"), previous.alias("from_segment"),
                    segment_of(F.col("gap_sum"), F.col("gap_count")).alias("to_segment"))
            .where(F.col("from_segment") != F.col("to_segment"))
            .groupBy("day", "from_segment", "to_segment")
            .agg(F.count_distinct("user_id").alias("customers")))


def ingest_counts(validated: DataFrame) -> DataFrame:
    """Totals of accepted and rejected messages."""
    return validated.agg(F.count_if(F.col("reason").isNull()).alias("accepted"),
                         F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def customer_cadence(state: DataFrame) -> DataFrame:
    """The state with the mean gap rounded half away from zero to one place."""
    return state.select("user_id", "order_count", "last_order_number",
                        round_half_up(exact_mean("gap_sum", "gap_count"), 1).alias("avg_gap_days"))


def segment_of(gap_sum: Column, gap_count: Column,
               frequent: int = 10, regular: int = 25) -> Column:
    """Segment on the unrounded mean ``gap_sum / gap_count``, without dividing."""
    return (F.when(gap_sum <= frequent * gap_count, F.lit(FREQUENT))
            .when(gap_sum <= regular * gap_count, F.lit(REGULAR))
            .otherwise(F.lit(AT_RISK)))


def cadence_segments(state: DataFrame, frequent: int = 10, regular: int = 25) -> DataFrame:
    """Segment of each user with at least one gap."""
    return (state.where(F.col("gap_count") > 0)
            .select("user_id", segment_of(F.col("gap_sum"), F.col("gap_count"),
                                          frequent, regular).alias("segment")))


def segment_summary(state: DataFrame, frequent: int = 10, regular: int = 25) -> DataFrame:
    """Users per non-empty segment, with one computation time for the run."""
    return (cadence_segments(state, frequent, regular).groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .withColumn("computed_at", F.current_timestamp()))


def dead_letter_summary(letters: DataFrame) -> DataFrame:
    """Dead letters per reason, with the first and last arrival time."""
    return (letters.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))
