"""Order-event reports and jobs.

Batch reports read the exported topic (``order_messages.parquet``) as a
table; the ingestion jobs read the same export as a stream, so batch and
stream results can be compared row for row.

Jobs that write take a ``root``: called again with the same one, they go on from
there or replace what they wrote.  Without it each call gets a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import events as ev
from ordertide.operators import mart, quality
from ordertide.session import run_folder
from ordertide.sources.store import empty_previous, refresh_table
from ordertide.sources.tables import read_messages, read_table, table_path
from ordertide.streaming import order_stream as stream


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.validate_order_events(read_messages(spark, data_dir))


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.running_customer_state(ev.accepted_events(_validated(spark, data_dir)))


def topic_source(data_dir: str) -> stream.StreamSource:
    """The exported topic file as a streaming source (a glob matching that one file)."""
    path = table_path(data_dir, "order_messages")
    return stream.StreamSource("parquet", path[:-1] + "[" + path[-1] + "]")


def order_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fields of orders by customers with id at most 200."""
    return ev.order_cohort(read_table(spark, data_dir, "shop_orders"))


def encode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order row as a keyed JSON message."""
    return ev.encode_order_events(read_table(spark, data_dir, "shop_orders"))


def decode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readability of each message, with its text."""
    return ev.decode_order_events(read_messages(spark, data_dir)).select(
        "partition", "offset", "readable", "reason", "payload")


def validate_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection reason of each message, NULL when valid."""
    return _validated(spark, data_dir).select("partition", "offset", "reason")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with reason, text and arrival time."""
    return ev.dead_letters(_validated(spark, data_dir))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per reason with first and last arrival."""
    return ev.dead_letter_summary(ev.dead_letters(_validated(spark, data_dir)))


def running_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer running state over the valid messages."""
    return _state(spark, data_dir)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected message totals."""
    return ev.ingest_counts(_validated(spark, data_dir))


def customer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running state with the mean gap to one place."""
    return ev.customer_cadence(_state(spark, data_dir))


def cadence_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every customer with a gap."""
    return ev.cadence_segments(_state(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment with one computation time."""
    return ev.segment_summary(_state(spark, data_dir))


def state_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate over the customer state and dead letters."""
    return quality.topic_quality_gate(ev.state_and_rejections(_validated(spark, data_dir)))


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, tracked customers and dead letters in one row."""
    orders = read_table(spark, data_dir, "shop_orders")
    lines = mart.all_order_lines(read_table(spark, data_dir, "order_lines_prior"),
                                 read_table(spark, data_dir, "order_lines_train"))
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    names = ["fact_rows", "tracked_users", "dead_letters"]
    # One sum over a union: a count per source without joining single-row frames.
    facts = mart.fact_order_line(lines, orders).select(one, none, none).toDF(*names)
    topic = ev.state_and_rejections(_validated(spark, data_dir)).select(
        none, F.when(F.col("accepted"), one).otherwise(none),
        F.when(F.col("accepted"), none).otherwise(F.col("messages"))).toDF(*names)
    return facts.unionByName(topic).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])


def backfill_customer_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Customer state rebuilt from the order history, stored as its own table with an update time."""
    root = root or run_folder(spark, "backfill")
    state = ev.running_customer_state(ev.backfill_events(read_table(spark, data_dir, "shop_orders")))
    return refresh_table(state.withColumn("updated_at", F.current_timestamp()), root, "stream",
                         "backfilled_state").select(*stream.STATE_COLUMNS)


def ingest_order_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the exported topic into customer state and dead letters; return the state."""
    root = root or run_folder(spark, "ingest")
    return stream.ingest_orders(spark, topic_source(data_dir), root)


def live_segment_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic and return the segment counts kept current by each batch."""
    root = root or run_folder(spark, "live-segments")
    stream.ingest_orders(spark, topic_source(data_dir), root)
    return stream.read_segment_counts(spark, root)


def ingest_progress(spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 8) -> DataFrame:
    """Accepted and rejected messages per batch of the topic, taken in about ``batches`` parts.

    ``order_stream.read_progress`` gives the same rows while ingestion still runs.
    """
    root = root or run_folder(spark, "progress")
    size = -(-read_messages(spark, data_dir).count() // batches) or 1
    stream.ingest_orders(spark, stream.split_topic(spark, topic_source(data_dir), root, size), root)
    return stream.read_progress(spark, root)


def refresh_segments_at(spark: SparkSession, root: str) -> DataFrame:
    """Gate the stream state below ``root``; on success replace the segment snapshot.

    The new snapshot becomes visible once it is written whole; if the gate or
    the write fails, the previous snapshot stays.  A failed gate raises
    ``QualityError``.
    """
    state = stream.read_customer_state(spark, root)
    gate = quality.state_quality_gate(state, stream.read_dead_letters(spark, root)).first()
    if not gate["passed"]:
        raise quality.QualityError(
            f"customer state failed its gate: {gate['tracked_users']} users tracked, "
            f"{gate['negative_sums']} negative gap sums")
    summary = refresh_table(ev.segment_summary(state), root, "stream", "segment_summary")
    empty_previous(spark, root, "stream", "segment_summary")
    return summary


def refresh_segments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the topic, then gate the state and replace the segment snapshot."""
    root = root or run_folder(spark, "segments")
    stream.ingest_orders(spark, topic_source(data_dir), root)
    return refresh_segments_at(spark, root)


def replay_dead_letters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the topic, then recover rejected messages whose numbers were only written in another form."""
    root = root or run_folder(spark, "replay")
    stream.ingest_orders(spark, topic_source(data_dir), root)
    return stream.replay_dead_letters(spark, root)


def publish_order_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the order history as keyed messages to a file topic; return what was written."""
    root = root or run_folder(spark, "publish")
    sink = stream.StreamSource("parquet", f"{root}/topic/orders")
    stream.publish_order_events(read_table(spark, data_dir, "shop_orders"), sink)
    return spark.read.parquet(sink.path)


def reconcile_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose streamed state disagrees with the order history.

    Lost, rejected or repeated messages show up here before segments build on them.
    """
    history = ev.running_customer_state(ev.backfill_events(read_table(spark, data_dir, "shop_orders")))
    return ev.state_differences(_state(spark, data_dir), history)


def segment_transitions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Customers moving between cadence segments per day, from the topic read as a stream."""
    root = root or run_folder(spark, "transitions")
    return ev.segment_transitions(stream.log_valid_events(spark, topic_source(data_dir), root))
