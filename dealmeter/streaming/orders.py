"""Match the webhook stream with the order stream.

A watermarked stream-stream join would drop late rows, hold back the unmatched webhooks at the end
of the stream, and pair every webhook of a quote with every order. Instead each webhook is written
immediately with the best known match, if any, and upserted when a better match arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmeter.functions.predicates import all_not_null
from dealmeter.functions.times import add_seconds
from dealmeter.relational.joins import semi_join, skew_join
from dealmeter.relational.keyed import first_per_key
from dealmeter.relational.ordered import AsOfJoinSide, as_of_join
from dealmeter.rules import DEFAULT_RULES, Rules
from dealmeter.scratch import materialize
from dealmeter.sinks.store import Output, Store
from dealmeter.sources.schemas import SCHEMAS
from dealmeter.sources.tables import Source, Tables
from dealmeter.sources.webhooks import get_webhooks_with_deal_id
from dealmeter.streaming.feeds import REPLAY_FEED, Feed, StreamJob

WEBHOOK_COLUMNS = ("message_id", "opportunity_id", "quote_id", "received_at")
MATCH_SCHEMA = (
    "message_id bigint, opportunity_id string, quote_id string, received_at timestamp, "
    "order_id string, created_at timestamp"
)


def stream_await_orders(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = REPLAY_FEED,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match each webhook for a quoted deal with its order, allowing for orders created late.

    Returns the table ``webhook_orders``: one row per webhook, with a null ``order_id`` as long as
    no order falls in its time window. Rows of either stream may arrive in any order.
    """
    tables = Tables(spark, source)
    store = Store(spark, output)
    orders_table = store.upsert_table(
        "seen_orders", SCHEMAS["sales_order"], lambda df: df.distinct()
    )
    matches_table = store.upsert_table(
        "webhook_orders", MATCH_SCHEMA, select_earliest_matches
    )

    def union_streams(messages: DataFrame, new_orders: DataFrame) -> DataFrame:
        quoted_orders = new_orders.where(all_not_null("quote_id"))
        return get_webhooks_with_deal_id(messages).unionByName(
            quoted_orders, allowMissingColumns=True
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch.distinct())
        earliest, latest = _get_match_time_bounds(batch, rules)
        new_orders = batch.where(all_not_null("order_id"))
        orders_table.upsert(new_orders, batch_id)

        # Match new webhooks, and rematch stored webhooks whose quote has a new order.
        deals = tables.opportunity.select("opportunity_id", "quote_id").where(
            all_not_null("quote_id")
        )
        new_webhooks = skew_join(batch.drop("quote_id"), deals, "opportunity_id")
        stored_webhooks = matches_table.read(
            lambda df: df.where(F.col("received_at").between(earliest, latest))
        )
        affected_webhooks = semi_join(stored_webhooks, new_orders, "quote_id")
        webhooks = (
            new_webhooks.unionByName(affected_webhooks)
            .select(*WEBHOOK_COLUMNS)
            .distinct()
        )

        candidate_orders = orders_table.read(
            lambda df: df.where(F.col("created_at").between(earliest, latest))
        )
        matches_table.upsert(match_orders(webhooks, candidate_orders, rules), batch_id)

    inputs = ["api_message", "sales_order"]
    StreamJob("await_orders", inputs, write_batch, union_streams).run(
        tables, store, feed
    )
    return matches_table.read().drop("received_at")


def match_orders(webhooks: DataFrame, orders: DataFrame, rules: Rules) -> DataFrame:
    """Add the quote's earliest order in each webhook's inclusive time window, or nulls if none."""
    window_start = add_seconds("received_at", -rules.order_lookback_seconds)
    matched = as_of_join(
        AsOfJoinSide(
            webhooks.withColumn("opens_at", window_start),
            time="opens_at",
            id="message_id",
        ),
        AsOfJoinSide(orders, time="created_at", id="order_id"),
        on="quote_id",
        forward=True,
    )
    in_window = F.col("created_at") <= add_seconds(
        "received_at", rules.order_wait_seconds
    )
    order_columns = (
        F.when(in_window, F.col(name)).alias(name)
        for name in ("order_id", "created_at")
    )
    return matched.select(*WEBHOOK_COLUMNS, *order_columns)


def select_earliest_matches(matches: DataFrame) -> DataFrame:
    """Keep the row with the earliest order for each webhook, ranking unmatched rows last."""
    order_by = [F.col("order_id").isNull(), "created_at", "order_id"]
    return first_per_key(matches, ["message_id"], order_by)


def _get_match_time_bounds(batch: DataFrame, rules: Rules) -> tuple[Column, Column]:
    """Return the time range in which stored rows can match rows of the batch."""
    epoch_seconds = F.unix_seconds(F.coalesce("received_at", "created_at"))
    min_seconds, max_seconds = (
        batch.agg(F.min(epoch_seconds), F.max(epoch_seconds)).fillna(0).first()
    )
    margin = max(rules.order_lookback_seconds, rules.order_wait_seconds) + 1
    return F.timestamp_seconds(F.lit(min_seconds - margin)), F.timestamp_seconds(
        F.lit(max_seconds + margin)
    )
