"""Parse deal provisioning webhooks: JSON envelopes whose ``body`` is a JSON-encoded string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealmeter.functions.evaluation import evaluate_once
from dealmeter.functions.json_text import parse_strict, string_value

ENVELOPE_SCHEMA = "struct<body: variant>"
BODY_SCHEMA = "struct<Opportunity_Id: variant>"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every webhook row in a batch or streaming DataFrame, including duplicates.

    A row gets either its ``opportunity_id`` or a ``problem`` naming the layer that failed to parse:
    ``bad_envelope``, ``bad_body`` or ``no_id``. Only rows with a problem keep their payload.
    """
    envelope = F.col("envelope")
    body = F.col("body")
    opportunity_id = F.col("opportunity_id")
    problem = (
        F.when(envelope.isNull(), "bad_envelope")
        .when(body.isNull(), "bad_body")
        .when(opportunity_id.isNull(), "no_id")
    )
    return (
        messages.where(F.col("kind") == "webhook")
        .withColumn(
            "envelope", evaluate_once(parse_strict(F.col("payload"), ENVELOPE_SCHEMA))
        )
        .withColumn(
            "body",
            evaluate_once(parse_strict(string_value(envelope.body), BODY_SCHEMA)),
        )
        .withColumn("opportunity_id", string_value(body.Opportunity_Id))
        .select(
            "message_id",
            "kind",
            "received_at",
            "opportunity_id",
            problem.alias("problem"),
            F.when(opportunity_id.isNull(), F.col("payload")).alias("payload"),
        )
    )


def deduplicate_webhooks(decoded: DataFrame) -> DataFrame:
    """Return one row per ``message_id``, with its ``received_at``, deal id and ``problem``."""
    return decoded.select(
        "message_id", "received_at", "opportunity_id", "problem"
    ).distinct()


def get_webhooks_with_deal_id(messages: DataFrame) -> DataFrame:
    """Return webhook rows with an ``opportunity_id``, including duplicates and unknown deals."""
    decoded = decode_messages(messages).where(F.col("opportunity_id").isNotNull())
    return decoded.select("message_id", "received_at", "opportunity_id")
