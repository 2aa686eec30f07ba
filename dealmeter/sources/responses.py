"""Parse CRM query responses and billing search results into tables.

A record may appear many times. Its current value is its latest version, ordered by ``received_at``,
then ``message_id``, then its position in the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealmeter.functions import json_text
from dealmeter.functions.predicates import is_non_empty
from dealmeter.relational.keyed import last_per_key

RECORD_VERSION_ORDER = ("received_at", "message_id", "position")

# Field mappings for the string-only CRM entities, by message kind: each column maps to its source
# JSON field, in the CRM's exact spelling. Every record also has an Id field.
CRM_FIELDS = {
    "opportunity": {
        "account_id": "AccountId",
        "stage_name": "StageName",
        "opp_type": "Type",
        "quote_id": "SBQQ__PrimaryQuote__c",
    },
    "opportunity_line": {"opportunity_id": "OpportunityId", "product_id": "Product2Id"},
    "crm_product": {"product_name": "Name", "product_code": "ProductCode"},
    "quote": {"contact_id": "SBQQ__PrimaryContact__c"},
    "contact": {"email": "Email"},
    "sales_order": {"quote_id": "SBQQ__Quote__c", "created_at": "CreatedDate"},
    "order_item": {"order_id": "OrderId", "product_id": "Product2Id"},
    "consumption_schedule": {"order_item_id": "SBQQ__OrderItem__c"},
    "crm_account": {
        "account_name": "Name",
        "email": "ia_crm__Email_ID__c",
        "street": "BillingStreet",
        "city": "BillingCity",
        "state": "BillingState",
        "zip": "BillingPostalCode",
        "country": "BillingCountry",
        "phone": "Phone",
    },
}

# Schemas of records with numeric fields, which are read as variants to validate their JSON type.
RATE_RECORD_SCHEMA = (
    "struct<Id: string, SBQQ__OrderItemConsumptionSchedule__c: string, Name: string, "
    "SBQQ__LowerBound__c: variant, SBQQ__Price__c: variant>"
)
BILLING_RECORD_SCHEMA = (
    "struct<customer: struct<id: variant, reference: string, organization: string, "
    "email: string, zip: string>>"
)

# The field that holds a CRM response's records. A billing result is a top-level array.
CRM_RECORDS_FIELD = "records"


def parse_records(messages: DataFrame, kind: str, record_schema: str) -> DataFrame:
    """Explode messages of one kind into one row per ``record``, skipping unparseable payloads."""
    records_field = None if kind == "billing" else CRM_RECORDS_FIELD
    records = json_text.parse_objects(F.col("payload"), record_schema, records_field)
    return messages.where(F.col("kind") == kind).select(
        "received_at", "message_id", F.posexplode(records).alias("position", "record")
    )


def record_count() -> Column:
    """Return the size of a response's record array, or null if the payload has no such array."""
    billing_records = json_text.parse_list(F.col("payload"), "string")
    crm_records = json_text.parse_list(F.col("payload"), "string", CRM_RECORDS_FIELD)
    return F.array_size(
        F.when(F.col("kind") == "billing", billing_records).otherwise(crm_records)
    )


def find_malformed_responses(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return messages of the given kinds whose payload isn't JSON, flagged with a ``problem``."""
    is_malformed = F.col("kind").isin(*kinds) & ~json_text.is_json(F.col("payload"))
    return messages.where(is_malformed).withColumn("problem", F.lit("not_json"))


def parse_crm_records(messages: DataFrame, kind: str) -> DataFrame:
    """Parse all record versions of a CRM entity into a nullable ``record_id`` and its fields."""
    fields = {"record_id": "Id", **CRM_FIELDS[kind]}
    fields_ddl = ", ".join(f"{field}: string" for field in fields.values())
    return parse_records(messages, kind, f"struct<{fields_ddl}>").select(
        *(F.col(f"record.{field}").alias(name) for name, field in fields.items()),
        *RECORD_VERSION_ORDER,
    )


def get_latest_crm_records(messages: DataFrame, kind: str) -> DataFrame:
    """Return a CRM entity's latest row per ``record_id``, with its source ``message_id``."""
    records = parse_crm_records(messages, kind).where(is_non_empty(F.col("record_id")))
    return last_per_key(records, ["record_id"], RECORD_VERSION_ORDER).drop(
        "received_at", "position"
    )


def parse_billing_customers(messages: DataFrame) -> DataFrame:
    """Parse customers from billing search results, keeping those with a ``billing_customer_id``."""
    customer = F.col("record.customer")
    customers = parse_records(messages, "billing", BILLING_RECORD_SCHEMA).select(
        json_text.integer_value(customer.id).alias("billing_customer_id"),
        *(
            customer[name].alias(name)
            for name in ("reference", "organization", "email", "zip")
        ),
        *RECORD_VERSION_ORDER,
    )
    return customers.where(F.col("billing_customer_id").isNotNull())


def get_latest_billing_customers(messages: DataFrame) -> DataFrame:
    """Return the latest record for each customer from ``parse_billing_customers``."""
    latest = last_per_key(
        parse_billing_customers(messages), ["billing_customer_id"], RECORD_VERSION_ORDER
    )
    return latest.drop(*RECORD_VERSION_ORDER)


def parse_rate_records(messages: DataFrame, kind: str = "rate") -> DataFrame:
    """Parse all rate record versions into the columns of the rate table.

    An invalid record gets a ``problem`` and keeps its ``raw_record``. Prices are rounded half up
    to six decimals, but a fractional bound is rejected rather than truncated.
    """
    bound = F.col("bound_literal")
    price = F.col("price_literal")
    problem = (
        F.when(~is_non_empty(F.col("rate_id")), "no_rate_id")
        .when(~is_non_empty(F.col("schedule_id")), "no_schedule_id")
        .when(bound.isNotNull() & F.col("lower_bound").isNull(), "bad_bound")
        .when(price.isNotNull() & F.col("unit_price").isNull(), "bad_price")
    )
    return (
        parse_records(messages, kind, RATE_RECORD_SCHEMA)
        .withColumns(
            {
                "rate_id": F.col("record.Id"),
                "schedule_id": F.col("record.SBQQ__OrderItemConsumptionSchedule__c"),
                "rate_name": F.col("record.Name"),
                "bound_literal": json_text.to_json_literal(
                    F.col("record.SBQQ__LowerBound__c")
                ),
                "price_literal": json_text.to_json_literal(
                    F.col("record.SBQQ__Price__c")
                ),
            }
        )
        .withColumn("lower_bound", json_text.parse_bigint(bound))
        .withColumn("unit_price", price.try_cast("decimal(18,6)"))
        .withColumn("problem", problem)
        .withColumn(
            "raw_record", F.when(F.col("problem").isNotNull(), F.to_json("record"))
        )
        .drop("record", "bound_literal", "price_literal")
    )
