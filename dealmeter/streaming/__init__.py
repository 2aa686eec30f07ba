"""Streaming versions of the jobs.

Every function takes a session, a ``source`` of static tables, an ``output`` folder that also holds
its checkpoint, and a ``Feed`` that configures the streaming input. It processes all available data
and returns its stored result. Called again with the same folder, it resumes from the checkpoint.
"""

from dealmeter.streaming.changes import stream_deal_state, stream_won_events
from dealmeter.streaming.customers import stream_resolve_customers
from dealmeter.streaming.feeds import Feed
from dealmeter.streaming.jobs import stream_provision, stream_reconcile
from dealmeter.streaming.monitors import stream_webhook_bursts, stream_webhook_health
from dealmeter.streaming.orders import stream_await_orders

__all__ = [
    "Feed",
    "stream_await_orders",
    "stream_deal_state",
    "stream_provision",
    "stream_reconcile",
    "stream_resolve_customers",
    "stream_webhook_bursts",
    "stream_webhook_health",
    "stream_won_events",
]
