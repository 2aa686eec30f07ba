"""Provision usage subscriptions from won sales deals and link them to finance contracts.

The entry points are in ``plans`` (batch jobs), ``streaming``, ``audits`` and ``estimates``. Each
takes a SparkSession and a source of input tables, and returns a DataFrame.
"""

from dealmeter.rules import Rules
from dealmeter.senders import Rejected, Request, Sender, dry_run_sender
from dealmeter.session import build_session

__all__ = ["Rejected", "Request", "Rules", "Sender", "build_session", "dry_run_sender"]
