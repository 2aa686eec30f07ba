"""Jobs that return approximate results using sketches, ML models and fuzzy matching."""

from dealmeter.estimates.customer_search import fuzzy_customer_search
from dealmeter.estimates.sketches import (
    approx_active_deals,
    approx_noisy_deals,
    approx_order_delay,
    approx_price_bands,
)
from dealmeter.estimates.win_scores import learned_win_scores

__all__ = [
    "approx_active_deals",
    "approx_noisy_deals",
    "approx_order_delay",
    "approx_price_bands",
    "fuzzy_customer_search",
    "learned_win_scores",
]
