"""Reconciliation and valuation of investment portfolios on Apache Spark."""

from tieout.errors import FeedError
from tieout.settings import Profile, ReconRules, ValuationRules

__all__ = ["FeedError", "Profile", "ReconRules", "ValuationRules"]
