"""Marketplace analytics on Spark: loading, reports, live tables and predictions."""

from stallwise.session import build_session
from stallwise.sources.marketplace import Marketplace

__all__ = ["Marketplace", "build_session"]
