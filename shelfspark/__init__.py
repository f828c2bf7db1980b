"""Spark jobs that parse crawled shop pages into product, price, review and sales tables, and analyze them."""

from shelfspark.session import build_session

__all__ = ["build_session"]
