"""A warehouse and analytics library for social-network events, built on Spark DataFrames."""

from kithmart.session import build_session
from kithmart.warehouse.catalog import Warehouse

__all__ = ["Warehouse", "build_session"]
