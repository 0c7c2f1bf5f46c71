"""Analytics and bulk workflows for restaurant chains, on Apache Spark."""

from platewise.sources.chain import Chain
from platewise.sources.warehouse import Warehouse

__all__ = ["Chain", "Warehouse"]
