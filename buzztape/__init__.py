"""Spark jobs that measure whether spikes in forum mentions of a stock precede moves in its price."""

from buzztape.config import Rules
from buzztape.plans.models import Models
from buzztape.sources.warehouse import Warehouse

__all__ = ["Models", "Rules", "Warehouse"]
