"""Structured Streaming jobs. Their results do not depend on batch boundaries or restarts.

``FeedIngest`` loads the live feed into the warehouse's ``live_posts`` table. Downstream ``Follower``
jobs read that table, or the raw tables, as streams.
"""

from buzztape.streaming.activity import BurstSessions, MentionVelocity
from buzztape.streaming.alerts import AnomalyAlerts, DivergenceAlerts, SpikeAlerts
from buzztape.streaming.feed import FeedIngest
from buzztape.streaming.job import Follower, StreamJob
from buzztape.streaming.marts import LiveMarts, run_live
from buzztape.streaming.upkeep import ForwardReturns, MentionTotals

FOLLOWERS = {job.name: job for job in Follower.__subclasses__()}

__all__ = [
    "FOLLOWERS",
    "AnomalyAlerts",
    "BurstSessions",
    "DivergenceAlerts",
    "FeedIngest",
    "Follower",
    "ForwardReturns",
    "LiveMarts",
    "MentionTotals",
    "MentionVelocity",
    "SpikeAlerts",
    "StreamJob",
    "run_live",
]
