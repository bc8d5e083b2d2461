"""Application defaults: windows, thresholds, limits, TTLs and retention periods."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column

from editpulse.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_time,
    shift_time,
)

# Output channels for the four analyses and the live feed.
STATS = "stats"
TOP_WIKIS = "top-wikis"
BOT_RATIO = "bot-ratio"
ALERTS = "alerts"
FEED = "feed"
RESULT_CHANNELS = (STATS, TOP_WIKIS, BOT_RATIO, ALERTS)
CACHED_CHANNELS = (STATS, TOP_WIKIS, BOT_RATIO)
DESTINATION_PREFIX = "/topic/"

# Number of partitions in the raw topic.
RECORD_PARTITIONS = 6

# Default values for events with a missing site or user.
UNKNOWN_SITE = "unknown"
ANONYMOUS_USER = "anonymous"

# Alert severities.
WARNING = "WARNING"
CRITICAL = "CRITICAL"

# Report sizes.
TOP_SITES = 10
HISTORY_LENGTH = 20
EXCERPT_LENGTH = 200
PROGRESS_STEP = 1000

# Serving-layer intervals, TTL and retention.
FEED_GAP = timedelta(milliseconds=200)
LATEST_CACHE_TTL = 5 * MINUTE
HISTORY_RETENTION = 24 * HOUR
SNAPSHOT_INTERVALS = {STATS: MINUTE, BOT_RATIO: 5 * MINUTE}


@dataclass(frozen=True)
class Retention:
    """Snapshot retention policy.

    Snapshots older than ``keep`` are deleted immediately by default, or at epoch-aligned intervals
    of ``every``.
    """

    keep: timedelta = HISTORY_RETENTION
    every: timedelta = MICROSECOND

    def cutoff(self, now: datetime) -> datetime:
        """Return the retention cutoff as of ``now``; earlier snapshots are deleted."""
        return now - (now - EPOCH) % self.every - self.keep


@dataclass(frozen=True)
class Windowing:
    """Epoch-aligned tumbling windows that accept late events for ``grace`` after their end."""

    size: timedelta
    grace: timedelta

    def __post_init__(self) -> None:
        if self.size <= timedelta(0) or self.grace < timedelta(0):
            raise ValueError(
                "a window needs a positive size and a grace that is not negative"
            )

    def start(self, time_col: Column | str) -> Column:
        """Return the start of the window containing ``time_col``."""
        return floor_time(time_col, self.size)

    def closes_at(self, time_col: Column | str) -> Column:
        """Return the stream time at which the window containing ``time_col`` becomes final."""
        return shift_time(self.start(time_col), self.size + self.grace)


WINDOWS = {
    STATS: Windowing(MINUTE, 10 * SECOND),
    TOP_WIKIS: Windowing(MINUTE, 10 * SECOND),
    BOT_RATIO: Windowing(5 * MINUTE, 30 * SECOND),
    ALERTS: Windowing(MINUTE, 30 * SECOND),
}


@dataclass(frozen=True)
class SpikeRule:
    """Alert thresholds as multiples of a site's baseline (the mean of recent non-empty windows)."""

    warning: float = 2.5
    critical: float = 4.0
    baseline_windows: int = 5
    windowing: Windowing = WINDOWS[ALERTS]

    def __post_init__(self) -> None:
        if self.baseline_windows < 1:
            raise ValueError("a baseline needs at least one window")
        if not 0 < self.warning <= self.critical:
            raise ValueError(
                "thresholds must be positive, with warning at most critical"
            )


SPIKE_RULE = SpikeRule()
