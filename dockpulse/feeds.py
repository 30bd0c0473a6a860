"""Definitions of the three feeds and their identifiers in URLs, topics and archives."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.times import HOUR, MINUTE


@dataclass(frozen=True)
class Feed:
    """Metadata for one document type. ``name`` identifies the feed in a request URL."""

    name: str
    key: str
    topic: str
    file_ending: str
    poll_seconds: int

    @property
    def table(self) -> str:
        """Name of the stored table that holds the feed's messages."""
        return f"{self.key}_feed"


WEATHER_FEED = Feed("weather", "weather", "weather_topic", "_weather.json", HOUR)
INFO_FEED = Feed(
    "station_information",
    "station_info",
    "station_info_topic",
    "station_information.json",
    5 * MINUTE,
)
STATUS_FEED = Feed(
    "station_status",
    "station_status",
    "station_status_topic",
    "station_status.json",
    5 * MINUTE,
)

# Ordered by precedence, in case a URL contains more than one feed name.
FEEDS = (WEATHER_FEED, INFO_FEED, STATUS_FEED)

UNKNOWN_FEED = "unknown"
REJECTED_TOPIC = "rejected"
ALL_TOPICS = (*(feed.topic for feed in FEEDS), REJECTED_TOPIC)

# Allowed lateness: streams never drop a message as late if it is within this delay of its topic's latest message.
WATERMARK_DELAY_SECONDS = 10 * MINUTE
WATERMARK_DELAY = f"{WATERMARK_DELAY_SECONDS} seconds"


def lookup_feed_value(
    predicate: Callable[[Feed], Column], get_value: Callable[[Feed], Column | str]
) -> Column:
    """Return ``get_value(feed)`` for the first feed where ``predicate`` is true for the row, or null if none match."""
    first_feed, *other_feeds = FEEDS
    case_expr = F.when(predicate(first_feed), get_value(first_feed))
    for feed in other_feeds:
        case_expr = case_expr.when(predicate(feed), get_value(feed))
    return case_expr
