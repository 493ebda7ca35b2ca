"""Feed schemas, readers for the landing zone and the typed tables."""

from acqlens.sources.schemas import FEED_NAMES, FEEDS, FeedSpec
from acqlens.sources.tables import Feeds

__all__ = ["FEED_NAMES", "FEEDS", "FeedSpec", "Feeds"]
