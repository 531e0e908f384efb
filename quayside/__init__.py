"""Load dated feeds into tables that keep row history, on Spark."""

from quayside.spec import FeedSpec, Field

__all__ = ["FeedSpec", "Field"]
