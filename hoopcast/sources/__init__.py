"""Sources and sinks: raw feeds, the keyed table store, model bundles, CSV."""

from hoopcast.sources.feeds import Feeds, read_feed
from hoopcast.sources.store import TableStore

__all__ = ["Feeds", "TableStore", "read_feed"]
