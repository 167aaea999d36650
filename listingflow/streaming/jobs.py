"""Registry of streaming jobs, each of which reads its input tables from a data directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from listingflow.sources.tables import load, read_table_stream, table_path
from listingflow.streaming import crawls, prices
from listingflow.streaming.live_table import LiveTable


@dataclass(frozen=True)
class StreamJob:
    """A live table's builder, streaming input (``follows``) and static inputs (``consults``).

    Set ``spread`` for jobs with expensive per-row processing; see ``read_table``.
    """

    build: Callable[..., LiveTable]
    follows: str
    consults: tuple[str, ...] = ()
    spread: bool = False

    def open(self, spark: SparkSession, data_dir: str, output: str) -> LiveTable:
        """Build the live table, ready to start or to resume from its checkpoint in ``output``."""
        path = table_path(data_dir, self.follows)
        stream_df = read_table_stream(spark, path, self.follows, self.spread)
        static_dfs = (load(spark, data_dir, table) for table in self.consults)
        return self.build(stream_df, *static_dfs, output)


STREAM_JOBS = {
    "listings": StreamJob(crawls.listings_feed, "listing_pages", spread=True),
    "first-cards": StreamJob(crawls.first_cards, "cards"),
    "new-products": StreamJob(crawls.new_products, "cards", consults=("seen_keys",)),
    "crawl-status": StreamJob(crawls.crawl_status, "cards", consults=("crawls",)),
    "catalogue": StreamJob(prices.live_catalogue, "raw_listings", spread=True),
    "hours": StreamJob(prices.hourly_figures, "raw_listings"),
    "alerts": StreamJob(prices.price_alerts, "raw_listings"),
}
