"""Match discovered links to their subsequent fetches, regardless of arrival order.

A stream-stream join requires a watermark and would drop late rows. Instead, both sides are stored
as compact events in a table partitioned by day, and each micro-batch recomputes matches only for
the partitions it may have affected.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.common import utc_date
from doorstep.operators.links import listing_links
from doorstep.operators.sequences import NearestNonNull, Sequences
from doorstep.sources import stores
from doorstep.streaming.arrivals import drain

MAX_WAIT_SECONDS = 3_600
MATCH_SCHEMA = "search_page_id bigint, href string, page_id bigint, status int, wait_seconds bigint"

_EVENT_SCHEMA = "url string, fetched_at timestamp, is_fetch boolean, page_id bigint, status int, day date"
_ONE_DAY = datetime.timedelta(days=1)


def match_fetches(
    search_pages: DataFrame, listing_pages: DataFrame, output: str
) -> DataFrame:
    """Write each link's first fetch within an hour to ``<output>/matches`` and return the table."""
    events_path = f"{output}/events"
    matches_path = f"{output}/matches"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumn("batch", F.lit(batch_id))
        batch_days = stores.overwrite_date_partitions(
            tagged_df, events_path, "day", "batch"
        )
        # A fetch just after midnight can match a link from the previous day.
        affected_days = batch_days | {day - _ONE_DAY for day in batch_days}
        days_to_read = affected_days | {day + _ONE_DAY for day in batch_days}
        events = stores.read_store(batch_df.sparkSession, events_path, _EVENT_SCHEMA)
        matches = find_first_fetches(events.where(F.col("day").isin(days_to_read)))
        stores.overwrite_date_partitions(
            matches.where(F.col("day").isin(affected_days)), matches_path, "day"
        )

    drain(
        build_crawl_events(search_pages, listing_pages),
        f"{output}/progress",
        process_batch,
    )
    return stores.read_store(search_pages.sparkSession, matches_path, MATCH_SCHEMA)


def build_crawl_events(search_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Union links and fetches as events. Each link uses its search page's ID and fetch time."""
    links = listing_links(search_pages, "fetched_at").selectExpr(
        "href AS url", "fetched_at", "false AS is_fetch", "search_page_id AS page_id"
    )
    fetches = listing_pages.selectExpr(
        "url", "fetched_at", "true AS is_fetch", "page_id", "status"
    )
    events = links.unionByName(fetches, allowMissingColumns=True)
    return events.withColumn("day", utc_date("fetched_at"))


def find_first_fetches(events: DataFrame) -> DataFrame:
    """Find the first fetch of each distinct link's URL, at discovery time or up to an hour later.

    Events are partitioned by URL and ordered by time, and each link looks ahead to the next fetch.
    This avoids a pairwise join, so the cost of a promoted URL scales only with its event count.
    """
    order_cols = ["fetched_at", "is_fetch", "page_id"]
    next_fetch = NearestNonNull(
        "IF(is_fetch, struct(fetched_at, page_id, status), NULL)", later=True
    )
    wait_micros = F.unix_micros("fetch.fetched_at") - F.unix_micros("fetched_at")
    return (
        Sequences.of(events, ["url"], order_cols)
        .look(fetch=next_fetch)
        .rows()
        .where("NOT is_fetch")
        .withColumn(
            "fetch", F.when(wait_micros <= MAX_WAIT_SECONDS * 1_000_000, F.col("fetch"))
        )
        .select(
            F.col("page_id").alias("search_page_id"),
            F.col("url").alias("href"),
            "fetch.page_id",
            "fetch.status",
            F.floor(wait_micros / 1_000_000).alias("wait_seconds"),
            "day",
        )
    )
