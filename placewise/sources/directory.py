"""Read a crawler's fetches from a paginated neighbourhood directory.

Fetches are `(fetch_id, url, fetched_at, http_status, html)` rows. A place is keyed by `state` and
`slug`. HTML is large and expensive to read, so fetches are filtered before parsing and the HTML
is dropped right after.

The scan is pruned in two ways. A filter on the URL prefix is pushed down, which skips files and
row groups when the crawl is sorted or split by place. If the crawl is partitioned, by any columns,
HTML is also read only from the partitions that contain a selected fetch.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    conv,
    explode,
    isnotnull,
    left,
    lit,
    max_by,
    md5,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    struct,
    when,
)

from placewise.config import DIRECTORY_CONFIG, Directory
from placewise.functions.columns import quoted
from placewise.functions.html_items import extract_html_items
from placewise.functions.text import slugify
from placewise.operators.lookup import fits_a_broadcast, lookup_join
from placewise.operators.sizes import materialize_with_size, inherit_size_estimate
from placewise.session import repartition_across_cores
from placewise.storage.files import get_partition_columns
from placewise.storage.outputs import publish_table

PLACE_KEY_COLUMNS = ("state", "slug")
PAGE_KEY_COLUMNS = (*PLACE_KEY_COLUMNS, "page")

# Holds the crawl partition values of each selected fetch.
_PARTITION_COLUMN = "_partition"


def harvest(fetches: DataFrame, directory: Directory = DIRECTORY_CONFIG) -> DataFrame:
    """Return every place's current names as `(state, slug, page, pos, name)` rows."""
    return get_current_names(
        read_pages(fetches, latest_pages(fetches, directory), directory)
    )


def get_latest_state_pages(
    fetches: DataFrame, directory: Directory = DIRECTORY_CONFIG
) -> DataFrame:
    """Return the `latest_pages` of the state configured for city lookups."""
    is_page, url_parts = _parse_url(directory)
    in_state = (
        _state_prefix_filter(directory)
        & is_page
        & (url_parts["state"] == directory.state)
    )
    return latest_pages(fetches.filter(in_state), directory)


def parse_city_pages(
    cities: DataFrame,
    fetches: DataFrame,
    state_pages: DataFrame,
    directory: Directory = DIRECTORY_CONFIG,
) -> DataFrame:
    """Parse the state's latest pages that match a `city_key` in `cities`."""
    city_pages = state_pages.join(
        cities.select(slugify("city_key").alias("slug")), "slug", "left_semi"
    )
    state_fetches = fetches.filter(_state_prefix_filter(directory))
    return read_pages(
        state_fetches, inherit_size_estimate(city_pages, state_pages), directory
    )


def write_partitioned_crawl(
    fetches: DataFrame,
    path: str,
    num_buckets: int,
    directory: Directory = DIRECTORY_CONFIG,
) -> DataFrame:
    """Publish all fetches in a layout optimized for pruning and return the stored table.

    The table is partitioned by `url_state` and then by `slug_bucket`, a hash of the slug modulo
    `num_buckets`. Both are null for URLs that are not place pages. Files are sorted by URL.
    """
    is_page, url_parts = _parse_url(directory)
    slug_hash = conv(left(md5(url_parts["slug"]), lit(4)), 16, 10).cast("int")
    partition_columns = {
        "url_state": url_parts["state"],
        "slug_bucket": slug_hash % num_buckets,
    }
    keyed = fetches.withColumns(
        {name: when(is_page, column) for name, column in partition_columns.items()}
    )
    ordered = keyed.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, "url", "fetched_at"
    )
    return publish_table(ordered, path, list(partition_columns))


def join_cities_to_pages(cities: DataFrame, pages: DataFrame) -> DataFrame:
    """Join distinct `city_key` values to their pages. Cities with the same slug share pages."""
    return pages.join(cities.withColumn("slug", slugify("city_key")), "slug")


def listed_names(cities: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the `cities` columns plus `page`, `pos` and `name` for each name on their pages."""
    items = explode_items(join_cities_to_pages(cities, pages), *cities.columns, "page")
    return items.filter(isnotnull("name"))


def filter_place_fetches(
    fetches: DataFrame, directory: Directory = DIRECTORY_CONFIG
) -> DataFrame:
    """Keep the fetches whose URL is a place page, adding `state`, `slug` and `page`.

    `page` is null if the number overflows an int; no contiguous run of pages could reach it.
    """
    is_page, url_parts = _parse_url(directory)
    return fetches.filter(is_page).withColumns(url_parts)


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL. Partial aggregation avoids skew from hot URLs."""
    value_columns = [name for name in fetches.columns if name != "url"]
    latest = max_by(struct(*value_columns), struct("fetched_at", "fetch_id"))
    return fetches.groupBy("url").agg(latest.alias("latest")).select("url", "latest.*")


def latest_pages(
    fetches: DataFrame, directory: Directory = DIRECTORY_CONFIG
) -> DataFrame:
    """Return the latest fetch of each place page without reading the `html` column."""
    if partition_columns := get_partition_columns(fetches):
        fetches = fetches.withColumn(
            _PARTITION_COLUMN, struct(*map(quoted, partition_columns))
        )
    return materialize_with_size(
        filter_place_fetches(latest_fetches(fetches.drop("html")), directory)
    )


def parse_page_items(
    pages: DataFrame, directory: Directory = DIRECTORY_CONFIG
) -> DataFrame:
    """Replace `html` with `items`, which has one name or null for each container on the page."""
    return pages.withColumn("items", extract_html_items("html", directory)).drop("html")


def read_pages(
    fetches: DataFrame, pages: DataFrame, directory: Directory = DIRECTORY_CONFIG
) -> DataFrame:
    """Add `items` to a subset of `latest_pages`, materializing the result to avoid reparsing.

    The HTML is shuffled once: to repartition it across all cores if `pages` can be broadcast,
    otherwise for the join.
    """
    if _PARTITION_COLUMN in pages.columns:
        fetches = fetches.filter(_build_partition_filter(pages))
        pages = inherit_size_estimate(pages.drop(_PARTITION_COLUMN), pages)
    html = fetches.select("fetch_id", "html")
    if fits_a_broadcast(pages):
        pages_with_html = repartition_across_cores(
            html.join(broadcast(pages), "fetch_id")
        )
    else:
        pages_with_html = html.join(pages.hint("shuffle_hash"), "fetch_id")
    # Deduplicate fetches after parsing, once each page has been reduced to its names.
    return materialize_with_size(
        parse_page_items(pages_with_html, directory).distinct()
    )


def explode_items(pages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per item with the given columns, `pos` and `name`."""
    # An inner explode would make Spark parse each page twice, once just to check for items.
    exploded = pages.select(*columns, posexplode_outer("items").alias("pos", "name"))
    return exploded.filter(isnotnull("pos"))


def get_current_names(pages: DataFrame) -> DataFrame:
    """Return the names on contiguous pages, given a materialized table with one parsed row per URL."""
    return explode_items(filter_contiguous_pages(pages), *PAGE_KEY_COLUMNS).filter(
        isnotnull("name")
    )


def filter_contiguous_pages(
    pages: DataFrame, key_columns: Sequence[str] = PLACE_KEY_COLUMNS
) -> DataFrame:
    """Keep each place's pages 1, 2, ..., stopping before the first missing or empty page."""
    page_counts = inherit_size_estimate(
        count_contiguous_pages(pages, key_columns), pages
    )
    if not fits_a_broadcast(page_counts):
        page_counts = materialize_with_size(page_counts)
    contiguous = lookup_join(pages, page_counts, *key_columns).filter(
        col("page") <= col("pages_done")
    )
    return contiguous.drop("pages_done")


def count_contiguous_pages(
    pages: DataFrame, key_columns: Sequence[str] = PLACE_KEY_COLUMNS
) -> DataFrame:
    """Return `pages_done`, the last page before the first gap, for places whose page 1 has items.

    Page N spans the boundaries N - 1 and N. A boundary touched by only one non-empty page starts
    or ends a run. Counting boundaries avoids a window, so no place has to fit in a single task.
    """
    boundary = col("border")
    return (
        pages.filter((size("items") > 0) & isnotnull("page"))
        .select(*key_columns, explode(array(col("page") - 1, "page")).alias("border"))
        .groupBy(*key_columns, "border")
        .count()
        .filter(col("count") == 1)
        .groupBy(*key_columns)
        .agg(
            F.min(boundary).alias("start"),
            F.min(when(boundary > 0, boundary)).alias("pages_done"),
        )
        .filter(col("start") == 0)
        .drop("start")
    )


def build_page_url(
    city: Column | str, page: Column, directory: Directory = DIRECTORY_CONFIG
) -> Column:
    """Build the URL of a city's page."""
    values = {
        "state": lit(directory.state),
        "slug": slugify(city),
        "page": page,
        None: lit(""),
    }
    template_parts = _parse_url_template(directory)
    return concat(
        *(part for text, name in template_parts for part in (lit(text), values[name]))
    )


def generate_page_urls(
    cities: DataFrame, max_pages: int, directory: Directory = DIRECTORY_CONFIG
) -> DataFrame:
    """Expand each `city_key` row into one row per `page` from 1 to `max_pages`, with its `url`."""
    if max_pages < 1:
        raise ValueError(f"max_pages must be at least 1, not {max_pages}.")
    pages = cities.withColumn("page", explode(sequence(lit(1), lit(max_pages))))
    return pages.withColumn("url", build_page_url("city_key", col("page"), directory))


def _parse_url(directory: Directory) -> tuple[Column, dict[str, Column]]:
    """Return whether `url` is a place page, and columns for its `state`, `slug` and `page`."""
    placeholder_patterns = {
        "state": "([^/]+)",
        "slug": "([^/]+)",
        "page": "([1-9][0-9]*)",
        None: "",
    }
    template_parts = _parse_url_template(directory)
    pattern = (
        "^"
        + "".join(
            re.escape(text) + placeholder_patterns[name]
            for text, name in template_parts
        )
        + r"\z"
    )
    url_parts = {
        name: regexp_extract("url", pattern, group)
        for group, (_, name) in enumerate(template_parts, start=1)
        if name
    }
    url_parts["page"] = url_parts["page"].try_cast("int")
    url_parts.setdefault("state", lit(directory.state))
    return col("url").rlike(pattern), url_parts


def _state_prefix_filter(directory: Directory) -> Column:
    """Build a pushdown filter on the `url` prefix shared by all pages of the directory's state."""
    prefix = ""
    for text, name in _parse_url_template(directory):
        prefix += text + (directory.state if name == "state" else "")
        if name != "state":
            break
    return col("url").startswith(prefix)


def _build_partition_filter(pages: DataFrame) -> Column:
    """Build a partition pruning filter from the partition values of `pages`.

    Collects at most one row per crawl partition, all of which Spark has already listed.
    """
    partitions = pages.select(f"{_PARTITION_COLUMN}.*").distinct()
    rows, conditions = partitions.collect(), []
    for name in partitions.columns:
        column = col(quoted(name))
        values = {row[name] for row in rows}
        conditions.append(
            column.isin(values - {None}) | (column.isNull() & lit(None in values))
        )
    return reduce(operator.and_, conditions)


def _parse_url_template(directory: Directory) -> list[tuple[str, str | None]]:
    """Split the URL template into pairs of literal text and the placeholder that follows it."""
    return [
        (text, name) for text, name, _, _ in Formatter().parse(directory.url_template)
    ]
