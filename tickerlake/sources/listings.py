"""Crawled directory listings: the archive links of one document kind.

Links stay in arrays per page until the end, so page order and positions need no
window or shuffle.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.markup import attribute, tag_pattern
from tickerlake.functions.text import file_name

#: Elements whose content is no markup.
TAG = tag_pattern("script|style|textarea|title|xmp|iframe|noembed|noframes")


def hrefs(page: str | None) -> list[str | None] | None:
    """Every <a> element's decoded href in page order, None where it has none."""
    if page is None:
        return None
    return [attribute(tag[4], "href") for tag in TAG.finditer(page) if tag[3] and not tag[2] and tag[3].lower() == "a"]


def page_links(pages: DataFrame) -> DataFrame:
    """(url, fetched_at, hrefs): every <a> element's decoded href, in page order
    (null where an element has no href)."""

    @F.pandas_udf("array<string>")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(hrefs)

    # Declared non-deterministic only so the optimizer never copies the call into
    # a pushed-down filter, which would run the Python helper twice.
    return pages.select("url", "fetched_at", extract.asNondeterministic()("html").alias("hrefs"))


def _kind_links(pages: DataFrame, kind: str) -> DataFrame:
    k = kind.lower()
    kept = F.filter("hrefs", lambda h: h.isNotNull() & (h != "") & h.contains(k))
    return page_links(pages).select("url", "fetched_at", kept.alias("links"))


def listing_links(pages: DataFrame, kind: str) -> DataFrame:
    """One row per kept link of the kind: url, fetched_at, pos (from 1, page
    order) and href.  Each crawl of a page is a page of its own."""
    return _kind_links(pages, kind).select(
        "url", "fetched_at", F.posexplode("links").alias("pos", "href")
    ).select("url", "fetched_at", (F.col("pos") + 1).cast("int").alias("pos"), "href")


def listing_manifest(pages: DataFrame, kind: str, year: str = "all") -> DataFrame:
    """Download list of the kind and year: link, page url + href, file name."""
    links = listing_links(pages, kind)
    if str(year) != "all":
        links = links.where(F.col("href").contains(str(year)))
    url = F.concat("url", "href")
    return links.select("url", "fetched_at", "pos", "href", url.alias("download_url"),
                        file_name(url).alias("file_name"))


def listing_latest(pages: DataFrame, kind: str) -> DataFrame:
    """The last link of the kind on each page, by position rather than year."""
    links = _kind_links(pages, kind)
    return links.where(F.size("links") > 0).select("url", "fetched_at", F.element_at("links", -1).alias("href"))


# ---- the same queries in DuckDB SQL, over views named after the input tables ----

# Patterns of the SQL, enough for pages without comments or odd attributes.
A_START_TAG = r"""(?is)<a(?:\s(?:"[^"]*"|'[^']*'|[^'">])*)?>"""
HREF_VALUE = r"""(?is)\shref\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]*)"""


def _sql_text(s: str) -> str:
    return s.replace("'", "''")


def _links_cte(kind: str) -> str:
    k = kind.lower()
    return f"""
page_tags AS (
  SELECT url, fetched_at, regexp_extract_all(html, '{_sql_text(A_START_TAG)}', 0) AS tags FROM listing_pages
),
page_values AS (
  SELECT url, fetched_at,
         list_transform(tags, lambda t: regexp_extract(t, '{_sql_text(HREF_VALUE)}', 1)) AS vals FROM page_tags
),
page_hrefs AS (
  SELECT url, fetched_at, list_transform(vals, lambda v:
           replace(replace(replace(replace(replace(replace(
             CASE WHEN length(v) >= 2 AND left(v, 1) = right(v, 1) AND left(v, 1) IN ('"', '''')
                  THEN v[2:-2] ELSE v END,
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&amp;', '&')
         ) AS hrefs
  FROM page_values
),
kept AS (
  SELECT url, fetched_at, list_filter(hrefs, lambda h: h <> '' AND contains(h, '{k}')) AS links FROM page_hrefs
),
listing_links AS (
  SELECT url, fetched_at, CAST(generate_subscripts(links, 1) AS INTEGER) AS pos, unnest(links) AS href FROM kept
)"""


LISTING_LINKS_SQL = "WITH " + _links_cte("itr") + "\nSELECT * FROM listing_links"

LISTING_MANIFEST_SQL = "WITH " + _links_cte("itr") + """
SELECT url, fetched_at, pos, href, url || href AS download_url,
       regexp_extract(url || href, '([^/]*)$', 1) AS file_name
FROM listing_links WHERE contains(href, '2024')"""

LISTING_LATEST_SQL = "WITH " + _links_cte("itr") + """
SELECT url, fetched_at, links[-1] AS href FROM kept WHERE len(links) > 0"""
