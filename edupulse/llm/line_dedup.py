"""Boilerplate lines of web sites, found by how often a site's pages repeat them.

Menus, banners and footers repeat on the pages of a site but rarely on other
sites, so a line is judged within its host: the pages that contain it,
divided by all pages of the host. Lines above a ratio are dropped. The ratio
is low, since sections of a site have their own menus, and adverts and footers
change: each stands on a few percent of the pages, most lines of articles on one. Only
(host, line hash) pairs are shuffled; what remains of them is short, since a
host has at most fifty times as many such lines as an average page has lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupulse.session import cut_lineage

ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}
#: What a browser does not show; a comment or script that is never closed runs to the end of the page.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|noscript)\b.*?(?:</\1\s*+>|\z)"
BREAKS = r"(?i)<(?:br|hr|/?(?:p|div|li|ul|ol|h[1-6]|tr|td|th|table|title|head|body|nav|article|section|header|footer|aside|main|blockquote|pre))\b[^<>]*>"
BLANKS = " \t\r\f\v"


def html_lines(html: Column | str) -> Column:
    """Visible lines of a page: one per block element, trimmed, empty ones left out. Null gives no lines."""
    text = F.coalesce(F.col(html) if isinstance(html, str) else html, F.lit(""))
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, HIDDEN, ""), BREAKS, "\n"), r"<[^<>]*>", "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS))), lambda line: line != "")


def host_of(url: Column | str) -> Column:
    """Lower-case host of a URL, null where there is none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_site_boilerplate(pages: DataFrame, max_ratio: float = 0.02, min_pages: int = 3) -> DataFrame:
    """Drop the lines that stand on more than ``max_ratio`` of their host's pages.

    ``pages`` has page_id, host and lines (array of string). A line must also
    stand on at least ``min_pages`` pages, so the pages of a tiny site are not
    emptied. Returns one row per page: page_id, host, lines (those that stay,
    in order), n_lines and n_dropped. A line that repeats within a page counts
    once. Pages without a host keep all lines; null lines mean none; repeated
    rows are pages of their own; other columns are ignored whatever their names.
    """
    pages = cut_lineage(pages.select(F.col("page_id").cast("long").alias("page_id"), "host", F.coalesce("lines", F.array().cast("array<string>")).alias("lines")))
    hosted = pages.filter(F.col("host").isNotNull())
    totals = hosted.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    counts = hosted.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("holding")).filter(F.col("holding") >= min_pages)
    frequent = counts.join(totals, "host").filter(F.col("holding") > F.col("pages") * max_ratio)
    by_host = frequent.groupBy("host").agg(F.collect_set("line").alias("boilerplate"))
    # Written out, they are shuffled anew for the join, and the pages of a very large host can be split there.
    by_host = cut_lineage(by_host)
    known = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(known, F.xxhash64(line)))
    return pages.join(by_host, "host", "left").select(
        "page_id", "host", kept.alias("lines"), F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(kept)).cast("long").alias("n_dropped")
    )
