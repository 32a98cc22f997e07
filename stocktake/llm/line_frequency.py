"""Boilerplate lines by their frequency within a site.

For each host, the pages that hold a line are divided by all pages of the host.
Lines above a ratio are the site's furniture (menus, notices, footers) and are
dropped from its pages; the same words on another site stay. On a few pages the
ratio means little, so there a line must stand on most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.shared import private_name, stored

MAX_RATIO = 0.1
MIN_PAGES = 5
SMALL_RATIO = 0.5

_UNSEEN = r"(?is)<!--.*?-->|<(script|style|template|head)\b[^>]*>.*?</\1\s*>"
_BLOCK = (r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|html|li|"
          r"main|nav|ol|option|p|pre|section|select|table|tbody|td|tfoot|th|thead|tr|ul)\b[^>]*>")


def html_lines(html: Column) -> Column:
    """The visible text of a page, one line for each block of its markup."""
    text = F.regexp_replace(F.regexp_replace(html, _UNSEEN, " "), _BLOCK, "\n")
    return F.regexp_replace(F.regexp_replace(text, r"(?s)<[a-zA-Z/!][^>]*>", ""), r"[\x20\t]*\n\s*", "\n")


def url_host(url: Column) -> Column:
    """The lower-case host of an address, without user, port and ``www.``."""
    return F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_site_lines(pages: DataFrame, host_col: str, text_col: str = "text", max_ratio: float = MAX_RATIO,
                    min_pages: int = MIN_PAGES, dropped: str | None = None,
                    keep_whole: bool = False) -> DataFrame:
    """``pages`` with the text freed of lines that more than ``max_ratio`` of the
    host's pages hold. Lines on fewer than ``min_pages`` pages go if they stand on
    at least two, and on more than half of all.

    Lines end with a line feed, are compared without blanks at either end, and
    count once for each page; blank lines stay. Pages of a host with the same lines
    count as one: a page copied to another address is not furniture. A text that
    loses all its lines becomes empty, or stays as it is with ``keep_whole``.
    Rows with a null host form a site of their own, and null texts stay null.
    Repeated rows are kept; all other columns stay as they are.
    ``dropped`` names an extra column with the number of lines taken out.

    A host has at most (mean lines per page) / ``max_ratio`` such lines, however
    many pages it has, so each page can be given its host's whole list.
    """
    host, keys, kept = map(private_name, ("host", "keys", "kept"))
    named = F.coalesce(F.col(host_col).cast("string"), F.lit("\0"))
    lines = F.split(text_col, "\n", -1)
    sites = pages.select(named.alias("host"), F.array_distinct(F.transform(
        F.filter(lines, lambda x: F.trim(x) != ""), _line_key)).alias("keys")).withColumn("page", F.xxhash64("keys")).dropDuplicates(["host", "page"])
    holding = (sites.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"))
               .filter("n >= 2"))
    frequent = (holding.join(sites.groupBy("host").agg(F.count(F.lit(1)).alias("total")), "host")
                .filter(F.col("n") > F.when(F.col("n") >= min_pages, max_ratio).otherwise(max(max_ratio, SMALL_RATIO)) * F.col("total")))
    furniture = stored(frequent.groupBy(F.col("host").alias(host)).agg(F.collect_list("key").alias(keys)), "site-lines")

    own = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(F.col(keys), _line_key(x)))
    some = F.exists(F.col(kept), lambda x: F.trim(x) != "")
    less = F.size(kept) < F.size(lines)
    out = pages.withColumn(host, named).join(furniture, host, "left").withColumn(kept, F.when(F.col(keys).isNotNull(), own).otherwise(lines))
    changed = less & some if keep_whole else less
    if dropped:
        out = out.withColumn(dropped, F.coalesce(F.when(changed, F.size(lines) - F.size(kept)), F.lit(0)))
    text = F.when(changed, F.when(some, F.array_join(kept, "\n")).otherwise("")).otherwise(F.col(text_col))
    return out.withColumn(text_col, text).drop(host, keys, kept)
