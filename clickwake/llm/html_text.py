"""Extract the main text of web pages using per-host voting on content paths.

Single-page extraction can mistake a long comment thread or notice for the article. Since a site uses
few templates, each page votes for the DOM path of its best container, Spark aggregates the votes by
host, and a second pass extracts every page using its host's top-voted paths.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwake.llm.page_layout import Page
from clickwake.llm.rows import column, sanitize_text
from clickwake.llm.workers import make_row_udf
from clickwake.plans.groups import join_lookup_table
from clickwake.plans.reuse import materialized

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.25


def extract_host(url: Column) -> Column:
    """Return the URL's host in lowercase, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _get_page_vote(markup: str) -> tuple[str, bytes] | None:
    """Return the best container's path and text digest, or None if it has no prose or its path would match anything."""
    page = Page(markup)
    best = page.best()
    if best.prose and (best.is_declared or re.search("[.#]", best.path)):
        return best.path, xxhash.xxh64_digest(page.text(best).encode())
    return None


def _extract_page_text(markup: str, paths: Sequence[str] | None) -> str:
    page = Page(markup)
    candidates = page.candidates()
    for path in paths or ():
        if matches := [
            node
            for node in candidates
            if path.endswith(node.step) and node.path == path
        ]:
            return page.text(max(matches, key=lambda node: node.score))
    return page.text(page.best())


def select_content_paths(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    min_votes: int = MIN_VOTES,
    min_share: float = MIN_VOTE_SHARE,
) -> DataFrame:
    """Return each `host` with the `paths` that reach `min_votes` and `min_share` of its votes, most votes first.

    Votes are deduplicated by text, so duplicate pages and site-wide notices cannot decide the result.
    Pages without a host or without text do not vote.
    """
    vote_udf = make_row_udf(
        pages.sparkSession, _get_page_vote, "STRUCT<path: STRING, digest: BINARY>"
    )
    votes = pages.select(
        extract_host(column(url_column)).alias("host"),
        F.inline(F.array(vote_udf(sanitize_text(html_column)))),
    )
    vote_counts = materialized(
        votes.dropna()
        .distinct()
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes")),
        "votes",
    )
    # At most 1 / min_share paths per host can qualify, and the rank filter drops the rest before the shuffle.
    top_paths = vote_counts.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("host").orderBy(F.desc("votes"), "path")
        ),
    )
    top_paths = top_paths.where(F.col("rank") <= int(1 / min_share))
    selected_paths = top_paths.join(
        vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout")), "host"
    ).where(
        F.col("votes") >= F.greatest(F.col("turnout") * min_share, F.lit(min_votes))
    )
    sorted_paths = F.sort_array(F.collect_list(F.struct("rank", "path")))
    return materialized(
        selected_paths.groupBy("host").agg(sorted_paths["path"].alias("paths")),
        "host-paths",
    )


def extract_main_text(
    pages: DataFrame,
    host_paths: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each input row's id, URL and article `text`, with one text block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.
    Character references are decoded, and whitespace within a block is collapsed. A page with a null URL,
    or that matches none of its host's paths, falls back to its own best container; ties go to the
    innermost and last. HTML may be malformed or of any length, and null gives an empty text. Ids may
    be null or duplicated, and empty input gives an empty result. Pass `host_paths` to reuse the output
    of `select_content_paths`.
    """
    if host_paths is None:
        host_paths = select_content_paths(pages, url_column, html_column)
    pages = pages.select(
        column(id_column), column(url_column), sanitize_text(html_column)
    ).toDF("id", "url", "html")
    pages_with_paths = join_lookup_table(
        pages.withColumn("host", extract_host(F.col("url"))),
        host_paths.select("host", "paths"),
        "host",
        "id",
    )
    text = make_row_udf(pages.sparkSession, _extract_page_text, "STRING")(
        "html", "paths"
    )
    return pages_with_paths.select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text")
    )
