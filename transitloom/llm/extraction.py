"""Extract the main text of web pages using per-host consensus on the content container.

A host's pages are generated from a few templates. On most pages the container with the most prose
is the article, so its DOM path wins the vote for that host. That path then also locates the article
on pages where another container scores higher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
)

from transitloom.llm.tasks.pages import cast_votes, extract_texts
from transitloom.operators.joins import SkewAwareLookup
from transitloom.storage.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)"


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``path`` and ``by_consensus`` for every row.

    Text is extracted from the container at one of the host's consensus paths. If no path matches
    or the page has no host, the page's highest-scoring container is used. Menus, headers, footers,
    sidebars, notices, adverts, forms, comments and hidden elements are removed. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. ``<br>`` ends a block.

    Null, empty and boilerplate-only pages produce empty text. If containers tie on score, the first
    is used. Duplicate rows are preserved, and other columns are ignored.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        host_paths: Output of ``learn_host_paths`` for an earlier crawl. By default, the paths are
            learned from ``pages``.
    """
    host_paths = (
        materialize(learn_host_paths(pages)) if host_paths is None else host_paths
    )
    pages_with_paths = SkewAwareLookup(host_paths, "host").join(
        _with_host(pages), "left"
    )
    schema = pages.select("page_id", "url").schema
    schema = (
        schema.add("text", "string")
        .add("path", "string")
        .add("by_consensus", "boolean")
    )
    return pages_with_paths.mapInArrow(extract_texts, schema)


def learn_host_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return each ``host`` with its consensus ``paths`` in priority order.

    Every page containing prose votes for the DOM path (tags and classes) of its highest-scoring
    container, and for the same path with all numbers replaced by wildcards. Exact paths rank before
    wildcard paths, then by descending vote count, with ties broken by path.

    Args:
        min_votes: Minimum number of votes for a path.
        min_share: Minimum fraction of the host's votes for a path. This also bounds the number of
            paths per host.
    """
    votes = (
        _with_host(pages)
        .filter("host IS NOT NULL")
        .select("host", "html")
        .mapInArrow(cast_votes, "host string, paths array<string>")
        .selectExpr("host", "posexplode(paths) AS (ballot, path)")
    )
    vote_counts = materialize(
        votes.groupBy(*votes.columns).agg(count("*").alias("n_votes"))
    )
    host_totals = vote_counts.groupBy("host", "ballot").agg(
        F.sum("n_votes").alias("turnout")
    )
    return (
        SkewAwareLookup(host_totals, "host", "ballot")
        .join(vote_counts.filter(col("n_votes") >= min_votes))
        .filter(col("n_votes") >= min_share * col("turnout"))
        .groupBy("host")
        .agg(
            expr("sort_array(collect_list(struct(ballot, -n_votes, path))) AS winners")
        )
        .select("host", array_distinct("winners.path").alias("paths"))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    return pages.select("page_id", "url", "html", host.alias("host"))
