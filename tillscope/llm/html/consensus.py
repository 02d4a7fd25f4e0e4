"""Extract articles using layouts learned by majority vote across each host's pages.

Scoring a page in isolation is unreliable: comments or a sidebar can outscore a short article.
Instead, each page votes for the path of its highest-scoring container, Spark aggregates the votes
by host, and each page is then parsed again to extract the text at its host's winning paths.
"""

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from tillscope.functions.columns import unique_column_name
from tillscope.llm.columns import text_or_empty, to_utf8_bytes
from tillscope.llm.html.containers import BODY_PATH, Layout
from tillscope.llm.tasks import apply_to_rows
from tillscope.operators.joins import null_safe_join
from tillscope.workspace import Workspace, materialize

CANDIDATES_TYPE = (
    "array<struct<path: long, is_best: boolean, text: long, best_text: long>>"
)
OUTLINE_TYPE = f"struct<shape: binary, paths: array<long>, ballot: {CANDIDATES_TYPE}>"
MIN_VOTES = 2
ARTICLES_PER_TEMPLATE_TEXT = 4


def extract_host(url_column: str) -> Column:
    """Extract the lowercase host without ``www.`` or port; empty if the URL is null or hostless."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return regexp_extract(lower(text_or_empty(url_column)), pattern, 1)


def _shape(layout: Layout) -> bytes:
    """Return a fingerprint of the page's set of container paths."""
    return xxhash.xxh3_128_digest(str(sorted(set(layout.paths.values()))))


def _parse_outline(
    html: bytes,
) -> tuple[bytes, list[int], list[tuple[int, bool, int, int]]]:
    layout = Layout(html)
    return _shape(layout), list(set(layout.paths.values())), layout.ballot()


def _extract_outlines(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """Return ``host``, ``shape``, ``paths`` and ``ballot`` for each page that has a host."""
    outline = apply_to_rows(_parse_outline, OUTLINE_TYPE, to_utf8_bytes(html_column))
    return (
        pages.filter(extract_host(url_column) != "")
        .select(extract_host(url_column).alias("host"), outline.alias("outline"))
        .select("host", "outline.*")
    )


def _count_votes(outlines: DataFrame) -> DataFrame:
    n_texts, n_articles = (
        approx_count_distinct(name, rsd=0.1) for name in ("text", "best_text")
    )
    path_stats = (
        outlines.select("host", inline("ballot"))
        .groupBy("host", "path")
        .agg(
            count("*"),
            count_if("is_best"),
            n_texts * ARTICLES_PER_TEMPLATE_TEXT <= n_articles,
        )
        .toDF("host", "path", "pages", "votes", "repeats_itself")
    )
    n_votes, n_pages = col("votes"), col("pages")
    is_common = 2 * n_pages > col("host_pages")
    with Workspace(outlines.sparkSession, "votes") as workspace:
        path_stats = workspace.save(path_stats)
        host_counts = path_stats.filter(path_stats.path == BODY_PATH).select(
            "host", n_pages.alias("host_pages")
        )
        return materialize(
            null_safe_join(
                path_stats.filter(n_pages >= MIN_VOTES), host_counts, ["host"]
            )
            .withColumn("is_template", col("repeats_itself") & is_common)
            .filter(col("is_template") | (2 * n_votes > n_pages))
            .select("host", "path", "is_template", "votes", "pages")
        )


def learn_host_layouts(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return one row per ``host`` and winning or template (``is_template``) ``path`` hash.

    A path wins if it receives ``votes`` from a majority of the ``pages`` that contain it, so a host
    can have a winner for each of its layouts. A template path appears on most of the host's pages
    and has far fewer distinct texts than those pages have distinct articles. Votes are partially
    aggregated before the shuffle, so the cost of a skewed host is bounded by its distinct paths.
    """
    return _count_votes(_extract_outlines(pages, url_column, html_column))


def _build_shape_layouts(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build a ``layout`` per ``host`` and ``shape``: winners by descending votes, and templates."""
    sort_key = struct(-col("votes"), -col("pages"), "path")
    winners = sort_array(collect_list(when(~col("is_template"), sort_key))).path
    templates = sort_array(collect_list(when(col("is_template"), col("path"))))
    paths = outlines.select("host", "shape", explode("paths").alias("path")).distinct()
    return (
        null_safe_join(paths, layouts, ["host", "path"])
        .groupBy("host", "shape")
        .agg(
            struct(winners.alias("winners"), templates.alias("templates")).alias(
                "layout"
            )
        )
    )


def _extract_page_text(
    html: bytes, winners: list[int] | None, templates: list[int] | None
) -> str:
    return Layout(html).main_text(winners or (), set(templates or ()))


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    layouts: DataFrame | None = None,
) -> DataFrame:
    """Add each page's article as ``text``, without menus, notices, ads, comments or markup.

    Character references are decoded, and whitespace and block boundaries collapse to single
    spaces. Null, empty and boilerplate-only pages produce an empty string. Pages without a host
    fall back to their own container scores. Ties go to the earlier container. ``layouts`` defaults
    to :func:`learn_host_layouts` on the input pages, where duplicate rows each count as a vote.

    Each page receives only the winning and template paths it contains, so the number per host is
    not limited. These paths are aggregated once per host and distinct path set. Pages are shuffled
    only if that lookup table is too large to broadcast, in which case adaptive query execution
    splits the skewed partitions.
    """
    with Workspace(pages.sparkSession, "outlines") as workspace:
        outlines = workspace.save(_extract_outlines(pages, url_column, html_column))
        if layouts is None:
            layouts = _count_votes(outlines)
        shape_layouts = materialize(_build_shape_layouts(outlines, layouts))
    host_column, shape_column, layout_column = (
        unique_column_name(pages, name) for name in ("_host", "_shape", "_layout")
    )
    page_shape = apply_to_rows(
        lambda html: _shape(Layout(html)), "binary", to_utf8_bytes(html_column)
    )
    keyed_pages = pages.withColumns(
        {host_column: extract_host(url_column), shape_column: page_shape}
    )
    paths = col(layout_column).winners, col(layout_column).templates
    return (
        null_safe_join(
            keyed_pages,
            shape_layouts.toDF(host_column, shape_column, layout_column),
            [host_column, shape_column],
            "left",
        )
        .withColumn(
            "text",
            apply_to_rows(
                _extract_page_text, "string", to_utf8_bytes(html_column), *paths
            ),
        )
        .drop(host_column, shape_column, layout_column)
    )
