"""Extract the main text of web pages using the container paths most common on each host.

Scoring a page in isolation is unreliable: its comments may be longer than its article. A site
builds its pages from a few templates, so the best container on most pages also fits the rest.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from stallworks.llm.frames import nest_rows, join_summary, text_or_empty, unnest_rows
from stallworks.llm.page_layout import PageLayout
from stallworks.operators.joins import lookup_join
from stallworks.scratch import materialize

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


def host_of(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST, 1)), lit(""))


def vote_on_paths(
    pages: DataFrame,
    min_share: float = 0.2,
    min_votes: int = 2,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each `host` with its selected `paths`, sorted by votes descending, then by path.

    Every page with text votes for the path of its best container. A path lists the tags and
    classes of the containers leading to it, with numbers masked. A path is selected if it has at
    least `min_votes` and `min_share` of its host's votes, which also bounds the paths per host.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")

    @arrow_udf("string")
    def find_best_path(html: pa.Array) -> pa.Array:
        return pa.array(
            [PageLayout(page.as_py()).best_path() for page in html], pa.string()
        )

    host = host_of(col(url_column))
    path = find_best_path(text_or_empty(html_column))
    page_paths = pages.where(host.isNotNull()).select(
        host.alias("host"), path.alias("path")
    )
    votes = materialize(page_paths.groupBy("host", "path").count()).where(
        "path IS NOT NULL"
    )
    host_totals = votes.groupBy("host").agg(F.sum("count").alias("total"))
    ranked = sort_array(collect_list(struct(-col("count"), "path")))
    return (
        lookup_join(
            votes.where(col("count") >= min_votes), host_totals, "host", "inner"
        )
        .where(col("count") >= min_share * col("total"))
        .groupBy("host")
        .agg(ranked["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame,
    host_paths: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main `text`: one line per block, without markup, menus, ads or comments.

    The text comes from the first of the host's selected paths that has text on the page, falling
    back to the page's own best container. `host_paths` can be precomputed with `vote_on_paths`.

    Null or empty HTML yields an empty string, and malformed HTML is parsed on a best-effort basis.
    A page without a host uses its own best container. Pages are never truncated. Duplicate pages
    each vote and are each extracted. An existing `text` column is overwritten. Empty input returns
    an empty DataFrame.
    """
    if host_paths is None:
        host_paths = vote_on_paths(
            pages, url_column=url_column, html_column=html_column
        )

    @arrow_udf("string")
    def extract_text(html: pa.Array, paths: pa.Array) -> pa.Array:
        inputs = zip(html, paths.to_pylist())
        texts = [
            PageLayout(page.as_py()).main_text(top_paths or ())
            for page, top_paths in inputs
        ]
        return pa.array(texts, pa.string())

    joined = join_summary(
        nest_rows(pages, host=host_of(col(url_column))), host_paths, "host", "left"
    )
    text = extract_text(text_or_empty(f"row.{html_column}"), "paths")
    return unnest_rows(joined.withColumn("text", text), "text")
