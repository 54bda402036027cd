"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree, stored as a table with one row per DOM path. Repeated parts of a site
are treated as template and varying parts as content. Importance is entropy-based: a node's content importance drops
as its text repeats across pages, and its presentation importance drops as its layout repeats. Low-importance
subtrees are then pruned from each page. The tree is aggregated by node, so large hosts do not cause skew.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.columns import unpack_row
from tillbook.llm.page_outline import Outline
from tillbook.llm.page_profile import BOILERPLATE_WEIGHT, PROFILE_SCHEMA, build_profile
from tillbook.operators.frames import exprs
from tillbook.operators.materialize import broadcast_if_small, materialize

# Each additional layout of a node shifts weight from content importance to presentation importance.
_ATTENUATION = 0.9

_HOST_PATTERN = re.compile(
    r"\s*(?:[a-z][a-z\d+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
)


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    min_pages: int = 3,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main `text` and its length `n_chars`, overwriting existing columns with those names.

    A page's body is the node with the most important text. Other text is dropped if its importance, or that of an
    enclosing subtree that excludes the body, is below `threshold` times the body's. Blocks are joined with newlines.

    Markup and links also lower importance, and are the only signal for nodes found on fewer than `min_pages` distinct
    pages. Duplicate pages count once. Plain prose in an `article` element is never treated as repeated, nor is a
    main heading located with most of the paragraphs.

    A page without a host is treated as its own site. Null, empty or boilerplate-only HTML yields an empty string.
    Duplicate rows get identical results. `pages` is scanned twice.
    """
    rows = pages.select(
        F.struct("*").alias("row"),
        F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").alias("html"),
        F.xxhash64(url_col).alias("url_hash"),
        F.xxhash64(html_col).alias("html_hash"),
    )
    keys = ["url_hash", "html_hash"]
    profiles = materialize(
        rows.select(*keys, _extract_profile("url", "html").alias("profile")).select(
            *keys, "profile.*"
        )
    )
    tree = broadcast_if_small(build_style_tree(profiles, min_pages))
    noise = (
        profiles.select(*keys, F.inline("leaves"))
        .withColumnRenamed("node", "leaf")
        .withColumn("node", F.expr("explode(ancestors || array(leaf))"))
        .join(tree, "node")
        .groupBy(*keys, "leaf", "n_chars", "weight", "is_article")
        .agg(
            *exprs(
                "weight * if(is_article, 1, max(if(node = leaf, content, 0))) AS importance",
                "collect_set(struct(node, composite)) FILTER (WHERE node != leaf AND NOT is_article) AS branches",
                "collect_set(node) AS path",
            )
        )
        .groupBy(*keys)
        .agg(
            *exprs(
                "max(struct(importance * importance * n_chars AS mass, importance, leaf, path)) AS body",
                "collect_list(struct(leaf, weight, importance, branches)) AS leaves",
            )
        )
        .select(*keys, _noisy_leaves(threshold).alias("noise"))
    )
    cleaned = rows.join(broadcast_if_small(noise), keys, "left").withColumn(
        "text", _extract_pruned_text("url", "html", "noise")
    )
    return unpack_row(
        cleaned.withColumn("n_chars", F.length("text").cast("long")),
        "row",
        "text",
        "n_chars",
    )


def build_style_tree(profiles: DataFrame, min_pages: int) -> DataFrame:
    """Return each `node` with the importance of its own text (`content`) and of its subtree (`composite`)."""
    layouts = (
        profiles.select("content", F.inline("layouts"))
        .groupBy("node", "layout")
        .agg(F.expr("count(DISTINCT content) AS n"))
        .groupBy("node")
        .agg(
            *exprs(
                "coalesce(1 - try_divide(sum(n * ln(n)), sum(n) * ln(sum(n))), 1) AS presentation",
                f"if(sum(n) < {min_pages}, 1, power({_ATTENUATION}, count(*))) AS content_share",
            )
        )
    )
    leaves = (
        profiles.select("content", F.inline("leaves"))
        .groupBy("content", "node")
        .agg(F.expr("max(struct(n_chars, weight, texts, ancestors)) AS leaf"))
        .select("node", "leaf.*")
    )
    # A text that appears on n of a node's m pages has entropy log(n) / log(m).
    text_spreads = (
        leaves.selectExpr("node", "explode(texts) AS text")
        .groupBy("node", "text")
        .count()
        .groupBy("node")
        .agg(F.expr("avg(ln(count)) AS spread"))
    )
    return (
        leaves.groupBy("node", "ancestors")
        .agg(*exprs("count(*) AS n_pages", "sum(n_chars * weight) AS volume"))
        .join(text_spreads, "node")
        .selectExpr(
            "node AS leaf",
            "volume",
            f"if(n_pages < greatest({min_pages}, 2), 1, 1 - spread / ln(n_pages)) AS content",
            "explode(ancestors || array(node)) AS node",
        )
        .groupBy("node")
        .agg(
            *exprs(
                "max(if(node = leaf, content, 0)) AS content",
                "sum(content * volume) / sum(volume) AS below",
            )
        )
        .join(layouts, "node")
        # Round away floating-point differences caused by summation order, so reruns are deterministic.
        .selectExpr(
            "node",
            "round(content, 6) AS content",
            "round((1 - content_share) * presentation + content_share * below, 6) AS composite",
        )
    )


def _noisy_leaves(threshold: float) -> Column:
    cutoff = f"{threshold} * body.importance"
    return F.expr(
        f"""filter(leaves, it -> it.weight <= {BOILERPLATE_WEIGHT} OR it.importance < {cutoff}
            OR exists(it.branches, branch -> branch.composite < {cutoff} AND NOT array_contains(body.path, branch.node))
        ).leaf"""
    )


def _extract_profile(url_col: str, html_col: str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(PROFILE_SCHEMA))

    @F.arrow_udf(PROFILE_SCHEMA)
    def profile_pages(urls: pa.Array, pages: pa.Array) -> pa.Array:
        return pa.array(
            map(build_profile, _parse_outlines(urls, pages)), arrow_type, size=len(urls)
        )

    return profile_pages(url_col, html_col)


def _extract_pruned_text(url_col: str, html_col: str, noise_col: str) -> Column:
    @F.arrow_udf("string")
    def prune_pages(urls: pa.Array, pages: pa.Array, noise: pa.Array) -> pa.Array:
        noisy_node_sets = (set(nodes.as_py() or ()) for nodes in noise)
        texts = (
            "\n".join(
                block.text
                for block in outline.blocks
                if block.element.node not in noisy_nodes
            )
            for outline, noisy_nodes in zip(
                _parse_outlines(urls, pages), noisy_node_sets
            )
        )
        return pa.array(texts, pa.string(), size=len(urls))

    return prune_pages(url_col, html_col, noise_col)


def _parse_outlines(urls: pa.Array, pages: pa.Array) -> Iterator[Outline]:
    for url, html in zip(urls, pages):
        url, html = url.as_py() or "", html.as_py() or ""
        host = _HOST_PATTERN.match(url.lower())[1]
        yield Outline(host or html, html)
