"""Extract article text from web pages by removing each site's template.

Every page is parsed once into text blocks, each with the hash of its element's subtree. Spark
counts how many pages of a host contain each subtree and removes the frequent ones. A subtree can
only repeat if its descendants do, so checking the innermost subtrees removes the whole template.

Frequency cannot detect boilerplate that varies between pages, such as comments, or any boilerplate
on hosts with very few pages. Elements marked up as navigation, adverts or similar are therefore
removed as well.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from valuesift.functions.arrays import let
from valuesift.llm.html_blocks import Element, Page
from valuesift.llm.texts import map_texts
from valuesift.operators.joins import lookup_join
from valuesift.sources.scratch import materialize

_BLOCKS_SCHEMA = "array<struct<subtree: long, text: string, in_body: boolean>>"
_BLOCK_ARROW_TYPE = pa.struct(
    [("subtree", pa.int64()), ("text", pa.string()), ("in_body", pa.bool_())]
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Frequency thresholds for classifying a subtree as part of a site template.

    A subtree must appear on at least ``min_pages`` and ``min_share`` of its host's pages. Articles
    quote one another and repeat stock phrases, so inside an article body it must also reach
    ``min_body_share``. Pages with identical content are counted once.
    """

    min_pages: int = 5
    min_share: float = 0.02
    min_body_share: float = 0.7


def _build_range_sum(values: Iterable[int]) -> Callable[[Element], int]:
    """Return a function that sums the per-block ``values`` within a given element."""
    prefix_sums = list(accumulate(values, initial=0))
    return (
        lambda element: prefix_sums[element.blocks.stop]
        - prefix_sums[element.blocks.start]
    )


def _non_boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask of the blocks outside all boilerplate elements (navigation, adverts, etc.).

    An element containing the title is exempt if it is the article or wraps most of the page. So is
    a form around the main element, because some frameworks wrap the entire page in a form.
    """
    text_length = _build_range_sum(len(block.text) for block in page.blocks)
    count_titles = _build_range_sum(block.owner.tag == "h1" for block in page.blocks)
    count_main_blocks = _build_range_sum(block.owner.in_main for block in page.blocks)
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in page.elements:
        has_title = count_titles(element) and element.tag not in ("header", "nav")
        is_exempt = has_title and (
            element.is_main or 2 * text_length(element) > text_length(page.root)
        )
        wraps_main = (
            element.tag == "form" and not element.in_main and count_main_blocks(element)
        )
        if element.is_chrome and not (is_exempt or wraps_main):
            depth_deltas[element.blocks.start] += 1
            depth_deltas[element.blocks.stop] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


def _locate_article(page: Page, is_content: list[bool]) -> tuple[range, range]:
    """Return the block ranges of the candidate article and of its high-confidence body.

    Both cover the largest ``article`` element, falling back to ``main``, excluding short teasers.
    If neither exists, the body is the element with the most paragraph text, and the article is
    expanded through its ancestors until it includes the title.
    """
    block_lengths = [
        len(block.text) if is_candidate and not block.is_mostly_links else 0
        for block, is_candidate in zip(page.blocks, is_content)
    ]
    is_title = [
        block.owner.tag == "h1" and n > 0
        for block, n in zip(page.blocks, block_lengths)
    ]
    text_length = _build_range_sum(block_lengths)
    count_titles = _build_range_sum(is_title)
    min_length = sum(block_lengths) / 4
    candidates = [
        e
        for e in page.elements
        if e.is_main and (count_titles(e) or text_length(e) > min_length)
    ]
    if candidates:
        article = max(
            candidates,
            key=lambda e: (e.tag == "article", count_titles(e) > 0, text_length(e)),
        )
        return article.blocks, article.blocks
    chars_by_element = Counter({page.root: 0})
    for block, n_chars in zip(page.blocks, block_lengths):
        is_paragraph = block.owner.parent and len(block.owner.blocks) == 1
        chars_by_element[
            block.owner.parent.block if is_paragraph else block.owner
        ] += n_chars
    article = body = max(chars_by_element, key=chars_by_element.get)
    title_index = max((i for i in range(body.blocks.stop) if is_title[i]), default=-1)
    while article.parent and title_index not in article.blocks:
        article = article.parent.block
    return article.blocks, body.blocks if body.tag not in ("", "body") else range(0)


def _extract_blocks(html: bytes) -> list[tuple]:
    """Return all blocks of a page. Blocks excluded by markup still count, but have null text."""
    page = Page(html.decode(errors="replace"))
    is_content = _non_boilerplate_mask(page)
    article, body = _locate_article(page, is_content)
    blocks = []
    for i, block in enumerate(page.blocks):
        keep_text = (
            is_content[i] and i in article and (i in body or not block.is_mostly_links)
        )
        blocks.append(
            (block.owner.subtree, block.text if keep_text else None, i in body)
        )
    return blocks


def _parse_pages(pages: list[bytes]) -> pa.Array:
    return pa.array(
        [_extract_blocks(html) for html in pages], pa.list_(_BLOCK_ARROW_TYPE)
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lower-cased host without user info or port, or null if it has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[.*?\]|[^/?#:]*)", 1
    )
    return nullif(lower(host), lit(""))


def _detect_templates(parsed: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Return each host's ``template`` subtree hashes and their ``body_template`` subset.

    Regardless of host size, a template has at most 1 / ``min_share`` times as many subtrees as an
    average page.
    """
    pages = parsed.filter(col("host").isNotNull())
    page_counts = pages.groupBy("host").agg(count_distinct("content").alias("n_pages"))
    frequent_subtrees = (
        pages.select("host", "content", explode("blocks.subtree").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count_distinct("content").alias("n_with"))
        .filter(col("n_with") >= thresholds.min_pages)
    )
    share = col("n_with") / col("n_pages")
    subtree = col("subtree")
    body_template = collect_list(when(share >= thresholds.min_body_share, subtree))
    return (
        lookup_join(
            frequent_subtrees,
            page_counts.filter(col("n_pages") >= thresholds.min_pages),
            ["host"],
        )
        .filter(share >= thresholds.min_share)
        .groupBy("host")
        .agg(
            collect_list(subtree).alias("template"),
            body_template.alias("body_template"),
        )
    )


def _non_template_blocks() -> Column:
    """Filter out template ``blocks``, searching only the template subtrees present on the page."""

    def filter_blocks(page_templates: Column) -> Column:
        def is_non_template(block: Column) -> Column:
            return ~array_contains(
                page_templates[block["in_body"].cast("int")], block["subtree"]
            )

        return F.filter("blocks", is_non_template)

    templates = (coalesce(name, array()) for name in ("template", "body_template"))
    return let(
        array(*(array_intersect(t, "blocks.subtree") for t in templates)), filter_blocks
    )


def extract_articles(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text``, ``n_chars`` and template block count per row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. ``n_template_blocks`` counts the blocks that match the host's
    template. The entire ``html`` is parsed, even if long or malformed; null produces empty text.
    Pages whose URL is null or has no host are filtered by markup alone. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    blocks = map_texts(col("html"), _parse_pages, _BLOCKS_SCHEMA).alias("blocks")
    parsed = pages.select(
        "page_id", "url", extract_host(col("url")).alias("host"), blocks
    )
    parsed = materialize(parsed.withColumn("content", xxhash64("blocks.text")), "zstd")
    return (
        lookup_join(parsed, _detect_templates(parsed, thresholds), ["host"], "left")
        .withColumn("own", _non_template_blocks())
        .withColumn("text", array_join("own.text", "\n"))
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("long").alias("n_chars"),
            (size("blocks") - size("own")).alias("n_template_blocks"),
        )
    )
