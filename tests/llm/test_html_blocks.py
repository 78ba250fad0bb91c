"""Test that boilerplate-like markup loses no content and pathological markup parses quickly."""

import time

import pytest

from valuesift.llm.html_blocks import Page
from valuesift.llm.site_templates import _extract_blocks

ARTICLE_HTML = "<p>the story</p><p>its end</p>"


def extract_article_blocks(html: str) -> list[str]:
    return [text for _, text, _ in _extract_blocks(html.encode()) if text]


@pytest.mark.parametrize(
    "html",
    [
        f'<div class="content has-sidebar">{ARTICLE_HTML}</div><div class="sidebar">a long aside</div>',
        f'<article class="post tag-social category-search">{ARTICLE_HTML}</article>',
        f'<article><div class="entry noAds">{ARTICLE_HTML}</div><p class="ad no-print">buy</p></article>',
        f'<form id="page"><nav>menu</nav><main>{ARTICLE_HTML}</main></form><form><p>sign up</p></form>',
        '<p><a name="top">the story<p>its end</a><p><a href="/">Home</a>',
    ],
)
def test_keeps_article_inside_boilerplate_like_markup(html):
    assert extract_article_blocks(html) == ["the story", "its end"]


def test_keeps_heading_whose_id_is_its_slug():
    html = '<main><h2 id="binary-search">Binary search</h2><p>a<h2 id="comments">Comments</h2>'
    assert extract_article_blocks(html) == ["Binary search", "a"]


def test_keeps_comments_in_highlighted_code():
    html = '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>'
    assert extract_article_blocks(html) == ["x = 1 # one"]


def test_form_only_or_comment_only_page_has_no_article():
    assert extract_article_blocks("<form><h2>Log in</h2><p>Your name</p></form>") == []
    assert (
        extract_article_blocks('<div class="comments"><article>me too</article></div>')
        == []
    )


def test_parses_unmatched_end_tags_in_linear_time():
    start_time = time.process_time()
    page = Page("<b><div>a" + "<i>" * 20_000 + "</b>" * 20_000 + "b")
    assert [block.text for block in page.blocks] == ["ab"]
    assert time.process_time() - start_time < 5
