"""Article extraction recovers the known article text from HTML pages."""

import html
import re

from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from valuesift.llm import jobs
from valuesift.llm.documents import read_table
from valuesift.llm.site_templates import extract_articles

PAGES_SCHEMA = "page_id long, url string, html string"

MARKUP_CASES = {
    "<p>a &amp; b&nbsp;&#x41; <b>c</b>d\n\t e<br>f</p><p> </p><ul><li>g<li>h</ul>": (
        "a & b A cd e\nf\ng\nh"
    ),
    '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><p>a<p>b</p>c': "a\nb\nc",
    "<nav>n</nav><header>h</header><p>a</p><aside>s</aside><form>f</form><footer>f</footer>": "a",
    '<div id="sideAd">s</div><div class="cookie-bar">c</div><p class="lead heading">a</p>': "a",
    '<p>a <span class="ad">buy</span>b<button>go</button></p><p hidden>h<p>c': "a b\nc",
    "<p>teaser</p><article><header><h1>t</h1></header><p>a</p><article>reply</article>": "t\na",
    '<main><p>a</p><section class="comments"><p>a long comment</p></section></main>': "a",
    '<form><div class="with-sidebar"><h1>t</h1><p>a long story</p></div></form>': "t\na long story",
    '<div><a href="/">Home</a></div><div><p>see <a>this</a> first</p><p><a>source</a></p></div>': (
        "see this first\nsource"
    ),
    '<div><a href="/">Home</a></div><div><p>the story</p><p><a href="/s">source</a></p></div>': (
        "the story\nsource"
    ),
    "<div><h1>t</h1><div><p>the story</p></div><div><p>more</p></div></div><div><p>me too</p>": (
        "t\nthe story\nmore"
    ),
    '<article class="tag-social"><h1>t</h1>a</article><footer>a long footer</footer>': "t\na",
    '<div><div class="post-header"><h1>t</h1></div><p>the whole story</div><article>x</article>': (
        "t\nthe whole story"
    ),
    "<table><tr><td>a<td>b<tr><td>c</table><b><p>d</b>e</p></i></div>": "a\nb\nc\nde",
    "<![bogus[ x ]]><p>a</p><noscript><p>b</p></noscript><p>c <a href='cut off": "a\nc",
    "1 < 2 &#" + "9" * 5000: "1 < 2 \N{REPLACEMENT CHARACTER}",
    "<div>" * 20_000 + "deep": "deep",
}


def make_non_semantic_page(
    page_id: int, article: list[str], tagline: str = "News that matters"
) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    paragraphs = "".join(f"<p>{paragraph}</p>" for paragraph in article)
    return (
        f'<body><div class="x{page_id}"><div>{tagline}</div><div>Offer number {page_id % 3}</div></div>'
        f"<div>{paragraphs}<div>Tell your friends</div></div><div>All rights reserved</div></body>"
    )


def test_extracts_article_element_text_from_sample_pages(spark, sample_dir):
    articles_by_id = collect_by_id(jobs.page_articles(spark, sample_dir))
    for page_id, url, page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert articles_by_id[page_id][:4] == (page_id, url, text, len(text))


def test_standalone_page_extraction_uses_only_markup(spark):
    pages_df = spark.createDataFrame(
        [(i, None, page) for i, page in enumerate(MARKUP_CASES)], PAGES_SCHEMA
    )
    assert [row.text for row in sorted(extract_articles(pages_df).collect())] == list(
        MARKUP_CASES.values()
    )


def test_removes_host_boilerplate_but_keeps_quotes_and_duplicate_articles(
    spark, nothing_is_broadcast
):
    articles = [
        [generate_text(i, 30), "A well-known saying" if i % 3 else str(i)]
        for i in range(30)
    ]
    articles += [articles[3]] * 90
    urls = "http://BIG.example:80/a", "https://big.example?b"
    rows = [
        (i, urls[i % 2], make_non_semantic_page(i, article))
        for i, article in enumerate(articles)
    ]
    rows.append((-1, "https://other.example/", make_non_semantic_page(0, articles[1])))
    articles_by_id = collect_by_id(
        extract_articles(spark.createDataFrame(rows, PAGES_SCHEMA))
    )
    assert [
        articles_by_id[i].text.split("\n") for i in range(len(articles))
    ] == articles
    assert (
        articles_by_id[0].n_template_blocks,
        articles_by_id[-1].n_template_blocks,
    ) == (4, 0)
    assert "News that matters" in articles_by_id[-1].text


def test_handles_edge_case_rows(spark):
    long_page = "".join(f"<p>line {i}" for i in range(30_000))
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, "no url", long_page),
        *[(3, "//a/", "<p>x")] * 6,
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    actual = sorted(
        (row.n_chars, row.text[-10:]) for row in extract_articles(pages_df).collect()
    )
    assert actual == [(0, "")] * 2 + [(1, "x")] * 6 + [
        (len(long_page) - 60_001, "line 29999")
    ]
    assert extract_articles(pages_df.limit(0)).isEmpty()
