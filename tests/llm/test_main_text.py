"""Tests for main text extraction from HTML pages with known content. All pages are synthetic."""

import math
import re
from html import escape, unescape
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    generate_text,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wanderlake.functions.outline import TagCache
from wanderlake.llm import queries
from wanderlake.llm.main_text import (
    ElementCounts,
    composite_density,
    extract_main_text,
    main_text,
)

LAYOUTS = {
    "semantic": """<header><h1><a href=/>Site</a></h1><nav>{menu}</nav></header>
        <div id=cookieNotice>{long}</div><main><article><header>{title}</header>{first}
        <aside>{long}</aside><div class=ad-slot>{short}</div>{rest}<footer>{short}</footer>
        </article><section id=comments>{comments}</section></main><form>{long}<input></form>""",
    "labelled": """<div class=site-header>{menu}</div><div class='page has-sidebar'>
        <div class=post>{title}<div class=body>{first}{menu}{rest}</div></div>
        <div class=sidebar><p>{long}</p></div><ol class=comment-list>{comments}</ol></div>
        <div role=contentinfo>{long}</div>""",
    "unlabelled": """<div>{menu}</div><div><div>{title}{first}{rest}</div><div>{teasers}</div></div>
        <div><span>2024</span> <a href=/about>About</a> <span>Site</span></div>""",
    "in two parts": """<div>{menu}</div><div>{title}<div>{first}</div></div><div>{teasers}</div>
        <div><div>{rest}</div></div>""",
    "unlabelled comments": """<div>{menu}{teasers}</div><article>{title}{first}{rest}</article>
        <div><p>{long}<p>{long}<p>{long}<p>{long}<p>{long}</div><div>{menu}{menu}</div>""",
    "captioned": """<div>{menu}</div><div>{title}{first}{rest}</div>
        <div><h3>Related articles</h3><p>{long}<p>{long}</div>
        <div><h2> Comments </h2>{comments}</div>""",
    "captioned in the article": """<div>{menu}</div><article>{title}{first}{rest}
        <section><h2><b>1,200</b>&nbsp;comments</h2>{comments}</section>
        <div><h3>Leave a Reply</h3><p>{long}</div></article>""",
    "microdata": """<div>{menu}</div><div role=article>{title}{first}{rest}
        <div itemprop=comment><p>{long}</div></div><div><p>{long}<p>{long}</div>""",
    "table": "<table><tr><td>{menu}<td>{title}{first}{rest}<td>{teasers}</table>",
    "inside a form": "<form id=page><div>{menu}</div><div>{title}{first}{rest}</div></form>",
}


def extract_text(html: str) -> str:
    return main_text(html, TagCache())


def build_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a generated HTML page and its expected article text."""
    rng = Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    def render_paragraph(text: str) -> str:
        start, middle, end = escape(text).split(" ", 2)
        tag = rng.choice(["a href=/x", "b", "em"])
        return f"<p>{start} <{tag}>{middle}</{tag.split()[0]}> {end}" + rng.choice(
            ["</p>", ""]
        )

    title = make_text(3, 8)
    texts = [make_text(40, 120) + " a<b & c" for _ in range(rng.randint(3, 9))]
    parts = {
        "title": f"<h1>{title}</h1>",
        "first": "".join(map(render_paragraph, texts[:2])),
        "rest": "\n".join(map(render_paragraph, texts[2:])),
        "menu": "<ul>"
        + "".join(f"<li><a href=/{n}>{make_text(1, 2)}</a>" for n in range(9))
        + "</ul>",
        "teasers": "".join(
            f"<p><a href=/{n}>{make_text(4, 8)}</a> <i>{n} min</i>" for n in range(6)
        ),
        "comments": "".join(
            f"<article><p>{make_text(50, 200)}</article>" for _ in range(12)
        ),
        "short": make_text(5, 10),
        "long": make_text(60, 90),
    }
    head = "<!DOCTYPE html><head><title>Site</title><script>'</p>'</script><body>"
    return head + layout.format(**parts), " ".join(" ".join([title, *texts]).split())


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_each_layout(name):
    for seed in range(100):
        html, expected = build_page(LAYOUTS[name], seed)
        assert extract_text(html) == expected


@pytest.mark.parametrize(
    "headings",
    [("Strings", "Comments", "Numbers"), ("Comments on the draft",), ("Related work",)],
)
def test_article_sections_are_not_treated_as_boilerplate(headings):
    sections = [(heading, generate_text(n, 80)) for n, heading in enumerate(headings)]
    body = "".join(
        f"<section><h2>{heading}</h2><p>{text}</section>" for heading, text in sections
    )
    expected = " ".join(["Guide", *map(" ".join, sections)]).split()
    assert extract_text(f"<article><h1>Guide</h1>{body}</article>").split() == expected


def test_extracts_articles_from_sample_pages(spark, data_dir):
    def extract_article(html: str | None) -> str:
        inner_html = "".join(
            re.findall("<article>(.*)</article>", html or "", re.DOTALL)
        )
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = sample_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(queries.main_texts(spark, data_dir), expected)


def test_composite_density_matches_manual_calculation():
    page = ElementCounts(chars=1_000, link_chars=200, tags=50, link_tags=20)
    base = math.log(400 / 360 * 40 + 0.2 * 400 + math.e)
    assert composite_density(ElementCounts(400, 40, 8, 2), page) == pytest.approx(
        50 * math.log(40, base)
    )
    assert (
        composite_density(ElementCounts(60, 60, 3, 3), page)
        == composite_density(ElementCounts(), page)
        == 0
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = generate_text(1, 200_000)
    tie_template = (
        "<div><article><p>{0}<p>{0}<p>{0}</article>"
        + "<a href=/>link</a>" * 20
        + "</div>"
    )
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav><footer>Made up</footer>", ""),
        ("bare\ttext &amp; 😀&nbsp;", "bare text & 😀"),
        ("<p>un<b>broken</b><br>line<p hidden>no<p>cut <a href='", "unbroken line cut"),
        (
            tie_template.format("one " * 50) + tie_template.format("two " * 50),
            " ".join(["one"] * 150),
        ),
        ("<div>An offer</div><article><p>A short article</article>", "A short article"),
        ("<div>" * 30_000 + "deep" + "</i>" * 30_000, "deep"),
        (f"<p>{long_text}", " ".join(long_text.split())),
    ] * 2
    pages = with_conflicting_columns(
        table(spark, cases, html=pa.string(), expected=pa.string())
    )
    result = extract_main_text(pages.withColumn("text", lit(0)))
    assert result.columns == ["html", "expected", *CONFLICTING_COLUMNS, "text"]
    assert_same_rows(result.select("html", "text"), cases)
    assert extract_main_text(pages.limit(0)).isEmpty()


@settings(max_examples=500, deadline=None, database=None)
@given(st.data())
def test_arbitrary_markup_yields_subsequence_of_input_words(data):
    names = (
        "p div li td tr a b h1 h2 nav article main body html head title form br".split()
    )
    tags = st.sampled_from(
        [f"<{slash}{name}>" for name in names for slash in ("", "/")]
    )
    html = "".join(
        f"{tag} {n} " for n, tag in enumerate(data.draw(st.lists(tags, max_size=30)))
    )
    numbers = [int(word) for word in extract_text(html).split()]
    assert numbers == sorted(set(numbers))
