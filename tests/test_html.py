"""Test HTML outlines and selectors. All markup is synthetic and often deliberately malformed."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, concat, transform

from tests.page_model import parse_html
from wanderlake.functions.outline import TagMatcher, outline
from wanderlake.operators.html import Page, attribute, stripped_text, text

FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<p>",
        "</p>",
        "<b>",
        "</B >",
        "<DIV class='a  b'>",
        '<p class="a">',
    ),
    *(
        "<p id=x/>",
        "<p/>",
        "<div id='1 > 0' class=b>",
        '<p id = "<b>"class=a>',
        "<p id>",
    ),
    *(
        "<br>",
        "<img src=x>",
        "<!-- <p> -->",
        "<!DOCTYPE html>",
        "<script>'</p>' < 2</script>",
    ),
    *("é", " ", "\n", " x ", "&amp;", "&nbsp;", "&#x27;", ">", '"', "😀" * 127),
]


def evaluate(spark, page: Page, column, documents: list) -> list:
    pages_df = spark.createDataFrame(list(enumerate(documents)), "n int, html string")
    result = (
        pages_df.transform(page.reader(["n"], [{"value": column}], {}))
        .toArrow()
        .sort_by("n")
    )
    assert result["failure"].null_count == len(documents)
    return result["value"].to_pylist()


def extract_node_values(node):
    child_texts = [c if isinstance(c, str) else c.text() for c in node.children] + [
        None
    ] * 3
    nested = node.maybe(token="a") and node.one(token="a").maybe("b")
    return [
        *(
            node.text(),
            node.text(str.strip),
            node.attributes.get("id"),
            nested and nested.text(),
        ),
        *(child_texts[0], child_texts[2], str(len(node.all("b")))),
        *(p.text() for p in node.all("p", classes="")),
    ]


@pytest.mark.parametrize("tag", ["div", "p"])
def test_matches_standard_parser(spark, tag):
    rng, page = Random(tag), Page()
    documents = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(41))) for _ in range(3_000)
    ]

    def build_values_column(node):
        fields = text(), stripped_text(), attribute("", "id"), text(".a b")
        values = [page.value(field, node) for field in fields]
        values += [page.value(text(), page.child(node, index)) for index in (0, 2)]
        classless_texts = transform(
            page.each("p[class=]", node), lambda p: page.value(text(), p)
        )
        return concat(
            array(*values, page.count("b", node).cast("string")), classless_texts
        )

    expected = [
        [extract_node_values(node) for node in parse_html(html).all(tag)]
        for html in documents
    ]
    assert (
        evaluate(spark, page, transform(page.each(tag), build_values_column), documents)
        == expected
    )


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.text("<>/!-?'\"= p\né&#;\0[", max_size=30), min_size=1, max_size=4))
def test_arbitrary_pages_produce_independent_well_nested_outlines(pages):
    matcher_args = [frozenset([("", "p")])], ["p"]
    shared_matcher = TagMatcher(*matcher_args)
    for html in pages:
        assert outline(html, shared_matcher) == outline(html, TagMatcher(*matcher_args))
        subtree_ends = outline(html, shared_matcher)[0]
        assert subtree_ends[0] == len(subtree_ends)
        assert all(
            max(subtree_ends[node:end]) == end for node, end in enumerate(subtree_ends)
        )


def test_paragraph_text_edge_cases(spark):
    oversized_char_ref = "&#" + "1" * 5000 + ";"
    cases = {
        "<p>1 < 2 <3 <b>x": "1 < 2 <3 x",
        '<p>cut off <a href="/x': "cut off ",
        "<p>cut off <!-- <b>x</b>": "cut off ",
        "<p>a<style>p>b{}</style>b<SCRIPT src=x></p></script >c</p>d": "abc",
        f"<p title='{oversized_char_ref}'>{oversized_char_ref}": "\N{REPLACEMENT CHARACTER}",
        "<p>" + "<b>" * 50_000 + "deep" + "</i>" * 50_000: "deep",
        "<b>no paragraph</b>": None,
        None: None,
    }
    page = Page()
    assert evaluate(spark, page, page.value(text("p")), list(cases)) == list(
        cases.values()
    )


def test_each_selector_step_uses_only_first_match(spark):
    html = "<ul><li>no link</li><li><a>link</a></li></ul><ul><li>other</li></ul>"
    page = Page()
    assert evaluate(spark, page, page.value(text("li a")), [html]) == [None]
    texts = transform(page.each("ul li"), lambda item: page.value(text(), item))
    assert evaluate(spark, page, texts, [html, "<ul>", ""]) == [
        ["no link", "link"],
        [],
        None,
    ]


def test_selector_quotes_are_matched_literally(spark):
    page = Page()
    text_column = page.value(text("p[title=it's \\ {0}]"))
    assert evaluate(
        spark, page, text_column, ['<p>a</p><p title="it\'s \\ {0}">b']
    ) == ["b"]


@pytest.mark.parametrize("selector", ["div > p", "#id", "a[href]", "p:first-child"])
def test_unsupported_selectors_raise(selector):
    with pytest.raises(ValueError):
        Page().first(selector)
