"""Tests for HTML main text extraction. All sites and malformed markup are synthetic."""

import html
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adscreen.llm import html_extraction
from adscreen.llm.html_extraction import extract_main_text, infer_wrappers
from adscreen.llm.html_tokens import parse
from adscreen.llm.main_text import main_text
from adscreen.llm.wrappers import Node
from tests.llm.made_up import prose, with_colliding_columns
from tests.support import assert_same_rows

LAYOUTS = {
    "semantic": """<head><title>{title}</title><script>a = "</p><p>";</script></head>
        <header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-notice">We use cookies.</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class=ad-slot>{noise}</div>
        <form><p>Sign up</p></form></article><section id="comments"><article><p>{noise}</p></article></section></main>
        <aside>{noise}</aside><footer>{noise}""",
    "named": """<div id="page" class="with-sidebar"><div class="siteHeader"><h1>{noise}</h1></div>
        <div class="post"><header><h1>{title}</h1></header><div class="content">{body}</div>
        <div class="comment-list"><p>{noise}</div></div><div class="sidebar"><p>{noise}</p></div></div>""",
    "obscure": """<div class=a>{menu}</div><div class=b><div class=c><h1>{title}</h1>{body}</div>
        <div class=d><div class=e><p>{noise}</div><div class=e><p>{noise}</div></div></div><p>{boilerplate}""",
    "bare": """<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}<center>Thank you for reading this site.</center>
        <ul>{menu}</ul><td><p>{boilerplate}</table>""",
}


def parse_page_node(page: str) -> Node:
    return Node.of_page(parse(page))


def test_wrapper_generalizes_mismatches_to_slots_optionals_and_repetitions():
    wrapper = parse_page_node(
        "<h1>Books</h1><dl><dt>A<dd>1<dt>B<dd>2</dl><p class=note>Sale</p>"
    )
    wrapper.absorb(parse_page_node("<h1>Books</h1><h2>New</h2><dl><dt>C<dd>3</dl>"))
    expected = "<h1>#text</h1>(<h2>#text</h2>)?<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl>(<p note>#text</p>)?"
    assert (
        wrapper.expression()
        == Node.from_json(wrapper.to_json()).expression()
        == f"<html>{expected}</html>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just 1 < 2 &amp;amp; text", "just 1 < 2 &amp; text"),
        (
            "<P title='a>b'>one <B>wo</b>rd\n\t&#x1F680;<br>two<p>three<!-- <p>no --></i><a href=",
            "one word 🚀\ntwo\nthree",
        ),
        ("<article><p>a</p><p hidden>b</p><p>a</p><style>p{}", "a\na"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(6),
)
def test_extracts_main_text_without_wrapper(page, text):
    assert main_text(parse_page_node(page), None) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <ul> <li> </ul> <h2> <br> # #".split()
            )
        ),
        min_size=2,
        max_size=2,
    )
)
def test_preserves_article_blocks_with_arbitrary_nesting_and_pruned_wrapper(bodies):
    pages = [
        "<article>"
        + "".join(f" w{n} " if token == "#" else token for n, token in enumerate(body))
        for body in bodies
    ]
    wrapper = parse_page_node(pages[0])
    wrapper.absorb(parse_page_node(pages[1]))
    wrapper.prune(6)
    for page, body in zip(pages, bodies):
        assert main_text(parse_page_node(page), wrapper).split() == [
            f"w{n}" for n, token in enumerate(body) if token == "#"
        ]


@pytest.fixture(scope="module")
def cases() -> list[tuple]:
    rng, cases = random.Random(7), []
    boilerplate = prose(rng, 400)
    for name, layout in LAYOUTS.items():
        for page_no in range(12):
            title, *blocks = (
                f"{prose(rng, rng.randint(1, 30))} <&>"
                for _ in range(rng.randint(2, 6))
            )
            menu = "".join(
                f'<li><a href="/">{prose(rng, 2)}</a>'
                for _ in range(rng.randint(1, 40))
            )
            body = "".join(f"<p>{html.escape(block)}</p>" for block in blocks)
            page = layout.format(
                title=html.escape(title),
                menu=menu,
                body=body,
                noise=prose(rng, 200),
                boilerplate=boilerplate,
            )
            cases.append(
                (f"http://{name}.test/{page_no}", page, "\n".join([title, *blocks]))
            )
    long_page_blocks = [prose(rng, 10) for _ in range(20_000)]
    return [
        *cases,
        *[
            (
                "http://copies.test/",
                "<h1>Same</h1><p>Always the same.</p>",
                "Same\nAlways the same.",
            )
        ]
        * 4,
        (
            "http://long.test/",
            "<p>".join(long_page_blocks),
            "\n".join(long_page_blocks),
        ),
        (None, "<p>No address</p>", "No address"),
        ("http://bare.test/null", None, ""),
        ("", "", ""),
    ]


@pytest.fixture(scope="module")
def pages(spark, cases):
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    return with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3)
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, html_extraction.BROADCAST_BYTES])
def test_extracts_articles_from_templated_pages(
    cases, pages, cluster_plans, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "BROADCAST_BYTES", broadcast_bytes)
    assert sorted(extract_main_text(pages).collect()) == [
        (page_id, url, text) for page_id, (url, _, text) in enumerate(cases)
    ]


def extract_site_texts(spark, site_pages: list[str]) -> list[str]:
    rows = [
        (page_id, f"http://site.test/{page_id}", page)
        for page_id, page in enumerate(site_pages)
    ]
    result = extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3)
    )
    return [row.text for row in sorted(result.collect())]


@pytest.mark.parametrize(
    ("n_copies", "tag", "beside"),
    [
        (3, "h2", ""),
        (10, "h2", "<aside>{}</aside>"),
        (10, "pre", "<div class=x>{}</div>"),
        (300, "blockquote", ""),
    ],
)
def test_keeps_content_and_removes_boilerplate_in_duplicate_pages(
    spark, n_copies, tag, beside
):
    rng = random.Random(8)
    unique_articles = [
        [(name, prose(rng, 20)) for name in ("h1", "p", "p")] for _ in range(20)
    ]
    articles = (
        unique_articles
        + [[(name, prose(rng, 20)) for name in ("h1", "p", "p", tag)]] * n_copies
    )
    bodies = [
        "".join(f"<{name}>{text}</{name}>" for name, text in article)
        for article in articles
    ]
    site_pages = [
        f"<article>{body}<center>Thanks.</center></article>{beside.format(prose(rng, 5))}"
        for body in bodies
    ]
    assert extract_site_texts(spark, site_pages) == [
        "\n".join(text for _, text in article) for article in articles
    ]


def test_wrappers_do_not_depend_on_partitioning(pages):
    assert_same_rows(
        infer_wrappers(pages.coalesce(1)), infer_wrappers(pages.repartition(5))
    )
    assert extract_main_text(pages.limit(0)).collect() == []
