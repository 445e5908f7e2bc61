"""Test main text extraction across HTML layouts. All pages and malformed markup are synthetic."""

from __future__ import annotations

import random

import pytest

from staygrid.llm.html_text import (
    ElementStats,
    composite_density,
    extract_main_text,
    main_text,
)
from staygrid.runtime import local_table
from tests.llm.corpus import sort_rows, random_text

_rng = random.Random(1)
TITLE, FIRST, SECOND, THIRD, SHORT = (
    random_text(_rng, num_words) for num_words in (5, 70, 90, 60, 2)
)
LINES = [TITLE, FIRST, SHORT, SECOND, THIRD]
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LINES[1:])
ARTICLE = f"<h1>{TITLE}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(_rng, 3)}</a></li>' for n in range(8))
    + "</ul>"
)
NOTICE = random_text(_rng, 25)
COMMENTS = "".join(
    f'<div><a href="/u">user</a> <span>today</span><p>{random_text(_rng, 30)}</p></div>'
    for _ in range(4)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>{TITLE}</h1></header>
        {PARAGRAPHS}<footer>{NOTICE}</footer></article><section id="comments">{COMMENTS * 5}</section></main>
        <aside>{NOTICE}</aside><form><label>{NOTICE}</label><input></form>""",
    "named classes": f"""<div class="page has-sidebar"><div class="cookieBanner">{NOTICE}</div><div class="post">
        {ARTICLE}<div class="ad-slot">{NOTICE}</div></div><div id="sidebar">{NOTICE}</div></div>""",
    "no hints": f"""<div class="a">{LINKS}</div><div class="b">{NOTICE}</div><div class="c"><div class="d">{ARTICLE}
        <div>{LINKS}</div></div><div class="e">{COMMENTS}</div></div><div class="f"><p>{NOTICE}</p>{LINKS}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>{NOTICE} <a href='/'>more</a></table>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(LINES)}</div><div>{NOTICE}</div>",
    "divided": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><div class="part"><p>{FIRST}<p>{SHORT}</div>
        <div class="x">{LINKS}</div><div class="part"><p>{SECOND}<p>{THIRD}</div></div>""",
    "lists and quotes": f"""<div>{LINKS}</div><div><h1>{TITLE}</h1><p>{FIRST}<blockquote><p>{SHORT}</blockquote>
        <ol><li>{SECOND}<li>{THIRD}</ol></div>""",
    "nested replies": f"""<div class="with-sidebar"><article>{ARTICLE}<section><h3>Replies</h3>
        {COMMENTS.replace("div>", "article>")}</section></article></div><footer>{NOTICE * 30}</footer>""",
    "no headline": f"<div>{LINKS}</div><div><h2>{TITLE}</h2>{PARAGRAPHS}</div><div>{COMMENTS * 9}</div>",
    "bare": f"<title>Site</title><div>{LINKS}</div>{ARTICLE}",
    "inside a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div><p hidden>{NOTICE}</p></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>").split(
            "\n"
        )
        == LINES
    )


@pytest.mark.parametrize("lead_words", [5, 30, 60, 120])
@pytest.mark.parametrize(
    "heading",
    [f"<h1>{TITLE}</h1>", f"<header><h1>{TITLE}</h1></header>"],
    ids=["bare", "nested"],
)
def test_includes_sibling_body_when_article_has_only_headline_and_lead(
    heading, lead_words
):
    lead = random_text(random.Random(4), lead_words)
    html = f"<div>{LINKS}</div><article>{heading}<p>{lead}</p></article><div>{PARAGRAPHS}</div><div>{NOTICE}</div>"
    assert main_text(html).split("\n") == [TITLE, lead, *LINES[1:]]


def test_prefers_densest_block_over_unrelated_article():
    teaser = f"<article><p>{random_text(random.Random(5), 130)}</p></article>"
    assert (
        main_text(f"<main><div>{ARTICLE}</div></main><div>{teaser}{LINKS}</div>").split(
            "\n"
        )
        == LINES
    )


def test_excludes_long_notice_after_short_article():
    html = f"<article><h1>{TITLE}</h1><p>{THIRD}</p></article><div><p>{NOTICE * 4}</p></div>"
    assert main_text(html).split("\n") == [TITLE, THIRD]


def test_excludes_sibling_block_after_article_with_nested_paragraphs():
    html = (
        f"<article><div>{ARTICLE}</div></article><div><p>{NOTICE * 2}<p>{NOTICE}</div>"
    )
    assert main_text(html).split("\n") == LINES


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;\n\tb&nbsp;&#233;&lt;p&gt; <b>c</b>d <a href=x>e</a>",
            "a & b é<p> cd e",
        ),
        (
            "<p>a<script>if (1 < 2) write('</p>')</script>b<style>p {}</style><!-- <p>c -->",
            "ab",
        ),
        ("<p><b>a<br><p>b</b></div></p><p>c<a href='cut", "a\nb\nc"),
        ("<p>a<![if x]>b<![what[ ]]><p>c<!-- never closed", "ab\nc"),
        ("<p>a</p><script>never closed", "a"),
        ("just text", "just text"),
        (f"<nav>{LINKS}</nav><footer>{NOTICE}</footer>", ""),
        (LINKS, ""),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(html, text):
    assert main_text(html) == text


def test_links_and_tags_lower_density():
    body = ElementStats(characters=5_000, link_characters=1_000)
    element_stats = [
        ElementStats(500, 0, 5, 0),
        ElementStats(500, 100, 5, 2),
        ElementStats(500, 100, 50, 2),
        ElementStats(500, 500, 5, 5),
    ]
    densities = [composite_density(stats, body) for stats in element_stats]
    assert densities == sorted(set(densities), reverse=True)


def test_random_markup_does_not_raise():
    rng = random.Random(2)
    parts = "<p> </p> <div> </div> <a> </a> <li> <td> <h1> <svg> <br/> <article> <nav> <! < > & &#9999999; x".split()
    for _ in range(2_000):
        assert isinstance(main_text("".join(rng.choices(parts, k=20))), str)


def test_handles_edge_case_pages(spark):
    pages = {
        None: "",
        "": "",
        "<div>" * 20_000 + "deep": "deep",
        "<p>long" * 30_000: "\n".join(["long"] * 30_000),
    }
    df = local_table(
        spark,
        [(None, html, "extra") for html in [*pages] * 2],
        "id int, html string, text string",
    )
    assert sort_rows(
        extract_main_text(df).select("html", "text").collect()
    ) == sort_rows([*pages.items()] * 2)


def random_page(rng: random.Random) -> tuple[str, list[str]]:
    """Generate a page and its article lines. Class names are random, and boilerplate often exceeds the article."""

    def wrap_in_tag(content: str, tag: str = "div") -> str:
        return f'<{tag} class="c{rng.randrange(10**6)}">{content}</{tag}>'

    def maybe_include(content: str) -> str:
        return content * (rng.random() < 0.7)

    lines = [
        random_text(rng, 6),
        *(
            random_text(rng, rng.choice([3, 20, 50, 90]))
            for _ in range(rng.randint(1, 7))
        ),
    ]
    templates = rng.choice(
        [
            ["<p>{}</p>"] * 5 + ["<h2>{}</h2>", "<ul><li>{}</li></ul>"],
            ['<div class="t">{}</div>'],
        ]
    )
    lines.append(random_text(rng, 30))
    body = "".join(
        rng.choice(templates).format(line) for line in lines[1:-1]
    ) + templates[0].format(lines[-1])
    article = wrap_in_tag(
        f"<h1>{lines[0]}</h1>" + (wrap_in_tag(body) if rng.random() < 0.3 else body)
    )
    author = rng.choice(['<a href="/u">{}</a>', "<b>{}</b>", '<div class="u">{}</div>'])
    comments = (
        author.format(random_text(rng, 2))
        + f"<p>{random_text(rng, rng.randint(5, 120))}</p>"
        for _ in range(9)
    )
    thread = wrap_in_tag(
        "<h3>What readers say</h3>"
        + "".join(f'<div class="r">{comment}</div>' for comment in comments)
    )
    sidebar = wrap_in_tag(f"<h3>About</h3><p>{random_text(rng, 30)}</p>{LINKS}")
    main_section = wrap_in_tag(
        article + maybe_include(thread), rng.choice(["div", "main"])
    ) + maybe_include(sidebar)
    return (
        wrap_in_tag(LINKS)
        + maybe_include(wrap_in_tag(NOTICE))
        + wrap_in_tag(main_section)
        + maybe_include(wrap_in_tag(f"{random_text(rng, 15)} <a href=/>x</a>")),
        lines,
    )


def test_extraction_accuracy_without_semantic_hints():
    rng = random.Random(3)
    pages = [random_page(rng) for _ in range(400)]
    assert sum(main_text(html).split("\n") == lines for html, lines in pages) >= 380
