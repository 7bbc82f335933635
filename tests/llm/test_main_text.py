"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from doorstep.llm.main_text import composite_density, extract_main_text, main_text
from doorstep.llm.page_tree import Page
from doorstep.sources.stores import create_small_df
from tests.llm.builders import LONG_TEXT, make_text
from tests.support import get_physical_plan, collect_sorted_rows

BLOCKS = ["A title", make_text(1, 60), "Short.", make_text(2, 90), make_text(3, 40)]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, SECOND = (
    "".join(f"<p>{text}</p>" for text in part) for part in (BLOCKS[1:3], BLOCKS[3:])
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(n, 3)}</a>' for n in range(12))
    + "</ul>"
)
BLURB = make_text(20, 25)
USER_COMMENTS = "".join(
    f'<div><a href="/u">kim</a><p>{make_text(30 + n, 80)}</p></div>' for n in range(9)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{BLURB}</header><nav>{LINKS}</nav><main><article>
        <header>{TITLE}</header><section>{FIRST}</section><aside>{BLURB}</aside>
        <section>{SECOND}</section><footer>{BLURB}</footer></article></main><footer>{BLURB}""",
    "nameless boxes": f"""<div>{LINKS}</div><div>{BLURB}</div><div><div>{TITLE}{FIRST}
        <div>{LINKS}</div>{SECOND}</div><div><h3>About</h3><p>{BLURB}</p>{LINKS}</div></div>
        <div>{BLURB} <a href="/terms">terms</a></div>""",
    "long comments": f"""<div id="cookieNotice"><p>{BLURB}</div><div class="post">{TITLE}
        <div class="body">{FIRST}<div class="ad-slot">{BLURB}</div>{SECOND}</div></div>
        <div id="comments">{USER_COMMENTS}</div><form><p>{BLURB}</p><button>Send</button></form>""",
    "nameless comments": f"""<div>{LINKS}</div><div><div>{TITLE}{FIRST}{SECOND}</div>
        <div><h3>What readers say</h3>{USER_COMMENTS}</div></div>""",
    "boxes known by their headings": f"""<div>{TITLE}{FIRST}<div><h4>Advertisement</h4>{BLURB}</div>
        {SECOND}<section><h3> 9 Comments </h3>{USER_COMMENTS}</section></div>""",
    "table layout": f"""<table><tr><td colspan=2>{BLURB}<tr><td>{LINKS}<td>{TITLE}{FIRST}{SECOND}
        <tr><td colspan=2><a href="/">home</a> {BLURB}</table>""",
    "split article": f"""<div>{LINKS}</div><div>{TITLE}<div class="part">{FIRST}</div>
        <div>{LINKS}</div><div class="part">{SECOND}</div></div>""",
    "page in a form": f"""<form><div class="layout has-sidebar"><div>{TITLE}{FIRST}{SECOND}</div>
        <div class="sidebar">{BLURB}</div></div></form>""",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{BLURB}</div>",
    "unclosed tags": f"<nav>{LINKS}</nav><div>{TITLE}<p><b>{'<br><p>'.join(BLOCKS[1:])}</div>",
    "boxes for paragraphs": f"""<div>{LINKS}</div><div>{TITLE}
        {''.join(f'<div><span>{text}</span></div>' for text in BLOCKS[1:])}</div><p>{BLURB}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><head><title>Site</title><script>let a = '</p>';</script></head>"
    assert main_text(f"{head}<body>{LAYOUTS[layout]}").split("\n") == BLOCKS


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a \n\t b<i>c</i> <a href=x>d</a> efghi </p>", "a bc d efghi"),
        (
            "<p>&amp;lt; &#233;&#xE9;&eacute; &nosuch; 1 < 2</p>",
            "&lt; ééé &nosuch; 1 < 2",
        ),
        (
            "<p>one<!-- no --> two<script>no</script><span hidden>no</span></p>",
            "one two",
        ),
        (
            "<article>one<ul><li>two<li>three</ul>four</article>",
            "one\ntwo\nthree\nfour",
        ),
        ("just text &amp", "just text &"),
        ("<p>cut off<a href='/some", "cut off"),
        (
            f"<div>{'<p>a b c' * 9}</div><section><p>x</section>",
            "\n".join(["a b c"] * 9),
        ),
        (f"<section>{'<p>a b c' * 9}</section>" * 2, "\n".join(["a b c"] * 18)),
        ("</div></p><p>stray ends</b></p><![odd]>", "stray ends"),
        ("<p>a&#" + "9" * 5_000 + ";", "a\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{LINKS}</nav><footer>{BLURB}</footer>", ""),
        (LINKS, ""),
    ],
    ids=lambda value: value[:20],
)
def test_normalises_text_and_strips_markup(html, text):
    assert main_text(html) == text


def test_prefers_article_over_longer_notice_or_site_tagline():
    notice = f"<div><p>{make_text(5, 50)}</p></div>"
    assert (
        main_text(f"{notice}<div>{TITLE}<p>{BLURB}</p></div>")
        == f"{BLOCKS[0]}\n{BLURB}"
    )
    site_header = f"<div><h1>Site</h1><p>{make_text(6, 6)}</p>{LINKS}</div>"
    assert (
        main_text(f"{site_header}<div><h2>News</h2><p>{BLOCKS[1]}</p></div>")
        == f"News\n{BLOCKS[1]}"
    )


def test_mid_text_heading_does_not_mark_container_as_boilerplate():
    text = main_text(f"<div>{FIRST}<h2>Comments</h2>{SECOND}</div>")
    assert text.split("\n") == [*BLOCKS[1:3], "Comments", *BLOCKS[3:]]


def test_composite_density_matches_formula():
    page = Page.parse(
        f"<div><p>{'x' * 80}</p><a href=y>{'y' * 20}</a></div><p>{'z' * 100}</p>"
    )
    body, div, *_ = page.elements
    log_base = math.log(100 / 80 * 20 + 20 / 200 * 100 + math.e)
    assert composite_density(div, body) == pytest.approx(
        100 / 2 * math.log(100 / 20 * 2, log_base)
    )


def test_fuzzed_html_never_raises_or_leaks_markup():
    rng = random.Random(1)
    tags = "a a_href=x p li td tr div h1 b article nav table form main br svg".split()
    fragments = [
        *(f"<{slash}{tag.replace('_', ' ')}>" for tag in tags for slash in ("", "/")),
        *"x y z",
    ]
    for _ in range(3_000):
        assert set(main_text("".join(rng.choices(fragments, k=30)))) <= set("xyz \n")


def test_edge_case_rows(spark):
    rows = [(1, None), (2, ""), *[(None, "<p>é🏠</p>")] * 2, (3, f"<p>{LONG_TEXT}")]
    pages = create_small_df(spark, rows, "page_id bigint, html string")
    extracted_df = extract_main_text(
        pages.withColumns({"text": F.lit(1), "n_chars": F.lit("old")})
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text", "n_chars") == [
        (1, "", 0),
        (2, "", 0),
        (3, LONG_TEXT, len(LONG_TEXT)),
        *[(None, "é🏠", 2)] * 2,
    ]
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(pages.limit(0)).collect() == []
