"""Tests for parsing HTML anchors, scripts and entities. The malformed markup is synthetic."""

import random
from html.parser import HTMLParser

from pyspark.sql import functions as F
from doorstep.functions.html import anchor_targets, script_texts
from doorstep.sources.stores import create_small_df


def apply(spark, column_fn, texts) -> dict:
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_anchor_extraction_matches_browser_parsing(spark):
    cases = {
        """<a href="1"></a><A HREF='2'><a href=3 class=x>""": ["1", "2", "3"],
        '<a\n  class="x"\n  href = " padded "\n>': [" padded "],
        '<a href=""><a href><a href=><a name="top"><a>': ["", "", ""],
        '<a data-href="no" hreflang="no" href="yes" href="second">': ["yes"],
        """<a title="1 > 0, href='no'" href="it's">""": ["it's"],
        '<a class="x"href="glued"><a/href="slash"><a href=/bare/>': [
            "glued",
            "slash",
            "/bare/",
        ],
        '<area href="no"><abbr href="no"><link href="no">': [],
        '<!-- <a href="no"> --><a href="1"><!--><a href="2"><!-- <a href="no">': [
            "1",
            "2",
        ],
        """<script>'<a href="no"><!--'</script ><a href="1">""": ["1"],
        '<STYLE>/* <a href="no"> */</style><styled><a href="1">': ["1"],
        '<textarea><a href="no"></textarea><iframe><a href="no"></iframe><a href="1">': [
            "1"
        ],
        '<title>a <!-- b <a href="no"></title><a href="1">': ["1"],
        "<xmp><a href=no></xmp><noembed><a href=no></noembed><noframes><a href=no>": [],
        """<img alt='<a href="no">'>1 < 2 <a href="1">""": ["1"],
        '<a href="1"><a href="cut off': ["1"],
        '<a href="1"><script><a href="no">': ["1"],
        "": [],
        None: None,
    }
    assert apply(spark, anchor_targets, cases) == cases


def test_anchor_extraction_matches_html_parser_on_random_markup(spark):
    class AnchorParser(HTMLParser):
        def __init__(self, html):
            super().__init__()
            self.found = []
            self.feed(html)

        def handle_starttag(self, tag, attrs):
            if tag == "a":
                self.found += [value or "" for name, value in attrs if name == "href"][
                    :1
                ]

    fragments = [
        '<a href="x">',
        "<A\nHREF='Y' id=1>",
        "<a href=z>",
        "<a href>",
        "<a id='>'>",
        "</a>",
        "<!-- ",
        " -->",
        "<script>",
        "</script>",
        "<style>",
        "</style>",
        "<p title='a>b'>",
        "text",
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=25)) + " -->" for _ in range(400)]
    assert apply(spark, anchor_targets, pages) == {
        page: AnchorParser(page).found for page in pages
    }


def test_extracts_script_contents(spark):
    cases = {
        '<script src="a.js"></script><SCRIPT>b</SCRIPT >': ["", "b"],
        "<!-- <script>no</script> --><script>a</script>": ["a"],
        "<script>a <!-- b</script><script>c --> d</script>": ["a <!-- b", "c --> d"],
        "<script>'</p></scripts>&amp;'</script>": ["'</p></scripts>&amp;'"],
        '<script data-rule="a>b">a</script><noscript>no</noscript>': ["a"],
        "<script>a</script><script>runs\nto the end": ["a", "runs\nto the end"],
        "<script>a</script><script src=": ["a"],
        "<textarea><script>no</script></textarea><script>a</script>": ["a"],
        "<title>a <!-- b</title><iframe><script>no</script></iframe><script>a</script>": [
            "a"
        ],
    }
    assert apply(spark, script_texts, cases) == cases


def test_very_long_pages_are_fully_parsed(spark):
    fillers = ["<p>x</p>", "<", "<a ", "<!-- - -->", '<i a="b"' + ' c="d"' * 50 + ">"]
    pages = [
        filler * 50_000 + '><a href="last"><script>end</script>' for filler in fillers
    ]
    assert list(apply(spark, anchor_targets, pages).values()) == [["last"]] * len(pages)
    assert list(apply(spark, script_texts, pages).values()) == [["end"]] * len(pages)
