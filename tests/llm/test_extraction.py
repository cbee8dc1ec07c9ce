"""Test main-text extraction on synthetic HTML pages with known content."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import count_rows_by, with_conflicting_columns
from transitloom.llm.extraction import extract_main_text, learn_host_paths
from transitloom.llm.queries import main_texts
from transitloom.llm.tasks.pages import ScoredPage
from transitloom.operators import joins

SCHEMA = "page_id long, url string, html string"
FILLER = "Words that are no part of the article. " * 20
ARTICLE_HTML = "<h1>The  title</h1><p>First\n<b>par</b>t &amp; <a href='>'>more</a>.<p>Last &#8364;&lt;p>"
TEXT = "The title\nFirst part & more.\nLast €<p>"
BOILERPLATE_HTML = f"""
    <header><h1>Site</h1></header><nav><ul><li><a>{FILLER}</a><li>Home</ul></nav>
    <div class="cookie-notice">{FILLER}</div><aside>{FILLER}</aside><form>{FILLER}</form>
    <script>var end = "</p></div>";</script><style>p {{}}</style><!-- <p>{FILLER}</p> -->
    <section id="userComments"><article><p>{FILLER}</p></article></section>
    <div role="complementary">{FILLER}</div><p hidden>{FILLER}</p><footer>{FILLER}</footer>"""


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Tab</title>{BOILERPLATE_HTML}<article>{ARTICLE_HTML}</article>",
        f"<div class=story>{ARTICLE_HTML}</p>{BOILERPLATE_HTML}</div><div><a>One</a> <a>Two</a></div>",
        f"<form><div class='with-sidebar ads'><main>{ARTICLE_HTML}</main>{BOILERPLATE_HTML}</div></form>",
        f"<table><tr><td><a>Menu</a><td>{ARTICLE_HTML}<tr><td><a>Imprint</a></table>",
        f"<ARTICLE>{ARTICLE_HTML.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header><div>')}",
        f"</div></p>{ARTICLE_HTML}<!-- never closed",
    ],
)
def test_extracts_only_article_text(page):
    assert ScoredPage(page).extract([])[0] == TEXT


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/='\" &#9a!-", "<p>", "</p>", "<td>", "<div", "<script>"])
    )
)
def test_handles_malformed_html(fragments):
    text = ScoredPage("".join(fragments)).extract(["body/div"])[0]
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


@pytest.mark.parametrize(
    "unit", ["<div>x", "<b>", "<a b='", "<!--", "<", "</i>", "&#999999999"]
)
def test_long_and_deeply_nested_pages_parse_in_linear_time(unit):
    page = ScoredPage(f"<p>start</p>&#{'1' * 5_000}{unit * 30_000}")
    assert page.votes() and page.extract(["body"])[0].startswith("start")


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_host_consensus_overrides_incorrect_page_level_selection(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", broadcast_bytes)

    def make_page(page_id: int, text: str) -> str:
        return f"<div class='x n{page_id}'><p>{text}</div><div class=y>{'Teaser. ' * 9}</div>"

    long_text = "A long article. " * 30
    rows = [
        (i, f"https://WWW.a.example:80/{i}", make_page(i, long_text)) for i in range(9)
    ]
    rows += [(9, "http://a.example/short", make_page(9, "Brief."))] * 2
    rows += [
        (10, None, make_page(10, "Brief.")),
        (None, "//a.example", None),
        (11, "no url", ""),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(2))
    assert dict(learn_host_paths(pages_df).collect()) == {
        "a.example": ["body/div.n#.x"]
    }
    assert count_rows_by(
        extract_main_text(pages_df), "page_id", "text", "by_consensus"
    ) == {
        **{(i, long_text.strip(), True): 1 for i in range(9)},
        (9, "Brief.", True): 2,
        (10, ("Teaser. " * 9).strip(), False): 1,
        (None, "", False): 1,
        (11, "", False): 1,
    }


def test_paths_preserve_digits_that_distinguish_layout_columns():
    page = ScoredPage(
        f"<div class=col-8>Brief.</div><div class=col-4>{FILLER}</div><div class=col-8>End"
    )
    assert page.votes() == ["body/div.col-4", "body/div.col-#"]
    assert page.extract(["body/div.col-8", "body/div.col-#"])[0] == "Brief.\nEnd"


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_sample_page_text_matches_article_element(spark, medium_sample):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = pq.read_table(f"{medium_sample}/pages.parquet").to_pylist()
    expected = {
        (page["page_id"], text := extract_article_text(page["html"]), len(text)): 1
        for page in pages
    }
    assert (
        count_rows_by(main_texts(spark, medium_sample), "page_id", "text", "n_chars")
        == expected
    )
