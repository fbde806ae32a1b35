"""Tests for main-text extraction. All pages, including their ads and comments, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from histmart.llm import queries
from histmart.llm.extraction import extract_main_text, extract_main_blocks
from histmart.llm.html_blocks import split_blocks
from tests.comparison import data_folder
from tests.llm.corpus import collect_by_key, prose

FIRST, SECOND, OTHER = (" of the ".join(prose(seed, 25).split()) for seed in range(3))
LINK_LIST_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 4 + "</ul>"

BOILERPLATE_HTML = [
    f"<nav><p>{OTHER}</nav>",
    f"<header><p>{OTHER}</header>",
    f"<footer>{OTHER}</footer>",
    f"<aside><p>{OTHER}</aside>",
    f"<form><p>{OTHER}<textarea>{OTHER}</textarea></form>",
    f"<div id='cookieNotice'>{OTHER}</div>",
    f"<div class='box ad-slot'><div>{OTHER}</div></div>",
    f"<section class=comments><h2>Replies</h2><article><p>{OTHER}</article></section>",
    f"<div role='complementary'>{OTHER}</div>",
    f"<div style='display: none'>{OTHER}</div>",
    f"<script>let a = '</p>{OTHER}<p>';</script><style>p > a {{}}</style><!-- <p>{OTHER} -->",
    LINK_LIST_HTML,
]


@pytest.mark.parametrize("wrapper", ["article", "main", "div", "div id=content"])
@pytest.mark.parametrize("frame", BOILERPLATE_HTML, ids=range(len(BOILERPLATE_HTML)))
def test_removes_boilerplate_around_and_inside_content(wrapper, frame):
    content = f"<{wrapper}><p>{FIRST}</p>{frame}<p>{SECOND}</p></{wrapper.split()[0]}>"
    assert extract_main_blocks(
        f"<body class='has-sidebar nav'>{frame}{content}{frame}"
    ) == [FIRST, SECOND]


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page>{frame}<article>{text}</article>{frame}</form>",
        "<form><div class='layout sidebar-left'>{frame}<div>{text}</div></div></form>",
        "<main><article class='post comments-open'>{text}{frame}</article></main>",
        "<body><nav><a href=/>Home</a>{frame}<article>{text}</article></body>",
        "<header><h1><a href=/>Site</a></h1>{frame}<article>{text}",
    ],
    ids=["form", "nested", "flag", "open menu", "cut off"],
)
@pytest.mark.parametrize("frame", BOILERPLATE_HTML, ids=range(len(BOILERPLATE_HTML)))
def test_element_wrapping_all_content_is_not_boilerplate(layout, frame):
    page = layout.format(
        frame=frame, text=f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
    )
    assert extract_main_blocks(page) == ["Title", FIRST, SECOND]


def test_long_boilerplate_is_not_treated_as_content():
    long_text = f"<p>{FIRST}<p>{SECOND}"
    assert extract_main_blocks(f"<header><h1>Site</h1>{long_text}</header>") == []
    assert (
        extract_main_blocks(f"<h1>Gone</h1><div class=comments>{long_text}</div>") == []
    )
    assert extract_main_blocks(
        f"<div class=banner><h1>Sale</h1>{long_text}</div><article>Hi."
    ) == ["Hi."]


def test_short_blocks_inherit_label_from_nearest_classified_neighbors():
    page = (
        f"<div>Welcome</div>{LINK_LIST_HTML}<div>Today</div><h1>Title</h1><div>{FIRST}</div>"
        f"<div>Yes.</div><div>No.</div><div>{SECOND}</div><div>Print</div>{LINK_LIST_HTML}<div>Top</div>"
    )
    assert extract_main_blocks(page) == ["Title", FIRST, "Yes.", "No.", SECOND]


def test_stop_words_distinguish_prose_from_keywords_without_semantic_markup():
    assert extract_main_blocks(
        f"<p>{FIRST}<p>{prose(9, 60)}<p>{SECOND}<p>© {OTHER}"
    ) == [FIRST, SECOND]


def test_keeps_short_article_blocks_but_drops_teasers():
    short_article = "<article><h1>Title</h1><p>One line.</article>"
    assert extract_main_blocks(
        f"{LINK_LIST_HTML}{short_article}<div>Buy now</div>"
    ) == ["Title", "One line."]
    assert extract_main_blocks(f"<p>{FIRST}</p>{LINK_LIST_HTML}{short_article}") == [
        FIRST
    ]


@pytest.mark.parametrize("mark", ["article-intro", "post", "content"])
@pytest.mark.parametrize(
    "between", ["", LINK_LIST_HTML, "<nav>Share</nav>"], ids=["none", "links", "frame"]
)
def test_keeps_prose_outside_content_container(mark, between):
    lead = f"<div class={mark}>{OTHER}</div>"
    body = f"<div><p>{FIRST}<p>Yes.<p>{SECOND}<p>{prose(9, 60)}</div>"
    assert extract_main_blocks(lead + between + body) == [OTHER, FIRST, "Yes.", SECOND]
    assert extract_main_blocks(body + between + lead) == [FIRST, "Yes.", SECOND, OTHER]


def test_keeps_only_heading_from_article_header():
    page = f"<article><header><h1>Title</h1><p>By somebody</header><p>{FIRST}</article>"
    assert extract_main_blocks(page) == ["Title", FIRST]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P> a \n\t<b>b</b>c&nbsp;&amp;lt; &#x1F642;&eacute; </P>", ["a bc &lt; 🙂é"]),
        ("a<br>b<br/> <br>c<hr>d", ["a b", "c", "d"]),
        ("1 < 2 <a title='>' href=x/>and</a> 3 > 2", ["1 < 2 and 3 > 2"]),
        ("<p><b>a<p>b</i></div>c<span hidden>x</span><img src=x", ["a", "b", "c"]),
        (
            "<li class=ad>x<li>y<pre><span class=comment># z</span></pre>",
            ["x", "y", "# z"],
        ),
        ("a<![weird[ b ]]>&#" + "9" * 5000 + ";<script>c", ["a�"]),
    ],
    ids=["references", "breaks", "angles", "broken", "code", "hostile"],
)
def test_splits_markup_into_plain_text_blocks(markup, blocks):
    assert [block.text for block in split_blocks(markup)] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#;! a", "<p", "<a ", "</", "<!--", "nav", "script"])
    )
)
def test_handles_malformed_markup(fragments):
    assert all(
        block == block.strip() != ""
        for block in extract_main_blocks("<main>" + "".join(fragments))
    )


def test_handles_empty_and_huge_pages(spark):
    huge_page = "<div>" * 20_000 + f"<p>{FIRST}" * 5_000 + "</span>" * 20_000
    pages = spark.createDataFrame(
        [*enumerate([None, "", LINK_LIST_HTML, huge_page])], "id long, html string"
    )
    actual = collect_by_key(extract_main_text(pages), "text", key="id")
    assert actual == {0: "", 1: "", 2: "", 3: "\n\n".join([FIRST] * 5_000)}


def test_page_texts_query_extracts_articles_from_sample_pages(spark):
    def expected_article(page: str) -> tuple[str, int]:
        body = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<[^>]*>", body)
        )
        text = "\n\n".join(filter(None, blocks))
        return text, len(text)

    data_dir = data_folder("sf0.1")
    pages = collect_by_key(
        queries.read(spark, data_dir, "pages"), "html", key="page_id"
    )
    actual = collect_by_key(
        queries.page_texts(spark, data_dir), "text", "n_chars", key="page_id"
    )
    assert actual == {
        page_id: expected_article(page) for page_id, page in pages.items()
    }
