"""Tests for main text extraction from synthetic HTML pages with different layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import queries
from shelfmark.llm.main_text import extract_main_text, extract_content_blocks
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import create_df, sample_data_dir

PROSE = " ".join(
    [
        "The ferry was late, and so the people on the quay had to wait for it in the rain."
    ]
    * 3
)
ARTICLE = [
    "Late ferry",
    PROSE,
    "Nobody minded.",
    "tide | wind | " * 19 + "fog",
    f"{PROSE} Again.",
    "The end.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{block}</p>" for block in ARTICLE[1:])
LINKS = "<ul>" + "<li><a href='/a'>Somewhere else</a>" * 4 + "</ul>"
COMMENT_HTML = "<p>I was on that boat as well, and it is not the first time that we have had to wait for it.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section>{COMMENT_HTML * 20}</section></main><aside><p>{PROSE}</aside><footer>© Site</footer>",
    "named boxes": f"<div id='cookieBar'>{PROSE}</div><div class='post has-sidebar'>{BODY}</div>"
    f"<div class='reader_comments'>{COMMENT_HTML * 20}</div><div class='site-footer'>Imprint</div>",
    "plain boxes": f"<div>Site name</div><div>{LINKS}</div><div>{BODY}</div><div>{COMMENT_HTML}</div><div>© Site</div>",
    "long unmarked discussion": f"<div><div>{BODY}</div><div>{COMMENT_HTML * 20}</div></div>",
    "heading apart": f"<div><div><h1>{ARTICLE[0]}</h1><p>{PROSE}</div><div><p>{'<p>'.join(ARTICLE[2:])}</div></div>©",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy now<tr><td>© Site</table>",
    "flat": f"Site name{LINKS}{BODY}{LINKS}<p>© Site</p>",
    "wrapped in a form": f"<form><div class='sidebar-layout'>{LINKS}<div>{BODY}</div></div></form>",
    "cluttered article": f"<article><header><h1>{ARTICLE[0]}</h1></header><div class='share'>Share</div>"
    + "".join(f"<p>{block}<div class='ad'>{PROSE}</div>" for block in ARTICLE[1:])
    + f"<p hidden>Unseen<form>Name <input></form><article>{COMMENT_HTML}</article></article>",
}


@pytest.mark.parametrize("title", ["h1", "h2"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, title):
    head = "<!DOCTYPE html><html><head><title>T</title><style>p {}</style><script>a = '</p><p>x'</script></head>"
    body = LAYOUTS[layout].replace(
        f"<h1>{ARTICLE[0]}</h1>", f"<{title}>{ARTICLE[0]}</{title}>"
    )
    assert (
        extract_content_blocks(
            f"{head}<body class='nav-open'>{body}<!-- <p>old --></body></html>"
        )
        == ARTICLE
    )


POST = f"<h2>Late ferry</h2><p>{PROSE}</p><p>{PROSE} Again.</p>"
MISLEADING_PAGES = [
    f"<article class='post comments-open'>{POST}</article>",
    f"<div class='content-sidebar-wrap'>{POST}<div class='sidebar'>{COMMENT_HTML}</div></div>",
    f"<form>{LINKS}{POST}</form>",
    f"<div class='sidebar-left'>{POST}</div><div id='comments'><h2>Comments</h2>{COMMENT_HTML * 20}</div>",
    f"<article class='comment'>{POST}</article>",
    f"<article><header><h2>Late ferry</h2><p>{PROSE}</p></header><p>{PROSE} Again.</p></article>",
    f"<article>{POST}</article><article><p>{PROSE} Really.</p></article>",
    f"<div>{POST}</div><article><h4>Ann says</h4><p>{PROSE} Really.</p></article>",
    f"<main><article class='page'><article>{POST}</article></article></main>",
    f"<article>{POST}<p><span class='ad'>Buy now</span></p><div class='related'>More ferries</div></article>",
    f"<article class='tone-comment'>{POST}</article><footer>{COMMENT_HTML}</footer>",
    f"<div><header>{LINKS}<div>{POST}</div></div>",
    f"<div class='cookiebar'>{PROSE} Agree?</div><div>{POST}</div><div id='sitefooter'>{PROSE} Imprint.</div>",
    f"<article><h2><a href='/ferry'>Late ferry</a></h2><p>{PROSE}<p>{PROSE} Again.<h3><a href='/b'>Next</a></article>",
    f"<article><h2>Late ferry</h2><p>{PROSE}</p><div hidden='until-found'>{PROSE} Again.</div></article>",
]


@pytest.mark.parametrize("page", MISLEADING_PAGES, ids=range(len(MISLEADING_PAGES)))
def test_extracts_article_despite_misleading_markup(page):
    assert extract_content_blocks(
        f"<nav>{LINKS}</nav>{page}<footer>© Site</footer>"
    ) == ["Late ferry", PROSE, f"{PROSE} Again."]


@pytest.mark.parametrize("box", ["article", "div"])
def test_keeps_sections_with_boilerplate_like_ids(box):
    titles_by_id = {
        "discussion": "What it means",
        "related-work": "Earlier studies",
        "cookies": "Cookies",
    }
    sections = "".join(
        f"<section id='{section_id}'><h2>{title}</h2><p>{PROSE}</section>"
        for section_id, title in titles_by_id.items()
    )
    expected = [
        text for title in [*titles_by_id.values(), "Risks"] for text in (title, PROSE)
    ]
    assert (
        extract_content_blocks(
            f"<{box}>{POST}{sections}<h2 id='side-effects'>Risks</h2><p>{PROSE}</{box}>"
        )[3:]
        == expected
    )


COMMENT_SECTIONS = [
    f"<div><h3>2 Comments</h3><p>{PROSE} Really.</p>{COMMENT_HTML}</div>",
    f"<section><h2>Kommentare</h2><div><b>Ann</b><p>{PROSE} Really.</p></div></section>",
    f"<ol class='commentlist'><li>{PROSE} Really.</ol>",
    f"<div itemprop='comment' itemscope>{PROSE} Really.</div>",
    "<div><h3>Leave a Reply</h3><p>Your address will not be published.</p></div>",
]


@pytest.mark.parametrize(
    "discussion", COMMENT_SECTIONS, ids=range(len(COMMENT_SECTIONS))
)
def test_removes_comment_section_variants(discussion):
    for page in (
        f"<article>{POST}{discussion}</article>",
        f"<div>{POST}</div>{discussion}",
    ):
        assert extract_content_blocks(page) == ["Late ferry", PROSE, f"{PROSE} Again."]


def test_keeps_article_section_titled_comments():
    titles = ["Comments", "Names"]
    sections = "".join(
        f"<section id='{title.lower()}'><h2>{title}</h2><p>{PROSE}</section>"
        for title in titles
    )
    assert extract_content_blocks(f"<article>{POST}{sections}</article>")[3:] == [
        "Comments",
        PROSE,
        "Names",
        PROSE,
    ]


def test_keeps_live_blog_entries_and_quote_attribution():
    entries = "".join(
        f"<article><h2>{hour}</h2><p>{PROSE}</article>" for hour in ("Nine", "Ten")
    )
    teaser = f"<article><h2><a href='/b'>Another story</a></h2>{COMMENT_HTML}</article>"
    page = f"<article><h1>Live</h1><blockquote><p>Ahoy.<footer>The captain</footer></blockquote>{entries}{teaser}"
    assert extract_content_blocks(page) == [
        "Live",
        "Ahoy.",
        "The captain",
        "Nine",
        PROSE,
        "Ten",
        PROSE,
    ]


def test_keeps_inline_elements_with_boilerplate_like_attributes():
    sentence = "<p>The <a id='share-price' href='/x'>share price</a> fell.</p>"
    code = "<pre><code><span class='hljs-comment'># add</span>\nx + 1</code></pre>"
    code += "<pre><i class='comment'># end</i></pre>"
    blocks = extract_content_blocks(
        f"<article>{POST}{sentence}{code}<p>{PROSE}</p></article>"
    )
    assert blocks[3:-1] == ["The share price fell.", "# add x + 1", "# end"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("gpsl", max_size=12).filter(lambda labels: "g" in labels))
def test_matches_two_pass_classification_without_markup_hints(labels):
    texts = {
        "g": PROSE,
        "p": PROSE[:90].strip(),
        "s": "Short",
        "l": "<a href='/'>Somewhere else</a>",
    }
    expected = []
    for i, label in enumerate(labels):
        neighbour_is_good = [
            re.sub("[ps]", "", side)[:1] == "g"
            for side in (labels[:i][::-1], labels[i + 1 :])
        ]
        if {
            "g": True,
            "p": any(neighbour_is_good),
            "s": all(neighbour_is_good),
            "l": False,
        }[label]:
            expected.append(f"{texts[label]} {i}")
    assert (
        extract_content_blocks(
            "".join(f"<div>{texts[label]} {i}</div>" for i, label in enumerate(labels))
        )
        == expected
    )


def test_keeps_short_blocks_only_between_content_blocks():
    page = f"<div>Top</div>{LINKS}<div>{PROSE}</div><div>Between</div><div>{PROSE}</div>{LINKS}<div>Bottom</div>{LINKS}"
    assert extract_content_blocks(page) == [PROSE, "Between", PROSE]


def test_keeps_sentence_between_links_only_inside_article():
    page = f"<p>{PROSE}</p>{LINKS}{COMMENT_HTML}{LINKS}"
    assert [
        len(extract_content_blocks(page)),
        len(extract_content_blocks(f"<article>{page}</article>")),
    ] == [1, 2]


def test_stop_words_distinguish_prose_from_keyword_lists():
    assert extract_content_blocks(
        f"<div>{'ferry tickets cheap ' * 20}</div>{LINKS}<div>{PROSE}</div>"
    ) == [PROSE]


def test_extracts_paragraphs_in_language_without_stop_word_list():
    text = "Lautta oli myöhässä, joten laiturilla olleet ihmiset joutuivat odottamaan sitä sateessa."
    assert extract_content_blocks(
        f"{LINKS}<h2>Lautta</h2><p>{text}</p>{LINKS}<div>© Sivu</div>"
    ) == ["Lautta", text]


def test_content_container_delimits_article_without_heading():
    page = f"<div>{COMMENT_HTML}</div><div id='story'><div>Short.</div><p>{PROSE}</p></div><div>{COMMENT_HTML}</div>"
    assert extract_content_blocks(page) == ["Short.", PROSE]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = (
        "<article><p> a&amp;b\n\t<b>bo</b>ld&nbsp;&#x1F600;<br>1 < 2 &lt;p&gt;<br> <br>next &#"
        + "9" * 5000
        + ";"
    )
    assert extract_content_blocks(page) == [
        "a&b bold 😀 1 < 2 <p>",
        "next \N{REPLACEMENT CHARACTER}",
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a> <tr> <td> <div/> <article> <h1> </> <![ <!-- < & x".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_content_blocks("".join(fragments))
    )


def test_sample_pages(spark):
    def extract_expected_text(page):
        blocks = re.split(
            r"</?p>|</?h1>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_sample_rows("pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_expected_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert sorted(
        queries.page_texts(spark, sample_data_dir("sf0.01")).collect()
    ) == sorted(expected)


def test_edge_case_rows(spark):
    pages = [
        None,
        "",
        "<",
        PROSE,
        PROSE,
        "<div>" * 20_000 + PROSE,
        f"<p>{PROSE}" * 5000,
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            "page_id bigint, text int, html string",
            [(None, 1, page) for page in pages],
        )
    )
    texts = [row.text for row in extract_main_text(pages_df).collect()]
    assert texts == ["", "", "", PROSE, PROSE, PROSE, "\n\n".join([PROSE] * 5000)]
    assert extract_main_text(pages_df.limit(0)).count() == 0
