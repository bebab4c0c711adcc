"""Tests for wrapper inference and main-text extraction. All sites and commenters are synthetic."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermart.llm.article_slots import SlotStats, Layout, label_layouts
from ledgermart.llm.html_text import extract_main_text, infer_site_wrappers
from ledgermart.llm.html_tokens import tokenize
from ledgermart.llm.jobs import page_texts, read_table
from ledgermart.llm.wrappers import Node, format_terms, infer_wrapper
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import count_rows

SCHEMA = "page_id long, url string, html string"
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
FRAGMENTS = "<div> </div> <p>x <h2>x</h2> <pre>x</pre> <li> x <a/href>".split()
TAG_SOUP = """
    <article> </article> <h1> <nav> <main> <table> <tr> <td> </td> <form> <header> <i/hidden> </i> <b/class=ad> </b>
    <div/class=post> </p> </a> <script> </script> <!-- --> < & y
""".split()
COOKIE_NOTICE = "This site stores small files on your device. By reading on you agree to that, and to all our terms of use."

# Maps each site to its (page template, comment template).
TEMPLATES = {
    "semantic": (
        "<header><h1>Daily Example</h1><nav><ul>{menu}</ul></nav></header><main><article><header><h1>{title}</h1>"
        '</header>{body}<div class="ad-slot">{advert}</div><footer>{advert}</footer></article>'
        '<section id="comments">{comments}</section></main><aside>{advert}</aside><footer>{notice}</footer>',
        "<article><b>{name}</b><p>{text}</p></article>",
    ),
    "named": (
        '<form><div class="page has-sidebar"><div id="cookieBar">{notice}</div><ul class="menu">{menu}</ul>'
        '<h1>{title}</h1><div class="post-body post-{number}">{body}</div><div class="sidebar"><p>{advert}</p></div>'
        '<div class="comments">{comments}</div></div></form>',
        '<div id="c{number}"><div class="content">{text}</div></div>',
    ),
    "meaningless": (
        '<div class="k1"><ul>{menu}</ul></div>{banner}<div class="k2"><div class="k3"><h1>{title}</h1>{body}'
        '<div class="k4">{notice}</div><ul>{menu}</ul>{comments}</div><div class="k5">{advert}</div></div>',
        '<div class="k6"><div>{name}</div><p>{text}</p></div>',
    ),
    "anonymous": (
        "{banner}<div><ul>{menu}</ul></div><div><h1>{title}</h1>{body}</div><div>{advert}</div><div>{notice}</div>",
        "",
    ),
    "teasers": (
        '<div class="x"><h1>{title}</h1>{body}<div class="usercomments">{comments}</div></div>'
        '<div class="y"><article><h3><a href="/next">{advert}</a></h3><p>{advert}</p></article></div>',
        "<p>{text}</p>",
    ),
    "tabular": (
        "<TABLE><TR><TD>{notice}<TR><TD><UL>{menu}</UL><TD><H1>{title}</H1>{body}<TD>{advert}</TABLE>",
        "",
    ),
}


def make_page(site: str, page_id: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its expected article text."""
    page_template, comment_template = TEMPLATES[site]
    formats = [
        "<p>{}</p>",
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<p>{}</p>",
        "<blockquote>{}</blockquote>",
        "<ol><li>{}</ol>",
    ]
    blocks = [
        generate_text(100 * page_id + i, 6 if "h2" in fmt else 30)
        for i, fmt in enumerate(formats[: 1 + page_id % 6])
    ]
    comments = [
        comment_template.format(
            name=f"reader{page_id}{i}", text=generate_text(-page_id - i, 25), number=i
        )
        for i in range(page_id % 4)
    ]
    title = generate_text(7000 + page_id, 5)
    html = page_template.format(
        menu=MENU_HTML,
        notice=COOKIE_NOTICE,
        banner="<div>Half price this week only!</div>" if page_id % 3 == 0 else "",
        title=title,
        body="".join(fmt.format(block) for fmt, block in zip(formats, blocks)),
        advert=generate_text(9000 + page_id, 12),
        comments="".join(comments),
        number=page_id,
    )
    return html, " ".join([title, *blocks])


def extract_texts(html: str) -> list[str]:
    return [text for _, text in tokenize(html)[1]]


def test_tokenize_handles_markup_entities_and_whitespace():
    assert extract_texts(
        "<p>a<b>b</b>\n c&amp;amp;&#233;&lt;p&gt;<br>d &nbsp;<p></p>1 < 2"
    ) == ["ab c&amp;é<p> d", "1 < 2"]
    assert extract_texts(
        '<script>"</p>x"</SCRIPT><!-- <p>y --><p title="a>b">z<style>p{}</style>!'
    ) == ["z!"]
    assert extract_texts(
        '<div hidden><p>x</p></div><p>y<span style="display: none">z</span>'
    ) == ["y"]
    assert extract_texts(f"&#{'9' * 5000};&#0;") == ["\ufffd\ufffd"]
    assert extract_texts("<div>" * 5000 + "deep" + "<p>" + "x" * 10**6) == [
        "deep",
        "x" * 10**6,
    ]


def test_mismatches_become_optional_and_repeated_groups():
    pages = [
        "<h1>a</h1><h2>b</h2><pre>c</pre>",
        "<h1>a</h1><h3>x</h3><h2>b</h2><pre>c</pre><h2>b</h2><pre>c</pre>",
    ]
    wrapper = infer_wrapper([Node.parse(tokenize(html)[0]) for html in pages])
    assert (
        format_terms(wrapper.body)
        == "<h1 #text > ( <h3 #text > )? ( <h2 #text > <pre #text > )+"
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12), max_size=5))
def test_inferred_wrapper_matches_all_input_pages(pages):
    token_streams = [tokenize("".join(fragments))[0] for fragments in pages]
    wrapper = format_terms(
        infer_wrapper([Node.parse(tokens) for tokens in token_streams]).body
    )
    pattern = "".join(
        part if part in ("(", ")?", ")+") else f"{re.escape(part)};"
        for part in wrapper.split()
    )
    assert all(
        re.fullmatch(pattern, "".join(f"{token};" for token in tokens))
        for tokens in token_streams
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + TAG_SOUP), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_label_layouts_handles_malformed_html(pages):
    roots = [Node.parse(tokens) for tokens, _ in map(tokenize, pages) if tokens]
    layouts = [
        Layout(root, 3, [SlotStats(9, 0, slot % 2) for slot in root.slots])
        for root in roots
    ]
    assert all(
        set(slots) <= set(root.slots)
        for root, slots in zip(roots, label_layouts(layouts)[1])
    )


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (n, f"https://{site}.example/{n}", make_page(site, n)[0])
        for site in TEMPLATES
        for n in range(24)
    ]
    return dict(
        extract_main_text(spark.createDataFrame(rows, SCHEMA))
        .select("url", "text")
        .collect()
    )


@pytest.mark.parametrize("site", TEMPLATES)
def test_extracts_article_text_from_each_template(extracted, site):
    assert [extracted[f"https://{site}.example/{n}"] for n in range(24)] == [
        make_page(site, n)[1] for n in range(24)
    ]


def test_infers_multiple_wrappers_for_host_with_many_layouts(spark):
    pages_df = spark.createDataFrame(
        [(n, f"http://a.example/{n}", make_page("semantic", n)[0]) for n in range(48)],
        SCHEMA,
    )
    wrappers = infer_site_wrappers(pages_df, layouts_per_wrapper=3).collect()
    assert len(wrappers) > 1 and sum(row.pages for row in wrappers) == 48
    assert all(
        row.host == "a.example" and "<footer #fixed >" in row.wrapper
        for row in wrappers
    )
    result_df = extract_main_text(pages_df, layouts_per_wrapper=3)
    assert count_rows(result_df, "page_id", "text") == {
        (n, make_page("semantic", n)[1]): 1 for n in range(48)
    }


def test_detects_boilerplate_when_duplicates_or_one_layout_dominate(spark):
    dominant_pages = {
        "errors": ["<h1>Not found</h1><p>There is no such page.</p>"] * 500,
        "stubs": [f"<h1>Item {n}</h1><p>{generate_text(n, 8)}</p>" for n in range(500)],
        "copies": [
            make_page("meaningless", 30)[0].replace(COOKIE_NOTICE, "<pre>Closed</pre>")
        ]
        * 500,
    }
    articles = [make_page("meaningless", n) for n in range(24)]
    pages_by_host = {
        host: [html for html, _ in articles] + pages
        for host, pages in dominant_pages.items()
    }
    rows = [
        (n, f"http://{host}.example/", html)
        for host, pages in pages_by_host.items()
        for n, html in enumerate(pages)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, SCHEMA)).where(
        "page_id < 24"
    )
    assert count_rows(result_df, "page_id", "text") == {
        (n, text): len(dominant_pages) for n, (_, text) in enumerate(articles)
    }


def test_keeps_quote_shared_by_few_articles_on_large_site(spark):
    bodies = [
        (generate_text(n, 30), generate_text(999, 10) if n < 3 else "")
        for n in range(100)
    ]
    template = "<article><p>{}</p><blockquote>{}</blockquote></article>"
    rows = [
        (n, "http://a.example/", template.format(*body))
        for n, body in enumerate(bodies)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert count_rows(result_df, "page_id", "text") == {
        (n, " ".join(body).strip()): 1 for n, body in enumerate(bodies)
    }


def test_handles_single_page_hosts_duplicates_and_edge_case_rows(spark):
    (html, text), (other_html, other_text) = make_page("semantic", 5), make_page(
        "named", 7
    )
    rows = [(1, "http://copies.example/", html)] * 5 + [
        (2, "http://lone.example/", other_html),
        (3, None, "just 🙂"),
    ]
    rows += [
        (4, "http://x.example/", None),
        (None, "?", ""),
        (5, "http://y.example/", f"<nav>{MENU_HTML}</nav>"),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    expected = {
        (1, text): 5,
        (2, other_text): 1,
        (3, "just 🙂"): 1,
        (4, ""): 1,
        (None, ""): 1,
        (5, ""): 1,
    }
    actual = count_rows(extract_main_text(pages_df), "page_id", "text", "n_chars")
    assert actual == {
        (page_id, page_text, len(page_text)): count
        for (page_id, page_text), count in expected.items()
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_job_extracts_article_elements_from_sample_pages(spark, corpus):
    def extract_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        (row.page_id, row.url, extract_article_text(row.html)): 1
        for row in read_table(spark, corpus, "pages").collect()
    }
    assert count_rows(page_texts(spark, corpus), "page_id", "url", "text") == expected
