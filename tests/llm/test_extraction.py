"""Tests for main text extraction by container scoring and host consensus, on synthetic pages."""

from __future__ import annotations

import random
import sys
import time
from collections import Counter
from itertools import product
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from material_ledger.llm import element_names, outline
from material_ledger.llm.containers import ScoredPage
from material_ledger.llm.extraction import extract_main_text
from material_ledger.sources import broadcast
from tests.compare import assert_rows
from tests.llm.builders import pages, prose

BOILERPLATE_HTML = """<header>Site</header><nav><a href="/">Home</a></nav><!-- <p>note</p> -->
    <div class="cookieNotice">Cookies</div><aside><article><h1>Teaser</h1></article></aside>
    <form><label>Search</label></form><div id="comments"><p>A long remark by a reader</p></div>
    <script>if (a < b) write("</p>x")</script><style>p > a {}</style><p hidden>Unseen</p>"""

LOOKALIKE_LAYOUTS = {
    "http://numbered.test": "<div class=c1>{}</div><div class=c2>{}</div><div class=c3>{}</div>",
    "http://nameless.test": "<table><tr><td>{}<td>{}<td>{}</table>",
}

# Article containers, most of which look like boilerplate or are nested in an element that does.
WRAPPERS = [
    "<article>{}</article>",
    '<div class="content-sidebar-wrap"><article>{}</article><div class="sidebar">Links</div></div>',
    '<div class="content-sidebar-wrap"><div class="entry-content">{}</div></div>',
    '<form id="aspnetForm"><div class="post">{}</div></form>',
    '<div id="ad-layout"><div class="widget"><main>{}</main></div></div>',
    '<article class="post sponsored social">{}</article>',
    "<main><form>{}</form></main>",
    "<nav><a href=/>Never closed</a><main>{}</main>",
]
# Boilerplate-like fragments repeated on every page of a host, mapped to their expected text.
TEMPLATE_FRAGMENTS = {
    '<h2 class="section-title">Ingredients</h2>': "Ingredients",
    '<div class="label">Serves four</div>': "Serves four",
    '<ul><li><a href="/1">First book</a><li><a href="/2">Second</a></ul>': "First book\nSecond",
    '<table><tr class="header"><th>Land<tr><td><a href="/fr">France</a></table>': "Land\nFrance",
    '<section id="social-impact"><h2>Impact</h2><p>It grew.</p></section>': "Impact\nIt grew.",
    '<section id="cookies"><header><h2>Cookies</h2></header><p>Bake.</section>': "Cookies\nBake.",
    '<h2 id="related-work">Related work</h2>': "Related work",
    '<div class="section" id="header-fields"><h2>Header fields</h2>Ten</div>': "Header fields\nTen",
    '<section id="code-comments"><h2>Code comments</h2><p>Few.</section>': "Code comments\nFew.",
    '<div class="card"><div class="card-header">Facts</div><p>Five.</div>': "Facts\nFive.",
    "<p>End<section><h2>3 Comments</h2><article><p>Well said!</article></section>": "End",
    '<p>End<section id="related-posts"><h2>Related posts</h2><p>Teaser</section>': "End",
    '<div class="cookie-recipe"><p>Add flour.</p></div>': "Add flour.",
    '<div class="ad-hoc"><p>A board was formed.</p></div>': "A board was formed.",
    '<div class="modal-verbs"><p>Modal verbs are few.</p></div>': "Modal verbs are few.",
    '<h3>Modal verbs</h3><ul id="modal-verbs-list"><li>can<li>may</ul>': "Modal verbs\ncan\nmay",
    '<h3>Modal verbs</h3><div class="modal-dialog">Sign in</div><p>End': "Modal verbs\nEnd",
    '<p class="subscribe-now">Subscribe now<p class="ad-free">Go ad-free<p>End': "End",
    '<div class="share-buttons">Share</div><section id="comments"><p>First!</section><p>End': "End",
    '<ul class="social-networks"><li><a href="/f">Follow</a></ul><p>End</p>': "End",
}
# Layouts with a title, lead, body and conclusion, where the body on its own scores highest.
SPLIT_ARTICLES = [
    '<main><h2>{}</h2><div class="intro"><p>{}</div><div class="body"><p>{}</div><p>{}</p></main>',
    '<div class="post"><h2><a href="/">{}</a></h2><p>{}<div class="entry"><p>{}</div>{}</div>',
    '<div id="content"><h1>{}</h1><p>{}<table><tr><td>{}<td>{}</table></div>',
    '<div class="content"><div class="top"><h1>{}</h1><p>{}</div><div><div>{}</div></div><p>{}',
    """<div role="main"><div class="section"><h1>{}</h1><p>{}<div class="section">
        <div class="section"><p>{}</div></div><div class="section"><p>{}</div></div></div>""",
    """<main><p>Before the title<h1>{}</h1><ul><li><a href="/t">Tag</a></ul><p>{}
        <div><div><p>{}</div></div><p>{}<h3>What you said</h3><div><p>Well said!</div></main>""",
]
# Layouts with three sections (heading and body each) and no markup marking them as one article.
SECTIONED_ARTICLES = [
    f"<div>{'<section><h2>{}</h2><p>{}</section>' * 3}</div>",
    f"<main>{'<article><header><h2>{}</h2></header><p>{}</article>' * 3}</main>",
    f"<div>{'<section><h2>{}</h2><div class=k><p>{}</div></section>' * 3}</div>",
    """<div><section id="aim"><h1>{}</h1><p>{}</section><section id="way"><h2>{}</h2><p>{}</section>
        <section id="end"><h2>{}</h2><p>{}</section></div>""",
    """<div><h2>{}</h2><p>{}<section><h3>{}</h3><p>{}</section><div class="ad">Buy</div>
        <section><h3>{}</h3><p>{}</section></div>""",
    """<div><section><h2>{}</h2><p>{}<section><h3>{}</h3><p>{}</section></section>
        <section><h2>{}</h2><p>{}</section><section><h2>2 Comments</h2><p>Yes!</section></div>""",
]
# Non-article content that may appear in a sibling element with the same tag as the article.
NON_ARTICLE_BLOCKS = [
    '<h2><a href="/next">Next story</a></h2><p>A teaser',
    "<h4>Kim</h4><p>Well said!",
    "<p>Well said!",
    '<h2>More</h2><ul><li><a href="/1">Other story</a></ul>',
    "<h2>Stay informed</h2><form><p>Your address</form>",
]
COMMENT_TEMPLATES = [
    '<div><p>Kim</p><p>{}</p><a href="#r">Reply</a></div>',
    '<ul><li><p>{}</p><div><a href="#r">Répondre</a></div></ul>',
    '<div class=x><h4>Kim</h4>{}<ul><li><a href="#">Like</a> · <a href="#">Reply</a></ul></div>',
]


def extract_single_page(html: str) -> str:
    page = ScoredPage(html)
    return page.text_within(page.best_container())


def build_opaque_class_page(
    page_id: int, article_words: int, comment_words: int
) -> tuple[str, str]:
    """Return the HTML and expected article text for a page with non-semantic class names."""
    lines = [prose(page_id, article_words), prose(page_id + 500, article_words)]
    html = f"""<div class="x1"><div class="k-{page_id}"><p>{lines[0]}
        <div class="q">Buy our book</div><p>{lines[1]}</div>
        <div class="r"><p>{prose(page_id + 900, comment_words)}</div></div>"""
    return html, "\n".join(lines)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            f"{BOILERPLATE_HTML}<article><h1>Title</h1><p>Body</p></article>{BOILERPLATE_HTML}",
            "Title\nBody",
        ),
        (f"<div><p>One</p>{BOILERPLATE_HTML}<p>Two</p></div>", "One\nTwo"),
        (BOILERPLATE_HTML, ""),
        pytest.param(f"a&#{'9' * 5000};", "a\ufffd", id="endless character number"),
        (
            "<P> a &amp;amp; b&#33;\n\t&eacute;<b>t</b>&#xE9; &lt;p&gt; </P>",
            "a &amp; b! été <p>",
        ),
        (
            "<article><p><b>open<br><p>1 < 2<ul><li>x<li>y</ul></span>",
            "open\n1 < 2\nx\ny",
        ),
        ('<p title="a > b" class=it\'s>see <a href="/x">this</a>.', "see this."),
        ("<form><div class=sidebar-left><main><p>Kept</p></main></div></form>", "Kept"),
        ('<div class="post has-comments tag-ads"><p>Kept</p></div>', "Kept"),
        (
            "<article><header><h1>T</h1><p>By me</header><section><p>Part</section>",
            "T\nPart",
        ),
        (
            "<h1>T</h1><div><p>The whole story</div><div><p>Aside</div>",
            "T\nThe whole story",
        ),
        (
            "<div><h1>T</h1><p>Short story</div><div><p>A longer comment</div>",
            "T\nShort story",
        ),
        ('<div><p>Story</p><ul><li><a href="/1">Other story</a></ul></div>', "Story"),
        (
            '<table><tr><td><a href="/">Menu</a><td><p>One<p>Two<tr><td>Foot</table>',
            "One\nTwo",
        ),
        ('<form id="aspnetForm"><div><h1>T</h1><p>Body</p></div></form>', "T\nBody"),
        (
            '<div class="content-sidebar-wrap"><article><h2>T</h2><p>Body</p></article>',
            "T\nBody",
        ),
        (
            '<div><p>Read on:</p><ul><li><a href="/1">A book</a></ul></div>',
            "Read on:\nA book",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><h1>T</h1><p>Body',
            "T\nBody",
        ),
        (
            f'<div class="ad">{prose(1, 99)}</div><header><p>{prose(2, 30)}</header><article>',
            "",
        ),
        ("just text <svg/> and more <!-- unfinished", "just text\nand more"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page(html) == text


@given(
    st.lists(
        st.sampled_from(
            [*BOILERPLATE_HTML.split(), *"<p> </div> <h1> <main> <td> < =".split()]
        )
    )
)
def test_malformed_html_yields_normalised_nonempty_lines(fragments):
    text = extract_single_page(" ".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize(
    "piece",
    ["<section><h2>x</h2>y", "<div><a href>Reply</a>", "<div id=modal-x>modal x"],
)
def test_deeply_nested_elements_take_linear_time(piece):
    start = time.process_time()
    extract_single_page(piece * 20_000)
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    "piece", ["<div>x", "<main>", '<a b="', "<a b= ", "<!--", "</p>", "<"]
)
def test_pathological_markup_takes_linear_time(piece):
    start = time.process_time()
    extract_single_page(piece * 50_000)
    assert time.process_time() - start < 10


@pytest.mark.parametrize("broadcast_bytes", [0, broadcast.MAX_BROADCAST_BYTES])
def test_host_consensus_overrides_misleading_page_scores(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", broadcast_bytes)
    typical_cases = [
        (n, f"http://A.test/{n}", *build_opaque_class_page(n, 60, 10)) for n in range(8)
    ]
    outlier_case = (8, "https://a.test?8", *build_opaque_class_page(8, 5, 300))
    assert extract_single_page(outlier_case[2]) != outlier_case[3]
    notice = f'<div class="z"><p>{prose(77, 200)}</div>'
    notice_cases = [
        (n, "x://b.test", f"{notice}<div><p>Brief {n}", f"Brief {n}")
        for n in range(20, 26)
    ]
    lookalike_cases = [
        (
            n,
            url,
            layout.format(prose(n + 50, 9), prose(n, 30), prose(n + 99, 5 * n)),
            prose(n, 30),
        )
        for url, layout in LOOKALIKE_LAYOUTS.items()
        for n in (1, 2, 3, 20)
    ]
    cases = [
        *typical_cases,
        *lookalike_cases,
        outlier_case,
        outlier_case,
        *notice_cases,
        (9, "http://a.test/other", "<section><p>Other layout 🙂", "Other layout 🙂"),
        (10, "http://a.test/long", *build_opaque_class_page(10, 50_000, 5)),
        (11, "http://a.test/null", None, ""),
        (None, None, "<p>No host", "No host"),
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows(result_df.select("page_id", "url", "text", "n_chars"), expected)
    assert result_df.where("page_id = 8").first()[4:] == (
        "body > div.x* > div.k-*",
        True,
    )


def test_preserves_article_text_regardless_of_pages_per_host(spark):
    cases = []
    for host, (num_pages, wrapper, fragment) in enumerate(
        product((1, 3, 12), WRAPPERS, TEMPLATE_FRAGMENTS)
    ):
        for page_id in range(len(cases), len(cases) + num_pages):
            title = prose(page_id, 3)
            body = prose(page_id + 9000, 25)
            article = wrapper.format(f"<h2>{title}</h2><p>{body}</p>{fragment}")
            text = "\n".join([title, body, TEMPLATE_FRAGMENTS[fragment]])
            cases.append(
                (
                    page_id,
                    f"http://{host}.test/",
                    BOILERPLATE_HTML + article + BOILERPLATE_HTML,
                    text,
                )
            )
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_rows(result_df.select("page_id", "text"), [case[::3] for case in cases])


def test_extracts_title_lead_and_conclusion_with_body(spark):
    cases = []
    for host, (num_pages, layout) in enumerate(product((1, 3, 12), SPLIT_ARTICLES)):
        for page_id in range(len(cases), len(cases) + num_pages):
            lines = [
                prose(page_id + 1000 * i, num_words)
                for i, num_words in enumerate((3, 6, 150, 5))
            ]
            html = BOILERPLATE_HTML + layout.format(*lines) + BOILERPLATE_HTML
            cases.append((page_id, f"http://{host}.test/", html, "\n".join(lines)))
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_rows(result_df.select("page_id", "text"), [case[::3] for case in cases])


def test_extracts_all_sections_regardless_of_which_is_longest(spark):
    cases = []
    for host, (num_pages, layout, section_offset) in enumerate(
        product((1, 3, 12), SECTIONED_ARTICLES, range(3))
    ):
        for page_index, page_id in enumerate(range(len(cases), len(cases) + num_pages)):
            lengths = [3, 8] * 3
            lengths[(section_offset + page_index // 5) % 3 * 2 + 1] = 150
            lines = [
                prose(page_id + 1000 * i, num_words)
                for i, num_words in enumerate(lengths)
            ]
            html = BOILERPLATE_HTML + layout.format(*lines) + BOILERPLATE_HTML
            cases.append((page_id, f"http://{host}.test/", html, "\n".join(lines)))
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_rows(result_df.select("page_id", "text"), [case[::3] for case in cases])


@pytest.mark.parametrize("tag", ["article", "section"])
@pytest.mark.parametrize("bystander", NON_ARTICLE_BLOCKS)
def test_excludes_sibling_teasers_and_comments(tag, bystander):
    body = prose(1, 40)
    html = f"<div><{tag}><h2>T</h2><p>{body}</{tag}><{tag}>{bystander}</{tag}></div>"
    assert extract_single_page(html) == f"T\n{body}"


@pytest.mark.parametrize("remark", COMMENT_TEMPLATES)
def test_detects_unlabelled_comment_thread_by_reply_links(remark):
    thread = "".join(remark.format(prose(seed, 30)) for seed in range(3))
    html = f"<article><h1>T</h1><p>Story</p><h3>Your say</h3>{thread}<p>End</article>"
    assert extract_single_page(html) == "T\nStory\nEnd"


def test_keeps_text_when_reply_links_do_not_mark_a_trailing_thread():
    first, second = (
        f'<div><p>{text}</p><a href="#r">Reply</a></div>' for text in ("Ask", "Tell")
    )
    assert (
        extract_single_page(f"<article><h1>T</h1>{first}{second}")
        == "T\nAsk\nReply\nTell\nReply"
    )
    assert (
        extract_single_page(f"<article><h1>T</h1><p>Lead</p>{first}")
        == "T\nLead\nAsk\nReply"
    )
    citation = '<li><p>Kim</p><a href="/1">Reply to critics</a></li>'
    assert (
        extract_single_page(f"<article><p>See<ul>{citation * 2}</ul>")
        == "See" + "\nKim\nReply to critics" * 2
    )


def test_host_consensus_matches_reference_majority_vote(spark):
    rng, rows, expected = random.Random(0), [], []
    for host in range(30):
        host_pages = []
        for page_id in range(len(rows), len(rows) + rng.choice([1, 3, 5, 9])):
            word_counts = [rng.randint(5, 50) for _ in "ab"]
            html = "".join(
                f"<div class={c}>{prose(page_id, n)}</div>"
                for c, n in zip("ab", word_counts)
            )
            rows.append((page_id, f"http://{host}.test/", html))
            host_pages.append((page_id, ScoredPage(html)))
        ((majority_container, _),) = Counter(
            page.best_container().name for _, page in host_pages
        ).most_common(1)
        expected += [
            (page_id, block.text)
            for page_id, page in host_pages
            for block in page.blocks
            if block.element.name == majority_container
        ]
    assert_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    page_df = spark.sql(
        "SELECT 1L AS page_id, 'http://a.test' AS url, string(X'61E9') AS html"
    )
    assert extract_main_text(page_df).first().text == "a\ufffd"


def test_removes_inline_ads_and_hidden_elements(spark):
    cases = {
        'One <span class="inline-ad">Buy <span>now</span><br>cheap</span> two.': "One two.",
        'One <ins class="adsbygoogle"><a href="/x">Buy</a></ins>two.': "One two.",
        'One<span style="display: none"> unseen</span> <i hidden>unseen</i> two.': "One two.",
        'One <span class="ad">never closed</p><p>two.': "One\ntwo.",
        'x = 1 <span class="comment"># one</span> <b class="add">y</b></span>': "x = 1 # one y",
    }
    rows = [
        (i, None, f"<article><p>{html}</p></article>") for i, html in enumerate(cases)
    ]
    actual_rows = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [row.text for row in actual_rows] == list(cases.values())


def test_skips_creating_boilerplate_elements_and_parsing_plain_link_attributes():
    menu = "".join(f'<li><a href="/{i}">Item</a></li>' for i in range(50))
    with (
        patch.object(outline, "Element", wraps=outline.Element) as element_spy,
        patch.object(element_names, "_by_name") as by_name_mock,
    ):
        assert (
            extract_single_page(f"<nav><ul>{menu}</ul></nav><p>Story<footer><p>Imprint")
            == "Story"
        )
    assert [call.args[0] for call in element_spy.call_args_list] == ["body", "p"]
    by_name_mock.assert_not_called()


@pytest.mark.parametrize(("padding", "readings"), [(0, 1), (10_000, 20)])
def test_caches_repeated_start_tags_unless_too_long(padding, readings):
    html = f'<p class="read-once" data-image="{"x" * padding}">Story' * 20
    with patch.object(
        element_names, "_by_name", wraps=element_names._by_name
    ) as by_name_spy:
        assert extract_single_page(html) == "\n".join(["Story"] * 20)
    assert by_name_spy.call_count == readings


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article>One<nav><div>Menu</div>Menu</nav>Two", "One\nTwo"),
        ("<article><div>One<nav><ul><li>Menu</div>Two", "One\nTwo"),
        ("<p>One<button><p>Go<p>Go</button>Two", "One\nTwo"),
        ("<p>One<button><span hidden></button>Unseen<p>Two", "One\nTwo"),
        ("<p>One<svg/>Two<svg><p>Drawn", "One\nTwo"),
        (
            "<p>One <B CLASS=ad>Buy</B><i HIDDEN>x</i><a STYLE=display:none>y</a>two",
            "One two",
        ),
    ],
)
def test_skipped_content_ends_at_element_boundaries(html, text):
    assert extract_single_page(html) == text


def test_unnamed_boilerplate_element_counts_towards_sibling_position():
    prefixes = ("<nav></nav>", "<div></div>", "<nav id=a></nav>", "")
    positions = [
        outline.Outline(f"{prefix}<div>").elements[-1].place for prefix in prefixes
    ]
    assert positions[0] == positions[1] != positions[2] == positions[3]


def test_collapses_all_unicode_whitespace():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        assert (
            extract_single_page(f"<p>{space}a{space}b<p>c{space * 2}d{space}")
            == "a b\nc d"
        )
