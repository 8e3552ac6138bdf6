"""Tests for main-text extraction by diffing neighbouring pages. All pages are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwatt.llm import queries
from fleetwatt.llm.html_lines import select_article_lines, extract_visible_lines
from fleetwatt.llm.page_diff import extract_main_text, find_shared_lines
from tests.llm.samples import pages, prose
from tests.support import (
    assert_rows,
    get_sample_data_dir,
    connect_duckdb,
    get_max_partition_share,
    make_shuffle_session,
)


def make_unmarked_page(section: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup, so its boilerplate can only be detected by diffing."""
    blocks = [
        f"Welcome to the {section} desk",
        "We use biscuits",
        *paragraphs,
        f"More from {section}",
        "Imprint",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_article_lines(markup: str) -> list[str]:
    return [
        line.text
        for line in select_article_lines(
            dict(enumerate(extract_visible_lines(markup)))
        ).values()
    ]


def extract_texts_by_page(spark, rows) -> dict:
    return {
        row.page_id: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_a_longest_common_subsequence(page_lines, neighbour_lines):
    @cache
    def lcs_length(left: str, right: str) -> int:
        if not left or not right:
            return 0
        matched = lcs_length(left[1:], right[1:]) + (left[0] == right[0])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]), matched)

    positions = sorted(find_shared_lines(page_lines, neighbour_lines))
    neighbour_iter = iter(neighbour_lines)
    assert len(positions) == lcs_length(page_lines, neighbour_lines)
    assert all(page_lines[position] in neighbour_iter for position in positions)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<p>a <b>bo</b>ld\n &amp;&nbsp;&#233;&lt;i&gt;<br>next<p>last",
            ["a bold & é<i>", "next", "last"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->text',
            ["text"],
        ),
        (
            "<nav><ul><li>a<li>b</ul></nav><form><p>c</form><aside>d</aside>e<footer>f",
            ["e"],
        ),
        (
            '<div class="cookieBanner">a</div><div id=comments><p>b</div><div class="has-sidebar">c</div>',
            ["c"],
        ),
        (
            '<p class="ad">buy<p>read<span hidden>x</span><i style="display: none">y</i>',
            ["read"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1>By me</header>Body",
            ["Title", "Body"],
        ),
        ('<![bogus]><p>1 < 2</p></div></p><p>cut <a href="x', ["1 < 2", "cut"]),
        ("<b>" * 3000 + "<div>" * 3000 + "deep", ["deep"]),
        ("<b><nav>menu</b> more menu</nav>text", ["text"]),
        (
            f'<div class="sidebar-left"><nav>a</nav><h1>Title</h1><p>{prose(1, 90)}</div>b',
            ["Title", prose(1, 90)],
        ),
        (
            f"<header><h1>Site</h1>Slogan</header><div id=comments>{prose(1, 90)}</div>",
            [],
        ),
        (
            '<article class="post tag-social"><h2>Title</h2><p>Body</article>',
            ["Title", "Body"],
        ),
        (
            '<article><p>Ours<section id="related-work"><p>Theirs</section><div class="ad">Buy</div>',
            ["Ours", "Theirs"],
        ),
    ],
    ids=range(13),
)
def test_extracts_article_lines(markup, lines):
    assert extract_article_lines(markup) == lines


@pytest.mark.parametrize("sentences", [1, 12, 14, 300])
def test_extracts_article_regardless_of_length(sentences):
    body = " ".join(["The ferry left at dawn."] * sentences)
    for wrapper in (
        '<nav>Home</nav><div class="sidebar-left"><h1>Title</h1>',
        "<form><nav>Home</nav><h2>Title</h2>",
    ):
        assert extract_article_lines(f"{wrapper}<p>{body}") == ["Title", body]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/!&#;[]-?"= a', "p", "script", "<p>", "&#99999999999;", "<![", "\x00"]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line.text == line.text.strip() != ""
        for line in extract_visible_lines("".join(fragments))
    )


def test_diff_against_nearest_url_removes_unmarked_boilerplate(spark):
    rows = [
        (1, "http://a.com/news/1", make_unmarked_page("news", "First story")),
        (
            2,
            "https://A.com/news/2?x",
            make_unmarked_page("news", "Second story", "Goes on"),
        ),
        (3, "http://a.com/sport/1", make_unmarked_page("sport", "Third story")),
        (
            4,
            "http://a.com/sport/2",
            make_unmarked_page("sport", "Fourth story", "We use biscuits"),
        ),
        (5, "http://b.com/sport/3", make_unmarked_page("sport", "Alone")),
    ]
    assert extract_texts_by_page(spark, rows) == {
        1: "First story",
        2: "Second story Goes on",
        3: "Third story",
        4: "Fourth story We use biscuits",
        5: "Welcome to the sport desk We use biscuits Alone More from sport Imprint",
    }


def test_duplicate_pages_and_shared_quotes_are_not_treated_as_boilerplate(spark):
    def make_article_page(body: str) -> str:
        return f"<div>Teaser {body}</div><article><p>{body}<p>A famous quote</p><div>Tell a friend</div></article>"

    rows = [
        (1, "http://a.com/1", make_article_page("One")),
        (2, "http://a.com/2", make_article_page("Two")),
        (3, "http://b.com/a", make_unmarked_page("news", "Other")),
        (4, "http://b.com/b", make_unmarked_page("news", "Same")),
        (5, "http://b.com/b/", make_unmarked_page("news", "Same")),
        (6, "http://b.com/c", make_unmarked_page("news", "Last")),
    ]
    expected = {
        1: "One A famous quote",
        2: "Two A famous quote",
        3: "Other",
        4: "Same",
        5: "Same",
        6: "Last",
    }
    assert extract_texts_by_page(spark, rows) == expected


def test_removes_large_template_from_short_article(spark):
    template = "".join(f"<div>{prose(line, 10)}</div>" for line in range(60))
    articles = {1: "The bridge is closed.", 2: "It will rain."}
    assert (
        extract_texts_by_page(
            spark,
            [
                (n, f"http://a.com/{n}", f"{template}<p>{text}")
                for n, text in articles.items()
            ],
        )
        == articles
    )


def test_removes_boilerplate_paragraphs_inside_main_element(spark):
    template = "<main><p>We use biscuits.<h1>{0}</h1><p>{0} begins.<p>Both quote this.<p>{0} ends.<p>Imprint.</main>"
    rows = [
        (n, f"http://a.com/{n}", template.format(name)) for n, name in enumerate("AB")
    ]
    expected = {
        n: f"{name} {name} begins. Both quote this. {name} ends."
        for n, name in enumerate("AB")
    }
    assert extract_texts_by_page(spark, rows) == expected


def test_neighbour_ties_resolve_to_preceding_url(spark):
    rows = [
        (n, f"http://a.com/{name}", make_unmarked_page("news", name))
        for n, name in enumerate("xyz")
    ]
    neighbours_df = extract_main_text(pages(spark, rows[::-1])).select(
        "page_id", "neighbour_url"
    )
    assert_rows(neighbours_df, [(0, rows[1][1]), (1, rows[0][1]), (2, rows[1][1])])


def test_skewed_host_is_split_across_partitions_without_changing_neighbours(spark):
    rows = [
        (
            n,
            f"http://hot.com/{n // 2:03d}/{n}",
            make_unmarked_page(f"desk {n // 2}", prose(n, 9)),
        )
        for n in range(402)
    ]
    extracted_df = extract_main_text(pages(make_shuffle_session(spark), rows))
    expected = [(n, prose(n, 9), rows[n ^ 1][1]) for n in range(402)]
    assert_rows(extracted_df.select("page_id", "text", "neighbour_url"), expected)
    assert get_max_partition_share(extracted_df) < 0.2


def test_handles_edge_case_pages(spark):
    lines = [prose(n, 3) for n in range(20_000)]
    lines_by_page = {7: lines, 8: [*lines[::2], "x" * 20_000]}
    long_rows = [
        (n, f"http://long.com/{n}", "<br>".join(page_lines))
        for n, page_lines in lines_by_page.items()
    ]
    duplicate_row = (2, "http://a.com/", "<p>🙂 twice")
    rows = [
        (None, None, None),
        (None, None, "<p>no url"),
        (1, "nowhere", ""),
        duplicate_row,
        duplicate_row,
        *long_rows,
    ]
    texts = [
        "",
        "no url",
        "",
        "🙂 twice",
        "🙂 twice",
        " ".join(lines[1::2]),
        "x" * 20_000,
    ]
    extracted_df = extract_main_text(pages(spark, rows)).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows(
        extracted_df,
        [(*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)],
    )
    assert extract_main_text(pages(spark, [])).count() == 0


def test_query_extracts_articles_from_sample_pages(spark):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    data_dir = get_sample_data_dir("sf0.1")
    rows = connect_duckdb(data_dir).sql("SELECT page_id, html FROM pages").fetchall()
    result = queries.main_texts(spark, data_dir).collect()
    assert_rows(
        [(row.page_id, row.text) for row in result],
        [(n, extract_article_text(page)) for n, page in rows],
    )
    assert sum(row.n_deleted_lines for row in result) > 0
