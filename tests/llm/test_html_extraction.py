"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_df, generate_text, assert_rows_equal
from tillbook.llm import jobs
from tillbook.llm.dom import match_trees
from tillbook.llm.html_extraction import extract_main_text, induce_wrappers
from tillbook.llm.wrappers import Wrapper

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <h1> <nav> <svg> < ' = x &# 9 <!-- </>".split()


def make_article(seed: int) -> list[str]:
    return [
        generate_text(100 * seed, 6),
        *(generate_text(100 * seed + k, 40) for k in range(1, 3 + seed % 3)),
    ]


def body(seed: int) -> str:
    return "".join(f"<p>{text}" for text in make_article(seed)[1:])


def make_links(seed: int) -> str:
    return "".join(
        f"<li><a href='/{k}'>{generate_text(seed + k, 4)}</a>" for k in range(3)
    )


def make_unlabelled_page(seed: int) -> str:
    """Build a page whose boilerplate is longer than any article and detectable only by its repetition across pages."""
    return f"""<div>Welcome</div>{"<div><ul><li>Sale</ul></div>" * (seed % 2)}<div><p>{generate_text(-1, 900)}</div>
        <div><h1>{make_article(seed)[0]}</h1><p>Tell your friends{body(seed)}
        <div class=x>Print this</div><ul class=y>{make_links(seed)}</ul></div>
        <div><p>{generate_text(-seed - 2, 30)}</div>"""


def make_labelled_page(seed: int) -> str:
    comments = "".join(
        f"<article><p>{generate_text(-seed - k, 200)}</article>"
        for k in range(seed % 4)
    )
    return f"""<form><header><h1>Site</h1></header><nav>{make_links(seed)}</nav><div class="with-sidebar">
        <div class=top><h1>{make_article(seed)[0]}</h1></div>
        <div class=text>{body(seed)}<div class="ad ad-{seed}">{generate_text(-seed)}</div></div>
        <aside>{generate_text(-seed, 20)}</aside></div><section id=comments>{comments}</section></form><footer>{seed}</footer>"""


def test_wrappers_remove_boilerplate_with_duplicate_and_edge_case_pages(spark):
    cases = [
        (n, f"http://a.example/{n}", make_unlabelled_page(n), make_article(n))
        for n in range(1, 7)
    ]
    cases += [
        (
            50,
            "https://user@A.example:8080/copy",
            make_unlabelled_page(1),
            make_article(1),
        )
    ] * 100
    cases += [
        (n, f"http://b.example/{n}", make_labelled_page(n), make_article(n))
        for n in range(10, 16)
    ]
    cases += [
        (n, f"http://copies.example/{n}", make_labelled_page(20), make_article(20))
        for n in range(20, 25)
    ]
    cases += [
        (None, None, make_labelled_page(32), make_article(32)),
        (31, "", "plain", ["plain"]),
    ]
    cases += [(40, "http://a.example/", None, []), (41, "http://b.example/", "", [])]
    cases += [
        (
            42,
            "http://b.example/",
            "<div>" * 20_000 + generate_text(1, 50_000),
            [generate_text(1, 50_000)],
        )
    ]
    result_df = extract_main_text(
        create_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_rows_equal(
        result_df,
        [
            (page_id, url, "\n".join(lines), len("\n".join(lines)))
            for page_id, url, _, lines in cases
        ],
    )


def test_wrapper_applies_to_unseen_pages(spark):
    wrappers_df = induce_wrappers(
        create_df(
            spark,
            [(n, "http://a.example/", make_unlabelled_page(n)) for n in range(1, 5)],
            PAGES_SCHEMA,
        )
    )
    result_df = extract_main_text(
        create_df(
            spark, [(9, "http://a.example/new", make_unlabelled_page(9))], PAGES_SCHEMA
        ),
        wrappers_df,
    )
    assert result_df.first().text.split("\n") == make_article(9)


def test_learns_template_for_rare_layout_on_large_host(spark):
    rows = [
        (
            n,
            f"http://a.example/{n}",
            make_unlabelled_page(n) if n < 7 else make_labelled_page(n),
        )
        for n in range(1, 707)
    ]
    pages_df = create_df(spark, rows, PAGES_SCHEMA)
    assert_rows_equal(
        extract_main_text(pages_df).select("page_id", "text"),
        [(n, "\n".join(make_article(n))) for n, _, _ in rows],
    )
    unseen_df = create_df(
        spark, [(900, "http://a.example/new", make_unlabelled_page(900))], PAGES_SCHEMA
    )
    assert extract_main_text(unseen_df, induce_wrappers(pages_df)).first().text.split(
        "\n"
    ) == make_article(900)


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    def extract_article_text(markup: str) -> str:
        fragments = re.split(
            "<[^>]*>", markup[markup.index("<article>") : markup.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = spark.read.parquet(f"{sample_folder}/pages.parquet").collect()
    expected = [(page.page_id, extract_article_text(page.html)) for page in pages]
    assert_rows_equal(
        jobs.main_texts(spark, sample_folder).select("page_id", "text"), expected
    )


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&#233;&#x21;\n\t c<b>d</b> <a href=x>e</a><br>f",
            "a &lt; bé! cd e\nf",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c --><P title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<article><header><h1>T</h1>By me</header><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "T\na\nb\nc\nd",
        ),
        (
            "<section><p>a</p></section><section><p>b b</p><p hidden>c</p><button>d</button></section>",
            "a\nb b",
        ),
        (
            "<div class=c1><div>a a</div><div>b b</div></div><div class=c2><p>c c c</p></div>",
            "a a\nb b",
        ),
        ("<p>a<script>never closed", "a"),
    ],
)
def test_empty_wrapper_falls_back_to_markup_heuristics(markup, text):
    assert Wrapper(b"").main_text(markup.encode()) == text


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    assert "<p>" not in Wrapper(b"").main_text("".join(fragments).encode())


@pytest.mark.parametrize("seed", range(20))
def test_tree_matching_size_equals_recursive_reference(seed):
    rng = random.Random(seed)
    a, b = (
        [
            (-1, "r", 0),
            *((rng.randrange(n // 2 + 1), rng.choice("xy"), 0) for n in range(16)),
        ]
        for _ in "ab"
    )

    def get_children(tree: list, parent: int) -> tuple:
        return tuple(node for node, entry in enumerate(tree) if entry[0] == parent)

    @cache
    def max_matches(xs: tuple, ys: tuple) -> int:
        if not xs or not ys:
            return 0
        head_matches = (
            1 + max_matches(get_children(a, xs[0]), get_children(b, ys[0]))
            if a[xs[0]][1] == b[ys[0]][1]
            else 0
        )
        return max(
            head_matches + max_matches(xs[1:], ys[1:]),
            max_matches(xs[1:], ys),
            max_matches(xs, ys[1:]),
        )

    assert len(match_trees(a, b)) == max_matches((0,), (0,))
