"""Test article extraction on synthetic pages with known articles, including layouts not seen in training."""

import html
import random
import re
from itertools import combinations

import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from shelflake.llm import queries
from shelflake.llm.html_extraction import (
    Weights,
    find_max_subarray,
    extract_articles,
    learn_weights,
    extract_main_text,
)
from tests.llm.corpora import (
    sorted_rows,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = [
    *"<>/='\" &#;x",
    "<p>",
    "</p>",
    "<h1>",
    "<!--",
    "<script",
    "<nav>",
    "&#" + "9" * 5000,
]
LAYOUTS = {
    "marked": """<header><h1>Site</h1><nav>{menu}</nav></header><div><p>{aside}</p></div>
        <article><header><h1>{title}</h1></header>{first}<div class="ad-slot">{advert}</div>{rest}</article>
        <section>{comments}</section><footer>{aside}</footer>""",
    "named": """<div id="topbar">{menu}</div><div class="cookieNotice"><p>{aside}</p></div><div class="has-sidebar">
        <div class="post"><div class="post-header"><h1>{title}</h1></div>{first}<ins class="ads">{advert}</ins>{rest}
        <div id="comments">{comments}</div></div><div class="sidebar"><p>{aside}</p></div></div>""",
    "nameless": """<div class="x1">{menu}</div><div class="x2"><p>{aside}</p></div><div class="x3">
        <div class="x4"><h2>{title}</h2>{first}{rest}</div><div class="x5"><h3>Replies</h3>{comments}</div></div>
        <div class="x6">{advert}</div>""",
    "table": """<TABLE><TR><TD COLSPAN=2>{advert}<TR><TD>{menu}<TD><H1>{title}</H1>{first}{rest}</TD>
        <TD><FORM>{aside}<INPUT NAME=q></FORM></TABLE>""",
    "one form": "<form><div>{menu}</div><div><h1>{title}</h1><div>{first}{rest}</div></div><div>{advert}</div></form>",
}


def make_page_and_article(layout: str, seed: int) -> tuple[str, str]:
    def random_text(max_words: int) -> str:
        return prose(rng.getrandbits(30), rng.randint(1, max_words))

    rng = random.Random(seed)
    blocks = [
        random_text(8),
        prose(seed, 40),
        *(f"{random_text(70)} <&>" for _ in range(rng.randint(0, 6))),
        random_text(3),
    ]
    title, first, *rest = map(html.escape, blocks)
    body = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{first}</p>".replace(" the ", ' <a href="/t">the</a> '),
        rest="".join(
            rng.choice(["<p>{}</p>", "<p>\n {}", "<p><b>{}</b></p>"]).format(text)
            for text in rest
        ),
        menu="<ul>"
        + "".join(f'<li><a href="/{n}">{random_text(3)}</a>' for n in range(8))
        + "</ul>",
        comments="".join(
            f'<div><a href="/u">{random_text(1)}</a><p>{random_text(50)}</p></div>'
            for _ in range(rng.randint(0, 4))
        ),
        aside=random_text(30),
        advert=random_text(15),
    )
    head = f'<head><title>{title}</title><style>p{{}}</style><script>a = "<p>{random_text(9)}</p>"</script></head>'
    return f"<!DOCTYPE html><html>{head}<body><!-- <p>x -->{body}", "\n".join(
        " ".join(block.split()) for block in blocks
    )


@pytest.fixture(scope="module")
def weights(spark):
    return learn_weights(
        spark.createDataFrame(
            [(n, None, make_page_and_article("marked", n)[0]) for n in range(50)],
            PAGE_SCHEMA,
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@for_all(strategies.lists(strategies.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        (
            sum(scores[start:stop])
            for start, stop in combinations(range(len(scores) + 1), 2)
        ),
        default=0,
    )
    assert sum(scores[i] for i in find_max_subarray(scores)) == max(max_sum, 0)


def test_training_updates_weights_and_preserves_signs(weights):
    token_features = [
        feature for feature in weights.counts if not feature.startswith("place:")
    ]
    for location in ("place:inside", "place:unknown", "place:outside"):
        assert all(
            (weights[feature, location] > 0) == feature.startswith("word:")
            for feature in token_features
        )
    heading = ("word:heading", "place:unknown")
    div = ("tag:div", "place:unknown")
    assert weights[heading] > Weights()[heading] and weights[div] < Weights()[div]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_unseen_pages(weights, layout):
    pages = [make_page_and_article(layout, seed) for seed in range(100, 300)]
    assert sum(
        extract_main_text(page, weights) == article for page, article in pages
    ) >= 0.98 * len(pages)


def test_extracts_main_text_without_semantic_markup(weights):
    links = "".join(f'<div><a href="/{n}">Section {n}</a></div>' for n in range(5))
    page = f"<div>Welcome back</div>{links}<p>{'word ' * 30}<br>caf&eacute;&#33;</p>{links}<div>All mine, 2024</div>"
    assert extract_main_text(page, weights) == "word " * 29 + "word\ncafé!"


@settings(max_examples=500, deadline=None, database=None)
@for_all(strategies.lists(strategies.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_nonempty_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments), Weights())
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_and_empty_tables(spark):
    long_page = "<div>" * 20_000 + "<p>word</p>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>x</nav>"),
        *[(3, "u", "plain 😀")] * 2,
        (4, "", long_page),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA)
    ).selectExpr("*", "'own' AS text", "-1 AS n_chars")
    expected_texts = ["", "", "", "plain 😀", "plain 😀", "\n".join(["word"] * 20_000)]
    actual = extract_articles(pages_df, learn_weights(pages_df)).collect()
    assert sorted_rows(actual) == sorted_rows(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert extract_articles(
        pages_df.limit(0), learn_weights(pages_df.limit(0))
    ).isEmpty()


def test_query_matches_article_element_text(spark, given):
    def extract_expected_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("</?b>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: extract_expected_text(page)
        for page_id, page in read_table_rows(given, "pages", "page_id", "html")
    }
    assert {
        row.page_id: row.text
        for row in queries.page_articles(spark, str(given)).collect()
    } == expected
