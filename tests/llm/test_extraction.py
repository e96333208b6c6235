import html
import random
import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from ordermill.llm import extraction, queries
from ordermill.llm.dom import Node, parse
from ordermill.llm.extraction import extract_main_text
from ordermill.llm.tree_matching import match_trees
from ordermill.llm.wrappers import extract_main_blocks
from tests.llm.support import (
    collect_by_id,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic layouts. The first two have no semantic tags, IDs or classes, so their boilerplate
# can only be detected by tree alignment.
LAYOUTS = [
    "<div>Welcome to the Daily Example</div><div><h1>{title}</h1>{body}<p>Tell a friend!</p></div>"
    "<div>All rights reserved. " + random_text(0, 150) + "</div>",
    "<table><tr><td>Since 1999<td>Visitor {number}<tr><td><a href=/>Home</a>"
    "<td><h1>{title}</h1><div>{body}</div></table>",
    "<body class='has-sidebar'><form><header><h1>Site</h1></header><div id=cookieBar>{noise}</div>"
    "<main><article><header><h1>{title}</h1></header><div class='ad slot'>{noise}</div>{body}"
    "<section id=comments><article>{noise}</article></section></article></main>"
    "<aside>{noise}</aside></form>",
]


def article(number: int) -> list[str]:
    return [
        random_text(100 * number + i, 25 if i else 4) for i in range(3 + number % 4)
    ]


def render_page(layout: str, number: int, blocks: list[str]) -> str:
    body = "".join(f"<p>{block}" for block in blocks[1:])
    return layout.format(
        title=blocks[0], body=body, number=number, noise=random_text(-number, 200)
    )


def extracted(*sources: str) -> list[list[str]]:
    return extract_main_blocks([parse(source) for source in sources])


@pytest.mark.parametrize(
    "source, blocks",
    {
        "plain  words": ["plain words"],
        "<P>a &amp; b&#33;\n &lt;i&gt; <b>bo</b>ld<p>c<br>d": [
            "a & b! <i> bold",
            "c",
            "d",
        ],
        "<p>a<script>x='</p><p>'</SCRIPT>b<!-- <p>c --><style>p{}</style>": ["ab"],
        "<title>t</title><p title='a>b'>1 < 2 <button>Go</button>ok": ["1 < 2 ok"],
        "<p>a</div></p><p hidden>no<p style='display: none'>no<p>cut <a href=\"x": [
            "a",
            "cut",
        ],
        "<nav>menu</nav><!-- never closed <p>x": [],
        "<div>" * 5000 + "deep": ["deep"],
        f"&#{'9' * 5000};&#{'0' * 5000}65;": ["\ufffdA"],
    }.items(),
    ids=range(8),
)
def test_extracts_text_blocks_from_markup(source, blocks):
    assert extracted(source) == [blocks]


def test_tree_match_size_equals_recursive_reference():
    def count_matches(a: Node, b: Node) -> int:
        if a.label != b.label:
            return 0
        scores = [0] * (len(b.children) + 1)
        for a_child in a.children:
            prev_scores = list(scores)
            for j, b_child in enumerate(b.children):
                scores[j + 1] = max(
                    scores[j],
                    prev_scores[j + 1],
                    prev_scores[j] + count_matches(a_child, b_child),
                )
        return scores[-1] + 1

    rng = random.Random(1)
    tags = "<div> </div> <ul> </ul> <li> <p> x".split()
    for _ in range(300):
        a, b = (parse("".join(rng.choices(tags, k=30))) for _ in "ab")
        assert len(match_trees(a, b)) == count_matches(a, b)

    blocks = [
        "<p>x</p>",
        "<h2>x</h2>",
        *(f"<ul>{'<li>x' * count}</ul>" for count in range(4)),
    ]
    for _ in range(20):
        a, b = (
            parse("".join(rng.choices(blocks, k=rng.randint(1, 250)))) for _ in "ab"
        )
        pairs = dict(match_trees(a, b))
        assert len(pairs) == count_matches(a, b)
        matched_nodes = [pairs[node] for node in a.walk() if node in pairs]
        assert matched_nodes == [node for node in b.walk() if node in matched_nodes]


@pytest.mark.parametrize("paragraphs", [100, 5_000])
def test_removes_boilerplate_block_after_many_paragraphs(paragraphs):
    layout = "<div><h1>{title}</h1>{body}<div><p>Tell a friend!<p>Come again!</div>"
    articles = [article(number) for number in range(1, 12)]
    pages = [render_page(layout, *args) for args in enumerate(articles)]
    long_article = [random_text(-number, 5) for number in range(paragraphs)]
    pages.append(render_page(layout, 0, long_article) + "<p>A postscript")
    assert extracted(*pages) == [*articles, [*long_article, "A postscript"]]


@pytest.mark.parametrize("layouts", [[0], [1], [2], [0, 1, 2]], ids=str)
def test_removes_boilerplate_and_preserves_article(layouts):
    page_ids = range(1, 13)
    pages = [
        render_page(LAYOUTS[layouts[n % len(layouts)]], n, article(n)) for n in page_ids
    ]
    assert extracted(*pages) == list(map(article, page_ids))


def test_duplicate_articles_are_not_treated_as_boilerplate():
    articles = [article(3)] * 4 + [
        [*article(3), f"edit {number}"] for number in range(4)
    ]
    assert (
        extracted(*(render_page(LAYOUTS[2], *args) for args in enumerate(articles)))
        == articles
    )


@pytest.mark.parametrize("count, is_template", [(3, False), (9, True)])
def test_line_inside_article_tag_is_boilerplate_only_if_frequent(count, is_template):
    articles = [[*article(number), "Thanks for reading."] for number in range(count)]
    actual = extracted(
        *(render_page(LAYOUTS[2], *args) for args in enumerate(articles))
    )
    assert actual == [blocks[:-1] if is_template else blocks for blocks in articles]


def test_handles_edge_case_rows(spark):
    long_article = [random_text(number, 12) for number in range(20_000)]
    rows = [
        (0, "http://a.example/0", None),
        (1, None, "<p>no host"),
        (1, None, "<p>no host"),
        (None, "not a url", "😀"),
        (2, "HTTP://user@A.example:80/2", render_page(LAYOUTS[2], 2, long_article)),
        (3, "//a.example/3", render_page(LAYOUTS[2], 3, article(3))),
    ]
    texts = [
        "",
        "no host",
        "no host",
        "😀",
        "\n".join(long_article),
        "\n".join(article(3)),
    ]
    actual = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA))
    ).collect()
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0


def test_large_host_is_distributed_across_partitions(spark, many_partitions):
    rows = [
        (n, f"http://a.example/{n}", render_page(LAYOUTS[0], n, article(n)))
        for n in range(1, 800)
    ]
    texts_df = extract_main_text(table(spark, rows, PAGES_SCHEMA), cohort_pages=20)
    actual = texts_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in actual}) > 4
    assert all(row.text == "\n".join(article(row.page_id)) for row in actual)


@pytest.mark.parametrize("varied", [False, True])
def test_removes_boilerplate_from_rare_layout_on_large_host(spark, varied):
    def build_html(n: int) -> str:
        unique_element = (
            f"<div id={random_text(n, 2).replace(' ', '')}></div>" if varied else ""
        )
        return render_page(LAYOUTS[bool(n % 100)], n, article(n)) + unique_element

    rows = [(n, f"http://a.example/{n}", build_html(n)) for n in range(1, 3_001)]
    actual = collect_by_id(extract_main_text(table(spark, rows, PAGES_SCHEMA)))
    assert [n for n, *_ in rows if actual[n].text != "\n".join(article(n))] == []


def test_removes_boilerplate_when_pages_exceed_cohort_byte_limit(spark):
    rows = [
        (n, f"http://a.example/{n}", render_page(LAYOUTS[0], n, article(n)))
        for n in range(1, 13)
    ]
    with mock.patch.object(extraction, "_COHORT_BYTES", 1_000):
        actual = collect_by_id(extract_main_text(table(spark, rows, PAGES_SCHEMA)))
    assert [n for n, *_ in rows if actual[n].text != "\n".join(article(n))] == []


def test_heavily_duplicated_row_is_processed_only_once(spark):
    rows = [
        (n, f"http://a.example/{n}", render_page(LAYOUTS[0], n, article(n)))
        for n in range(1, 13)
    ]
    pages_df = table(spark, rows + rows[:1] * 2_000, PAGES_SCHEMA)
    with mock.patch.object(
        extraction, "map_groups", wraps=extraction.map_groups
    ) as map_groups_spy:
        actual = Counter(
            (row.page_id, row.text) for row in extract_main_text(pages_df).collect()
        )
    assert map_groups_spy.call_args.args[0].count() == len(rows)
    assert actual == {
        (n, "\n".join(article(n))): 2_001 if n == 1 else 1 for n in range(1, 13)
    }


def test_page_main_texts_returns_article_for_every_page(spark, medium_data):
    expected = {}
    for row in read_parquet_rows(medium_data, "pages"):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        parts = re.split("</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[row["page_id"]] = (row["page_id"], row["url"], text, len(text))
    assert collect_by_id(queries.page_main_texts(spark, medium_data)) == expected
