"""Tests for main-text extraction on synthetic pages held out from decision tree training."""

import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, lower

from tagtide.llm import decision_tree, html_text, queries
from tagtide.llm.html_blocks import Block, Region, extract_text_blocks
from tests.llm.support import sort_rows, generate_words, pages


@pytest.fixture(scope="module")
def tree(spark):
    return html_text.train(html_text.load_labelled_blocks(spark))


def extract_texts(spark, tree, sources) -> list[str]:
    rows = [(n, None, source) for n, source in enumerate(sources)]
    return [
        row.text
        for row in sorted(html_text.extract_text(pages(spark, rows), tree).collect())
    ]


def generate_page(rng: random.Random, style: str) -> tuple[str, str]:
    """Return a random HTML page and its expected main text. All boilerplate text is uppercase."""

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(min_words, max_words)))

    def make_section(tag: str, css_class: str, content: str) -> str:
        if style == "tags":
            return f"<{tag}>{content}</{tag}>"
        return (
            f'<div class="{css_class if style == "classes" else "box"}">{content}</div>'
        )

    def make_links() -> str:
        return "".join(
            f'<li><a href="/">{make_text(1, 4).upper()}</a>' for _ in range(5)
        )

    blocks = [make_text(3, 9), *(make_text(20, 90) for _ in range(rng.randint(2, 6)))]
    blocks.insert(2, make_text(1, 8))
    article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    body = [
        make_section("nav", "top-menu", make_links()),
        make_section("article", "post-body", article),
    ]
    if style != "bare":
        body.insert(0, f'<div id="cookieNotice"><p>{make_text(20, 40).upper()}</div>')
        body.append(
            f'<section id="comments"><article>{make_text(30, 80).upper()}</article></section>'
        )
        body.append(
            f"<form><label>{make_text(1, 9).upper()}</label><button>GO</button></form>"
        )
    body += [
        make_section("aside", "sidebar", make_links()),
        make_section("footer", "footer", make_text(3, 12).upper()),
    ]
    return (
        f'<html><title>TITLE</title><body class="has-sidebar">{"".join(body)}',
        " ".join(blocks),
    )


@pytest.mark.parametrize("style", ["tags", "classes", "bare"])
def test_held_out_accuracy(spark, tree, style):
    rng = random.Random(style)
    sources, expected = zip(*(generate_page(rng, style) for _ in range(100)))
    assert np.mean(np.array(extract_texts(spark, tree, sources)) == expected) >= 0.95


def test_classifies_unambiguous_blocks_regardless_of_neighbours(tree):
    rng = random.Random(1)

    def make_random_block() -> Block:
        n_words = rng.choice([1, 2, 3, 4, 6, 9, 15, 30, 70, 200, 5000])
        n_link_words = rng.choice([0, 0, n_words // 2, n_words])
        return Block(
            "", n_words, n_link_words, rng.randrange(3), rng.choice(list(Region))
        )

    page_blocks = [
        [make_random_block() for _ in range(rng.randint(1, 6))] for _ in range(5000)
    ]
    predictions = decision_tree.predict(
        tree, html_text.compute_block_features(page_blocks)
    )
    for block, is_content in zip(
        (block for page in page_blocks for block in page), predictions
    ):
        if block.region == Region.FRAME:
            assert not is_content
        elif block.region == Region.ARTICLE and block.link_words == 0:
            assert is_content


def test_handles_markup_entities_and_whitespace(spark, tree):
    cases = {
        None: "",
        "": "",
        "<p> </p><!-- <p>hidden -->": "",
        "plain  text": "plain text",
        "<article>a&amp;b &lt;i&gt; &#233;&eacute;\n\tc &amp;lt;": "a&b <i> éé c &lt;",
        "<ARTICLE>un<b>bro</b>ken<br>line<p>next 1 < 2</ARTICLE>": "unbroken line next 1 < 2",
        '<article><script>x="</p>"</script><p title="a>b">kept<style>p{}</style>': "kept",
        "<article>a <span class=ad>B <span>U</span> Y</span> b<p hidden>no</p>c": "a b c",
        "<article><header><h1>Title</h1><p>by someone</header>body<footer>tags": "Title body",
        "<main></div></p>stray ends<a href='x": "stray ends",
        "<form><div class=sidebar-wrap>ad<article><h1>Title</h1><p>body</article>x": "Title body",
        "<main><p>body<div class=related><article><h1>Other</h1><p>teaser": "body",
    }
    assert extract_texts(spark, tree, cases) == list(cases.values())


def test_large_deeply_nested_page_is_not_truncated(spark, tree):
    (text,) = extract_texts(
        spark, tree, ["<article>" + "<div>some words" * 200_000 + "</i>" * 50_000]
    )
    assert text == " ".join(["some words"] * 200_000)


def test_duplicate_rows_null_ids_and_empty_input(spark, tree):
    rows = [(None, "u", "<p>x")] * 2
    assert (
        sort_rows(html_text.extract_text(pages(spark, rows), tree).collect())
        == [(None, "u", "x")] * 2
    )
    assert extract_texts(spark, tree, []) == []


def test_training_on_custom_labels(spark):
    rng = random.Random(5)
    sources, expected = zip(*(generate_page(rng, "bare") for _ in range(120)))
    blocks_df = html_text.extract_page_blocks(
        pages(spark, [(n, "", s) for n, s in enumerate(sources[:80])])
    )
    custom_tree = html_text.train(
        blocks_df.withColumn("is_content", col("text") == lower("text"))
    )
    assert (
        np.mean(
            np.array(extract_texts(spark, custom_tree, sources[80:])) == expected[80:]
        )
        >= 0.95
    )
    assert (
        html_text.train(blocks_df.withColumn("is_content", lit(None).cast("boolean")))
        is True
    )


def test_tree_learns_xor_and_predicts_content_on_ties():
    features = np.array(2 * [[0, 0], [0, 1], [1, 0], [1, 1]])
    labels = features[:, 0] != features[:, 1]
    assert (
        decision_tree.predict(decision_tree.fit(features, labels, 2), features)
        == labels
    ).all()
    assert decision_tree.fit(features, labels, 0) is True


@given(
    st.lists(
        st.sampled_from([*"<>/='\" &;!-ax", "<p", "<script", "<!--", "</a>", "&#1"])
    )
)
def test_arbitrary_markup_produces_valid_blocks(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split())
            and 0 <= block.link_words <= block.words
        )


def test_page_texts_match_articles_on_full_dataset(spark, small_data):
    expected = []
    for page in pq.read_table(f"{small_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_rows(queries.page_texts(spark, small_data).collect()) == sort_rows(
        expected
    )
