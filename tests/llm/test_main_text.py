"""Tests for main-text extraction. All pages defined here are synthetic."""

import random
import re
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallywind.llm import main_text
from tallywind.llm.main_text import extract_main_text, shared_ngram_page_counts
from tallywind.llm.markup import page_blocks
from tallywind.llm.queries import page_texts
from tallywind.llm.workers import map_groups
from tallywind.sources.scratch import materialize
from tests.llm.texts import create_test_df, generate_text, collect_rows_by_key
from tests.support import (
    find_executed_nodes,
    capture_executed_plans,
    capture_stage_metrics,
    collect_sorted_rows,
)

SCHEMA = "page_id long, url string, html string"

# No semantic tags or class names identify the article in this markup.
UNLABELLED_HTML = """<html><body><div class="x1"><span>Welcome to the finest site on the whole web</span>
</div><div class="x2"><div>Start</div><div>News</div><div>Shop</div><div>About us</div></div>
<div class="x3"><h1>{title}</h1><p>{first}</p><p>Enjoyed this? Tell all of your friends about us
today.</p><p>{second}</p></div><div class="x4">All rights reserved by the owners, page {n}</div>"""


def extract_texts(spark, pages, **options):
    rows = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    rows_by_id = collect_rows_by_key(
        extract_main_text(create_test_df(spark, rows, SCHEMA), **options), "page_id"
    )
    return [rows_by_id[page_id]["text"] for page_id in range(len(pages))]


def test_shared_ngram_page_counts_match_brute_force():
    rng = random.Random(1)
    tokens = [rng.randrange(3) for _ in range(300)]
    page_ids = [pos // 30 for pos in range(300)]
    ngrams = [tuple(tokens[start : start + 4]) for start in range(300)]
    page_counts = [
        len({page_id for page_id, other in zip(page_ids, ngrams) if other == ngram})
        for ngram in ngrams
    ]
    expected = [max(page_counts[max(pos - 3, 0) : pos + 1]) for pos in range(300)]
    assert (
        list(shared_ngram_page_counts(np.array(tokens), np.array(page_ids), 4))
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 30_000])
def test_removes_unlabelled_boilerplate_by_frequency(strict_spark, shard_bytes):
    rng = random.Random(2)
    quote = generate_text(rng, 30)
    articles = [
        {
            "title": generate_text(rng, 5),
            "first": generate_text(rng, 50),
            "second": generate_text(rng, 40) if n % 3 else quote,
        }
        for n in range(90)
    ]
    articles += articles[:1] * 10
    pages = [
        ("https://a.test/x", UNLABELLED_HTML.format(n=n, **article))
        for n, article in enumerate(articles)
    ]
    actual = extract_texts(strict_spark, pages, shard_bytes=shard_bytes)
    assert actual == [" ".join(article.values()) for article in articles]


def test_cross_host_copies_and_near_duplicates_are_not_boilerplate(spark):
    article = generate_text(random.Random(3), 80)
    pages = [(f"http://h{n}.test/", f"<p>{article}</p>") for n in range(8)]
    pages += [("http://same.test/", f"<p>{article} {n}</p>") for n in range(8)]
    assert extract_texts(spark, pages) == [article] * 8 + [
        f"{article} {n}" for n in range(8)
    ]


def test_single_page_host_uses_markup_heuristics(spark):
    html = """<!DOCTYPE html><head><title>No</title><style>p{}</style></head>
    <body class="sidebar-left"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div id="cookieNotice">Cookies</div><script>let end = "</p>";</script><!-- <p>old</p> -->
    <div class="has-sidebar"><article><header><h1>Fish &amp; chips</h1><p>By a cook</p></header>
    <p title="a > b">Crisp<b>y</b>\n and<br>hot, 1 < 2 &lt;b&gt; &#233;<p><i>Never closed
    <div class="ad-slot">Buy</div><ul><li>One<li>Two <a href=/x/>link</a></ul><p hidden>No</p>
    <form><label>Mail</label></form><section class="comments"><article>First!</article></section>
    </article><aside>More</aside><div>Loose</div></div><footer>&copy; Site"""
    expected = "Fish & chips Crispy and hot, 1 < 2 <b> é Never closed One Two link"
    assert extract_texts(spark, [("http://one.test/", html)]) == [expected]


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{ad}</div><div class=a><h1>{title}</h1><p>{one}<p>{two}</div><div>{said}</div>",
        "<h1>{title}</h1><div class=p>{one}</div><div class=p>{two}</div><div class=b>{said}</div>",
        "<div><h1>{title}</h1>{one}<div class=z>{two}</div></div><article>{said}</article>",
        "<article><h1>{title}</h1>{one}<section>{two}</section></article><article>{said}</article>",
        "{ad}<main><h2>{title}</h2><div class=a>{one}<p>{two}</div><div>{said}</div></main>",
        "<table><td><a href=/>{ad}</a><td><h1>{title}</h1>{one}<br>{two}</table><p>{said}",
        "<p>{ad}<h1>{title}</h1><article>{one}<p>{two}</article><p>{said}",
    ],
)
def test_removes_unique_ads_and_comments_by_layout_position(spark, layout):
    rng = random.Random(5)
    word_counts = {"ad": 9, "title": 4, "one": 60, "two": 20, "said": 25}
    page_sections = [
        {name: generate_text(rng, num_words) for name, num_words in word_counts.items()}
        for _ in range(6)
    ]
    actual = extract_texts(
        spark,
        [("http://a.test/", layout.format(**sections)) for sections in page_sections],
    )
    assert actual == [
        "{title} {one} {two}".format(**sections) for sections in page_sections
    ]


def test_returns_text_for_every_edge_case_row(spark):
    long_text = generate_text(random.Random(4), 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no url", "plain"),
        (3, "//x", f"<p>{long_text}"),
    ]
    rows += [(4, "http://a.test/", "<p>twice</p><script>never ends")] * 2
    result_df = extract_main_text(create_test_df(spark, rows, SCHEMA)).select(
        "page_id", "text"
    )
    assert collect_sorted_rows(result_df) == [
        (1, ""),
        (2, ""),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
        (None, "plain"),
    ]


@pytest.mark.parametrize("html", ["<p>page {}", "<p>the same page<footer>{}"])
def test_null_ids_and_urls_do_not_skew_shards(spark, monkeypatch, html):
    group_sizes = []

    def record_group_sizes(df, keys, *args):
        group_sizes.extend(row["count"] for row in df.groupBy(*keys).count().collect())
        return map_groups(df, keys, *args)

    monkeypatch.setattr(main_text, "map_groups", record_group_sizes)
    pages_df = create_test_df(
        spark, [(None, None, html.format(n)) for n in range(400)], SCHEMA
    )
    assert extract_main_text(pages_df, shard_pages=40).count() == 400
    assert max(group_sizes) < 80


def test_frequency_thresholds_are_relative_to_entire_host(spark):
    rng = random.Random(6)
    notice, sidebar, headline = (generate_text(rng, 12) for _ in range(3))
    pages, expected = [], []
    for n in range(100):
        title = headline if n >= 96 else generate_text(rng, 5)
        first = generate_text(rng, 40)
        last = generate_text(rng, 40)
        page_sidebar = sidebar * (n < 6)
        page_notice = notice * (n < 92)
        html = f"<h1>{title}</h1><div>{page_sidebar}</div><div class=a><p>{first}<p>{page_notice}<p>{last}"
        pages.append(("http://a.test/", html))
        expected.append(f"{title} {first} {last}")
    # Duplicate pages span several shards and must not push their headline over the threshold.
    assert (
        extract_texts(spark, pages + pages[-1:] * 30, shard_pages=8)
        == expected + expected[-1:] * 30
    )


def test_sharding_a_host_does_not_change_results(spark):
    rng = random.Random(7)
    article = generate_text(rng, 80)
    quotes = [generate_text(rng, 60) for _ in range(30)]
    versions = [
        f"<p>{article} {n}<p>{generate_text(rng, 400 * (n < 2))}" for n in range(20)
    ]
    # A quote on two pages is below every threshold, but is weighted lower than unique text.
    quote_pages = [
        f"<div class=a>{generate_text(rng, 45)}</div><div>{quote}</div>"
        for quote in quotes * 2
    ]
    quote_pages += [f"{html}<nav>{article}</nav>" for html in quote_pages[:9]] + [
        "",
        None,
        "<nav>x",
    ] * 3
    pages = [("//a.test", html) for html in versions] + [
        ("//b.test", html) for html in quote_pages
    ]
    pages_df = create_test_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA
    )
    unsharded = collect_rows_by_key(extract_main_text(pages_df), "page_id")
    assert all(unsharded[page_id]["text"].startswith(article) for page_id in range(20))
    assert (
        collect_rows_by_key(extract_main_text(pages_df, shard_pages=8), "page_id")
        == unsharded
    )


def test_parses_deeply_nested_and_unclosed_markup_in_linear_time():
    html = (
        "<div><b>" * 50_000 + "deep" + "</span>" * 50_000 + '<a href="' + "x=" * 50_000
    )
    assert [block.text for block in page_blocks(html)] == ["deep"]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    rows_by_id = collect_rows_by_key(page_texts(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        row = rows_by_id[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            expected,
            len(expected),
        )


def test_large_host_pages_are_parsed_and_shuffled_once(spark):
    pages_df = create_test_df(
        spark, [(n, "//a.test", f"<p>page {n}") for n in range(40)], SCHEMA
    )
    plans = capture_executed_plans(
        spark, lambda: extract_main_text(pages_df, shard_pages=8).collect()
    )
    assert len(list(find_executed_nodes(plans, "MapInArrow"))) == 1
    assert (
        sum("blocks#" in shuffle for shuffle in find_executed_nodes(plans, "Exchange"))
        == 1
    )


def test_large_host_shuffle_is_smaller_than_input_html(spark):
    rng = random.Random(8)
    rows = [(n, "//a.test", f"<p>{generate_text(rng, 1500)}") for n in range(200)]
    pages_df = materialize(create_test_df(spark, rows, SCHEMA))
    stages = capture_stage_metrics(
        spark, lambda: extract_main_text(pages_df, shard_pages=20).collect()
    )
    shuffle_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    assert shuffle_bytes < 0.8 * sum(len(html) for *_, html in rows)


def test_detects_ngrams_shared_by_two_pages_across_shards_and_buckets(spark):
    rng = random.Random(9)
    quotes = [generate_text(rng, 60) for _ in range(60)]
    unique_texts = [generate_text(rng, 45) for _ in range(120)]
    pages = [
        ("//a.test", f"<div class=a>{text}</div><div>{quote}</div>")
        for text, quote in zip(unique_texts, quotes * 2, strict=True)
    ]
    assert extract_texts(spark, pages, shard_pages=2) == unique_texts
