"""Test suffix sorting and repeated-span removal against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywind.llm.repeated_spans import remove_repeated_spans
from tallywind.llm.suffix_array import (
    DIFFERENCE_COVER,
    PERIOD,
    iter_sorted_suffix_buckets,
    build_token_suffix_array,
)
from tests.llm.texts import (
    get_texts_by_id,
    create_test_df,
    make_edge_case_rows,
    generate_text,
    collect_rows_by_key,
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 20, b"a" * 47]),
        max_size=30,
    ),
    st.sampled_from([8, 33, 100, 2000]),
    st.sampled_from([1, 100, 10_000]),
)
def test_concatenated_buckets_yield_sorted_suffixes(parts, depth, bucket_size):
    text = b"".join(parts)
    buckets = iter_sorted_suffix_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), depth, bucket_size
    )
    order = [start for bucket in buckets for start in bucket]
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 11))
def test_token_suffixes_are_ranked_by_prefix(tokens, depth):
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    ranks = build_token_suffix_array(np.array(tokens, int), depth).ranks()
    assert list(ranks) == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


def brute_force_spans(rows, width):
    seen, results = set(), {}
    for doc_id, text in get_texts_by_id(rows).items():
        data = text.encode()
        removed = [False] * (len(data) + 1)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed[start : start + width] = [True] * width
            seen.add(data[start : start + width])
        bounds = [
            pos for pos in range(len(removed)) if removed[pos] != removed[pos - 1]
        ]
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [
                {"start": a, "end": b}
                for a, b in zip(bounds[::2], bounds[1::2], strict=True)
            ],
            "kept": bytes(byte for pos, byte in enumerate(data) if not removed[pos]),
        }
    return results


@pytest.mark.parametrize(
    ("width", "crowd", "batch_rows"), [(100, 2**16, 10_000), (100, 3, 7), (25, 50, 500)]
)
def test_span_removal_matches_brute_force(strict_spark, width, crowd, batch_rows):
    session = strict_spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(1)
    passages = [
        generate_text(rng, num_words, lang)
        for num_words in (6, 15, 20, 90)
        for lang in ("aa", "bb", "cc")
    ]
    rows = make_edge_case_rows() + [
        (
            doc_id,
            " ".join(
                rng.choice([*passages, *[generate_text(rng, 8)] * 6]) for _ in range(4)
            ),
        )
        for doc_id in rng.sample(range(500), 90)
    ]
    result_df = remove_repeated_spans(create_test_df(session, rows), width, crowd)
    assert collect_rows_by_key(result_df) == brute_force_spans(rows, width)


def test_repeated_spans_require_full_match_and_respect_document_boundaries(spark):
    text = generate_text(random.Random(2), 60)
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, text[50:150]),
        (4, text[:99]),
        (5, text[:100]),
    ]
    results = collect_rows_by_key(
        remove_repeated_spans(create_test_df(spark, rows).coalesce(1))
    )
    assert [doc_id for doc_id, row in results.items() if row["spans"]] == [5]
