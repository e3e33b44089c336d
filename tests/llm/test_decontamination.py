"""Tests for decontamination against exact pairwise containment. Benchmark items are synthetic."""

import random
import re

import pytest

from tallywind.llm import decontamination
from tallywind.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import (
    get_texts_by_id,
    create_test_df,
    make_edge_case_rows,
    generate_text,
    collect_rows_by_key,
)
from tests.support import get_physical_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_matches(rows, items, min_percent=80):
    matches = []
    for item_id, item_text in items:
        width = min(len(item_text.split()), 5)
        item_shingles = shingles(item_text, width)
        for doc_id, text in get_texts_by_id(rows).items():
            overlap = len(item_shingles & shingles(text, width))
            if 100 * overlap >= min_percent * len(item_shingles):
                matches.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        overlap,
                        overlap / len(item_shingles),
                    )
                )
    return sorted(matches)


@pytest.mark.parametrize(
    ("session", "percent"), [("spark", 80), ("strict_spark", 80), ("spark", 35)]
)
def test_matches_equal_brute_force(request, session, percent):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    items = [
        (n, generate_text(rng, num_words, "bb"))
        for n, num_words in enumerate([3, 5, 6, 9, 14, 24, 37, 70, 300])
    ]

    def make_contaminated_text(text):
        words = [word.upper() + rng.choice(["", "!", " |\n"]) for word in text.split()]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "typo"
        return " ".join(
            [generate_text(rng, rng.randrange(400)), *words[rng.randrange(3) :], "end"]
        )

    rows = make_edge_case_rows() + [
        (doc_id, make_contaminated_text(rng.choice(items)[1])) for doc_id in range(250)
    ]
    rows.append((300, f"{generate_text(rng, 50_000)} {items[3][1]}"))
    expected = brute_force_matches(rows, items, percent)
    benchmark_df = create_test_df(
        spark, [*items, items[0], (50, None), (51, "?!")], ITEMS_SCHEMA
    )
    matches_df = find_contamination(
        create_test_df(spark, rows), benchmark_df, min_containment=percent / 100
    )
    assert (300, 3, 5, 5, 1.0) in expected
    assert sorted(collect_sorted_rows(matches_df)) == expected


def test_shared_instruction_does_not_inflate_candidates_or_hide_matches(
    spark, monkeypatch
):
    rng = random.Random(2)
    instruction = generate_text(rng, 40)
    items = [(n, f"{instruction} {generate_text(rng, 10 + n % 5)}") for n in range(60)]
    items.append((60, f"{instruction} why"))
    rows = [
        (n, f"{generate_text(rng, 30)} {instruction} {generate_text(rng, 30, 'cc')}")
        for n in range(40)
    ]
    rows += [(40 + n, f"{generate_text(rng, 30)} {text}") for n, text in items[:5]]
    original_shared_shingles = decontamination._shared_shingles
    candidates = []

    def record_candidates(texts, sketches, candidates_df):
        candidates.extend(
            item for row in candidates_df.collect() for item in row["items"]
        )
        return original_shared_shingles(texts, sketches, candidates_df)

    monkeypatch.setattr(decontamination, "_shared_shingles", record_candidates)
    matches = collect_sorted_rows(
        find_contamination(
            create_test_df(spark, rows), create_test_df(spark, items, ITEMS_SCHEMA)
        )
    )
    assert sorted(matches) == brute_force_matches(rows, items)
    assert len(matches) <= len(candidates) < 2 * len(rows)


def test_matches_items_with_null_or_duplicate_ids(spark):
    items_df = create_test_df(
        spark, [(None, "one two"), (1, "three four"), (1, "five six")], ITEMS_SCHEMA
    )
    docs_df = create_test_df(
        spark, enumerate(["one two", "three four", "five six", "two three"])
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert (clean_df.columns, list(collect_rows_by_key(clean_df))) == (
        docs_df.columns,
        [3],
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 4


def test_plan_has_no_python_udfs_or_cross_joins(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "settle", lambda df: df)
    matches_df = find_contamination(
        create_test_df(spark, [(1, "a b")]),
        create_test_df(spark, [(1, "a b")], ITEMS_SCHEMA),
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )
