"""Test secret detection and redaction. All credentials in this module are fake."""

import random
import re
import string
from collections import Counter
from hashlib import sha256
from math import log2

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywind.llm.queries import secret_report
from tallywind.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    find_secret_spans,
    window_entropies,
)
from tests.llm.texts import create_test_df, make_edge_case_rows, generate_text
from tests.support import get_physical_plan, collect_sorted_rows

FAKE_HEX_SECRET = sha256(b"made up").hexdigest()[:32]
FAKE_ACCESS_KEY = "AKIA" + "MADEUP7FORTHE3TEST"
HIGH_ENTROPY_TOKEN = "q7Zp0LxV3nRt8KbW2mYc5HdJ"


@settings(deadline=None, database=None)
@given(st.text("abcd0", max_size=60), st.integers(1, 20))
def test_sliding_window_entropy_matches_brute_force(text, window):
    window_counts = [
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * log2(n / window) for n in counts) for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            f'😀 Token" = "{FAKE_HEX_SECRET}"',
            [("assign", f'Token" = "{FAKE_HEX_SECRET}'), ("hex", FAKE_HEX_SECRET)],
        ),
        (
            f"API_KEY:{FAKE_ACCESS_KEY}",
            [("assign", f"API_KEY:{FAKE_ACCESS_KEY}"), ("access", FAKE_ACCESS_KEY)],
        ),
        ("passwd=short apikey='secret=abc'", [("assign", "apikey='secret=abc")]),
        ("ſecret=abcdefg to\u212aen=abcdefg token\t=abcdefg", []),
        (f"{FAKE_ACCESS_KEY[:19]} {FAKE_HEX_SECRET[:23]}", []),
        (
            f"é {HIGH_ENTROPY_TOKEN}, {FAKE_HEX_SECRET.upper()}.",
            [("entropy", HIGH_ENTROPY_TOKEN), ("entropy", FAKE_HEX_SECRET.upper())],
        ),
        ("0" * 24, [("hex", "0" * 24)]),
        ("3f2b8c1e-9a4d-4e7b-b6c5-0d1f2a3e4b5c", []),
        (
            f"sha512-{HIGH_ENTROPY_TOKEN} EXAMPLE{HIGH_ENTROPY_TOKEN} quickBrownFoxJumpsOverLazyDog",
            [],
        ),
        (
            "/usr/local/share/fonts/dejavu-2024 thequickbrownfoxjumps Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
            [],
        ),
    ],
)
def test_secret_spans_match_known_examples(text, found):
    assert [
        (kind, text[start:end]) for kind, start, end, _ in find_secret_spans(text)
    ] == found


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_nearly_all_random_keys(alphabet):
    rng = random.Random(1)
    assert (
        sum(
            bool(find_secret_spans("".join(rng.choices(alphabet, k=32))))
            for _ in range(500)
        )
        >= 490
    )


@pytest.mark.parametrize(("prefix", "digits"), [("0x", 40), ("key-", 32), ("KEY", 32)])
def test_prefix_does_not_reduce_key_coverage(prefix, digits):
    def get_flagged_positions(text, offset=0):
        return {
            pos - offset
            for span in find_secret_spans(text)
            for pos in range(span.start, span.end)
        }

    rng = random.Random(3)
    keys = ["".join(rng.choices("0123456789ABCDEF", k=digits)) for _ in range(500)]
    assert sum(bool(get_flagged_positions(prefix + key)) for key in keys) >= 490
    assert all(
        get_flagged_positions(prefix + key, len(prefix)) >= get_flagged_positions(key)
        for key in keys
    )


def test_merges_entropy_spans_across_character_classes():
    text = f"{HIGH_ENTROPY_TOKEN}_{FAKE_HEX_SECRET.upper()}"
    assert find_secret_spans(text) == [("entropy", 0, len(text), 0)]


def test_allow_list_suppresses_only_entropy_matches():
    assert find_secret_spans(
        f"{HIGH_ENTROPY_TOKEN} {FAKE_HEX_SECRET}", allow_list=["."]
    ) == [("hex", 25, 57, 25)]


def test_redacts_rows_independently_without_shuffle(spark):
    long_text = generate_text(random.Random(2), 100_000, "bb")
    rows = [
        *make_edge_case_rows(),
        (1, f"{long_text} token={FAKE_HEX_SECRET}; {HIGH_ENTROPY_TOKEN}"),
    ]
    docs_df = create_test_df(spark, rows)
    redacted_df = redact_secrets(docs_df, marker="*").select("doc_id", "text")
    # A long run of "a" matches the hexadecimal key pattern.
    expected = [
        (doc_id, re.sub("^a+$", "*", text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(collect_sorted_rows(redacted_df)) == Counter(
        [*expected, (1, f"{long_text} token=*; *")]
    )
    shuffles_before, shuffles_after = (
        get_physical_plan(df).count("Exchange")
        for df in (docs_df, find_secrets(docs_df))
    )
    assert shuffles_before == shuffles_after


def test_report_lists_all_spans_and_hashes_only_pattern_matches(spark, tmp_path):
    table = pa.table(
        {
            "doc_id": [1, 2],
            "text": [f"{HIGH_ENTROPY_TOKEN} secret={FAKE_HEX_SECRET}", None],
        }
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    spans = "entropy:0:24,assign:25:64,hex:32:64"
    assert collect_sorted_rows(secret_report(spark, str(tmp_path))) == [
        (1, 1, 0, 1, sha256(re.sub("^[^,]*,", "", spans).encode()).hexdigest(), spans),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]
