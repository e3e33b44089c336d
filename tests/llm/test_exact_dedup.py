"""Tests for the cuckoo filter, the content index and exact deduplication."""

import random
from hashlib import sha256

import pytest

from tallywind.llm.cuckoo import ContentIndex, CuckooFilter
from tallywind.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.texts import (
    get_texts_by_id,
    create_test_df,
    make_edge_case_rows,
    generate_text,
    collect_rows_by_key,
)
from tests.support import collect_sorted_rows

DIGESTS = [sha256(b"%d" % number).digest() for number in range(8000)]


def test_filter_supports_lookup_and_removal_at_high_load():
    cuckoo = CuckooFilter(1024)
    assert all(map(cuckoo.add, DIGESTS[:3600]))
    for digest in DIGESTS[:1800]:
        cuckoo.remove(digest)
    assert all(digest in cuckoo for digest in DIGESTS[1800:3600])
    assert sum(digest in cuckoo for digest in DIGESTS[:1800] + DIGESTS[3600:]) <= 4


def test_overflow_resizes_filter_without_losing_entries():
    index = ContentIndex(buckets=1)
    for start_id in (0, 8000):
        canonical_ids = [
            index.claim(digest, b"", n) for n, digest in enumerate(DIGESTS, start_id)
        ]
        assert canonical_ids == list(range(8000))
    assert index.filter.buckets in (2048, 4096)


def test_index_separates_hash_collisions_and_deletes_by_digest():
    index, digest = ContentIndex(), DIGESTS[0]
    canonical_ids = [
        index.claim(digest, text, n) for n, text in enumerate([b"a", b"b", b"a", b"b"])
    ]
    assert canonical_ids == [0, 1, 0, 1]
    index.delete(digest)
    assert (len(index), index.bytes_held, digest in index.filter) == (0, 0, False)
    assert index.claim(digest, b"a", 9) == 9


def test_eviction_retains_entries_with_hits():
    index = ContentIndex()
    for doc_id, digest in enumerate([*DIGESTS[:50], DIGESTS[0]]):
        index.claim(digest, b"", doc_id)
    index.shrink(index.bytes_held // 10)
    assert (len(index), index.claim(DIGESTS[0], b"", 99)) == (5, 0)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_text(rng, 12) for _ in range(300)] + [
        "É",
        "é",
        "hot ",
        *["hot", "HOT"] * 80,
    ]
    return make_edge_case_rows() + [
        (doc_id, rng.choice(texts)) for doc_id in range(2000)
    ]


@pytest.mark.parametrize("options", [{}, {"live_bytes": 3000}, {"verify_text": False}])
def test_duplicate_groups_match_in_memory_reference(strict_spark, rows, options):
    groups = {}
    for doc_id, text in get_texts_by_id(rows).items():
        normalized = "".join(
            char.lower() if "A" <= char <= "Z" else char for char in text
        )
        groups.setdefault(sha256(normalized.encode()).hexdigest(), []).append(doc_id)
    assert sorted(
        collect_sorted_rows(
            find_exact_duplicates(create_test_df(strict_spark, rows), **options)
        )
    ) == sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1], digest)
        for digest, ids in groups.items()
        for doc_id in ids
    )


def test_removes_duplicates_and_preserves_columns(spark):
    docs_df = create_test_df(
        spark, [(1, "Same"), (2, "same"), (3, "own"), (3, "own"), (None, "nameless")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_rows_by_key(deduped_df).items()
    } == {2: "same", 3: "own"}
