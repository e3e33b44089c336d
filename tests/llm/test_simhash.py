"""Test SimHash, bit-sliced Hamming distances and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallywind.llm.bit_planes import find_pairs_within_radius
from tallywind.llm.components import connected_components
from tallywind.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    finer_masks,
    compute_simhash,
    find_spanning_edges,
)
from tallywind.sources.tables import create_small_df
from tests.llm.texts import (
    get_texts_by_id,
    create_test_df,
    make_edge_case_rows,
    generate_text,
    collect_rows_by_key,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def close(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize(
    "text",
    ["", "One", "É a\xa0b\x1cc", "A\tb\nc\x0bd\x0ce\rf  g", "a b c d e", "x " * 9],
)
def test_simhash_matches_reference(text):
    assert compute_simhash(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_pairs_within_radius_match_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(333)
    starts, ends = np.random.default_rng(2).integers(0, 334, (2, 333))
    pairs = [
        pair
        for batch in find_pairs_within_radius(fingerprints, starts, ends, radius)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (a, b)
        for a in range(333)
        for b in range(starts[a], ends[a])
        if int(fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("key_blocks", "tile_rows"), [(2, 4096), (1, 5), (3, 2)])
def test_spanning_edges_preserve_connected_components(
    strict_spark, key_blocks, tile_rows
):
    values = generate_clustered_fingerprints(600)
    fingerprints = dict(enumerate(values.tolist()))
    df = create_test_df(
        strict_spark, enumerate(values.view(np.int64).tolist()), "id long, bits long"
    )
    df = df.selectExpr("id AS node", "bits AS fingerprint")
    edges = collect_sorted_rows(find_spanning_edges(df, 4, key_blocks, tile_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close(fingerprints))


def test_splitting_oversized_bucket_preserves_connected_components(strict_spark):
    rng = random.Random(4)
    free_bits = range(1, 64, 2)
    values = [sum(rng.getrandbits(1) << bit for bit in free_bits) for _ in range(400)]
    values += [
        value ^ sum(1 << bit for bit in rng.sample(free_bits, rng.randint(3, 5)))
        for value in values[:300]
    ]
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    masks = finer_masks(signed_values, 4)
    assert (len(masks), sum(mask % 2**64 for mask in masks)) == (5, 2**64 - 1)
    assert finer_masks([1 << bit for bit in range(63)], 4) == []

    fingerprints = dict(enumerate(values))
    df = create_small_df(
        strict_spark, enumerate(signed_values), "node long, fingerprint long"
    )
    edges = collect_sorted_rows(find_spanning_edges(df, 4, 2, 16))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close(fingerprints))


def test_connected_components_of_long_chain_star_and_pairs(spark):
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1300)]
    edges += [(-1, -2), (-2, -1), (500, 501)]
    actual = dict(
        collect_sorted_rows(
            connected_components(create_small_df(spark, edges, "a long, b long"))
        )
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {
        node: expected[component_id] for node, component_id in actual.items()
    } == expected
    assert len(set(actual.values())) == 4


def test_near_duplicate_groups_match_brute_force(strict_spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 150) for _ in range(8)]
    while len(texts) < 160:
        words = rng.choice(texts).split()
        words[rng.randrange(150)] = generate_text(rng, 1)
        texts.append(" ".join(words))
    texts += [texts[0].upper()] * 80
    rows = make_edge_case_rows() + list(
        zip(rng.sample(range(999), len(texts)), texts, strict=True)
    )
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    expected = reference_connected_components(fingerprints, close(fingerprints))
    assert 20 < len(set(expected.values())) < len(set(fingerprints.values())) - 20

    actual = collect_rows_by_key(
        find_near_duplicates(create_test_df(strict_spark, rows))
    )
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected


def test_deduplication_keeps_first_row_per_group_with_all_columns(spark):
    docs_df = create_test_df(
        spark, [(2, "a b"), (1, "A\nb"), (1, "A\nb"), (3, "c"), (None, "d")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (deduplicated_df.columns, sorted(collect_rows_by_key(deduplicated_df))) == (
        docs_df.columns,
        [1, 3],
    )
