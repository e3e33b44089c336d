"""Tests for sum-of-squares bin packing and lossless sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallywind.llm.packing import assemble_sequences, pack_documents, plan_sequences
from tallywind.llm.queries import TOKENIZER_FILE, packing_layout
from tallywind.llm.sum_of_squares import SumOfSquaresPacker
from tallywind.llm.tokens import Encoder
from tests.llm.texts import (
    get_texts_by_id,
    create_test_df,
    make_edge_case_rows,
    generate_text,
    collect_rows_by_key,
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_each_placement_minimizes_sum_of_squares():
    rng, packer, bin_loads = random.Random(1), SumOfSquaresPacker(20), []

    def score_placement(bin_id, size):
        new_loads = [
            load + size * (i == bin_id) for i, load in enumerate([*bin_loads, 0])
        ]
        return sum(n**2 for level, n in Counter(new_loads).items() if 0 < level < 20)

    for size in rng.choices([2, 3, 7, 11, 12, 13, 20], k=250):
        feasible_bins = [
            i for i, load in enumerate([*bin_loads, 0]) if load + size <= 20
        ]
        bin_id = packer.place(size)
        assert bin_id in feasible_bins
        assert score_placement(bin_id, size) == min(
            score_placement(other, size) for other in feasible_bins
        )
        bin_loads += [0] * (bin_id == len(bin_loads))
        bin_loads[bin_id] += size


def test_splits_only_oversized_documents_when_gap_filling_is_disabled():
    sizes = random.Random(2).choices(range(1, 150), k=400)
    chunk_counts = Counter(
        chunk.document
        for sequence in plan_sequences(sizes, 64, None)
        for chunk in sequence
    )
    assert [chunk_counts[document] for document in range(400)] == [
        -(-size // 64) for size in sizes
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    rng = random.Random(3)
    encoder = Encoder(Path(tokenizer_path(name)).read_text("utf-8"))
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301\0'sΣİe😀1.",
        "<|endoftext|>",
        "'ll",
        "word",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(700)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        assert [
            list(token_ids) for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("shard_bytes", [2**23, 40_000])
def test_documents_round_trip_through_packed_sequences(spark, shard_bytes):
    rng = random.Random(4)
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(rng, rng.randrange(90))) for doc_id in range(300)
    ]
    chunks_df = pack_documents(
        create_test_df(spark, rows), tokenizer_path(), 1, 128, 4, shard_bytes
    )
    sequences = collect_rows_by_key(
        assemble_sequences(chunks_df, 128, pad_id=7), "sequence_id"
    )
    documents = defaultdict(list)
    lengths = defaultdict(dict)
    for chunk in sorted(chunks_df.collect()):
        assert chunk.start == len(documents[chunk.doc_id])
        ids = np.frombuffer(sequences[chunk.sequence_id]["ids"], "<u4")
        documents[chunk.doc_id] += list(ids[chunk.offset : chunk.offset + chunk.length])
        lengths[chunk.sequence_id][chunk.offset] = chunk.length
    texts = get_texts_by_id(rows)
    assert documents == {
        d: [*ids, 1]
        for d, ids in zip(texts, reference_token_ids(texts.values()), strict=True)
    }
    for sequence_id, sequence in sequences.items():
        *offsets, num_tokens = np.cumsum([0, *sequence["lengths"]])
        assert lengths[sequence_id] == dict(
            zip(offsets, sequence["lengths"], strict=True)
        )
        assert list(np.frombuffer(sequence["ids"], "<u4")[num_tokens:]) == [7] * (
            128 - num_tokens
        )
    assert sum(map(len, documents.values())) > 0.99 * 128 * len(sequences)


def test_sample_layout_has_correct_checksums_and_minimal_padding(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    tokens_by_doc = {
        d: [*ids, 1]
        for d, ids in zip(
            docs["doc_id"], reference_token_ids(docs["text"]), strict=True
        )
    }
    chunks = packing_layout(spark, sample_dir).collect()
    for doc_id, start, length, checksum, doc_tokens, _, _ in chunks:
        chunk_bytes = np.array(
            tokens_by_doc[doc_id][start : start + length], "<u4"
        ).tobytes()
        assert (checksum, doc_tokens) == (
            zlib.crc32(chunk_bytes),
            len(tokens_by_doc[doc_id]),
        )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, tokens_by_doc.values()))
    assert total_tokens > 0.99 * 2048 * len({chunk.sequence_id for chunk in chunks})
