"""Batch encoding of text to token IDs with the ``tokenizers`` library."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 2**20
ENCODE_BATCH_SIZE = 4096
TOKEN_IDS_ARROW_TYPE = pa.large_list(pa.uint32())

WHITESPACE_PROBE = " It's  a\tProbe,\n\n12 of\r\nwhite \x0b\x0c spacé . "


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer discards whitespace, a text's token IDs are the concatenated IDs of its words.
    In that case each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, word_ids = (
            self._encode_each(pa.array(texts))
            for texts in ([WHITESPACE_PROBE], WHITESPACE_PROBE.split())
        )
        self._drops_spaces = text_ids.flatten() == word_ids.flatten()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_ARROW_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token IDs and per-text offsets."""
        if not self._drops_spaces:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token IDs of distinct words, encoding any cache misses.

        Frequent words tend to appear early, so the cache keeps its first entries and never evicts.
        """
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._encode_each(words.take(misses))])
        if len(self._words) < MAX_CACHED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], TOKEN_IDS_ARROW_TYPE)]
        for offset in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = texts.slice(offset, ENCODE_BATCH_SIZE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_ARROW_TYPE)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per Python worker."""
    # Each task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
