"""Detect credentials in text using regex patterns and Shannon entropy."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from math import log2
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.llm.corpus import null_to_empty
from tallywind.llm.workers import Batches, split_batches_by_bytes, map_batches

BATCH_BYTES = 8 * 2**20

# Credential patterns: (kind, regex whose capture group is the secret, minimum secret length).
ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
SECRET_PATTERNS = (
    ("assign", re.compile(ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in SECRET_PATTERNS)
ENTROPY_KIND = "entropy"

CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}")


class CharacterClass(NamedTuple):
    """A character set ``pattern`` with its sliding ``window`` size and entropy threshold in bits."""

    pattern: re.Pattern
    window: int
    min_bits: float


# Ordered from most to least specific: digits, hexadecimal, lowercase, uppercase, base64.
CHARACTER_CLASSES = (
    CharacterClass(re.compile(r"[0-9]+"), 32, 3.0),
    CharacterClass(re.compile(r"[0-9a-fA-F]+"), 24, 3.0),
    CharacterClass(re.compile(r"[a-z0-9]+"), 20, 3.5),
    CharacterClass(re.compile(r"[A-Z0-9]+"), 20, 3.5),
    CharacterClass(CANDIDATE_PATTERN, 20, 3.7),
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    # UUIDs
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    # Integrity hashes of packages and scripts
    r"^sha(1|256|384|512)-",
    # Placeholders and alphabets
    r"(?i)example|placeholder|changeme|dummy|xxxxxx|abcdefgh|01234567",
    # Long words and camelCase identifiers
    r"^([A-Z]+|[a-z]*([A-Z][a-z]{2,})*)$",
    # Paths and identifiers made of words and short numbers
    r"^[/_-]*(([A-Z]?[a-z]+[0-9]?|[A-Z]+|[0-9]{1,8})([/_+-]+|$))+$",
)

SPANS_DDL = "array<struct<kind: string, start: long, end: long, secret_start: long>>"


class Span(NamedTuple):
    """A finding, with offsets in code points. In an assignment, ``secret_start`` marks the value."""

    kind: str
    start: int
    end: int
    secret_start: int


SPANS_ARROW_TYPE = pa.list_(
    pa.struct(zip(Span._fields, [pa.string(), *[pa.int64()] * 3], strict=True))
)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates; see ``find_secret_spans``.

    Null and empty texts have no spans, and long texts are scanned in full. Does not shuffle.
    """
    scan_fn = partial(_scan, allow_list=allow_list, marker=None)
    return map_batches(_texts(docs), scan_fn, f"doc_id long, spans {SPANS_DDL}")


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Return the ``find_secrets`` columns plus ``text`` with each secret replaced by ``marker``."""
    scan_fn = partial(_scan, allow_list=allow_list, marker=marker)
    return map_batches(
        _texts(docs), scan_fn, f"doc_id long, spans {SPANS_DDL}, text string"
    )


def find_secret_spans(text: str, allow_list: Sequence[str] = ALLOW_LIST) -> list[Span]:
    """Return the secret spans in a text, ordered by start and then by kind. Ends are exclusive.

    Each of ``SECRET_PATTERNS`` is matched independently and always reported. A high-entropy span
    is reported as ``entropy`` unless a pattern match contains it or its candidate string matches
    the ``allow_list``.
    """
    spans = [
        Span(kind, *match.span(), match.start(1))
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    for match in CANDIDATE_PATTERN.finditer(text):
        entropy_spans = list(_high_entropy_spans(match[0]))
        if entropy_spans and not any(
            re.search(pattern, match[0]) for pattern in allow_list
        ):
            offset = match.start()
            spans += [
                Span(ENTROPY_KIND, offset + start, offset + end, offset + start)
                for start, end in entropy_spans
            ]
    findings, max_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind != ENTROPY_KIND or span.end > max_end:
            findings.append(span)
            max_end = max(max_end, span.end)
    return findings


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each ``window``-character substring, in O(1) per step."""
    weights = [count * log2(count or 1) for count in range(window + 1)]
    counts = Counter(text[: window - 1])
    total = sum(weights[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window - 1 :], strict=False):
        counts[incoming] += 1
        total += weights[counts[incoming]] - weights[counts[incoming] - 1]
        yield (weights[window] - total) / window
        counts[outgoing] -= 1
        total += weights[counts[outgoing]] - weights[counts[outgoing] + 1]


def _high_entropy_windows(candidate: str) -> Iterator[tuple[int, int]]:
    """Yield high-entropy windows per character class, stopping after the first full match."""
    for pattern, window, min_bits in CHARACTER_CLASSES:
        for match in pattern.finditer(candidate):
            if len(match[0]) >= window:
                for start, entropy in enumerate(
                    window_entropies(match[0], window), match.start()
                ):
                    if entropy >= min_bits - 1e-9:
                        yield start, start + window
        if pattern.fullmatch(candidate):
            return


def _high_entropy_spans(candidate: str) -> Iterator[tuple[int, int]]:
    covered = bytearray(len(candidate))
    for start, end in _high_entropy_windows(candidate):
        covered[start:end] = b"x" * (end - start)
    return (match.span() for match in re.finditer(b"x+", covered))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def _redact(text: str, spans: list[Span], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan(
    batches: Batches, allow_list: Sequence[str], marker: str | None
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        # Prefilter in Arrow, which is 10x faster: every span starts with one of these two patterns.
        candidate_mask = pc.match_substring_regex(
            batch["text"], f"{ASSIGNMENT_PATTERN}|{CANDIDATE_PATTERN.pattern}"
        )
        texts = batch["text"].to_pylist()
        spans = [
            find_secret_spans(text, allow_list) if has_candidate else []
            for text, has_candidate in zip(
                texts, candidate_mask.to_pylist(), strict=True
            )
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "spans": pa.array(spans, SPANS_ARROW_TYPE),
        }
        if marker is not None:
            columns["text"] = [
                _redact(*pair, marker) for pair in zip(texts, spans, strict=True)
            ]
        yield pa.record_batch(columns)
