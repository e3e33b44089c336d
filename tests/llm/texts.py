"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from tallywind.sources.tables import create_small_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["th", "ing", "er", "an", "wh", "ly"],
    "bb": ["eau", "é", "que", "oi", "ç", "ment"],
    "cc": ["ко", "да", "ни", "ст", "ов", "ая"],
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """anchor bucket component_id count digest fingerprint hash host item keep_id kept
    key lang_pred line node row score shard size spans start tile words a.b""".split()
)


def generate_text(rng, num_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def create_test_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_small_df(spark, rows, schema).repartition(3).select("*", *extra_columns)
    )


def make_edge_case_rows():
    """Return rows with null, empty, blank, periodic or very long text and null or duplicate IDs."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 40)
    texts = [
        None,
        "",
        " \n\t",
        "x",
        "a" * 700,
        "ab😀" * 150,
        "\0" * 300,
        generate_text(rng, 40_000),
    ]
    return [
        *enumerate(texts, 9000),
        (-3, generate_text(rng, 50, "cc")),
        (2**62, generate_text(rng, 50, "bb")),
        (None, generate_text(rng, 40)),
        (9100, duplicate_text),
        (9100, duplicate_text),
        (9101, "an earlier version"),
        (9101, "the greatest version"),
    ]


def get_texts_by_id(rows):
    """Map document IDs to text in ID order, normalized as in the cross-document operators.

    Null IDs are dropped, null text becomes empty, and duplicate IDs keep the text that sorts last.
    """
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_rows_by_key(df, key="doc_id"):
    """Collect DataFrame rows as dictionaries indexed by ``key``, asserting that it is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
