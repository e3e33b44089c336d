"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample and then applied to every byte of every text. To batch
texts of different lengths together, each is split into fixed-size segments with a context margin
on both sides. Predictions are independent of the other rows in the batch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywind.llm.arrays import byte_view, expand_counts
from tallywind.llm.corpus import null_to_empty
from tallywind.llm.gru import PAD, Network, train
from tallywind.llm.workers import Batches, map_batches
from tallywind.sources.tables import create_small_df, write_table

UNDETERMINED = "und"
LETTER = r"\p{L}"

MAX_LANGUAGES = 1000
EXCERPT_CHARS = 400
TRAINING_BYTES, TRAINING_LANES = 40, 96
SEGMENT_BYTES = 240
MARGIN_BYTES = 8
SEGMENT_LANES = 768

MODEL_SCHEMA = (
    "languages array<string>, shapes array<array<int>>, weights array<array<float>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: Sequence[str]
    network: Network

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table."""
        shapes = [list(weights.shape) for weights in self.network]
        values = [weights.ravel().tolist() for weights in self.network]
        write_table(
            create_small_df(spark, [(self.languages, shapes, values)], MODEL_SCHEMA),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        languages, shapes, values = spark.read.parquet(path).first()
        return cls(
            languages, Network(*map(np.reshape, map(np.float32, values), shapes))
        )

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each language's mean probability and share of predicted byte labels, per text."""
        data, offsets = byte_view(texts)
        lengths = np.diff(offsets)
        segment_rows, segment_indices = expand_counts(-(-lengths // SEGMENT_BYTES))
        totals = np.zeros((len(texts), 2, len(self.languages)))
        for i in range(0, len(segment_rows), SEGMENT_LANES):
            rows = segment_rows[i : i + SEGMENT_LANES]
            starts = (
                segment_indices[i : i + SEGMENT_LANES] * SEGMENT_BYTES - MARGIN_BYTES
            )
            tokens = _build_padded_sequences(
                data, offsets, rows, starts, SEGMENT_BYTES + 2 * MARGIN_BYTES
            )
            probs = self.network.probabilities(tokens)[MARGIN_BYTES:-MARGIN_BYTES]
            is_text = tokens[MARGIN_BYTES:-MARGIN_BYTES, None] != PAD
            labels = (probs == probs.max(axis=1, keepdims=True)) & is_text
            np.add.at(totals[:, 0], rows, (probs * is_text).sum(axis=0).T)
            np.add.at(totals[:, 1], rows, labels.sum(axis=0, dtype=np.int16).T)
        totals /= np.maximum(lengths, 1)[:, None, None]
        return totals[:, 0].clip(0, 1), totals[:, 1]


def fit_language_model(
    labelled_docs: DataFrame,
    sample_size: int = 4000,
    hidden_size: int | None = None,
    steps: int = 240,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Collects at most ``sample_size`` excerpts of ``EXCERPT_CHARS`` characters, with an equal quota
    per language. Sampling is by text hash, so row order is irrelevant and duplicates count once.
    Rows with a null language or no letters are ignored. If no rows remain, the model predicts only
    ``und``. ``hidden_size`` defaults to eight units for every four languages, capped at 128;
    increase it and ``steps`` for closely related languages.
    """
    sample = _collect_training_sample(labelled_docs, sample_size, seed)
    rng = np.random.default_rng(seed)
    if not sample:
        return LanguageModel([UNDETERMINED], Network.untrained(1, 1, rng))
    languages, counts = np.unique([lang for lang, _ in sample], return_counts=True)
    data, offsets = byte_view(pa.array([text for _, text in sample]))

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            labels = rng.integers(len(languages), size=TRAINING_LANES)
            rows = (np.cumsum(counts) - counts)[labels] + rng.integers(counts[labels])
            starts = rng.integers(
                np.maximum(np.diff(offsets)[rows] - TRAINING_BYTES, 0) + 1
            )
            yield _build_padded_sequences(
                data, offsets, rows, starts, TRAINING_BYTES
            ), labels

    hidden_size = hidden_size or min(8 * -(-len(languages) // 4), 128)
    network = Network.untrained(hidden_size, len(languages), rng)
    train(network, generate_batches(), rates=np.linspace(0.04, 0.002, steps).tolist())
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``byte_share`` per row, keeping duplicates.

    ``score`` is the predicted language's mean probability over all bytes, without truncation.
    ``byte_share`` is the fraction of bytes labelled with it, which is low for mixed-language texts.
    Ties go to the language that sorts first. Null texts and texts without letters get ``und``,
    with both metrics set to 0.
    """
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), null_to_empty("text").alias("text")),
        lambda batches: (
            _predict(model, batch["text"]).add_column(0, "doc_id", batch["doc_id"])
            for batch in batches
        ),
        "doc_id long, lang_pred string, score double, byte_share double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are scored independently as in ``identify_language``, without a shuffle, and are returned
    unchanged. Rows predicted as ``und`` are always dropped.
    """
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    df = docs.select(null_to_empty("text").alias("text"), F.struct("*").alias("row"))
    filter_fn = partial(
        _filter_batches, model=model, min_score=min_score, wanted=allowed
    )
    return map_batches(df, filter_fn, df.select("row").schema).select("row.*")


def _filter_batches(
    batches: Batches, model: LanguageModel, min_score: float, wanted: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        predictions = _predict(model, batch["text"])
        is_allowed = pc.is_in(predictions["lang_pred"], pa.array(wanted, pa.string()))
        is_confident = pc.greater_equal(predictions["score"], min_score)
        yield batch.select(["row"]).filter(pc.and_(is_allowed, is_confident))


def _predict(model: LanguageModel, texts: pa.Array) -> pa.RecordBatch:
    probs, byte_shares = model.pool(texts)
    best_index = np.arange(len(texts)), probs.argmax(axis=1)
    lang_preds = pa.array(model.languages).take(best_index[1])
    lang_preds = pc.if_else(
        pc.match_substring_regex(texts, LETTER), lang_preds, UNDETERMINED
    )
    is_known = pc.not_equal(lang_preds, UNDETERMINED).to_numpy(zero_copy_only=False)
    return pa.record_batch(
        [lang_preds, probs[best_index] * is_known, byte_shares[best_index] * is_known],
        ["lang_pred", "score", "byte_share"],
    )


def _build_padded_sequences(
    data: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Extract ``steps`` bytes per row from its start position, padding outside the text bounds."""
    positions = np.arange(steps)[:, None] + (offsets[rows] + starts)
    tokens = data.take(positions, mode="clip").astype(np.intp)
    tokens[(positions < offsets[rows]) | (positions >= offsets[rows + 1])] = PAD
    return tokens


def _collect_training_sample(
    labelled_docs: DataFrame, size: int, seed: int
) -> list[tuple[str, str]]:
    """Collect a stratified sample as sorted ``(language, excerpt)`` pairs."""
    df = labelled_docs.select(
        F.col("lang").cast("string"), null_to_empty("text").alias("text")
    )
    df = df.filter("lang IS NOT NULL")
    text_hash = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2**40))
    # Duplicates share a hash and texts without letters are dropped; counting them would undersample.
    usable_count = F.count_distinct(F.when(F.col("text").rlike(LETTER), text_hash))
    counts = dict(
        df.groupBy("lang").agg(usable_count).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > min(size, MAX_LANGUAGES):
        raise ValueError(f"lang has more than {min(size, MAX_LANGUAGES)} values")
    if not counts:
        return []
    quota = size // len(counts)
    # Downsample each language to a few times its quota to bound the size of the window sort.
    fractions = [
        F.lit(x) for lang, n in counts.items() for x in (lang, 3 * quota / max(n, 1))
    ]
    start = (
        F.col("draw") % F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1)) + 1
    )
    return sorted(
        df.withColumn("draw", text_hash)
        .filter(F.col("draw") / 2**40 < F.create_map(*fractions)[F.col("lang")])
        .select(
            "lang",
            "draw",
            F.substring("text", start.cast("int"), EXCERPT_CHARS).alias("text"),
        )
        .filter(F.col("text").rlike(LETTER))
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(F.col("rank") <= quota)
        .select("lang", "text")
        .collect()
    )
