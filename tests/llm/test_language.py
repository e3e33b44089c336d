"""Tests for GRU gradients and language identification on unseen texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywind.llm.gru import PAD, Network
from tallywind.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tallywind.llm.queries import document_languages
from tests.llm.texts import (
    SYLLABLES,
    create_test_df,
    make_edge_case_rows,
    generate_text,
    collect_rows_by_key,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 30, lang), lang)
        for lang in ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 5
    ]
    rows += [(None, "aa"), ("123", "dd"), ("unlabelled", None)]
    return fit_language_model(
        create_test_df(spark, rows, LABELLED_SCHEMA), sample_size=80, steps=80
    )


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(2)
    network = Network(
        *(weights.astype(float) for weights in Network.untrained(3, 2, rng))
    )
    symbols = np.array([[1, 2], [3, 1], [2, 3], [1, PAD], [3, PAD]])
    classes = np.array([0, 1])

    def compute_loss():
        return -np.log(
            network.probabilities(symbols)[:, classes, [0, 1]][symbols != PAD]
        ).mean()

    for weights, gradient in zip(
        network, network.gradients(symbols, classes), strict=True
    ):
        for _ in range(4):
            delta = rng.normal(0, 1e-7, weights.shape)
            loss_before = compute_loss()
            weights += delta
            assert compute_loss() - loss_before == pytest.approx(
                (gradient * delta).sum(), rel=1e-3, abs=1e-13
            )


def test_network_is_bidirectional_and_ignores_padding():
    network = Network.untrained(4, 2, np.random.default_rng(3))
    batch = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    middle_probs = network.probabilities(batch)[1, 0]
    assert len(set(middle_probs)) == 3
    padded = np.pad(batch, ((2, 2), (0, 0)), constant_values=PAD)
    assert network.probabilities(padded)[3, 0] == pytest.approx(middle_probs)


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rng = random.Random(4)
    languages = list(SYLLABLES) * 40
    rows = [
        (doc_id, generate_text(rng, 8, lang)) for doc_id, lang in enumerate(languages)
    ]
    predictions = collect_rows_by_key(
        identify_language(create_test_df(spark, rows), model)
    )
    assert model.languages == list(SYLLABLES)
    assert [predictions[doc_id]["lang_pred"] for doc_id, _ in rows] == languages


@pytest.mark.parametrize("filler", ["{copy}", "{number}"])
def test_training_ignores_duplicates_and_texts_without_letters(spark, filler):
    rng = random.Random(6)
    rows = [(generate_text(rng, 30, lang), lang) for lang in ["aa", "bb"] * 10]
    noise_rows = [
        (filler.format(copy=rows[0][0], number=number), "aa")
        for number in range(20_000)
    ]
    baseline_model, noisy_model = (
        fit_language_model(
            create_test_df(spark, train_rows, LABELLED_SCHEMA), sample_size=20, steps=5
        )
        for train_rows in (rows, rows + noise_rows)
    )
    assert noisy_model.languages == ["aa", "bb"]
    assert all(map(np.array_equal, noisy_model.network, baseline_model.network))


def test_pooling_covers_entire_long_text(model):
    rng = random.Random(5)
    prefix = generate_text(rng, 10_000, "aa")
    suffix = generate_text(rng, 30_000, "bb")
    _, lang_fractions = model.pool(pa.array([prefix + suffix]))
    prefix_fraction = len(prefix) / len((prefix + suffix).encode())
    assert lang_fractions[0] == pytest.approx(
        [prefix_fraction, 1 - prefix_fraction, 0], abs=0.01
    )


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs_df = create_test_df(spark, [*make_edge_case_rows(), (1, "12 😀 ?")])
    predictions = collect_sorted_rows(identify_language(docs_df, model))
    assert len(predictions) == docs_df.count()
    assert all(0 <= score <= 1 for _, _, score, _ in predictions)
    undetermined = [row for row in predictions if row[1] == "und"]
    assert undetermined == [
        (doc_id, "und", 0, 0) for doc_id in (1, 9000, 9001, 9002, 9006)
    ]
    assert filter_by_language(docs_df, model, min_score=0).count() == len(
        predictions
    ) - len(undetermined)
    filtered_df = filter_by_language(docs_df, model, min_score=0.95, languages=["cc"])
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("doc_id = -3")
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    model = fit_language_model(
        create_test_df(spark, [("words", None)], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(
        identify_language(create_test_df(spark, [(1, "words")]), model)
    ) == [(1, "und", 0, 0)]


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    assert loaded.languages == model.languages
    assert all(map(np.array_equal, loaded.network, model.network))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    predictions = collect_rows_by_key(document_languages(spark, sample_dir))
    held_out = [doc for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        n for n, row in predictions.items() if row["held_out"]
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.98
    )

    for doc in held_out:
        doc["lang"] = "xx"
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    assert collect_rows_by_key(document_languages(spark, str(tmp_path))) == predictions
