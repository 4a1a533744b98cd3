"""Tests for the quality classifier. The low-quality texts defined here are synthetic."""

import math
import zlib

import numpy as np
import pytest

from flowsieve.llm import queries
from flowsieve.llm.quality import QualitySettings, fit_quality_model, sparse_vector
from tests import plain
from tests.comparing import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    make_documents_df,
    random_text,
    table,
    random_words,
)

LABEL_SCHEMA = "doc_id long, label int"


def junk(seed: int) -> str:
    words = random_words(40, seed)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:4] * 10)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def examples(spark):
    texts = [random_text(40, n) if n % 4 else junk(n) for n in range(120)]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
        (200, 0),
    ]
    return table(
        spark, [*enumerate(texts), (1, texts[1]), (200, None), (None, "x")]
    ), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples)


def test_unseen_junk_scores_low_even_with_long_clean_prefix(spark, model):
    junk_texts = [
        *map(junk, range(500, 506)),
        random_text(5_000, 1) + " ".join(map(junk, range(1_000))),
    ]
    scores = evaluate_column(
        spark,
        [*junk_texts, random_text(40, 600), random_text(80_000, 601)],
        model.score("text"),
    )
    assert max(scores[:-2]) < 0.3 and min(scores[-2:]) > 0.7


def test_score_equals_sigmoid_of_sparse_dot_product(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(30, 1), junk(2)]
    margins = [
        model.weights[row["buckets"]] @ row["values"]
        for row in evaluate_column(spark, texts, sparse_vector("text"))
    ]
    assert evaluate_column(spark, texts, model.score("text")) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins))), rel=1e-4
    )


def test_training_matches_reference_ftrl_proximal_update(spark):
    text = random_text(20, 1)
    settings = QualitySettings(epochs=5, l1=0.05)
    (vector,) = evaluate_column(spark, [text], sparse_vector("text"))
    x = dict(zip(vector["buckets"], vector["values"], strict=True))
    z = dict.fromkeys(x, 0.0)
    n = dict.fromkeys(x, 0.0)
    w = dict.fromkeys(x, 0.0)
    for _ in range(settings.epochs):
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - 1
        for i in x:
            g = error * x[i]
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / settings.alpha * w[i]
            )
            n[i] += g * g
            denominator = (
                settings.beta + math.sqrt(n[i])
            ) / settings.alpha + settings.l2
            w[i] = (
                0.0
                if abs(z[i]) <= settings.l1
                else -(z[i] - math.copysign(settings.l1, z[i])) / denominator
            )
    weights = fit_quality_model(
        make_documents_df(spark, [text]), table(spark, [(0, 1)], LABEL_SCHEMA), settings
    ).weights
    assert 0 < np.count_nonzero(weights) < len(x) and weights[list(x)] == pytest.approx(
        list(w.values()), abs=1e-6
    )


def test_training_is_independent_of_partitioning_and_batch_size(
    examples, model, small_batches
):
    np.testing.assert_array_equal(
        fit_quality_model(*(df.repartition(5) for df in examples)).weights,
        model.weights,
    )


def test_untrained_model_returns_neutral_score(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert evaluate_column(spark, [None, "words"], model.score("text")) == [0.5, 0.5]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    predictions = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, sample_dir))
    }
    assert len(predictions) == len(plain.table(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in plain.table(sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    positive_rates = [
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"]
                for row in held_out
                if row["quality"] == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.98
