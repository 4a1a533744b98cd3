from itertools import pairwise, product

import numpy as np
import pytest

from flowsieve.llm import queries
from flowsieve.llm.crf import forward_backward
from flowsieve.llm.language_id import LanguageSettings, fit_language_model
from flowsieve.llm.texts import TokenizedTexts
from tests import plain
from tests.comparing import collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, random_text, table

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. The "aa" and "bb" alphabets overlap.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδ"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, random_text(40, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate(list(ALPHABETS) * 20)
    ]
    edge_cases = [
        (100, None, "null text"),
        (101, "123 ?", "no letters"),
        (102, "unlabelled", None),
        (None, "abc", "aa"),
    ]
    return table(spark, rows + rows[:5] + edge_cases, LABELLED_DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    starts = np.array([0, 1, 5, 7])
    emissions = rng.normal(0, 3, (3, 11))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((3, 11))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([*starts, 11]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            emissions[paths, positions].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(emissions, transitions, starts),
        (marginals, transition_counts),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected)


def test_learned_transitions_resolve_ambiguous_words(model):
    assert model.languages == list(ALPHABETS)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()
    marginals = model.marginals(
        TokenizedTexts(["abcd dcba efg abdc", "ijkl lkji efg ijlk"], str.isalpha)
    )
    assert marginals.argmax(axis=0).tolist() == [0] * 4 + [1] * 4


def test_spans_split_at_language_boundaries(spark, model):
    mixed_spans, *other_spans = evaluate_column(
        spark,
        ["\U0001f600 abcd dcba, αβγ δγβ! abca cab", None, "7"],
        model.spans("text"),
    )
    assert [tuple(span.values()) for span in mixed_spans] == [
        ("aa", 2, 11),
        ("cc", 13, 20),
        ("aa", 22, 30),
    ]
    assert other_spans == [[], []]


def test_identify_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    mixed_text = (
        random_text(20_000, 1, ALPHABETS["aa"])
        + " "
        + random_text(60_000, 2, ALPHABETS["bb"])
    )
    *edge_case_predictions, mixed_prediction = evaluate_column(
        spark, [*EDGE_CASE_TEXTS, mixed_text], model.identify("text")
    )
    assert mixed_prediction == {"lang": "bb", "score": pytest.approx(0.75, abs=0.02)}
    for text, prediction in zip(EDGE_CASE_TEXTS, edge_case_predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert prediction["lang"] in ALPHABETS and 0 < prediction["score"] <= 1
        else:
            assert prediction == {"lang": "und", "score": 0}


def test_training_is_independent_of_partitioning(labelled):
    settings = LanguageSettings(documents_per_language=5, steps_per_language=2)
    baseline_model, repartitioned_model = (
        fit_language_model(df, settings) for df in (labelled, labelled.repartition(5))
    )
    np.testing.assert_array_equal(baseline_model.weights, repartitioned_model.weights)


def test_untrained_model_returns_undetermined(spark):
    model = fit_language_model(table(spark, [], LABELLED_DOCUMENT_SCHEMA))
    assert evaluate_column(spark, ["words"], model.identify("text")) == [
        {"lang": "und", "score": 0}
    ]
    assert evaluate_column(spark, [], model.identify("text")) == []


def test_accuracy_on_held_out_documents_and_mixed_language_text(spark, sample_dir):
    docs = {row["doc_id"]: row for row in plain.table(sample_dir, "documents")}
    predictions = collect_dicts(queries.document_languages(spark, sample_dir))
    held_out = [docs[row["doc_id"]] | row for row in predictions if row["held_out"]]
    assert (
        len(predictions) == len(docs)
        and np.mean([row["lang_pred"] == row["lang"] for row in held_out]) > 0.98
    )

    model = fit_language_model(
        queries.load_corpus_table(spark, sample_dir, "documents").filter(
            ~queries.in_fold(2, 4)
        )
    )
    labelled_words = [
        (word, row["lang"])
        for row in held_out
        for word in row["text"].split()[20:28]
        if word.isalpha()
    ]
    predicted_labels = model.marginals(
        TokenizedTexts([" ".join(word for word, _ in labelled_words)], str.isalpha)
    ).argmax(axis=0)
    assert (
        np.mean(
            np.array(model.languages)[predicted_labels]
            == [lang for _, lang in labelled_words]
        )
        > 0.95
    )
