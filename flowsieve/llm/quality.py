"""A document quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.draws import SeededRandom
from flowsieve.llm.tasks import SharedBroadcast, iter_groups
from flowsieve.llm.texts import TokenizedTexts, splitmix64, text_batches
from flowsieve.operators.joins import Lookup
from flowsieve.session import checkpoint


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    ``max_documents`` limits the labelled sample size. ``alpha``, ``beta``, ``l1`` and ``l2`` are FTRL hyperparameters.
    """

    max_documents: int = 20_000
    hash_bits: int = 18
    ngram_words: int = 2
    shards: int = 4
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.01
    l2: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket."""

    weights: np.ndarray
    settings: QualitySettings

    def score(self, text: Column | str) -> Column:
        """Predict the probability of label 1 from the full text. Null and empty texts are scored as having no words."""
        broadcast_model = SharedBroadcast(self)

        @F.arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            model = broadcast_model.get()
            scores = np.zeros(len(column))
            for rows, texts in text_batches(column):
                for text_ids, buckets, values in _features(texts, model.settings):
                    scores[rows] += (
                        np.bincount(text_ids, model.weights[buckets], len(texts))
                        * values
                    )
            return pa.array(_sigmoid(scores))

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings | None = None
) -> QualityModel:
    """Train a classifier for ``labels`` (``doc_id``, ``label`` 0 or 1) on the ``text`` of a seeded sample of ``docs``.

    In each epoch, every shard runs FTRL over its examples from the same initial state, and the resulting states are
    averaged. The result depends on the data and settings, not on the cluster or partitioning.

    Labels other than 0 or 1, null ids and labels with no matching document are ignored. Conflicting labels are
    averaged. Documents are deduplicated by id, keeping the text that sorts first. With no training data, every text
    scores 0.5.
    """
    settings = settings or QualitySettings()
    rng = SeededRandom(settings.seed, "doc_id")
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").hint("merge"), "doc_id", "semi"
    )
    sample = Lookup(
        matched_labels.orderBy(rng.bits("sample")).limit(settings.max_documents)
    )
    labelled = sample.attach(docs.select("doc_id", "text"), ["doc_id"]).groupBy(
        "doc_id", "label"
    )
    vectors = labelled.agg(F.min("text").alias("text")).select(
        rng.integer("shard", 0, settings.shards - 1).cast("int").alias("shard"),
        SeededRandom(settings.seed, "doc_id", "text").bits("order").alias("order"),
        "label",
        sparse_vector("text", settings).alias("vector"),
    )
    sharded = vectors.repartitionById(settings.shards, "shard").sortWithinPartitions(
        "shard", "order"
    )
    examples = checkpoint(sharded.select("shard", "label", "vector.*"))
    state = np.zeros((2, 1 << settings.hash_bits))
    for _ in range(settings.epochs):
        state = _train_epoch(examples, state, settings)
    return QualityModel(_ftrl_weights(*state, settings).astype(np.float32), settings)


def _train_epoch(
    examples: DataFrame, state: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    broadcast_state = SharedBroadcast(state)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows in iter_groups([batch], "shard"):
                z, n = states.setdefault(
                    rows["shard"][0].as_py(), broadcast_state.get().copy()
                )
                labels = rows["label"].to_numpy()
                for label, buckets, values in zip(
                    labels, rows["buckets"], rows["values"], strict=True
                ):
                    _ftrl_update(
                        z,
                        n,
                        buckets.values.to_numpy().astype(np.intp),
                        values.values.to_numpy(),
                        label,
                        settings,
                    )
        for shard, shard_state in states.items():
            yield pa.record_batch({"shard": [shard], "state": [shard_state.tobytes()]})

    def average_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if states := [
            np.frombuffer(shard_state.as_buffer())
            for batch in batches
            for shard_state in batch["state"]
        ]:
            yield pa.record_batch({"state": [(sum(states) / len(states)).tobytes()]})

    trained = (
        examples.mapInArrow(train_shards, "shard long, state binary")
        .repartition(1)
        .sortWithinPartitions("shard")
    )
    mean_state = trained.mapInArrow(average_states, "state binary").toArrow()["state"]
    return (
        np.frombuffer(mean_state[0].as_py()).reshape(state.shape)
        if len(mean_state)
        else state
    )


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Compute FTRL-Proximal weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)


def _ftrl_update(
    z: np.ndarray,
    n: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    label: float,
    settings: QualitySettings,
) -> None:
    old_z, old_n = z[buckets], n[buckets]
    weights = _ftrl_weights(old_z, old_n, settings)
    gradient = (_sigmoid((weights * values).sum()) - label) * values
    n[buckets] = new_n = old_n + gradient**2
    z[buckets] = (
        old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _token_kind(character: str) -> int:
    return 0 if character.isspace() else 1 if character.isalnum() else 2


def _character_class(character: str) -> int:
    return (
        0
        if character.isupper()
        else 1 if character.isalpha() else 2 if character.isalnum() else 3
    )


def _word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Compute a vocabulary-independent shape feature for each word.

    The shape encodes the classes of the first and last character, whether the word repeats the previous word, and
    whether it starts a trigram that occurred earlier in the same text.
    """
    classes = words.per_character(_character_class, np.uint8)
    dup_word = (words.hashes == np.roll(words.hashes, 1)) & (words.places > 0)
    dup_ngram = (
        pd.Series(words.ngrams(3) + words.owners.astype(np.uint64))
        .duplicated()
        .to_numpy()
    )
    return (
        1
        + classes[words.starts]
        + 4 * classes[words.ends - 1]
        + 16 * dup_word
        + 32 * dup_ngram
    ).astype(np.uint64)


def _features(
    texts: Sequence[str], settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield feature groups as (text index per occurrence, hash bucket per occurrence, scale factor per text).

    Sequences of symbols count as words. Word and word-shape n-grams are normalised by the text's word count, so
    scores do not drift with length. The intercept and the log-scale length are separate features.
    """

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - settings.hash_bits)).view(np.int64)

    words = TokenizedTexts(texts, _token_kind)
    scale = 1 / np.maximum(words.counts, 1)
    for values in (words.hashes, _word_shapes(words)):
        for n in range(1, settings.ngram_words + 1):
            yield words.owners, to_buckets(words.ngrams(n, values)), scale
    for feature_ids in (
        np.zeros(len(texts)),
        1000 + np.ceil(np.log2(words.counts + 1)),
    ):
        yield np.arange(len(texts)), to_buckets(
            splitmix64(feature_ids.astype(np.uint64))
        ), np.full(len(texts), 0.25)


def sparse_vector(
    text: Column | str, settings: QualitySettings | None = None
) -> Column:
    """Encode a text as a sparse feature vector of ascending ``buckets`` and their ``values``."""
    settings = settings or QualitySettings()

    @F.arrow_udf("struct<buckets: array<int>, values: array<float>>")
    def hashed_ngrams(column: pa.Array) -> pa.Array:
        vectors = []
        for _, texts in text_batches(column):
            feature_groups = list(_features(texts, settings))
            keys = np.concatenate(
                [
                    text_ids << settings.hash_bits | buckets
                    for text_ids, buckets, _ in feature_groups
                ]
            )
            keys, inverse = np.unique(keys, return_inverse=True)
            values = np.bincount(
                inverse,
                np.concatenate(
                    [scale[text_ids] for text_ids, _, scale in feature_groups]
                ),
            )
            offsets = np.searchsorted(
                keys, np.arange(len(texts) + 1) << settings.hash_bits
            )
            fields = [
                (keys % (1 << settings.hash_bits)).astype(np.int32),
                values.astype(np.float32),
            ]
            lists = [pa.ListArray.from_arrays(offsets, field) for field in fields]
            vectors.append(pa.StructArray.from_arrays(lists, ["buckets", "values"]))
        return pa.concat_arrays(vectors)

    return hashed_ngrams(text)
