"""Word-level language identification for code-switched text, using a linear-chain conditional random field (CRF).

Words are contiguous sequences of letters. Each word has hashed features for its prefixes, suffixes and character
n-grams, for the word itself, and for the set of languages whose lexicon contains it.
"""

import random
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.draws import SeededRandom
from flowsieve.llm.crf import forward_backward
from flowsieve.llm.tasks import SharedBroadcast
from flowsieve.llm.texts import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    splitmix64,
    text_batches,
)
from flowsieve.operators.joins import Lookup

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for training data sampling, feature extraction and the optimiser.

    Training uses one excerpt of ``excerpt_chars`` characters, at a random offset, from each sampled document. The
    sample is limited to ``documents_per_language`` documents per language and ``max_documents`` in total. A language's
    lexicon contains the words that occur at least ``lexicon_count`` times in its excerpts. At inference, the full text
    is labelled in consecutive chains of up to ``chain_words`` words.
    """

    documents_per_language: int = 500
    max_documents: int = 20_000
    excerpt_chars: int = 800
    hash_bits: int = 17
    ngram_chars: int = 3
    lexicon_count: int = 3
    chain_words: int = 128
    steps_per_language: int = 25
    sentences_per_step: int = 64
    mean_run_words: float = 12.0
    learning_rate: float = 0.1
    seed: int = 0


class LanguageModel:
    """A CRF model with per-language feature weights, language transition scores and lexicons."""

    def __init__(self, lexicons: dict[str, list[str]], settings: LanguageSettings):
        self.languages = sorted(lexicons)
        self.settings = settings
        self.weights = np.zeros((len(lexicons), 1 << settings.hash_bits), np.float32)
        self.transitions = np.zeros((len(lexicons), len(lexicons)), np.float32)
        # Maps each word bucket to a hash of the set of languages whose lexicon has a word in that bucket.
        self._listed_in = np.zeros(1 << settings.hash_bits, np.uint64)
        for language_id, language in enumerate(self.languages, 1):
            buckets = self._buckets(
                TokenizedTexts(lexicons[language], str.isalpha).hashes
            )
            self._listed_in[buckets] = splitmix64(
                self._listed_in[buckets] + language_id
            )

    def identify(self, text: Column | str) -> Column:
        """Return a text's dominant ``lang`` and its ``score``, the expected fraction of letters in that language.

        Ties go to the language that sorts first. Returns ``und`` with score 0 if the text is null or has no letters,
        or if the model had no training data.
        """
        broadcast_model = SharedBroadcast(self)

        @F.arrow_udf("struct<lang: string, score: double>")
        def identify_language(column: pa.Array) -> pa.Array:
            model = broadcast_model.get()
            names = pa.array([UNDETERMINED, *model.languages])
            letter_counts = np.zeros((len(names), len(column)))
            for rows, texts in text_batches(column) if model.languages else ():
                words = TokenizedTexts(texts, str.isalpha)
                for i, probs in enumerate(model.marginals(words), 1):
                    letter_counts[i, rows] = np.bincount(
                        words.owners, probs * (words.ends - words.starts), len(texts)
                    )
            score = letter_counts.max(axis=0) / np.maximum(
                letter_counts.sum(axis=0), 1e-9
            )
            return pa.StructArray.from_arrays(
                [names.take(letter_counts.argmax(axis=0)), score], ["lang", "score"]
            )

        return identify_language(text)

    def spans(self, text: Column | str) -> Column:
        """Return ``lang, start, end`` for each span of consecutive words with the same predicted language.

        Offsets are in code points. Texts identified as ``und`` have no spans.
        """
        broadcast_model = SharedBroadcast(self)
        span_type = pa.struct(
            {"lang": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )

        @F.arrow_udf("array<struct<lang: string, start: long, end: long>>")
        def language_spans(column: pa.Array) -> pa.Array:
            model = broadcast_model.get()
            spans_by_row = [[] for _ in range(len(column))]
            for rows, texts in text_batches(column) if model.languages else ():
                words = TokenizedTexts(texts, str.isalpha)
                labels = model.marginals(words).argmax(axis=0)
                span_starts = np.flatnonzero(
                    (labels != np.roll(labels, 1)) | (words.places == 0)
                )
                for start, end in pairwise([*span_starts, len(words)]):
                    offset = words.origins[words.owners[start]]
                    span = (
                        model.languages[labels[start]],
                        words.starts[start] - offset,
                        words.ends[end - 1] - offset,
                    )
                    spans_by_row[rows.start + words.owners[start]].append(span)
            return pa.array(spans_by_row, pa.list_(span_type))

        return language_spans(text)

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability of each language (rows) for each word (columns)."""
        chain_starts = np.flatnonzero(words.places % self.settings.chain_words == 0)
        return forward_backward(
            self._emissions(words, *self._features(words)),
            self.transitions,
            chain_starts,
        )[0]

    def gradients(
        self, sentences: Sequence[str], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions (observed minus expected counts)."""
        words = TokenizedTexts(sentences, str.isalpha)
        char_buckets, word_buckets = self._features(words)
        emissions = self._emissions(words, char_buckets, word_buckets)
        marginals, expected = forward_backward(
            emissions, self.transitions, np.flatnonzero(words.places == 0)
        )

        errors = (labels == np.arange(len(self.languages))[:, None]) - marginals
        lengths = words.ends - words.starts
        buckets = np.concatenate([*char_buckets, *word_buckets])
        weight_gradients = [
            np.bincount(
                buckets,
                np.concatenate(
                    [np.repeat(error, lengths)] * len(char_buckets)
                    + [error] * len(word_buckets)
                ),
                self.weights.shape[1],
            )
            for error in errors
        ]
        observed = np.zeros_like(expected)
        next_indices = np.flatnonzero(words.places > 0)
        np.add.at(observed, (labels[next_indices - 1], labels[next_indices]), 1)
        return np.array(weight_gradients, np.float32), observed - expected

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.settings.hash_bits)).view(np.int64)

    def _features(
        self, words: TokenizedTexts
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return hash buckets for character features (the n-grams starting at each letter) and for word features."""
        char_buckets = []
        word_buckets = [self._buckets(words.hashes)]
        word_buckets.append(self._buckets(self._listed_in[word_buckets[0]]))
        letter_indices = np.flatnonzero(words.folded != 0)
        lengths = words.ends - words.starts
        ends = np.cumsum(lengths)
        padded = np.concatenate(
            [words.folded, np.zeros(self.settings.ngram_chars, np.uint64)]
        )
        ngrams = np.zeros(len(letter_indices), np.uint64)
        in_word = True
        for n in range(1, self.settings.ngram_chars + 1):
            next_chars = padded[n - 1 :][letter_indices] * in_word
            ngrams = (ngrams + next_chars) * HASH_MULTIPLIER
            in_word = next_chars != 0
            char_buckets.append(self._buckets(ngrams))
            word_buckets.append(self._buckets(splitmix64(ngrams[ends - lengths] + 1)))
            word_buckets.append(
                self._buckets(splitmix64(ngrams[ends - np.minimum(lengths, n)] + 2))
            )
        return char_buckets, word_buckets

    def _emissions(
        self,
        words: TokenizedTexts,
        char_buckets: list[np.ndarray],
        word_buckets: list[np.ndarray],
    ) -> np.ndarray:
        word_indices = np.repeat(np.arange(len(words)), words.ends - words.starts)
        scores = np.empty((len(self.languages), len(words)), np.float32)
        for score, weights in zip(scores, self.weights, strict=True):
            char_scores = sum(weights.take(b) for b in char_buckets)
            score[:] = np.bincount(word_indices, char_scores, len(words)) + sum(
                weights.take(b) for b in word_buckets
            )
        return scores


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings | None = None
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of a bounded number of documents, sampled by ``doc_id``.

    Labels are per document, but the model predicts per word. It is therefore trained with AdaGrad on synthetic
    sentences built from word spans of random documents, from which it also learns how often the language switches.

    Rows without a language or without letters are ignored, and rows are deduplicated by id and language.
    The result depends on the data and settings, not on partitioning.
    """
    settings = settings or LanguageSettings()
    excerpts = _sample_excerpts(docs, settings)
    lexicons = {
        language: _common_words(samples, settings.lexicon_count)
        for language, samples in excerpts.items()
    }
    model = LanguageModel(lexicons, settings)
    rng = random.Random(settings.seed)
    excerpts_by_label = [excerpts[language] for language in model.languages]

    parameters = model.weights, model.transitions
    squared_grad_sums = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(settings.steps_per_language * len(excerpts_by_label)):
        gradients = model.gradients(
            *_generate_code_switched(excerpts_by_label, settings, rng)
        )
        for parameter, squared_grad_sum, gradient in zip(
            parameters, squared_grad_sums, gradients, strict=True
        ):
            squared_grad_sum += gradient**2
            parameter += settings.learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model


def _common_words(excerpts: list[list[str]], min_count: int) -> list[str]:
    counts = Counter(word.lower() for words in excerpts for word in words)
    return [word for word, count in counts.items() if count >= min_count]


def _sample_excerpts(
    docs: DataFrame, settings: LanguageSettings
) -> dict[str, list[list[str]]]:
    """Sample document excerpts and return them as word lists, grouped by language."""
    rng = SeededRandom(settings.seed, "doc_id")
    keys = ["doc_id", "lang"]
    labelled = docs.select("doc_id", "lang", "text").filter("lang IS NOT NULL")
    ids = labelled.select(*keys).distinct().withColumn("lot", rng.uniform("sample"))
    # Rank only the ids likely to be sampled. This avoids skew from a common language sending all its ids to one task.
    with_counts = Lookup(ids.groupBy("lang").count()).attach(ids, ["lang"])
    candidates = with_counts.filter(
        F.col("lot") * F.col("count") <= 1.5 * settings.documents_per_language + 50
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    chosen = ranked.filter(F.col("rank") <= settings.documents_per_language).orderBy(
        "rank", "lang"
    )
    sampled = (
        Lookup(chosen.limit(settings.max_documents).select(*keys))
        .attach(labelled, keys)
        .filter("text <> ''")
    )

    start = 1 + (
        rng.uniform("start")
        * F.greatest(F.length("text") - settings.excerpt_chars, F.lit(0))
    ).cast("int")
    excerpt = F.make_valid_utf8(F.substring("text", start, settings.excerpt_chars))
    excerpts = defaultdict(list)
    for language, text in sorted(
        sampled.groupBy(*keys).agg(F.min(excerpt)).drop("doc_id").collect()
    ):
        if words := [
            "".join(chars) for is_word, chars in groupby(text, str.isalpha) if is_word
        ]:
            excerpts[language].append(words)
    return excerpts


def _generate_code_switched(
    excerpts: Sequence[list[list[str]]], settings: LanguageSettings, rng: random.Random
) -> tuple[list[str], np.ndarray]:
    """Generate sentences of one to three word spans, along with the language index of each word."""
    sentences, labels = [], []
    for _ in range(settings.sentences_per_step):
        sentence = []
        for label in rng.choices(range(len(excerpts)), k=rng.randint(1, 3)):
            words = rng.choice(excerpts[label])
            start = rng.randrange(len(words))
            span = words[
                start : start + 1 + int(rng.expovariate(1 / settings.mean_run_words))
            ]
            sentence += span
            labels += [label] * len(span)
        sentences.append(" ".join(sentence))
    return sentences, np.array(labels)
