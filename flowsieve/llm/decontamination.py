"""Detect exact and edited copies of benchmark items in training documents by rare n-gram seeding and local alignment.

Alignment is word-level and follows Smith and Waterman, "Identification of Common Molecular Subsequences" (1981).
Words are alphanumeric runs compared case-insensitively, so punctuation and formatting do not affect matching.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.documents import exclude_doc_ids
from flowsieve.llm.tasks import SharedBroadcast, iter_rows, map_to_rows
from flowsieve.llm.texts import TokenizedTexts, iter_texts, text_batches
from flowsieve.operators.joins import (
    BLOOM_HASH_SHIFTS,
    BLOOM_FILTER_WORDS,
    Lookup,
    bloom_bitmask,
)
from flowsieve.session import materialize

# Assumed vocabulary size for add-one (Laplace) smoothing of word frequencies.
VOCABULARY = 1_000_000

# Passage bounds are rounded to multiples of this many words, so that nearby seeds map to the same passage.
PASSAGE_STEP = 16


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for seed selection, alignment scoring and contamination thresholds.

    An item's n-gram is rare if its probability under the corpus unigram distribution is at most ``max_chance``.
    Unlike the n-gram's count, this probability barely increases when an item has leaked thousands of times.
    An item's ``least_seeds`` rarest n-grams are always seeds. In both items and documents, an n-gram may skip the word
    before its last, so a seed tolerates one substitution, deletion or insertion.

    An alignment scores ``match`` per matching word, with a ``mismatch`` or ``gap`` penalty for each other word. It is
    contamination if its score is equivalent to matching ``min_share`` of the item and at least ``least_words`` words
    (or all of a shorter item). A score equivalent to ``enough_words`` matching words always qualifies.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    least_seeds: int = 6
    match: int = 2
    mismatch: int = 1
    gap: int = 1
    min_share: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    @property
    def spacings(self) -> list[list[int]]:
        """The word offsets of each seed pattern, relative to its first word."""
        last = self.seed_words - 1
        return [[*range(last), last + skip] for skip in ((0, 1) if last else (0,))]

    def min_score(self, item_length: int) -> float:
        return self.match * min(
            max(self.min_share * item_length, self.least_words),
            self.enough_words,
            item_length,
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings | None = None,
) -> DataFrame:
    """Find the best alignment of each document (``doc_id``, ``text``) with each item (``item_id``, ``text``) in it.

    Returns ``doc_id``, ``item_id``, ``score``, ``similarity`` (the score divided by that of an exact copy) and the
    aligned document span as ``start`` and ``end`` in code points. Only seed hits and documents with hits are
    shuffled, and neither table has to fit in memory.

    Null or empty texts and texts shorter than a seed never match. Rows that share an id, including null, are treated
    as one document or item. Ties are broken by the earliest alignment.
    """
    settings = settings or DecontaminationSettings()
    docs_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    items = Lookup(
        benchmark_df.selectExpr(
            "xxhash64(item_id, text) AS item", "item_id", "text AS item_text"
        ).distinct()
    )
    seeds = Lookup(_find_rare_seeds(items.rows, docs_df, settings))

    candidate_hits_df = materialize(
        _find_seed_hits(
            docs_df, _BloomFilter(seeds.rows.select("seed")), settings.spacings
        )
    )
    hits_df = seeds.attach(candidate_hits_df, ["seed"])
    span = F.struct(
        "item",
        F.expr(
            f"greatest(place - before, 0) DIV {PASSAGE_STEP} * {PASSAGE_STEP} AS first"
        ),
        F.expr(f"((place + after) DIV {PASSAGE_STEP} + 1) * {PASSAGE_STEP} AS last"),
    )
    spans_by_doc = Lookup(
        hits_df.groupBy("doc_id").agg(
            F.to_json(F.sort_array(F.collect_set(span))).alias("stretches")
        )
    )
    candidate_docs_df = spans_by_doc.attach(docs_df, ["doc_id"])
    passages_df = map_to_rows(
        candidate_docs_df,
        _extract_passages,
        "doc_id long, item long, offset long, passage string",
    )

    def align_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            rows = iter_rows([batch.drop_columns("item_text")])
            for row, item_text in zip(
                rows, iter_texts(batch["item_text"]), strict=True
            ):
                if alignment := _match_passage(row["passage"], item_text, settings):
                    score, similarity, start, end = alignment
                    yield row["doc_id"], row["item_id"], score, similarity, row[
                        "offset"
                    ] + start, row["offset"] + end

    schema = f"doc_id long, item_id {dict(items.rows.dtypes)['item_id']}, score double, similarity double, "
    matches_df = map_to_rows(
        items.attach(passages_df, ["item"]),
        align_passages,
        schema + "start long, end long",
    )
    best_match = F.min_by(
        F.struct("score", "similarity", "start", "end"),
        F.struct(-F.col("score"), "start", "similarity"),
    )
    return (
        matches_df.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings | None = None,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_doc_ids(docs_df, find_contamination(docs_df, benchmark_df, settings))


def local_alignment(
    passage: np.ndarray, item: np.ndarray, settings: DecontaminationSettings
) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and its span in the passage. Only one matrix row is held in memory."""

    def find_best_cell(target: np.ndarray, query: np.ndarray) -> tuple[int, int, int]:
        gap_costs = settings.gap * np.arange(len(target) + 1)
        row, best = np.zeros_like(gap_costs), (0, 0, 0)
        for row_index, word in enumerate(query, 1):
            diagonal = row[:-1] + np.where(
                target == word, settings.match, -settings.mismatch
            )
            row[1:] = np.maximum(np.maximum(diagonal, row[1:] - settings.gap), 0)
            # With linear gap costs, horizontal moves reduce to a cumulative maximum.
            row = np.maximum.accumulate(row + gap_costs) - gap_costs
            if row[col_index := int(row.argmax())] > best[0]:
                best = int(row[col_index]), col_index, row_index
        return best

    score, end, item_end = find_best_cell(passage, item)
    _, length, _ = find_best_cell(passage[:end][::-1], item[:item_end][::-1])
    return score, end - length, end


class _BloomFilter:
    """A blocked Bloom filter over a column of hashes, capped at ``BLOOM_FILTER_WORDS`` 64-bit words."""

    def __init__(self, hashes_df: DataFrame):
        hashes_df = hashes_df.toDF("hash")
        size = min(4 << hashes_df.count().bit_length(), BLOOM_FILTER_WORDS)
        word_index = F.pmod("hash", F.lit(size)).alias("word")
        bitmasks = (
            hashes_df.groupBy(word_index)
            .agg(F.bit_or(bloom_bitmask(F.col("hash"))).alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
        self._words = SharedBroadcast(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        words = self._words.get()
        bits = words[hashes.view(np.int64) & (len(words) - 1)]
        candidates = np.flatnonzero(bits != 0)
        for shift in BLOOM_HASH_SHIFTS:
            candidates = candidates[
                bits[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def _find_rare_seeds(
    items_df: DataFrame, docs_df: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return each item's rare n-grams, with how many words an edited copy may extend ``before`` and ``after`` a hit."""
    n = settings.seed_words

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_batches(batch["item_text"]):
                words = TokenizedTexts(texts, str.isalnum)
                for offsets in settings.spacings:
                    valid_starts = np.flatnonzero(words.remaining() > offsets[-1])
                    word_hashes = words.hashes.view(np.int64)[
                        valid_starts[:, None] + offsets
                    ].ravel()
                    yield pa.record_batch(
                        {
                            "item": batch["item"][rows].take(
                                words.owners[valid_starts]
                            ),
                            "seed": words.spaced_ngrams(offsets).view(np.int64)[
                                valid_starts
                            ],
                            "place": words.places[valid_starts],
                            "remaining": words.remaining()[valid_starts],
                            "words": pa.ListArray.from_arrays(
                                np.arange(len(valid_starts) + 1) * n, word_hashes
                            ),
                        }
                    )

    ngrams_df = items_df.mapInArrow(
        extract_ngrams,
        "item long, seed long, place long, remaining long, words array<long>",
    )
    context_sizes = [
        F.expr("2 * max(place) AS before"),
        F.expr("2 * max(remaining) AS after"),
    ]
    ngrams_df = ngrams_df.groupBy("item", "seed", "words").agg(*context_sizes)
    ngram_words_df = materialize(
        ngrams_df.withColumn("word", F.explode("words")).drop("words")
    )
    word_counts = Lookup(
        _count_words(docs_df, _BloomFilter(ngram_words_df.select("word")))
    )
    total_words = (
        word_counts.rows.filter("word IS NULL").agg(F.sum("count")).first()[0] or 0
    )

    word_log_prob = F.log(
        (F.coalesce("count", F.lit(0)) + 1) / (total_words + VOCABULARY)
    )
    by_seed = word_counts.attach(ngram_words_df, ["word"], "left").groupBy(
        "item", "seed", "before", "after"
    )
    ranked_df = by_seed.agg(
        F.round(F.sum(word_log_prob), 6).alias("log_chance")
    ).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("item").orderBy("log_chance", "seed")),
    )
    is_rare = (F.col("log_chance") <= math.log(settings.max_chance)) | (
        F.col("rank") <= settings.least_seeds
    )
    return ranked_df.filter(is_rare).drop("log_chance", "rank")


def _count_words(docs_df: DataFrame, word_filter: _BloomFilter) -> DataFrame:
    """Count each corpus ``word`` that passes the filter. The row with a null ``word`` holds the total of all words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, total_words = [], 0
            for _, texts in text_batches(batch["text"]):
                hashes = TokenizedTexts(texts, str.isalnum).hashes
                counts.append(
                    pa.array(
                        hashes[word_filter.passing(hashes)].view(np.int64)
                    ).value_counts()
                )
                total_words += len(hashes)
            counts.append(pa.array([(None, total_words)], counts[0].type))
            by_word = pa.table(
                pa.concat_arrays(counts).flatten(), ["word", "n"]
            ).group_by("word", use_threads=False)
            yield from by_word.aggregate([("n", "sum")]).select(
                ["word", "n_sum"]
            ).to_batches()

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "word long, n_sum long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n_sum").alias("count"))


def _find_seed_hits(
    docs_df: DataFrame, seed_filter: _BloomFilter, spacings: list[list[int]]
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_batches(batch["text"]):
                words = TokenizedTexts(texts, str.isalnum)
                for ngrams in map(words.spaced_ngrams, spacings):
                    hits = seed_filter.passing(ngrams)
                    doc_ids = batch["doc_id"][rows].take(words.owners[hits])
                    seed_hashes = ngrams[hits].view(np.int64)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "seed": seed_hashes,
                            "place": words.places[hits],
                        }
                    )

    return docs_df.mapInArrow(scan_partition, "doc_id long, seed long, place long")


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Merge each document's overlapping spans per item and extract their text."""
    for batch in batches:
        for row, text in zip(
            iter_rows([batch.drop_columns("text")]),
            iter_texts(batch["text"]),
            strict=True,
        ):
            merged: list[dict] = []
            for span in json.loads(row["stretches"]):
                if (
                    merged
                    and merged[-1]["item"] == span["item"]
                    and span["first"] <= merged[-1]["last"]
                ):
                    merged[-1]["last"] = max(merged[-1]["last"], span["last"])
                else:
                    merged.append(span)
            words = TokenizedTexts([text], str.isalnum)
            word_offsets = np.append(words.starts - words.origins[0], len(text))
            for span in merged:
                start, end = word_offsets.take(
                    [span["first"], span["last"]], mode="clip"
                ).tolist()
                yield row["doc_id"], span["item"], start, text[start:end]


def _match_passage(
    passage: str, item: str, settings: DecontaminationSettings
) -> tuple[float, float, int, int] | None:
    words = TokenizedTexts([passage, item], str.isalnum)
    passage_words, item_words = np.split(words.hashes, [words.counts[0]])
    min_score = settings.min_score(len(item_words))
    if settings.match * np.isin(item_words, passage_words).sum() < min_score:
        return None
    score, start_word, end_word = local_alignment(passage_words, item_words, settings)
    if score < min_score:
        return None
    start, end = (
        int(offset - words.origins[0])
        for offset in (words.starts[start_word], words.ends[end_word - 1])
    )
    return float(score), score / (settings.match * len(item_words)), start, end
