from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsieve.llm.tasks import iter_groups
from flowsieve.llm.texts import TokenizedTexts, text_batches


@settings(deadline=None, database=None)
@given(st.lists(st.text("abAB é\n-\x00\U0001d400", max_size=30), max_size=5))
def test_word_and_ngram_hashes_match_iff_tokens_match(texts):
    tokenized = TokenizedTexts(texts, str.isalpha)
    expected_words = [
        [
            "".join(chars).lower()
            for is_word, chars in groupby(text, str.isalpha)
            if is_word
        ]
        for text in texts
    ]
    assert tokenized.counts.tolist() == list(map(len, expected_words))
    for n, hashes in ((1, tokenized.hashes), (3, tokenized.ngrams(3))):
        ngrams = [
            tuple(words[start : start + n])
            for words in expected_words
            for start in range(len(words))
        ]
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


def test_text_batches_preserve_order_without_splitting_texts():
    column = pa.array([b"skipped", b"a" * 500, None, b"\xff", b"b" * 90, b"c"])[1:]
    batches = list(text_batches(column, size=100))
    assert len(batches) > 1 and all(
        len(texts) == rows.stop - rows.start for rows, texts in batches
    )
    assert [text for _, texts in batches for text in texts] == [
        "a" * 500,
        "",
        "�",
        "b" * 90,
        "c",
    ]
    assert list(text_batches(column[:0])) == []


def test_groups_span_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3], [4])
    ]
    assert [group["key"].to_pylist() for group in iter_groups(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
        [4],
    ]
