"""Tests for the array helpers against plain Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lowtide.llm.words import Words, iter_text_slices
from tests.llm.corpora import words

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "b", "abcdefgh", "é", "\x00", " ", " ", "\n", "\x0b", "\x1c", " "]
)
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_shingle_hashes_match_iff_words_match(texts, width):
    tokens = Words.between_spaces(pa.array(texts, pa.string()))
    shingles = tokens.hashes().shingles(width)
    pairs = set()
    for row_index, text in enumerate(texts):
        assert [word.decode() for word in tokens[row_index]] == words(text)
        ngrams = list(zip(*(words(text)[offset:] for offset in range(width))))
        pairs.update(zip(ngrams, shingles[row_index].tolist(), strict=True))
        assert shingles.distinct()[row_index].tolist() == sorted(
            set(shingles[row_index].tolist())
        )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_sliding_window_minima_are_computed_per_text(texts, width):
    hashes = Words.between_spaces(pa.array(texts, pa.string())).hashes()
    for row_index in range(len(texts)):
        row_hashes = hashes[row_index].tolist()
        assert hashes.minima(width)[row_index].tolist() == [
            min(row_hashes[i : i + width]) for i in range(len(row_hashes) - width + 1)
        ]


def test_text_slices_preserve_rows_and_limit_batch_size():
    batch = pa.record_batch(
        {"text": [None, "x" * 2_000_000, *["y" * 100_000] * 30, None]}
    )
    slices = list(iter_text_slices([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(slices).to_pydict() == batch.to_pydict()
    assert max(map(len, slices)) <= 7
