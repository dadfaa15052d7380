import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulith.llm.batches import iter_slices
from tabulith.llm.words import Words
from tests.llm.corpus import lower_words

TEXTS = st.lists(
    st.none() | st.text("aB é\n\t\x00\u00a0😀", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regex(texts):
    tokens, offsets = Words(
        pa.array(["cut off", *texts], pa.string())[1:]
    ).with_end_marks()
    actual = [
        [token.decode() for token in tokens[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [[*lower_words(text), ""] for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes, offsets = Words(pa.array(texts, pa.string())).shingles(width)
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        ]
        for words in map(lower_words, texts)
    ]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_slices_do_not_split_texts():
    texts = pa.array(["ab", "cd", "a long one", "", "e"])
    assert [batch.to_pylist() for batch in iter_slices(texts, 4)] == [
        ["ab", "cd"],
        ["a long one"],
        ["", "e"],
    ]
    assert [
        len(batch) for batch in iter_slices(pa.array([""] * 5), 4, bytes_per_row=2)
    ] == [2, 2, 1]
