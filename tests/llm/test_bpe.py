import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulith.llm import bpe, queries
from tabulith.llm.arrays import sizes_to_offsets, to_lists
from tabulith.llm.tokenizing import PieceCache, TextEncoder, TokenizerFile
from tests.comparing import assert_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows

FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301\u0338'a1.=#é",
        "'s",
        "the",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def codecs(any_tokenizer):
    factories = (
        bpe.BytePairEncoder,
        bpe.BytePairDecoder,
        TextEncoder,
        TokenizerFile.load,
    )
    return [factory(any_tokenizer) for factory in factories]


def changed(tokenizer: TokenizerFile, section: str, **overrides) -> TokenizerFile:
    config = json.loads(tokenizer.content)
    config[section] |= overrides
    return TokenizerFile("changed", json.dumps(config))


def test_segment_tree_root_is_minimum_leaf_after_each_update():
    rng, rows = np.random.default_rng(0), np.arange(5)
    leaves = rng.integers(100, size=(5, 16))
    trees = bpe.SegmentTrees(leaves)
    for positions, values in zip(
        rng.integers(16, size=(200, 5)), rng.integers(100, size=(200, 5))
    ):
        leaves[rows, positions] = values
        trees.update(rows, positions, values)
        assert (trees.roots(rows) == leaves.min(axis=1)).all()


@pytest.mark.parametrize("copies", [1, bpe.MIN_VECTORISED_WORDS])
def test_merges_leftmost_lowest_rank_pair_first(copies):
    merge_table = bpe.MergeTable(np.array([(1, 0, 2), (0, 0, 3), (3, 3, 4), (0, 1, 5)]))
    words = [[0, 0, 0], [0, 1, 0], [0] * 9, [], [1], [1, 1]] * copies
    merged = merge_table.apply(
        np.concatenate(words), sizes_to_offsets(np.array(list(map(len, words))))
    )
    assert (
        to_lists(*merged).to_pylist()
        == [[3, 0], [0, 2], [4, 4, 0], [], [1], [1, 1]] * copies
    )


def test_encoding_matches_reference_across_word_lengths(codecs):
    encoder, _, _, reference = codecs
    rng = random.Random(0)
    words = ["".join(rng.choices("aetsé", k=size % 70)) for size in range(2000)] + [
        "ab" * 20_000
    ]
    assert encoder.encode(pa.array(words)).to_pylist() == [
        encoding.ids for encoding in reference.encode_batch(words)
    ]


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_encoding_and_decoding_match_reference_for_arbitrary_text(codecs, texts):
    encoder, decoder, cached_encoder, reference = codecs
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = encoder.encode(pa.array(texts))
    assert (
        ids.to_pylist()
        == to_lists(*cached_encoder.encode(pa.array(texts))).to_pylist()
        == expected
    )
    assert decoder.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_decoding_matches_reference_for_arbitrary_token_ids(codecs):
    _, decoder, _, reference = codecs
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(rng.choice([256, 60_000])) for _ in range(size % 9)]
        for size in range(500)
    ]
    assert decoder.decode(pa.array(id_lists)).to_pylist() == reference.decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert decoder.decode(pa.array([None, [None, -1, 0]])).to_pylist() == ["", "!"]


def test_full_cache_evicts_infrequent_pieces_first():
    def encode_as_lengths(pieces):
        cache_misses.extend(pieces)
        return np.array(list(map(len, pieces)), np.int32), np.arange(len(pieces) + 1)

    cache_misses = []
    cache = PieceCache(encode_as_lengths, marks=".", capacity=6)
    for i in range(10, 30):
        assert cache.encode(pa.array([f"rare{i} the the."]))[0].tolist() == [6, 4, 4, 1]
    cache.encode(pa.array([f"rare{i}" for i in range(10, 30)]))
    assert cache_misses.count(" the") == 1 and len(cache_misses) > 35


def test_texts_are_not_split_when_tokenizer_adds_prefix_space(byte_tokenizer):
    tokenizer = changed(byte_tokenizer, "pre_tokenizer", add_prefix_space=True)
    texts = [*EDGE_CASE_TEXTS[1:], "one\ntwo"]
    expected = [encoding.ids for encoding in tokenizer.load().encode_batch(texts)]
    assert "." in byte_tokenizer.cut_marks() and tokenizer.cut_marks() is None
    assert (
        to_lists(*TextEncoder(tokenizer).encode(pa.array(texts))).to_pylist()
        == expected
    )
    assert (
        bpe.BytePairEncoder(tokenizer).encode(pa.array(texts)).to_pylist() == expected
    )


def test_rejects_unsupported_merge_options(byte_tokenizer):
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairEncoder(changed(byte_tokenizer, "model", dropout=0.1))


def test_byte_level_round_trip_preserves_edge_case_rows(corpus, byte_tokenizer):
    for rows in (make_edge_case_rows(), []):
        decoded_df = bpe.decode(
            bpe.encode(corpus(rows), byte_tokenizer), byte_tokenizer
        )
        assert_rows(
            decoded_df.select("doc_id", "decoded", "key"),
            [(doc_id, text or "", "extra") for doc_id, text in rows],
        )


def test_invalid_utf8_decodes_to_replacement_character(spark, byte_tokenizer):
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, byte_tokenizer), byte_tokenizer)
        .select("decoded")
        .first()[0]
        == "a\ufffdb"
    )


def test_round_trip_query_digests_match_reference(spark, corpus_data):
    reference = TokenizerFile.read(queries.WORD_TOKENIZER).load()
    expected = []
    for row in read_table_rows(corpus_data, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_rows(queries.encoding_round_trips(spark, corpus_data), expected)
