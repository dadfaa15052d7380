"""Byte-pair encoding (BPE) and decoding of a text column, using a segment tree to select merges.

Each word has a min segment tree whose leaves hold the merge rank and position of its adjacent pairs, so the root is the
leftmost pair with the lowest rank. Each merge updates three leaves, so a word of n symbols takes O(n log n) steps.
Trees of the same size are stored as rows of one array and updated with vectorised operations.
"""

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabulith.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    concat_ranges,
    row_sums,
    to_lists,
)
from tabulith.llm.batches import BATCH_BYTES, make_arrow_udf, map_texts, to_struct_array
from tabulith.llm.tokenizing import Encoded, PieceCache, TokenizerFile

# One vectorised merge step costs about as much as this many single-word steps.
MIN_VECTORISED_WORDS = 16

_POSITION_BITS = 32
_NO_MERGE = np.iinfo(np.int64).max
_NO_SYMBOL = -1
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class SegmentTrees:
    """Min segment trees, one per row. The leaf count must be a power of two. Node i has children 2i and 2i + 1."""

    def __init__(self, leaves: np.ndarray):
        self._width = leaves.shape[1]
        nodes = np.hstack([np.empty_like(leaves), leaves])
        level = self._width
        while level > 1:
            children = nodes[:, level : 2 * level]
            nodes[:, level // 2 : level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level //= 2
        self.nodes = nodes.ravel()

    def roots(self, trees: np.ndarray) -> np.ndarray:
        return self.nodes[trees * 2 * self._width + 1]

    def update(self, trees: np.ndarray, leaves: np.ndarray, values: np.ndarray) -> None:
        """Set one leaf per tree and update its ancestors with the running minimum of the value and path siblings."""
        heights = np.arange(self._width.bit_length())[:, None]
        path = trees * 2 * self._width + ((leaves + self._width) >> heights)
        self.nodes[path] = np.minimum.accumulate(
            np.concatenate([values[None], self.nodes[path[:-1] ^ 1]])
        )


class MergeTable:
    """BPE merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        self._merged = merges[:, 2]
        # For duplicate pairs, keep the last rank.
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges.tolist())
        }
        entries = sorted(
            (left << _POSITION_BITS | right, rank)
            for (left, right), rank in self._rank_of.items()
        )
        self._pairs, self._ranks = np.array([*entries, (_NO_MERGE, 0)]).T.copy()

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> Encoded:
        """Apply merges within each word until no mergeable pair remains."""
        symbols = symbols.astype(np.int64)
        sizes = np.diff(offsets)
        heights = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        for height in np.unique(heights[heights > 0]).tolist():
            words = np.flatnonzero(heights == height)
            positions = concat_ranges(offsets[words], sizes[words])
            # An extra, always empty column acts as the sentinel neighbour for both ends of a word.
            padded = np.full((len(words), (1 << height) + 1), _NO_SYMBOL)
            mask = np.arange(padded.shape[1]) < sizes[words, None]
            padded[mask] = symbols[positions]
            if len(words) >= MIN_VECTORISED_WORDS:
                self._merge_rows(padded)
            else:
                padded = np.array([self._merge_row(row) for row in padded.tolist()])
            symbols[positions] = padded[mask]
        return _compact_symbols(symbols, offsets)

    def _merge_row(self, row: list[int]) -> list[int]:
        """Apply merges to one word. Each merge overwrites the left symbol and sets the right one to `_NO_SYMBOL`."""

        def merge_key(position: int) -> int:
            rank = self._rank_of.get((row[position], row[next_pos[position]]))
            return _NO_MERGE if rank is None else rank << _POSITION_BITS | position

        width = len(row) - 1
        prev_pos = list(range(-1, width))
        next_pos = list(range(1, width + 2))
        tree = SegmentTrees(
            np.array([list(map(merge_key, range(width)))])
        ).nodes.tolist()
        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], 1 << _POSITION_BITS)
            right = next_pos[left]
            row[left], row[right] = int(self._merged[rank]), _NO_SYMBOL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                node = width + position
                tree[node] = merge_key(position)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return row

    def _merge_rows(self, padded: np.ndarray) -> None:
        """Apply merges in place to a batch of words. This is the vectorised version of `_merge_row`."""
        positions = np.arange(padded.shape[1])
        words = np.arange(len(padded))
        prev_pos = np.tile(positions - 1, (len(padded), 1))
        next_pos = np.tile(positions + 1, (len(padded), 1))
        trees = SegmentTrees(
            self._leaves(padded[:, :-1], padded[:, 1:], positions[:-1])
        )
        while len(words := words[trees.roots(words) != _NO_MERGE]):
            rank, left = np.divmod(trees.roots(words), 1 << _POSITION_BITS)
            merged = self._merged[rank]
            right = next_pos[words, left]
            before = prev_pos[words, left]
            after = next_pos[words, right]
            padded[words, left], padded[words, right] = merged, _NO_SYMBOL
            next_pos[words, left], prev_pos[words, after] = after, left
            trees.update(words, right, np.full(len(words), _NO_MERGE))
            trees.update(words, left, self._leaves(merged, padded[words, after], left))
            valid = before >= 0
            trees.update(
                words[valid],
                before[valid],
                self._leaves(padded[words, before], merged, before)[valid],
            )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = left << _POSITION_BITS | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs,
            self._ranks[indices] << _POSITION_BITS | positions,
            _NO_MERGE,
        )


def _compact_symbols(symbols: np.ndarray, offsets: np.ndarray) -> Encoded:
    present = symbols != _NO_SYMBOL
    return symbols[present].astype(np.int32), sizes_to_offsets(
        row_sums(present, offsets)
    )


class BytePairEncoder:
    """BPE encoder that uses a tokenizer file's vocabulary, merges, normaliser and pre-tokenizer."""

    def __init__(self, file: TokenizerFile):
        config = json.loads(file.content)
        tokenizer = file.load()
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            option
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[option] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"{file.name} is not a plain BPE tokenizer: it is {model['type']} with {unsupported}."
            )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._marks = file.cut_marks()
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        vocab = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._inner_ids = _character_ids(vocab, "")
        self._last_ids = _character_ids(vocab, model.get("end_of_word_suffix") or "")

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_lists(*self._cache.encode(texts))

    @functools.cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_pieces, self._marks)

    def _encode_pieces(self, pieces: list[str]) -> Encoded:
        words, word_offsets, added_ids = [], [0], {}
        for piece in pieces:
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append(part[0])
                elif part:
                    words += self._words_of(part)
            word_offsets.append(len(words))
        char_offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[char_offsets[1:] - 1] = self._last_ids.take(
            code_points[char_offsets[1:] - 1], mode="clip"
        )
        symbols[char_offsets[list(added_ids)]] = list(added_ids.values())
        ids, id_offsets = self._merges.apply(*_compact_symbols(symbols, char_offsets))
        return ids, id_offsets[word_offsets]

    def _words_of(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]


def _character_ids(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus `suffix`. The last entry covers all higher code points."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(char_ids, default=0) + 2, _NO_SYMBOL)
    table[list(char_ids)] = list(char_ids.values())
    return table


class BytePairDecoder:
    """BPE decoder that restores bytes for a ByteLevel decoder, or joins tokens with spaces if none is configured."""

    def __init__(self, file: TokenizerFile):
        decoder = json.loads(file.content)["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(
                f"{file.name} has a decoder of the unsupported type {decoder['type']}."
            )
        self._separator = b"" if decoder else b" "
        to_bytes = _token_bytes if decoder else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in file.load().get_vocab().items()
        }
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 2)], pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = from_lists(id_lists, null_value=_NO_SYMBOL)
        in_vocab = (ids >= 0) & self._tokens.is_valid().to_numpy(
            zero_copy_only=False
        ).take(ids, mode="clip")
        tokens = to_lists(
            self._tokens.take(ids[in_vocab]),
            sizes_to_offsets(row_sums(in_vocab, offsets)),
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@functools.cache
def _char_to_byte_map() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible Latin-1 bytes are unchanged; the rest are numbered from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _token_bytes(token: str) -> bytes:
    char_to_byte = _char_to_byte_map()
    return (
        bytes(map(char_to_byte.get, token))
        if set(token) <= char_to_byte.keys()
        else token.encode()
    )


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add or replace `token_ids` by encoding the full `text` column, without adding special tokens.

    Special tokens already in the text are mapped to their ids. Null or empty text produces no ids, and
    out-of-vocabulary characters are skipped. All rows and other columns are preserved, and no shuffle is needed.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(BytePairEncoder(tokenizer))
    ids = map_texts(
        docs.sparkSession,
        lambda texts: encoder.value.encode(texts),
        "array<int>",
        BATCH_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add or replace `decoded` by decoding `token_ids` to text, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = df.sparkSession.sparkContext.broadcast(BytePairDecoder(tokenizer))
    decode_udf = make_arrow_udf(
        df.sparkSession, lambda ids: decoder.value.decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def round_trip(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode and decode in a single pass, so the ids are transferred between the JVM and Python only once."""
    codecs = docs.sparkSession.sparkContext.broadcast(
        (BytePairEncoder(tokenizer), BytePairDecoder(tokenizer))
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codecs.value
        ids = encoder.encode(texts)
        return to_struct_array(ids=ids, text=decoder.decode(ids))

    result = map_texts(
        docs.sparkSession, encode_and_decode, "ids array<int>, text string", BATCH_BYTES
    )
    return docs.withColumn("token_ids", result).withColumns(
        {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.text")}
    )
