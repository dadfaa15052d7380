"""Tokenizer loading and cached encoding that tokenizes each distinct word once rather than once per occurrence."""

import functools
import hashlib
import itertools
import json
import os
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from tabulith.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    row_sums,
    take_rows,
    to_binary,
)
from tabulith.llm.words import NON_WHITESPACE_BYTES, make_byte_mask

Encoded = tuple[np.ndarray, np.ndarray]

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Tokenizer files are broadcast, so cap their size.
MAX_FILE_BYTES = 64 << 20
MAX_CACHED_PIECES = 690_000
MAX_CACHED_BYTES = 32
PIECES_PER_CALL = 5_000
# `Encoding` objects are large, so use small batches to limit memory usage.
ENCODE_BATCH_SIZE = 200

_LETTERS = make_byte_mask(string.ascii_letters)
# Regex used by word-level vocabularies: keeps contractions, words, digits and punctuation, and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Configs of steps that always split before whitespace or punctuation, and of steps that never look across a split.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "Whitespace"},
)
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` JSON file. Only the driver reads the file."""

    name: str
    content: str

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read `name` from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(
            os.environ[TOKENIZER_DIR_ENV_VAR] if directory is None else directory, name
        )
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is too large to broadcast: the limit is {MAX_FILE_BYTES} bytes."
            )
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a content hash, so any change to the file produces a new version."""
        return f"{self.name}@{hashlib.sha256(self.content.encode()).hexdigest()[:12]}"

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def cut_marks(self) -> str | None:
        """Return the punctuation that, like whitespace, can be split from the preceding word without changing token IDs.

        Returns None if the tokenizer has a step for which splitting is not known to be safe.
        """
        config = json.loads(self.content)
        normalizers = _flatten_steps(config["normalizer"])
        pre_tokenizers = _flatten_steps(config["pre_tokenizer"])
        added_chars = "".join(
            token["content"] + " " * token["rstrip"] for token in config["added_tokens"]
        )

        def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
            return any(
                all(step.get(key) == value for key, value in spec.items())
                for spec in specs
            )

        is_safe = (
            any(matches_any(step, _SPLITTING_STEPS) for step in pre_tokenizers[:1])
            and all(
                matches_any(step, _LOCAL_STEPS)
                for step in normalizers + pre_tokenizers[1:]
            )
            and not any(map(str.isspace, added_chars))
            and not any(token["single_word"] for token in config["added_tokens"])
        )
        return (
            "".join(
                char for char in string.punctuation if char not in f"'_{added_chars}"
            )
            if is_safe
            else None
        )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None or step["type"] != "Sequence":
        return [step] if step else []
    return [
        leaf
        for child in step.get("normalizers", step.get("pretokenizers"))
        for leaf in _flatten_steps(child)
    ]


@functools.cache
def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in (
        character.encode()
        for character in map(chr, range(0x3001))
        if character.isspace()
    ):
        table[space[-2] if len(space) > 1 else slice(None), space[-1]] = True
    return table


def pre_tokenize(texts: pa.Array, marks: str) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace runs and between a letter and any of `marks`. Return the pieces and per-text offsets."""
    data, offsets = from_binary(texts)
    candidates = (
        np.flatnonzero(make_byte_mask(string.whitespace + marks).take(data[2:])) + 2
    )
    prev_bytes = data[candidates - 1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = np.where(
        NON_WHITESPACE_BYTES[data[candidates]],
        _LETTERS[prev_bytes],
        ~_whitespace_suffix_table()[data[candidates - 2], prev_bytes],
    )
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return to_binary(data, split_offsets), np.searchsorted(split_offsets, offsets)


class PieceCache:
    """Encodes each distinct piece in a batch once and caches the token IDs of up to `capacity` short pieces.

    `encode_pieces` returns token IDs and offsets for a list of strings. If `marks` is None, each text is one piece.
    A full cache evicts its newer half, since frequent words tend to be seen first.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Encoded],
        marks: str | None,
        capacity: int = MAX_CACHED_PIECES,
    ):
        self._encode_pieces = encode_pieces
        self._marks = marks
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        distinct, piece_indices, piece_offsets = self.encode_distinct(texts)
        ids, id_offsets = take_rows(*distinct, piece_indices)
        return ids, id_offsets[piece_offsets]

    def encode_distinct(
        self, texts: pa.Array
    ) -> tuple[Encoded, np.ndarray, np.ndarray]:
        """Return the encoded distinct pieces, each piece's dictionary index, and the per-text piece offsets."""
        if self._marks is None:
            pieces = to_binary(*from_binary(texts))
            piece_offsets = np.arange(len(texts) + 1)
        else:
            pieces, piece_offsets = pre_tokenize(texts, self._marks)
        dict_array = pieces.dictionary_encode()
        packed, byte_offsets = from_binary(
            pa.array(self._packed_ids(_as_list(dict_array.dictionary)), pa.binary())
        )
        return (
            (packed.view(np.int32), byte_offsets // 4),
            dict_array.indices.to_numpy(),
            piece_offsets,
        )

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), PIECES_PER_CALL):
            indices = cache_misses[start : start + PIECES_PER_CALL]
            encoded = self._encode_pieces([pieces[index].decode() for index in indices])
            for index, ids in zip(indices, _as_list(to_binary(*encoded))):
                packed_ids[index] = ids
            self._known.update(
                (pieces[i], packed_ids[i])
                for i in indices
                if len(pieces[i]) <= MAX_CACHED_BYTES
            )
            if len(self._known) > self._capacity:
                self._known = dict(
                    itertools.islice(self._known.items(), self._capacity // 2)
                )
        return packed_ids


def _as_list(binary_array: pa.Array) -> list[bytes]:
    return binary_array.to_numpy(zero_copy_only=False).tolist()


class TextEncoder:
    """Produces the same token IDs as the `tokenizers` library without special tokens, truncation or padding.

    Broadcast the encoder so each worker process loads the tokenizer once and reuses its cache across tasks.
    """

    def __init__(self, file: TokenizerFile):
        self._file, self._marks = file, file.cut_marks()

    def encode(self, texts: pa.Array) -> Encoded:
        return self._cache.encode(texts)

    @functools.cached_property
    def _cache(self) -> PieceCache:
        tokenizer = self._file.load()

        def encode_pieces(pieces: list[str]) -> Encoded:
            ids = [encoding.ids for encoding in _iter_encodings(tokenizer, pieces)]
            sizes = np.fromiter(map(len, ids), np.int64)
            return np.fromiter(
                itertools.chain.from_iterable(ids), np.int32
            ), sizes_to_offsets(sizes)

        return PieceCache(encode_pieces, self._marks)


class TokenCounter:
    """Counts the tokens `TextEncoder` would produce for each of several tokenizers. Broadcast it like `TextEncoder`.

    Texts are split once, at boundaries safe for every tokenizer, and a shared cache holds all counts for each piece.
    """

    def __init__(self, files: Sequence[TokenizerFile]):
        marks = [file.cut_marks() for file in files]
        self._files = files
        self._marks = (
            None if None in marks else "".join(set.intersection(*map(set, marks)))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return token counts with one row per text and one column per tokenizer file."""
        (counts, _), piece_indices, offsets = self._cache.encode_distinct(texts)
        counts_by_file = counts.reshape(-1, len(self._files)).T.astype(
            np.int64, order="C"
        )
        return np.column_stack(
            [
                row_sums(file_counts.take(piece_indices), offsets)
                for file_counts in counts_by_file
            ]
        )

    @functools.cached_property
    def _cache(self) -> PieceCache:
        tokenizers = [file.load() for file in self._files]

        def count_tokens(pieces: list[str]) -> Encoded:
            counts = [
                np.fromiter(map(len, _iter_encodings(tokenizer, pieces)), np.int32)
                for tokenizer in tokenizers
            ]
            return np.column_stack(counts).ravel(), np.arange(len(pieces) + 1) * len(
                tokenizers
            )

        return PieceCache(count_tokens, self._marks)


def _iter_encodings(tokenizer: Tokenizer, pieces: list[str]) -> Iterator[Encoding]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for start in range(0, len(pieces), ENCODE_BATCH_SIZE):
        yield from tokenizer.encode_batch_fast(
            pieces[start : start + ENCODE_BATCH_SIZE], add_special_tokens=False
        )
