"""Pack examples into training sequences under three simultaneous limits, using vector bin packing.

Each example has a demand vector: its tokens, one segment, and its loss tokens (those after the prompt). The dot-product
heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011) fills one sequence at a time. Among the examples
that fit, it selects the one whose demand has the largest weighted dot product with the remaining capacity, which tends
to pair long-prompt examples with long-answer examples.

Each task tokenises and packs its own partition in bounded windows. No shuffle is needed, and the only overhead of
additional partitions is one partially filled sequence per window.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tabulith.llm.arrays import sizes_to_offsets, concat_ranges, to_binary
from tabulith.llm.batches import prepare_session, sanitize_text
from tabulith.llm.tokenizing import TextEncoder, TokenizerFile

TOKEN_ID_DTYPE = np.dtype("<u4")
EXAMPLES_PER_WINDOW = 4096
# Number of low bits in a sequence id that hold the index within the partition. The high bits hold the partition id.
_SEQUENCE_BITS = 33
_PIECE_SCHEMA = """start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long,
    token_ids binary"""


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for a single sequence.

    By default, an example is split only if it cannot fit in an empty sequence. If `max_padding` is set, a sequence with
    more unused tokens than that and no room for any remaining example is filled with a prefix of another example.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    max_padding: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    """A token span of an example beginning at `start`. The first `prompt` tokens are excluded from the loss."""

    example: int
    start: int
    length: int
    prompt: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.length, 1, self.length - self.prompt

    def cut(self, tokens: int, loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split the piece into the longest prefix within the given limits and the remainder."""
        length = min(self.length, tokens, self.prompt + loss_tokens)
        head = Piece(self.example, self.start, length, min(self.prompt, length))
        return head, Piece(
            self.example,
            self.start + length,
            self.length - length,
            self.prompt - head.prompt,
        )


def pack_sequences(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: PackingLimits
) -> Iterator[list[Piece]]:
    """Yield the pieces of each packed sequence. Example lengths must be positive. Ties are broken by input order."""
    pieces = []
    for example_idx, (length, prompt_length) in enumerate(
        zip(lengths.tolist(), prompt_lengths.tolist())
    ):
        remainder = Piece(example_idx, 0, length, prompt_length)
        while remainder.length:
            head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if head.length == limits.tokens:
                yield [head]
            else:
                pieces.append(head)
    if not pieces:
        return

    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand for piece in pieces], float).T.copy()
    # Normalise both vectors by capacity, and weight each dimension by its mean normalised demand.
    weights = demands.mean(axis=1) / capacity**3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        sequence, available = [], capacity.copy()
        while available[0] and available[1] and pending.any():
            scores = (weights * available) @ demands
            fits = pending & (demands[0] <= available[0]) & (demands[2] <= available[2])
            if fits.any():
                best_idx = (scores * fits).argmax()
                piece, pending[best_idx] = pieces[best_idx], False
            elif (
                limits.max_padding is not None
                and available[0] > limits.max_padding
                and available[2]
            ):
                best_idx = (scores * pending).argmax()
                piece, pieces[best_idx] = pieces[best_idx].cut(
                    int(available[0]), int(available[2])
                )
                demands[:, best_idx] = pieces[best_idx].demand
            else:
                break
            sequence.append(piece)
            available -= piece.demand
        yield sequence


def build_instruction_examples(conversations: DataFrame) -> DataFrame:
    """Return one row per assistant turn, with `conv_id`, `turn`, `text` and the previous turn's text as `prompt`.

    The prompt is null if the previous turn is missing or is also an assistant turn. Duplicate turns are resolved by
    keeping the lexicographically greatest text.
    """
    is_assistant = col("role").eqNullSafe("assistant")
    exchanges = conversations.groupBy(
        "conv_id", (col("turn") + (~is_assistant).cast("int")).alias("turn")
    )
    text_aggs = F.max(when(~is_assistant, col("text"))).alias("prompt"), F.max(
        when(is_assistant, sanitize_text())
    ).alias("text")
    return exchanges.agg(*text_aggs).filter(col("text").isNotNull())


def pack_examples(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    limits: PackingLimits = PackingLimits(),
    prompt: str | None = None,
    end_id: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenise and pack every row, returning one row per piece. Each token belongs to exactly one piece.

    An example consists of the token ids of the optional `prompt` column, then those of `text`, then `end_id`. Each
    output row has the source row's `keys`, the piece's `start` and `length` within the example's `doc_tokens`, its
    number of trailing `loss_tokens`, its `sequence_id` and `offset` in that sequence, and its `token_ids` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive. A null text or prompt is
    treated as empty. Every row is a separate example, including duplicates and rows with a null key. Other columns are
    ignored.
    """
    prepare_session(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_counter = itertools.count()
        for batch in batches:
            ids, token_offsets, prompt_lengths = _tokenise(encoder.value, batch, end_id)
            lengths = np.diff(token_offsets)
            for window in np.array_split(
                np.arange(len(batch)), -(-len(batch) // EXAMPLES_PER_WINDOW)
            ):
                placements = [
                    (*piece, sequence_idx, offset)
                    for sequence, sequence_idx in zip(
                        pack_sequences(lengths[window], prompt_lengths[window], limits),
                        sequence_counter,
                    )
                    for piece, offset in zip(
                        sequence,
                        itertools.accumulate((p.length for p in sequence), initial=0),
                    )
                ]
                example_idx, start, length, prompt_length, sequence_idx, offset = (
                    np.array(placements).T
                )
                row_indices = window[example_idx]
                yield pa.record_batch(
                    {
                        **{key: batch[key].take(row_indices) for key in keys},
                        "start": start,
                        "length": length,
                        "loss_tokens": length - prompt_length,
                        "doc_tokens": lengths[row_indices],
                        "sequence_id": (batch["task"][0].as_py() << _SEQUENCE_BITS)
                        + sequence_idx,
                        "offset": offset,
                        "token_ids": to_binary(
                            ids[
                                concat_ranges(
                                    token_offsets[row_indices] + start, length
                                )
                            ],
                            sizes_to_offsets(length),
                        ),
                    }
                )

    examples = docs.select(
        *keys,
        sanitize_text(prompt or lit("")).alias("prompt"),
        sanitize_text().alias("text")
    )
    # Sort for determinism, so that a retried task builds the same sequences.
    sorted_examples = examples.sortWithinPartitions(*examples.columns).withColumn(
        "task", spark_partition_id()
    )
    return sorted_examples.mapInArrow(
        pack_partition,
        StructType([*docs.select(*keys).schema, *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def _tokenise(
    encoder: TextEncoder, batch: pa.RecordBatch, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened token ids, example offsets and prompt lengths for a batch."""
    interleaved_indices = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
    ids, offsets = encoder.encode(
        pa.concat_arrays([batch["prompt"], batch["text"]]).take(interleaved_indices)
    )
    terminated_ids = np.insert(ids, offsets[2::2], end_id).astype(TOKEN_ID_DTYPE)
    return (
        terminated_ids,
        offsets[::2] + np.arange(len(batch) + 1),
        np.diff(offsets)[::2],
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = PackingLimits.tokens, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with its `token_ids` and ordered `segments` for attention and loss masks.

    A sequence is padded to `sequence_length` unless its length is a power of two, which kernels accept unpadded.
    """
    sorted_parts = sort_array(
        collect_list(struct("offset", *pieces.drop("offset", "sequence_id").columns))
    )
    ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_parts.alias("parts"), F.sum("length").alias("length")
    )
    padded_length = (
        when(bit_count("length") == 1, col("length"))
        .otherwise(sequence_length)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "length",
        rpad(
            ids,
            padded_length * TOKEN_ID_DTYPE.itemsize,
            lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("token_ids"),
        transform("parts", lambda part: part.dropFields("token_ids")).alias("segments"),
    )
