import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulith.llm import queries
from tabulith.llm.packing import (
    TOKEN_ID_DTYPE,
    PackingLimits,
    assemble_sequences,
    pack_sequences,
    build_instruction_examples,
    pack_examples,
)
from tests.comparing import assert_rows, get_query_plan, read_table_rows
from tests.llm.corpus import make_edge_case_rows, generate_prose

EXAMPLES = st.lists(
    st.tuples(st.integers(0, 40), st.integers(1, 40)), min_size=1, max_size=30
)
LIMITS = st.builds(
    PackingLimits,
    st.integers(1, 32),
    st.integers(1, 5),
    st.integers(1, 32),
    st.none() | st.integers(0, 4),
)


def group_pieces(pieces, key, order_by):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: getattr(piece, order_by)):
        groups[getattr(piece, key)].append(piece)
    return groups


def is_contiguous(pieces, offset_attr):
    return [getattr(p, offset_attr) for p in pieces] == np.cumsum(
        [0] + [p.length for p in pieces[:-1]]
    ).tolist()


@settings(deadline=None)
@given(EXAMPLES, LIMITS)
def test_packs_every_token_once_within_limits(examples, limits):
    prompt_lens, answer_lens = np.array(examples).T
    sequences = list(pack_sequences(prompt_lens + answer_lens, prompt_lens, limits))
    for sequence in sequences:
        usage = np.sum([piece.demand for piece in sequence], axis=0)
        assert (usage <= [limits.tokens, limits.segments, limits.loss_tokens]).all()
    by_example = group_pieces(
        [piece for sequence in sequences for piece in sequence], "example", "start"
    )
    for i, (prompt_len, answer_len) in enumerate(examples):
        pieces = by_example[i]
        assert (
            is_contiguous(pieces, "start") and min(piece.length for piece in pieces) > 0
        )
        assert np.sum([piece.demand for piece in pieces], axis=0)[::2].tolist() == [
            prompt_len + answer_len,
            answer_len,
        ]
        if (
            limits.max_padding is None
            and prompt_len + answer_len <= limits.tokens
            and answer_len <= limits.loss_tokens
        ):
            assert len(pieces) == 1


def test_long_prompts_are_paired_with_long_answers():
    prompt_lens = np.array([10] * 20 + [40] * 20)
    sequences = list(
        pack_sequences(
            np.full(40, 50),
            prompt_lens,
            PackingLimits(tokens=100, segments=4, loss_tokens=50),
        )
    )
    assert [sorted(piece.prompt for piece in sequence) for sequence in sequences] == [
        [10, 40]
    ] * 20


def test_instruction_loss_covers_only_answer_tokens(frame, byte_tokenizer):
    # Synthetic questions and answers.
    rng = random.Random(0)
    tokenizer = byte_tokenizer.load()
    rows = [
        (i, generate_prose(rng, i % 4) or None, generate_prose(rng, rng.randint(1, 2)))
        for i in range(60)
    ]
    examples_df = frame("doc_id long, question string, text string", *rows).coalesce(1)
    pieces_df = pack_examples(
        examples_df,
        byte_tokenizer,
        PackingLimits(256, 4, 96),
        prompt="question",
        end_id=7,
    )
    assert "Exchange" not in get_query_plan(pieces_df)
    actual = []
    for sequence in assemble_sequences(pieces_df, 256, pad_id=300).collect():
        ids = np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE).tolist()
        assert ids[sequence.length :] == (
            [] if sequence.length.bit_count() == 1 else [300] * (256 - sequence.length)
        )
        assert (
            len(sequence.segments) <= 4
            and sum(segment.loss_tokens for segment in sequence.segments) <= 96
        )
        for segment in sequence.segments:
            tokens = ids[segment.offset : segment.offset + segment.length]
            actual.append(
                (
                    segment.doc_id,
                    tokens[: -segment.loss_tokens],
                    tokens[-segment.loss_tokens :],
                )
            )
    expected = [
        (i, tokenizer.encode(prompt or "").ids, [*tokenizer.encode(text).ids, 7])
        for i, prompt, text in rows
    ]
    assert_rows(actual, expected)


def test_packing_edge_case_rows_is_order_independent(corpus, byte_tokenizer):
    rows = make_edge_case_rows()
    tokenizer = byte_tokenizer.load()
    pieces = pack_examples(corpus(rows).coalesce(1), byte_tokenizer).collect()
    assert_rows(pack_examples(corpus(rows[::-1]).coalesce(1), byte_tokenizer), pieces)
    expected = defaultdict(bytes)
    for doc_id, text in rows:
        expected[doc_id] += np.array(
            [*tokenizer.encode(text or "").ids, 0], TOKEN_ID_DTYPE
        ).tobytes()
    by_document = group_pieces(pieces, "doc_id", "start")
    assert {
        doc_id: b"".join(piece.token_ids for piece in group)
        for doc_id, group in by_document.items()
    } == expected
    assert pack_examples(corpus([]), byte_tokenizer).isEmpty()


def test_sequence_ids_are_unique_across_tasks(corpus, byte_tokenizer):
    docs_df = corpus([(doc_id, "a b c") for doc_id in range(30)])
    pieces = (
        pack_examples(docs_df, byte_tokenizer, PackingLimits(8)).coalesce(1).collect()
    )
    assert all(
        is_contiguous(group, "offset")
        for group in group_pieces(pieces, "sequence_id", "offset").values()
    )


def test_query_packs_every_token_with_little_padding(
    spark, corpus_data, byte_tokenizer
):
    pieces = queries.packed_pieces(spark, corpus_data).collect()
    tokenizer = byte_tokenizer.load()
    by_document = group_pieces(pieces, "doc_id", "start")
    by_sequence = group_pieces(pieces, "sequence_id", "offset")
    for row in read_table_rows(corpus_data, "documents"):
        ids, group = (
            np.array([*tokenizer.encode(row["text"] or "").ids, 0], TOKEN_ID_DTYPE),
            by_document[row["doc_id"]],
        )
        assert is_contiguous(group, "start") and sum(
            piece.length for piece in group
        ) == len(ids)
        assert {piece.doc_tokens for piece in group} == {len(ids)}
        assert [p.ids_crc32 for p in group] == [
            zlib.crc32(ids[p.start : p.start + p.length]) for p in group
        ]
    assert all(
        is_contiguous(seq, "offset") and seq[-1].offset + seq[-1].length <= 1024
        for seq in by_sequence.values()
    )
    assert sum(piece.length for piece in pieces) > 0.99 * 1024 * len(by_sequence)


def test_pairs_each_answer_with_previous_turn(frame):
    # Synthetic chat turns.
    turns = [
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "yes"),
        (1, 2, "assistant", None),
        (1, 3, None, "bye"),
    ]
    turns_df = frame(
        "conv_id long, turn long, role string, text string",
        *turns,
        *turns,
        (2, None, None, None)
    )
    assert_rows(
        build_instruction_examples(turns_df), [(1, 1, "hi", "yes"), (1, 2, None, "")]
    )


def test_packed_conversations_approach_all_limits_without_exceeding_them(
    spark, sample_data
):
    pieces = queries.packed_instructions(spark, sample_data).toPandas()
    limits = queries.INSTRUCTION_LIMITS
    usage = pieces.groupby("sequence_id").agg(
        {"length": "sum", "turn": "count", "loss_tokens": "sum"}
    )
    capacity = [limits.tokens, limits.segments, limits.loss_tokens]
    assert (usage.max() / capacity).between(0.98, 1).all() and (
        usage.mean() / capacity
    ).max() > 0.85
    examples = pieces.groupby(["conv_id", "turn"])
    assert examples.length.sum().equals(examples.doc_tokens.max())
