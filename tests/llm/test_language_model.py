import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabulith.llm import hmm, queries, sql
from tabulith.llm.arrays import sizes_to_offsets
from tabulith.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch_step
from tabulith.llm.language_model import ModelSettings, train_language_model
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import lower_words, make_edge_case_rows

SEQUENCES = [[2], [0, 1, 3, 1, 0], [3, 3], [1, 0, 2, 2, 1]]
MODEL = HiddenMarkovModel.from_counts(np.random.default_rng(0).random((1 + 3 + 4, 3)))


def to_ragged_array(sequences):
    return np.concatenate(sequences), sizes_to_offsets(
        np.array(list(map(len, sequences)))
    )


def enumerate_state_paths(sequence):
    """Yield every hidden state path and its joint probability with `sequence`."""
    for path in itertools.product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.transition[state_pair] for state_pair in itertools.pairwise(path)
        )
        yield path, MODEL.start[path[0]] * transition_prob * MODEL.emission[
            sequence, path
        ].prod()


def test_forward_algorithm_matches_path_enumeration():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    np.testing.assert_allclose(
        MODEL.log10_likelihoods(*to_ragged_array(SEQUENCES)), expected
    )


def test_distributed_baum_welch_step_matches_path_enumeration(frame):
    counts = np.zeros((8, 3))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for path, prob in enumerate_state_paths(sequence):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (row_indices, path * 2), prob / likelihood)
    df = frame(
        "symbols binary",
        *[(np.array(sequence, SYMBOL_DTYPE).tobytes(),) for sequence in SEQUENCES],
    ).repartition(3)
    updated_model, initial_log_likelihood = baum_welch_step(df, MODEL)
    for actual, expected in zip(
        vars(updated_model).values(),
        vars(HiddenMarkovModel.from_counts(counts)).values(),
    ):
        np.testing.assert_allclose(actual, expected)
    assert initial_log_likelihood == pytest.approx(
        MODEL.log10_likelihoods(*to_ragged_array(SEQUENCES)).sum()
    )
    assert baum_welch_step(df, updated_model)[1] > initial_log_likelihood


def test_chunking_preserves_likelihoods_and_expected_counts(monkeypatch):
    rng = np.random.default_rng(0)
    sequences = to_ragged_array(
        [*SEQUENCES, *(rng.integers(4, size=size) for size in (6, 7, 300))]
    )
    unchunked = MODEL.log10_likelihoods(*sequences), *MODEL.expected_counts(*sequences)
    for name, value in {"LONGEST_UNCUT": 4, "CHUNK": 3, "FORWARD_BYTES": 500}.items():
        monkeypatch.setattr(hmm, name, value)
    for actual, expected in zip(
        (MODEL.log10_likelihoods(*sequences), *MODEL.expected_counts(*sequences)),
        unchunked,
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-12)


@pytest.mark.parametrize("weight", [1e3, 1e15, 1e60])
def test_low_probability_sequences_do_not_underflow(weight):
    """Each state strongly favours self-transitions and its own symbol, but the sequences switch symbol every step."""
    model = HiddenMarkovModel.from_counts(
        weight * np.vstack([np.ones(8), np.eye(8), np.eye(8)])
    )
    sequences = [np.arange(size) % 8 for size in (1, 700, 3000)]

    def score_in_log_space(sequence):
        log_probs = np.log(model.start)
        for symbol in sequence:
            log_probs = np.logaddexp.reduce(
                (log_probs + np.log(model.emission[symbol]))[:, None]
                + np.log(model.transition)
            )
        return np.logaddexp.reduce(log_probs) / np.log(10)

    np.testing.assert_allclose(
        model.log10_likelihoods(*to_ragged_array(sequences)),
        list(map(score_in_log_space, sequences)),
    )
    emission_counts = model.expected_counts(*to_ragged_array(sequences))[0][9:]
    np.testing.assert_allclose(
        emission_counts.sum(axis=1), np.bincount(np.concatenate(sequences))
    )


def test_edge_case_scores_match_reference_forward_pass(corpus, like_a_cluster):
    rows = make_edge_case_rows()
    settings = ModelSettings(
        states=3, iterations=1, own_symbols=5, shared_symbols=64, broadcast_tokens=40
    )
    model = train_language_model(corpus(rows[3:]), settings)
    counts = Counter(
        token for _, text in rows[3:] for token in [*lower_words(text), ""]
    )
    assert 5 <= len(
        model.lexicon.tokens
    ) <= 40 and model.vocabulary.count() == model.distinct_tokens == len(counts)

    def compute_expected_row(doc_id, text):
        tokens = [*lower_words(text), ""]
        state_probs = model.hidden.start
        score = 0.0
        for token, symbol in zip(
            tokens, model.lexicon.look_up(pa.array(tokens).cast(pa.binary()))[0]
        ):
            # A shared symbol with no training tokens assigns all its probability mass to out-of-vocabulary words.
            oov_prob = (model.unseen_share if model.symbol_counts[symbol] else 1) * (
                symbol < settings.shared_symbols
            )
            token_prob = (
                (1 - oov_prob) * counts[token] / model.symbol_counts[symbol]
                if counts[token]
                else oov_prob
            )
            state_probs = state_probs * model.hidden.emission[symbol] * token_prob
            score = score + math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.hidden.transition
        base_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )

    eval_rows = [*rows, (99, "never seen words")]
    assert_rows(
        model.score(corpus(eval_rows)),
        itertools.starmap(compute_expected_row, eval_rows),
    )


def test_hidden_states_capture_word_order_that_unigrams_ignore(corpus):
    rng = random.Random(0)
    topics = [[f"{letter}{number}" for number in range(10)] for letter in "ab"]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 2], k=40)))
        for doc_id in range(100)
    ]
    model = train_language_model(corpus(rows), ModelSettings(states=2, iterations=4))
    grouped_text = " ".join(topics[0] + topics[1])
    mixed_text = " ".join(itertools.chain(*zip(*topics)))
    grouped_row, mixed_row = sorted(
        model.score(corpus([(1, grouped_text), (2, mixed_text)])).collect()
    )
    assert (
        grouped_row.base_score == pytest.approx(mixed_row.base_score)
        and grouped_row.score > mixed_row.score + 5
    )


def test_handles_empty_training_and_scoring_input(corpus):
    model = train_language_model(
        corpus([]), ModelSettings(iterations=1, shared_symbols=10)
    )
    assert_rows(model.score(corpus([(1, "a b")])), [(1, 3, 0, 0.0, -3.0, 10.0)])
    assert model.score(corpus([])).isEmpty()


def test_unigram_baseline_matches_sql_and_hmm_outperforms_it_on_held_out_data(
    spark, corpus_data
):
    scores_df = queries.language_model_scores(spark, corpus_data)
    assert_matches_sql(
        scores_df.drop("score", "perplexity"), sql.UNIGRAM_SCORES, corpus_data
    )
    (gain_per_token,) = (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()
    )
    assert gain_per_token > 0.3
