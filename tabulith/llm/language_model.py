"""Score documents with a hidden Markov language model trained on the full corpus.

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. A hidden state emits a symbol, and
the symbol emits a token. Frequent tokens get a dedicated symbol. All others are hashed by suffix to shared symbols,
which emit them in proportion to their counts and reserve some probability mass for unseen words. The vocabulary is
therefore never truncated, while the state-dependent parameters have a fixed size. Those parameters are broadcast; the
vocabulary remains a DataFrame and is joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from tabulith.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    row_sums,
    to_binary,
    to_lists,
)
from tabulith.llm.batches import (
    map_texts,
    prepare_session,
    iter_slices,
    to_struct_array,
    sanitize_text,
)
from tabulith.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch
from tabulith.llm.words import Words
from tabulith.operators.joins import join_skewed
from tabulith.runtime import store

SUFFIX_BYTES = 3
# Each slice builds a hash table of the broadcast tokens, so use larger slices than elsewhere to amortize the cost.
SLICE_BYTES = 5 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Up to `own_symbols` tokens that occur at least `min_own_count` times get a dedicated symbol; the rest use the
    `shared_symbols`. Counts for up to `broadcast_tokens` of the most frequent tokens are broadcast and looked up
    map-side, which keeps hot keys out of the vocabulary join.
    """

    states: int = 8
    iterations: int = 5
    own_symbols: int = 8192
    shared_symbols: int = 1024
    min_own_count: int = 5
    broadcast_tokens: int = 200_000
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.states, self.shared_symbols) < 1
            or self.own_symbols + self.shared_symbols > 1 << 16
        ):
            raise ValueError(
                "A model needs a state, a shared symbol, and at most 65,536 symbols in all."
            )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens and their counts, sorted descending. The first `own_symbols` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int
    shared_symbols: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Tokens missing from the lexicon have a count of 0."""
        indices = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        symbols = self.shared_symbols + indices
        is_shared = indices >= self.own_symbols
        symbols[is_shared] = _suffix_symbols(
            tokens.filter(is_shared), self.shared_symbols
        )
        return symbols.astype(SYMBOL_DTYPE), np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds every training `token` with its `count` and suffix symbol (`ending`)."""

    hidden: HiddenMarkovModel
    lexicon: Lexicon
    vocabulary: DataFrame
    symbol_counts: np.ndarray
    distinct_tokens: int
    unseen_share: float

    @property
    def train_tokens(self) -> int:
        return int(self.symbol_counts.sum())

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each input row.

        `score` is the exact log10 probability of the full text. `base_score` is the same under a unigram baseline
        that adds `smoothing` to every count. A null or empty text consists of just the end-of-text token. Duplicate
        rows and rows with a null id are scored like any other; extra columns are ignored.
        """
        partial_scores = store(self._score_in_tasks(docs, smoothing), "scored_texts")
        known_tokens = join_skewed(
            partial_scores.select("row", explode("unlisted").alias("token")),
            self.vocabulary,
            "token",
        )
        normalisers = lit(self._log_normalisers()[: self.lexicon.shared_symbols])
        token_scores = known_tokens.select(
            "row",
            lit(1).alias("n_known"),
            (log10("count") + normalisers[col("ending")]).alias("log_shares"),
            log10(col("count") + smoothing).alias("log_smoothed"),
        )
        totals = (
            token_scores.unionByName(
                partial_scores.drop("unlisted"), allowMissingColumns=True
            )
            .groupBy("row")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("doc_id", "n_tokens", "log_symbols")
                ],
                *[
                    F.sum(name).alias(name)
                    for name in ("n_known", "log_shares", "log_smoothed")
                ],
            )
        )
        n_tokens = col("n_tokens")
        n_unseen = col("n_tokens") - col("n_known")
        smoothed_total = self.train_tokens + smoothing * (self.distinct_tokens + 1)
        base_score = (
            col("log_smoothed")
            + n_unseen * math.log10(smoothing)
            - n_tokens * math.log10(smoothed_total)
        )
        score = (
            col("log_symbols")
            + col("log_shares")
            + n_unseen * math.log10(self.unseen_share)
        )
        perplexity = F.pow(10.0, -score / n_tokens)
        return totals.select(
            "doc_id",
            n_tokens,
            "n_known",
            base_score.alias("base_score"),
            score.alias("score"),
            perplexity.alias("perplexity"),
        )

    def _score_in_tasks(self, docs: DataFrame, smoothing: float) -> DataFrame:
        """Run the forward algorithm, score the broadcast tokens map-side, and list the remaining tokens."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.hidden, self.lexicon, self._log_normalisers())
        )
        # A symbol with no training tokens gives all its probability mass to unseen words, not just `unseen_share`.
        unseen_correction = np.where(
            self.symbol_counts, 0, -math.log10(self.unseen_share)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            hmm, lexicon, normalisers = broadcast_model.value
            tokens, offsets = Words(texts).with_end_marks()
            symbols, counts = lexicon.look_up(tokens)
            in_lexicon = counts > 0
            known_offsets = sizes_to_offsets(row_sums(in_lexicon, offsets))
            return to_struct_array(
                n_tokens=np.diff(offsets),
                n_known=np.diff(known_offsets),
                log_symbols=hmm.log10_likelihoods(symbols, offsets)
                + row_sums(unseen_correction[symbols], offsets),
                log_shares=row_sums(
                    np.log10(counts[in_lexicon]) + normalisers[symbols[in_lexicon]],
                    known_offsets,
                ),
                log_smoothed=row_sums(
                    np.log10(counts[in_lexicon] + smoothing), known_offsets
                ),
                unlisted=to_lists(tokens.filter(~in_lexicon), offsets - known_offsets),
            )

        schema = """n_tokens long, n_known long, log_symbols double, log_shares double, log_smoothed double,
            unlisted array<binary>"""
        scored = docs.select(
            "doc_id",
            map_texts(docs.sparkSession, score_batch, schema, SLICE_BYTES).alias(
                "terms"
            ),
        )
        return scored.select(
            monotonically_increasing_id().alias("row"), "doc_id", "terms.*"
        )

    def _log_normalisers(self) -> np.ndarray:
        """Return, per symbol, the log10 of the factor that converts a token count to P(token | symbol)."""
        is_shared = np.arange(len(self.symbol_counts)) < self.lexicon.shared_symbols
        seen_mass = np.where(is_shared, 1 - self.unseen_share, 1)
        return np.log10(seen_mass / np.maximum(self.symbol_counts, 1))


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Build the vocabulary, then train the HMM with Baum-Welch on the full text of every document.

    Rows are not deduplicated. If the input is empty, all tokens are unseen and all symbols are equally likely.
    """
    spark = docs.sparkSession
    vocabulary = store(_count_tokens(docs, settings.shared_symbols), "vocabulary")
    lexicon = _build_lexicon(vocabulary, settings)
    suffix_stats = vocabulary.groupBy("ending").agg(
        F.sum("count"), count("*"), count_if(col("count") == 1)
    )
    suffix_ids, occurrences, n_distinct, n_singletons = (
        column.to_numpy() for column in suffix_stats.toArrow().columns
    )

    dedicated_counts = lexicon.counts[: lexicon.own_symbols]
    shared_counts = np.zeros(settings.shared_symbols, np.int64)
    shared_counts[suffix_ids] = occurrences
    dedicated_suffix_ids = _suffix_symbols(
        lexicon.tokens[: lexicon.own_symbols], settings.shared_symbols
    )
    np.subtract.at(shared_counts, dedicated_suffix_ids, dedicated_counts)
    symbol_counts = np.concatenate([shared_counts, dedicated_counts])
    # Good-Turing estimate: unseen words have about the same total probability as words seen once.
    unseen_mass = float((n_singletons.sum() + 1) / (shared_counts.sum() + 2))

    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    def encode_batch(texts: pa.Array) -> pa.Array:
        tokens, offsets = Words(texts).with_end_marks()
        return to_binary(broadcast_lexicon.value.look_up(tokens)[0], offsets)

    sequences = store(
        docs.select(
            map_texts(spark, encode_batch, "binary", SLICE_BYTES).alias("symbols")
        ),
        "symbols",
    )
    initial_hmm = HiddenMarkovModel.first_guess(
        symbol_counts, settings.states, settings.seed
    )
    hmm = baum_welch(sequences, initial_hmm, settings.iterations)
    return LanguageModel(
        hmm, lexicon, vocabulary, symbol_counts, int(n_distinct.sum()), unseen_mass
    )


def _count_tokens(docs: DataFrame, shared_symbols: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch["text"], SLICE_BYTES)
        ):
            tokens, counts = Words(texts).with_end_marks()[0].value_counts().flatten()
            yield pa.record_batch(
                {
                    "token": tokens,
                    "ending": _suffix_symbols(tokens, shared_symbols),
                    "count": counts,
                }
            )

    prepare_session(docs.sparkSession)
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "token binary, ending int, count long"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _build_lexicon(vocabulary: DataFrame, settings: ModelSettings) -> Lexicon:
    """Collect the most frequent tokens, using the lowest count cutoff that keeps at most `broadcast_tokens`."""
    histogram = vocabulary.groupBy("count").agg(count("*").alias("tokens"))
    top_counts = (
        histogram.orderBy(desc("count")).limit(settings.broadcast_tokens + 1).toArrow()
    )
    exceeds_limit = (
        np.cumsum(top_counts["tokens"].to_numpy()) > settings.broadcast_tokens
    )
    cutoff = int(top_counts["count"].to_numpy()[exceeds_limit].max(initial=0))
    top_tokens = vocabulary.filter(col("count") > cutoff).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    counts = top_tokens["count"].to_numpy()
    n_dedicated = min(
        settings.own_symbols, int((counts >= settings.min_own_count).sum())
    )
    return Lexicon(
        top_tokens["token"].combine_chunks().cast(pa.binary()),
        counts,
        n_dedicated,
        settings.shared_symbols,
    )


def _suffix_symbols(tokens: pa.Array, shared_symbols: int) -> np.ndarray:
    data, offsets = from_binary(tokens)
    suffixes = np.zeros(len(tokens), np.uint64)
    lengths = np.diff(offsets)
    for suffix_len in range(1, SUFFIX_BYTES + 1):
        indices = np.flatnonzero(lengths >= suffix_len)
        suffixes[indices] = (
            suffixes[indices] << 8 | data[offsets[indices + 1] - suffix_len]
        )
    return (mix64(suffixes) % shared_symbols).astype(np.int32)
