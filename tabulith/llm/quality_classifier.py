"""Text quality classifier: an additive model over surface features, trained on labelled documents.

The features are language-agnostic, document-level statistics. Scores depend only on the text.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tabulith.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from tabulith.llm.arrays import (
    GOLDEN_GAMMA,
    count_values,
    from_binary,
    mix64,
    offsets_to_row_indices,
    row_sums,
    to_lists,
)
from tabulith.llm.batches import map_texts
from tabulith.llm.words import Words, make_byte_mask
from tabulith.runtime import checkpoint_join_keys, create_small_frame, store

MAX_TRAINING_ROWS = 100_000
KEEP_THRESHOLD = 0.7

# Each character class defines one feature: the fraction of a text's bytes that belong to the class.
_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "symbol_share": "#$%&*+<=>@[\\]^_`{}~",
    "separator_share": "|\t",
    "exclamation_share": "!?",
    "full_stop_share": ".",
    "comma_share": ",;:",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_bytes",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_window_share",
    "log_line_words",
    "finished_line_share",
    "repeated_line_share",
)

_BYTE_TO_CLASS = np.select(
    [make_byte_mask(chars) for chars in _CHARACTER_CLASSES.values()], range(1, 8)
).astype(np.uint8)
_WORD_START_BYTES = make_byte_mask(string.ascii_letters) | (np.arange(256) > 127)
_SENTENCE_END_BYTES = make_byte_mask(".!?\"')")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in FEATURES order. Empty texts yield all zeros."""
    data, byte_offsets = from_binary(texts)
    class_ids = _BYTE_TO_CLASS.take(data)
    match_positions = np.flatnonzero(class_ids)
    class_ids, match_offsets = class_ids[match_positions], match_positions.searchsorted(
        byte_offsets
    )
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    features = {
        name: row_sums(class_ids == class_id, match_offsets) / n_bytes
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }

    words = Words(texts)
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.bounds)
    n_words = np.maximum(np.diff(words.bounds), 1)
    _, counts, distinct_offsets = count_values(hashes, words.bounds)
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, offsets_to_row_indices(distinct_offsets), counts)
    word_positions = np.arange(len(hashes)) - words.bounds[row_indices]
    lag1_hashes, lag2_hashes = (
        np.where(word_positions >= lag, np.roll(hashes, lag), 0) for lag in (1, 2)
    )
    trigram_hashes = (lag2_hashes * GOLDEN_GAMMA + lag1_hashes) * GOLDEN_GAMMA + hashes

    word_line_ids = (
        np.flatnonzero(data == ord("\n")).searchsorted(words.starts) + row_indices
    )
    line_starts = np.append(
        np.flatnonzero(np.diff(word_line_ids, prepend=-1)), len(hashes)
    )
    line_offsets = line_starts.searchsorted(words.bounds)
    line_end_bytes = data[words.ends[line_starts[1:] - 1] - 1]
    n_lines = np.maximum(np.diff(line_offsets), 1)

    def count_duplicates(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(offsets) - np.diff(count_values(values, offsets)[2])

    features |= {
        "log_words": np.log(n_words),
        "log_word_bytes": np.log1p(
            row_sums(words.ends - words.starts, words.bounds) / n_words
        ),
        "letterless_word_share": row_sums(
            ~_WORD_START_BYTES[data[words.starts]], words.bounds
        )
        / n_words,
        "distinct_word_share": np.diff(distinct_offsets) / n_words,
        "top_word_share": top_counts / n_words,
        "stutter_share": row_sums(hashes == lag1_hashes, words.bounds) / n_words,
        "repeated_window_share": count_duplicates(trigram_hashes, words.bounds)
        / n_words,
        "log_line_words": np.log(n_words / n_lines),
        "finished_line_share": row_sums(
            _SENTENCE_END_BYTES[line_end_bytes], line_offsets
        )
        / n_lines,
        "repeated_line_share": count_duplicates(
            row_sums(mix64(hashes), line_starts), line_offsets
        )
        / n_lines,
    }
    return np.column_stack([features[name] for name in FEATURES])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model on the documents whose `quality` in `labels` is 0 or 1. Other labels are ignored.

    At most `max_training_rows` documents are sampled, by a hash of `doc_id`. Features are computed on the executors, so
    the text is never collected to the driver. Duplicate ids count once, with their lowest label. If there are no
    labelled documents, the model has zero `training_rows` and scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    valid_labels = store(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first so that the exact top-N merges few rows, regardless of the number of partitions.
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() <= 2 * max_training_rows + 100
    )
    sampled_docs = docs.select("doc_id", "text").join(
        checkpoint_join_keys(candidates.orderBy(sample_key).limit(max_training_rows)),
        "doc_id",
    )

    def featurise(texts: pa.Array) -> pa.Array:
        return to_lists(
            extract_text_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )

    features = map_texts(docs.sparkSession, featurise, "array<double>")
    features_df = sampled_docs.select("doc_id", "label", features.alias("features"))
    sample = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy(), settings)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace the `score` column with the probability of good quality. Null and empty texts are scored too.

    All rows and other columns are preserved, and no shuffle is needed.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, model))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least `threshold`, unchanged. A model with no training rows keeps every row."""
    return (
        docs.filter(_score_column(docs.sparkSession, model) >= threshold)
        if model.training_rows
        else docs
    )


def explain_model(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per model `term`, with the `lowest` and `highest` log odds in its lookup table."""
    names = [" x ".join(FEATURES[idx] for idx in term.features) for term in model.terms]
    terms = [
        (name, term.table.min(), term.table.max())
        for name, term in zip(names, model.terms)
    ]
    return create_small_frame(
        spark, terms, "term string, lowest double, highest double"
    )


def _score_column(spark: SparkSession, model: AdditiveModel) -> Column:
    return map_texts(
        spark,
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )
