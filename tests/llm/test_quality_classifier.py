import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tabulith.llm import queries
from tabulith.llm.additive_model import BoostingSettings, fit_additive_model
from tabulith.llm.quality_classifier import (
    FEATURES,
    explain_model,
    filter_by_quality,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tests.comparing import assert_rows, get_query_plan, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_junk_text,
    make_edge_case_rows,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = (
        (features[:, 1] * features[:, 3] > 0) & (np.abs(features[:, 0]) < 0.8)
    ).astype(int)
    accuracies = []
    for num_pairs in (0, 1):
        model = fit_additive_model(
            features[:4000], labels[:4000], BoostingSettings(pairs=num_pairs)
        )
        accuracies.append(
            ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean()
        )
    assert model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.65 and accuracies[1] > 0.9


def test_features_match_hand_computed_values():
    (row,) = extract_text_features(pa.array(["Go go go go.\n\n#1 x\n#1 x"]))
    actual = dict(zip(FEATURES, row))
    expected = {
        "upper_case_share": 1 / 23,
        "symbol_share": 2 / 23,
        "log_words": np.log(8),
        "letterless_word_share": 2 / 8,
        "distinct_word_share": 4 / 8,
        "top_word_share": 3 / 8,
        "stutter_share": 2 / 8,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_are_independent_of_batch():
    texts = pa.array([*EDGE_CASE_TEXTS, "a a", "a a\n", "a"] * 2)
    unbatched = np.vstack(
        [extract_text_features(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert (
        (extract_text_features(texts) == unbatched).all()
        and np.isfinite(unbatched).all()
        and not unbatched[:2].any()
    )


def test_model_trained_on_capped_sample_filters_low_quality_documents(
    spark, corpus, frame
):
    rng = random.Random(0)
    rows = [
        (
            i,
            (
                generate_prose(rng, rng.randint(2, 30))
                if i % 5
                else generate_junk_text(rng, i // 5)
            ),
        )
        for i in range(700)
    ]
    labels_df = frame(
        LABELS_SCHEMA,
        *[(i, int(i % 5 > 0)) for i in range(500)] * 2,
        (None, 1),
        (501, None),
        (502, 7)
    )
    model = train_quality_model(
        corpus(rows + rows[:9]), labels_df, max_training_rows=300
    )
    assert (
        model.training_rows == 300
        and explain_model(spark, model).count() == len(FEATURES) + 8
    )
    filtered_df = filter_by_quality(corpus(rows[500:]), model)
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(i, "extra") for i in range(500, 700) if i % 5],
    )
    assert get_query_plan(filtered_df).count(") ArrowEvalPython") == 1
    scores = [
        row.score
        for row in score_quality(corpus(make_edge_case_rows()), model).collect()
    ]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )


def test_model_without_training_data_keeps_all_documents(corpus, frame):
    docs_df = corpus([(1, "text"), (2, None)])
    model = train_quality_model(corpus([]), frame(LABELS_SCHEMA, (9, 1)))
    assert_rows(score_quality(docs_df, model).select("score"), [(0.5,), (0.5,)])
    assert (
        filter_by_quality(docs_df, model).count() == 2
        and score_quality(corpus([]), model).isEmpty()
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_data, "labels")
    }
    rows = queries.quality_scores(spark, sample_data).collect()
    assert len(rows) == len(read_table_rows(sample_data, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )
