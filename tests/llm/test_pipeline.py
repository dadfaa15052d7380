import random

import numpy as np
import pytest

import corpus_pipeline
from tabulith.llm.packing import TOKEN_ID_DTYPE
from tabulith.runtime import store
from tabulith.sources.tables import read_table
from tests.llm.corpus import FULL_SCHEMA, generate_junk_text, generate_prose


@pytest.fixture
def write_corpus(frame, tmp_path):
    def write(texts: dict, labels: dict) -> str:
        rows = [
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in texts.items()
        ]
        frame(FULL_SCHEMA, *rows, *rows[:1]).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame("doc_id long, quality int", *labels.items()).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, write_corpus, byte_tokenizer
):
    rng = random.Random(0)
    clean = {doc_id: generate_prose(rng, rng.randint(20, 80)) for doc_id in range(120)}
    junk = {doc_id: generate_junk_text(rng, doc_id) for doc_id in range(200, 240)}
    short = {doc_id: generate_prose(rng, 3) for doc_id in range(300, 310)}
    duplicates = {
        400: clean[1],
        401: f"{clean[2]} One more sentence.",
        402: f"All rights reserved.\n{clean[3]}",
    }
    texts = {
        **clean,
        **junk,
        **short,
        **duplicates,
        4: f"{clean[4]}\nRead more",
        500: None,
        501: "",
    }
    data_dir = write_corpus(
        texts,
        {
            doc_id: int(doc_id not in junk)
            for doc_id in [*clean, *junk, *short]
            if doc_id % 3
        },
    )

    docs_df, doc_ids_by_stage = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, data_dir), name)
        doc_ids_by_stage[name] = sorted(
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        )
        assert docs_df.dtypes == input_df.dtypes
    assert set(doc_ids_by_stage["quality_classifier"]) - {500, 501} == {
        *clean,
        *short,
        *duplicates,
    }
    assert doc_ids_by_stage["quality_rules"] == [
        0,
        *clean,
        *duplicates,
    ] and doc_ids_by_stage["near_dedup"] == list(clean)

    token_ids = {doc_id: [] for doc_id in clean}
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .orderBy("start")
        .collect()
    ):
        token_ids[piece.doc_id] += np.frombuffer(
            piece.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    assert (
        dict(
            zip(
                token_ids,
                byte_tokenizer.load().decode_batch(
                    [ids[:-1] for ids in token_ids.values()]
                ),
            )
        )
        == clean
    )


def test_empty_corpus_produces_empty_output(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus({}, {})).isEmpty()
