import json
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, raise_error

from tabulith.errors import DataQualityError
from tabulith.llm.queries import WORD_TOKENIZER
from tabulith.llm.token_rollups import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tabulith.llm.tokenizing import TokenCounter, TokenizerFile
from tabulith.runtime import make_unique_name
from tabulith.sources.warehouse import Warehouse
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows

COUNTS_SCHEMA = "tokenizer_version string, source string, lang string, n_docs long, n_tokens long, n_bytes long"


def test_counts_match_tokenizer_output(corpus, any_tokenizer):
    rows = make_edge_case_rows()
    tokenizer = any_tokenizer.load()
    counts_df = count_tokens(
        corpus(rows).withColumns({"source": lit("web"), "lang": lit(None)}),
        any_tokenizer,
    )
    sizes = [
        (doc_id, len(tokenizer.encode(text or "").ids), len((text or "").encode()))
        for doc_id, text in rows
    ]
    assert_rows(
        counts_df,
        [
            (doc_id, any_tokenizer.version, "web", None, 1, *size)
            for doc_id, *size in sizes
        ],
    )


def test_counts_each_document_once_per_tokenizer_version(corpus, byte_tokenizer):
    files = [byte_tokenizer, TokenizerFile.read(WORD_TOKENIZER)]
    rows = make_edge_case_rows()
    docs_df = corpus(rows).withColumns(
        {"source": lit("web"), "lang": lit("en"), "counts": lit("extra")}
    )
    tokenizers = {file.version: file.load() for file in files}
    expected = [
        (doc_id, version, len(tok.encode(text or "")))
        for version, tok in tokenizers.items()
        for doc_id, text in rows
    ]
    assert_rows(
        count_tokens(docs_df, *files, byte_tokenizer).select(
            "doc_id", "tokenizer_version", "n_tokens"
        ),
        expected,
    )
    assert count_tokens(docs_df.limit(0), *files).isEmpty()


def test_texts_are_not_chunked_unless_all_tokenizers_support_it(byte_tokenizer):
    config = json.loads(byte_tokenizer.content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    files = [byte_tokenizer, TokenizerFile("spaced", json.dumps(config))]
    texts = [*EDGE_CASE_TEXTS[1:], "one\ntwo"]
    expected = [list(map(len, file.load().encode_batch(texts))) for file in files]
    assert TokenCounter(files).count(pa.array(texts)).T.tolist() == expected


def test_totals_reflect_inserts_deletes_and_updates(frame, warehouse):
    first = ("v1", "web", "en", 1, 10, 40)
    second = ("v1", "web", None, 1, 5, 20)
    third = ("v1", "books", "en", 1, 7, 30)
    updated = ("v1", None, "de", 1, 8, 30)
    other_version = ("v2", "web", "en", 1, 0, 0)
    rollup = TokenRollup(warehouse)
    assert rollup.rollups().isEmpty() and rollup.commit(
        "nothing", insert_deltas(frame(COUNTS_SCHEMA))
    )
    rollup.commit(
        "load",
        insert_deltas(
            frame(COUNTS_SCHEMA, first, first, first, second, third, other_version)
        ),
    )
    rollup.commit("take-down", delete_deltas(frame(COUNTS_SCHEMA, first)))
    rollup.commit(
        "recount 2024/05",
        update_deltas(frame(COUNTS_SCHEMA, third), frame(COUNTS_SCHEMA, updated)),
    )
    assert_rows(
        rollup.totals(),
        [("v1", "web", "en", 2, 20, 80), second, updated, other_version],
    )

    expected = Counter()
    for version, source, lang, _, n_tokens, _ in (
        first,
        first,
        second,
        updated,
        other_version,
    ):
        for key in zip(
            [source, source, None, None],
            [lang, None] * 2,
            ["source_lang", "source", "lang", "all"],
        ):
            expected[version, *key] += n_tokens
    assert_rows(
        rollup.rollups().drop("n_docs", "n_bytes"),
        [(*key, n_tokens) for key, n_tokens in expected.items()],
    )


def test_batch_commit_is_idempotent(spark, frame, warehouse):
    batch_df = insert_deltas(frame(COUNTS_SCHEMA, ("v1", "web", "en", 1, 10, 40)))
    with pytest.raises(Exception, match="stopped"):
        TokenRollup(warehouse).commit(
            "a", batch_df.withColumn("n_tokens", raise_error("stopped").cast("long"))
        )
    assert [
        TokenRollup(warehouse).commit(batch_id, batch_df) for batch_id in "aab"
    ] == [True, False, True]
    reopened = TokenRollup(
        Warehouse(spark, make_unique_name("reopened"), warehouse.root)
    )
    assert not reopened.commit("a", batch_df)
    assert_rows(reopened.totals(), [("v1", "web", "en", 2, 20, 80)])


def test_deleting_nonexistent_rows_raises_and_leaves_totals_unchanged(frame, warehouse):
    rollup = TokenRollup(warehouse)
    row = ("v1", "web", "en", 1, 10, 40)
    rollup.commit("load", insert_deltas(frame(COUNTS_SCHEMA, row)))
    with pytest.raises(DataQualityError, match="never added"):
        rollup.commit("take-down", delete_deltas(frame(COUNTS_SCHEMA, row, row)))
    assert_rows(rollup.totals(), [row])
    assert (
        rollup.commit("take-down", delete_deltas(frame(COUNTS_SCHEMA, row)))
        and rollup.totals().isEmpty()
    )
