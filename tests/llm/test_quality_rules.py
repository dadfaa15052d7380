import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tabulith.llm import queries, sql
from tabulith.llm.quality_rules import LINE_RULES, assess_documents, clean_documents
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    read_table_rows,
)
from tests.llm.corpus import (
    generate_junk_text,
    make_edge_case_rows,
    generate_prose,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ARTICLE = generate_prose(random.Random(1), 30)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_python_reference(corpus):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "ab\n", "\n", " \n", "#"], k=size))
        for size in range(80)
    ]
    half_repeated = [f"w{i}" for i in range(26)] + ["x"] * 26
    texts += [
        " ".join(half_repeated),
        " ".join([*half_repeated, "x"]),
        "same " * 100_000,
    ]
    rows = [*make_edge_case_rows(100_000), *enumerate(texts, 100)]
    assert_rows(
        assess_documents(corpus(rows)).select(*METRIC_COLUMNS),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_removes_only_matching_lines(corpus):
    # Synthetic web page lines.
    cases = {
        "Home | Shop | Blog | Help.": "navigation",
        "  « Previous Page": "navigation",
        "This site uses cookies.": "boilerplate",
        ARTICLE.split("\n")[0]: "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! $$$ cheap ###.": "punctuation",
        "It starts. " + "and goes on " * 20: "punctuation",
        'She said, "either a | b will do."': None,
        "Call me later. +1 (555) 555-0100": None,
        "这是一个句子。": None,
        "The privacy policy " + "is long and " * 20 + "dull.": None,
        " \t": None,
    }
    rows = [
        (doc_id, f"{ARTICLE}\n\n{line}\n\nThe end.")
        for doc_id, line in enumerate(cases)
    ]
    for row, (line, rule) in zip(
        sorted(assess_documents(corpus(rows)).collect()), cases.items(), strict=True
    ):
        assert [row[f"n_{name}_lines"] for name in LINE_RULES] == [
            name == rule for name in LINE_RULES
        ], line
        assert row.kept and row.clean_text == (
            f"{ARTICLE}\n\n\nThe end." if rule else rows[row.doc_id][1]
        )
        assert row.lost_share == pytest.approx(
            bool(rule) * len(line) / len(rows[row.doc_id][1].replace("\n", ""))
        )


def test_cleaning_preserves_schema_and_drops_documents_with_excessive_text_loss(corpus):
    junk = [
        f"Fine start.\n{generate_junk_text(random.Random(kind), kind)}"
        for kind in range(4)
    ]
    rows = [
        (1, f"Log in\n{ARTICLE}"),
        (2, ARTICLE),
        (2, ARTICLE),
        (None, ARTICLE),
        (3, None),
        *enumerate(junk, 4),
    ]
    docs_df = corpus(rows).withColumn("n_chars", lit(None).cast("long"))
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(doc_id, ARTICLE, len(ARTICLE), "extra") for doc_id in (1, 2, 2, None)]
    assert_rows(cleaned_df.select("doc_id", "text", "n_chars", "kept"), expected)
    assert clean_documents(corpus([])).isEmpty()


def test_plan_has_no_python_udfs_or_shuffles_and_splits_text_once(spark, corpus_data):
    plan = get_query_plan(
        clean_documents(spark.read.parquet(f"{corpus_data}/documents.parquet"))
    )
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("split(") == 1
    )


def test_query_matches_reference_sql_and_agrees_with_labels(spark, corpus_data):
    verdicts_df = queries.quality_rule_verdicts(spark, corpus_data)
    assert_matches_sql(
        verdicts_df.select(*METRIC_COLUMNS), sql.TEXT_MEASURES, corpus_data
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus_data, "labels")
    }
    eligible_rows = verdicts_df.where("n_words >= 50").collect()
    label_matches = [
        row.kept == labels[row.doc_id] for row in eligible_rows if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches) > 50
