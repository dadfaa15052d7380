"""Pipeline that turns raw documents into packed training sequences: classify, clean, deduplicate, pack.

Each stage consumes the full output of the previous stage, which is materialised as Parquet. All stages except the last
preserve the schema of `documents`. Usage: `python corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tabulith.llm.near_duplicates import drop_near_duplicates
from tabulith.llm.packing import pack_examples
from tabulith.llm.quality_classifier import filter_by_quality, train_quality_model
from tabulith.llm.quality_rules import clean_documents
from tabulith.llm.queries import BYTE_TOKENIZER, DOCUMENT_LIMITS
from tabulith.llm.tokenizing import TokenizerFile
from tabulith.runtime import build_session, store
from tabulith.sources.tables import read_table


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the dataset's `labels` table and filter out low-quality documents."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove navigation, boilerplate and garbled lines, and drop documents that fail the quality rules."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, with their ids, into sequences of 1,024 tokens."""
    return pack_examples(docs, TokenizerFile.read(BYTE_TOKENIZER), DOCUMENT_LIMITS)


STAGES = [
    ("quality_classifier", classify),
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks. Empty input yields an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.dataset).write.parquet(arguments.output)
