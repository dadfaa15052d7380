"""Queries that apply each corpus operator, with production settings, to a full table in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from tabulith.llm import bpe
from tabulith.llm.impact_search import quantise, top_k_by_inner_product
from tabulith.llm.language_model import train_language_model
from tabulith.llm.licenses import scan_licenses
from tabulith.llm.near_duplicates import cluster_near_duplicates
from tabulith.llm.packing import (
    PackingLimits,
    build_instruction_examples,
    pack_examples,
)
from tabulith.llm.quality_classifier import (
    KEEP_THRESHOLD,
    score_quality,
    train_quality_model,
)
from tabulith.llm.quality_rules import LINE_RULES, assess_documents
from tabulith.llm.tokenizing import TokenizerFile
from tabulith.llm.url_filter import Rule, apply_url_rules
from tabulith.runtime import repartition_small_scan
from tabulith.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Plain documents can be split anywhere, so a gap of more than 8 tokens is filled with a prefix of another document.
DOCUMENT_LIMITS = PackingLimits(
    tokens=1024, segments=64, loss_tokens=1024, max_padding=8
)
INSTRUCTION_LIMITS = PackingLimits(tokens=2048, segments=8, loss_tokens=1536)
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50
URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the `doc_id` string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under hidden Markov and unigram models trained on a 90% split."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 10)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, its removed line counts by rule, and whether it is kept."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    removed_line_cols = [f"n_{rule}_lines" for rule in LINE_RULES]
    clean_chars = length("clean_text").cast("long").alias("clean_chars")
    assessed_docs = assess_documents(read_table(spark, data_dir, "documents"))
    return assessed_docs.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        *removed_line_cols,
        "lost_share",
        clean_chars,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by quantised inner product for every 50th `vec_id`, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return top_k_by_inner_product(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBOURS
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence notices and the most restrictive licence among them."""
    scanned_docs = scan_licenses(_read_documents(spark, data_dir))
    return scanned_docs.select(
        "doc_id", "license", "category", size("matches").alias("n_matches"), "matches"
    )


def encoding_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded text."""
    tokenizer = TokenizerFile.read(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(_read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, from a model trained on a 75% split of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= KEEP_THRESHOLD).cast("int")
    scored_docs = score_quality(docs, model)
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position and token id checksum."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER, tokenizer_dir)
    pieces = pack_examples(
        read_table(spark, data_dir, "documents"), tokenizer, DOCUMENT_LIMITS
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def packed_instructions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack prompt-response pairs under token, segment and loss token limits, and return each piece's position."""
    examples = build_instruction_examples(read_table(spark, data_dir, "conversations"))
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER, tokenizer_dir)
    pieces = pack_examples(
        examples,
        tokenizer,
        INSTRUCTION_LIMITS,
        prompt="prompt",
        keys=("conv_id", "turn"),
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, along with the matching rule."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        map(Rule.parse, URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
