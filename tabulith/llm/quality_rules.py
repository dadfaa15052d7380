"""Rule-based text cleaning: filter out individual lines, then reject documents that lose too much text.

All rules are row-level built-in expressions, so they need no shuffle and no Python on the executors. Processing a text
of n words takes O(n log n). A word is a run of characters other than ASCII whitespace.
"""

import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline_outer,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tabulith.llm.batches import sanitize_text

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# A line consisting of one of these phrases is treated as a navigation link.
NAVIGATION_LINES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# A short line containing one of these phrases is treated as a boilerplate notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)

# Java's regex whitespace class is ASCII-only by default.
_WORD_PATTERN = r"\S+"
_PLAIN_TEXT_PATTERN = f"[{string.ascii_letters} .,]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = "[|·•›»]"
# Matches anything except letters, digits, whitespace and common sentence punctuation.
_UNUSUAL_PUNCTUATION_PATTERN = r"[^\p{L}\s.,\p{M}\p{N}'’。，、-]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]"""
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality rules.

    A line fails *navigation* if it is one of the `navigation_lines`, or a menu of three or more items averaging under
    `max_menu_item_chars`. It fails *boilerplate* if it duplicates an earlier line, or is at most `max_notice_chars`
    long and contains one of the `boilerplate_phrases`. It fails *punctuation* if no sentence ends in its second half or
    its last `max_trailing_chars`, or if it has at least `min_unusual_marks` unusual punctuation marks and they make up
    more than `max_unusual_share` of the line.

    A document is rejected if failing lines account for more than `max_lost_share` of its non-newline characters, if it
    has fewer than `min_words` words, or if more than `max_repeat_percent` of its words are in repeated trigrams.
    """

    navigation_lines: Sequence[str] = NAVIGATION_LINES
    max_menu_item_chars: int = 25
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_chars: int = 160
    max_trailing_chars: int = 60
    min_unusual_marks: int = 5
    max_unusual_share: float = 0.15
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `doc_id`, text metrics, cleaned text and `kept` flag for each input row.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` describe the original text, and
    `base_failed` flags it as too short or too repetitive. `n_<rule>_lines` counts removed lines by the first rule they
    failed, `lost_share` is the fraction of characters removed, and `clean_text` is the remaining text, including blank
    lines. A null or empty text has zero counts and is not `kept`. Duplicate rows and rows with a null id are evaluated
    like any other. Other columns are ignored.
    """
    return _apply_rules(docs, col("doc_id"), rules)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the passing rows with all their columns, with `text` cleaned and `n_chars` recomputed if present."""
    valid_docs = _apply_rules(docs, struct("*").alias("row"), rules).filter("kept")
    row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return valid_docs.select(row.alias("row")).select("row.*")


def _apply_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    # Emit the fields through a generator so they are evaluated once per row, regardless of predicate pushdown.
    text_df = docs.select(passthrough_col, sanitize_text().alias("text"))
    metrics_df = text_df.select("*", inline_outer(array(_text_metrics(col("text")))))
    cleaned_df = metrics_df.select(
        "*", inline_outer(array(_clean_text(col("text"), rules)))
    ).drop("text")
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return cleaned_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_share),
        }
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlining it into a lambda would re-evaluate it for each element."""
    return transform(array(value), body)[0]


def _count(items: Column) -> Column:
    return array_size(items).cast("long")


def _text_metrics(text: Column) -> Column:
    without_symbols = regexp_replace(text, _SYMBOL_PATTERN, "")
    return _let(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        lambda words: struct(
            _count(words).alias("n_words"),
            F.length(array_join(words, "")).cast("long").alias("word_chars"),
            (octet_length(text) - octet_length(without_symbols))
            .cast("long")
            .alias("n_symbols"),
            when(_count(words) > 3, _count_repeated_words(words))
            .otherwise(0)
            .alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    For fast sorting, each trigram's hash (high bits) and position (low bits) are packed into a long. Only trigrams with
    a duplicate hash are then compared by their text.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(3)]

    def unpack_trigram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"),
            position.alias("place"),
        )

    positions = sequence(lit(0), array_size(words) - 3)
    packed_keys = transform(
        positions,
        lambda position: shiftleft(
            F.hash(*get_trigram(position)).cast("long"), _POSITION_BITS
        )
        + position,
    )
    candidates = _find_duplicates(
        packed_keys, lambda packed_key: shiftright(packed_key, _POSITION_BITS)
    )
    duplicates = _find_duplicates(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    covered_positions = transform(
        duplicates, lambda trigram: sequence(trigram["place"], trigram["place"] + 2)
    )
    return _count(array_distinct(flatten(covered_positions)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. The items' natural ordering must sort by key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, idx: key(item).isin(
                [key(get(sorted_items, idx + offset)) for offset in (-1, 1)]
            ),
        )

    return _let(sort_array(items), filter_adjacent_duplicates)


def _clean_text(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(tagged_line: Column) -> Column:
        line = substring_index(tagged_line, "\n", 1)
        return struct(
            line.alias("line"),
            when(
                ~tagged_line.contains("\n"), _first_failed_rule(tagged_line, rules)
            ).alias("rule"),
        )

    def summarise_results(lines: Column, results: Column) -> Column:
        n_duplicates = _count(lines) - _count(results)
        valid_lines = F.filter(results, lambda result: result["rule"].isNull())["line"]
        line_chars = F.length(text) - _count(lines) + 1
        removed_chars = line_chars - F.length(array_join(valid_lines, ""))

        def count_failures(rule: str) -> Column:
            count = _count(F.filter(results, lambda result: result["rule"] == rule))
            return (count + n_duplicates if rule == "boilerplate" else count).alias(
                f"n_{rule}_lines"
            )

        return struct(
            n_duplicates.alias("n_dup_lines"),
            *map(count_failures, LINE_RULES),
            (removed_chars / greatest(line_chars, lit(1))).alias("lost_share"),
            array_join(valid_lines, "\n").alias("clean_text"),
        )

    def clean_lines(lines: Column) -> Column:
        # Tag blank lines with their index so that deduplication preserves them.
        tagged_lines = transform(
            lines,
            lambda line, idx: when(line.rlike(_WORD_PATTERN), line).otherwise(
                concat_ws("\n", line, idx)
            ),
        )
        return _let(
            transform(array_distinct(tagged_lines), evaluate_line),
            lambda results: summarise_results(lines, results),
        )

    return _let(split(text, "\n"), clean_lines)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them."""

    def evaluate_rules(length: Column, special_chars: Column) -> Column:
        def match_count_exceeds(text: Column, pattern: str, limit: Column) -> Column:
            return regexp_count(text, lit(pattern)) > limit

        max_separators = greatest(lit(2), length / rules.max_menu_item_chars) - 1
        is_menu = match_count_exceeds(
            special_chars, _MENU_SEPARATOR_PATTERN, max_separators
        ) & match_count_exceeds(line, rf"{_MENU_SEPARATOR_PATTERN}\s", max_separators)
        is_short = length <= rules.max_notice_chars
        is_link = is_short & line.rlike(
            rf"(?iuU)^\W*+{_alternation_pattern(rules.navigation_lines)}\W*+$"
        )
        is_notice = is_short & line.rlike(
            f"(?iu){_alternation_pattern(rules.boilerplate_phrases)}"
        )
        suffix = right(
            line, greatest((length / 2).cast("int"), lit(rules.max_trailing_chars))
        )
        max_marks = greatest(
            lit(rules.min_unusual_marks - 1), length * rules.max_unusual_share
        )
        has_bad_punctuation = ~suffix.rlike(
            _SENTENCE_END_PATTERN
        ) | match_count_exceeds(special_chars, _UNUSUAL_PUNCTUATION_PATTERN, max_marks)
        return (
            when(is_menu | is_link, "navigation")
            .when(is_notice, "boilerplate")
            .when(has_bad_punctuation, "punctuation")
        )

    # Strip plain-text characters first so that the more expensive patterns scan only the few that remain.
    line_info = struct(
        F.length(line).alias("length"),
        regexp_replace(line, _PLAIN_TEXT_PATTERN, "").alias("rest"),
    )
    return _let(line_info, lambda info: evaluate_rules(info["length"], info["rest"]))


def _alternation_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"
