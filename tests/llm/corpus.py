"""Small test corpora. All text is synthetic."""

import random
import re

SCHEMA = "doc_id bigint, text string"
FULL_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Edge cases covering nulls, whitespace, Unicode, special tokens and long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS\n\n",
    "it's I'll don't 'tis 12345 3.14 $#%",
    "naïve cafe\u0301 ΟΔΟΣ İstanbul straße ǅ ﬁ",
    "no\u00a0break\u2003 em\u2028\nline\u0085 next \x1c\x1f sep\u3000 wide é \u0301mark",
    "😀 👩‍👩‍👧 中文没有空格。 \U0010ffff \ufeff\x00nul",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "count key row size score kept token_ids matches license rule content new member _salt".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_sentences: int = 10) -> str:
    """Generate random eight-word sentences, three per line."""
    sentences = [
        " ".join(generate_words(rng, 8)).capitalize() + "."
        for _ in range(num_sentences)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, num_sentences, 3)
    )


def generate_junk_text(rng: random.Random, variant: int) -> str:
    """Generate low-quality text: symbol noise, a navigation menu, all caps or repeated words."""
    words = generate_words(rng, rng.randint(60, 200))
    return [
        " ".join(word + 3 * rng.choice("#*$%&") for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:8] for _ in range(len(words) // 8)),
    ][variant % 4]


def make_edge_case_rows(long_doc_words: int = 30_000) -> list[tuple]:
    """Return rows for the edge-case texts, plus a very long document, a duplicate row and a row with a null id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(random.Random(0), long_doc_words // 8)]
        )
    )
    return [*rows, rows[4], (None, "no id at all")]
