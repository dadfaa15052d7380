"""Operators that preprocess text corpora for LLM training. The rest of the library does not depend on them.

A corpus is a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, null text is treated as empty,
invalid UTF-8 bytes are replaced with U+FFFD, texts are not truncated or split, and empty input yields an empty result.
"""
