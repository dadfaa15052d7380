"""Detect licence notices: MinHash LSH over sliding windows finds candidates, and shingle containment verifies them.

Words are ASCII-lowercased runs of letters and digits, and shingles are word trigrams. A template *matches* when a span
of text, at most `max_stretch` times the template's length, contains `min_containment` of its distinct shingles.

Templates are grouped by window width, a power of two. The stride is a quarter of the width, so any such span lies fully
inside some window. That gives a lower bound on the Jaccard similarity of that window and the template, which determines
how many bands each width needs to keep the false negative probability below `miss_probability`.
"""

import collections
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform
from pyspark.sql.pandas.types import from_arrow_type

from tabulith.llm.arrays import fold, mix64, concat_ranges
from tabulith.llm.batches import map_texts
from tabulith.llm.license_templates import CATEGORIES, LICENSES, License
from tabulith.llm.words import Words

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
# Limit the catalogue's size because it is broadcast.
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARS = 10_000_000

_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_FILTER_BITS = 22
_HASH_BATCH_SIZE = 1 << 20
_MATCH_FIELDS = {
    "license": pa.string(),
    "category": pa.string(),
    "containment": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}


@dataclass(frozen=True)
class ScanSettings:
    min_containment: float = 0.8
    max_stretch: float = 1.25
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.min_containment <= 1 <= self.max_stretch
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Containment and miss probability are shares, and the stretch is at least 1."
            )


class Template(NamedTuple):
    """A template's distinct shingles. A match requires at least `needs` of them in a span of `stretch` shingles."""

    license: License
    shingles: np.ndarray
    needs: int
    stretch: int


class Match(NamedTuple):
    """A span from shingle `first` to `last` (inclusive) that contains `found` distinct template shingles."""

    template: Template
    found: int
    first: int
    last: int


class WindowIndex:
    """An LSH index over the templates that share a window width."""

    def __init__(
        self, width: int, templates: Sequence[Template], miss_probability: float
    ):
        self.width, self.templates = width, templates
        self.least_similarity = min(
            t.needs / (width + len(t.shingles) - t.needs) for t in templates
        )
        band_miss_probability = 1 - min(self.least_similarity**ROWS_PER_BAND, 0.99)
        self.bands = math.ceil(
            math.log(miss_probability) / math.log(band_miss_probability)
        )
        self._least_needs = min(t.needs for t in templates)
        self._multipliers = (
            mix64(np.arange(self.bands * ROWS_PER_BAND, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        keys = np.concatenate([self._band_keys(t.shingles[None])[0] for t in templates])
        order = np.argsort(keys)
        self._keys, self._holders = keys[order], order // self.bands

    def retrieve(
        self, shingles: np.ndarray, offsets: np.ndarray, filter_hits: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (text index, template index) pairs where a window of the text shares a band with the template.

        `filter_hits` holds the positions of shingles that may be in the catalogue. Windows with too few are skipped.
        """
        stride = self.width // 4
        text_ids = np.repeat(offsets.searchsorted(filter_hits, "right") - 1, 4)
        steps = (np.repeat(filter_hits, 4) - offsets[text_ids]) // stride - np.tile(
            np.arange(4), len(filter_hits)
        )
        starts, first_indices = np.unique(
            offsets[text_ids] + np.maximum(steps, 0) * stride, return_index=True
        )
        text_ids = text_ids[first_indices]
        ends = np.minimum(starts + self.width, offsets[text_ids + 1])
        windows = np.flatnonzero(
            filter_hits.searchsorted(ends) - filter_hits.searchsorted(starts)
            >= self._least_needs
        )
        candidates = set()
        batch_size = max(1, _HASH_BATCH_SIZE // len(self._multipliers))
        for batch in np.split(windows, range(batch_size, len(windows), batch_size)):
            positions = np.minimum(
                starts[batch, None] + np.arange(self.width), ends[batch, None] - 1
            )
            keys = self._band_keys(shingles[positions]).ravel()
            bucket_starts = self._keys.searchsorted(keys)
            hits = np.flatnonzero(self._keys.take(bucket_starts, mode="clip") == keys)
            bucket_sizes = (
                self._keys.searchsorted(keys[hits], "right") - bucket_starts[hits]
            )
            hit_text_ids = np.repeat(text_ids[batch[hits // self.bands]], bucket_sizes)
            candidates.update(
                zip(
                    hit_text_ids.tolist(),
                    self._holders[
                        concat_ranges(bucket_starts[hits], bucket_sizes)
                    ].tolist(),
                )
            )
        return candidates

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        signatures = np.full(
            (len(windows), len(self._multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for shingles in windows.astype(np.uint32).T if len(windows) else ():
            np.minimum(
                signatures,
                shingles[:, None] * self._multipliers + self._multipliers[::-1],
                out=signatures,
            )
        return fold(signatures.reshape(len(windows), self.bands, ROWS_PER_BAND))


class Catalogue:
    """Licence templates indexed for scanning."""

    def __init__(
        self,
        licenses: Sequence[License] = LICENSES,
        settings: ScanSettings = ScanSettings(),
    ):
        templates = [
            (license, text) for license in licenses for text in license.templates
        ]
        if (
            len(templates) > MAX_TEMPLATES
            or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS
        ):
            raise ValueError(
                f"A catalogue holds up to {MAX_TEMPLATES} templates of {MAX_TEMPLATE_CHARS} characters."
            )
        self._familiar = np.zeros(1 << _FILTER_BITS, bool)
        by_width = collections.defaultdict(list)
        for license, text in templates:
            words = _split_words(pa.array([text]))
            if len(words.starts) < SHINGLE_WORDS or license.category not in CATEGORIES:
                raise ValueError(
                    f"{license.name} needs a known category, and {SHINGLE_WORDS} words in each template."
                )
            shingles = words.shingles(SHINGLE_WORDS)[0]
            unique_shingles, max_span = np.unique(shingles), math.floor(
                settings.max_stretch * len(shingles)
            )
            min_overlap = math.ceil(
                settings.min_containment * len(unique_shingles) - 1e-9
            )
            width = next(
                4 << power for power in range(64) if max_span <= (3 << power) + 1
            )
            by_width[width].append(
                Template(license, unique_shingles, min_overlap, max_span)
            )
            self._familiar[unique_shingles >> 64 - _FILTER_BITS] = True
        self.indexes = [
            WindowIndex(width, group, settings.miss_probability)
            for width, group in by_width.items()
        ]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the licence matches for each text, best match first."""
        words = _split_words(texts)
        shingles, offsets = words.shingles(SHINGLE_WORDS)
        filter_hits = np.flatnonzero(self._familiar[shingles >> 64 - _FILTER_BITS])
        matches = [[] for _ in range(len(texts))]
        for index in self.indexes:
            for text_id, template_id in sorted(
                index.retrieve(shingles, offsets, filter_hits)
            ):
                match = _find_best_span(
                    shingles[offsets[text_id] : offsets[text_id + 1]],
                    index.templates[template_id],
                )
                if match.found >= match.template.needs:
                    matches[text_id].append(match)
        return [
            [
                _match_to_dict(match, words, text_id)
                for match in _select_best_matches(text_matches)
            ]
            for text_id, text_matches in enumerate(matches)
        ]


def _split_words(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " "), _WORD_BYTES
    )


def _find_best_span(shingles: np.ndarray, template: Template) -> Match:
    """Return the earliest span in the text with the highest number of distinct template shingles."""
    shingle_ids = template.shingles.searchsorted(shingles)
    positions = np.flatnonzero(
        template.shingles.take(shingle_ids, mode="clip") == shingles
    )
    best = Match(template, 0, 0, 0)
    last_seen = collections.OrderedDict()
    for position, shingle_id in zip(
        positions.tolist(), shingle_ids[positions].tolist()
    ):
        last_seen[shingle_id] = position
        last_seen.move_to_end(shingle_id)
        while (start := next(iter(last_seen.values()))) <= position - template.stretch:
            last_seen.popitem(last=False)
        if len(last_seen) > best.found:
            best = Match(template, len(last_seen), start, position)
    return best


def _select_best_matches(matches: list[Match]) -> Iterator[Match]:
    """Yield each licence's best match by found minus missing shingles, skipping any mostly covered by a better one."""
    accepted: list[Match] = []
    for match in sorted(matches, key=lambda m: len(m.template.shingles) - 2 * m.found):
        overlaps = (
            min(match.last, other.last) - max(match.first, other.first) + 1
            for other in accepted
        )
        if all(2 * overlap <= match.last - match.first + 1 for overlap in overlaps):
            if all(
                other.template.license != match.template.license for other in accepted
            ):
                yield match
            accepted.append(match)


def _match_to_dict(match: Match, words: Words, text_id: int) -> dict:
    def to_char_offset(byte_offset: int) -> int:
        return np.count_nonzero(
            words.data[words.text_bounds[text_id] : byte_offset] & 0xC0 != 0x80
        )

    return {
        "license": match.template.license.name,
        "category": match.template.license.category,
        "containment": match.found / len(match.template.shingles),
        "start": to_char_offset(words.starts[words.bounds[text_id] + match.first]),
        "end": to_char_offset(
            words.ends[words.bounds[text_id] + match.last + SHINGLE_WORDS - 1]
        ),
    }


def scan_licenses(docs: DataFrame, catalogue: Catalogue | None = None) -> DataFrame:
    """Add or replace `matches`, plus the `license` and `category` of the most restrictive match (null if none).

    Each match has a `license`, `category`, `containment`, and character offsets `start` and `end` (exclusive). A
    licence is listed at most once per document. If similar licences match the same passage, only the closest is kept.
    Null and empty texts have no matches. All rows and other columns are preserved, and no shuffle is needed.
    """
    broadcast_catalogue = docs.sparkSession.sparkContext.broadcast(
        catalogue or Catalogue()
    )
    matches_type = pa.list_(pa.struct(_MATCH_FIELDS))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_catalogue.value.scan(texts), matches_type)

    scanned = docs.withColumn(
        "matches",
        map_texts(
            docs.sparkSession, scan_batch, from_arrow_type(matches_type).simpleString()
        ),
    )
    ranked_matches = transform(
        "matches",
        lambda match, index: struct(
            array_position(lit(list(CATEGORIES)), match["category"]),
            -index,
            match.alias("match"),
        ),
    )
    most_restrictive = array_max(ranked_matches)["match"]
    return scanned.withColumns(
        {
            "license": most_restrictive["license"],
            "category": most_restrictive["category"],
        }
    )
