import math
import random
import re

import pyarrow as pa
import pytest

from tabulith.llm import queries
from tabulith.llm.license_templates import LICENSES, License
from tabulith.llm.licenses import ROWS_PER_BAND, Catalogue, ScanSettings, scan_licenses
from tests.comparing import assert_rows, read_table_rows
from tests.llm.corpus import generate_words, make_edge_case_rows, generate_prose

FILLER = generate_prose(random.Random(0), 40)


def make_shingles(words):
    return list(zip(words, words[1:], words[2:]))


def test_lsh_bands_meet_miss_probability_bound():
    for index in Catalogue().indexes:
        assert (
            1 - index.least_similarity**ROWS_PER_BAND
        ) ** index.bands <= ScanSettings().miss_probability
        assert all(
            template.stretch + index.width // 4 - 1 <= index.width
            for template in index.templates
        )


def test_scan_of_edited_notices_matches_brute_force():
    rng = random.Random(0)
    templates = {
        f"L{size}": [f"w{size}x{n}" for n in range(size)]
        for size in (3, 5, 8, 13, 21, 40, 90)
    }
    catalogue = Catalogue(
        [
            License(name, "permissive", (" ".join(words),))
            for name, words in templates.items()
        ]
    )
    texts, expected = [], []
    for name, original in [*templates.items()] * 60:
        words, template_shingles = list(original), set(make_shingles(original))
        for _ in range(rng.randint(0, 1 + len(words) // 8)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = generate_words(
                rng, rng.choice([0, 1, 1, 5])
            )
        words = (
            generate_words(rng, rng.randrange(70))
            + words
            + generate_words(rng, rng.randrange(3))
        )
        shingles, window_size = make_shingles(words), math.floor(
            1.25 * len(template_shingles)
        )
        overlap = max(
            len(template_shingles.intersection(shingles[i : i + window_size]))
            for i in range(len(words))
        )
        texts.append(" ".join(words))
        expected.append(
            [(name, overlap / len(template_shingles))]
            if 5 * overlap >= 4 * len(template_shingles)
            else []
        )
    scanned = catalogue.scan(pa.array(texts))
    assert [
        [(match["license"], match["containment"]) for match in matches]
        for matches in scanned
    ] == expected
    assert 100 < expected.count([]) < 320


def test_each_template_matches_only_its_own_license():
    cases = [
        (license.name, f"{FILLER} {text.upper()}\n{FILLER}")
        for license in LICENSES
        for text in license.templates
    ]
    scanned = Catalogue().scan(pa.array([text for _, text in cases]))
    assert [[match["license"] for match in matches] for matches in scanned] == [
        [name] for name, _ in cases
    ]


def test_reports_character_offsets_and_strictest_license(corpus):
    text = f"😀 é Under “the MIT license”.\n{FILLER * 100} © All rights reserved."
    row = scan_licenses(corpus([(1, text)])).first()
    assert (row.license, row.category) == ("all-rights-reserved", "proprietary")
    assert {text[match.start : match.end] for match in row.matches} == {
        "the MIT license",
        "All rights reserved",
    }


def test_edge_case_rows_and_scattered_words_have_no_matches(corpus):
    scattered = f"GNU General Public {FILLER} Public License version 3"
    rows = [
        *make_edge_case_rows(),
        (20, "all rights"),
        (21, "reserved"),
        (22, scattered),
    ]
    single_partition_df = corpus(rows).coalesce(1).sortWithinPartitions("doc_id")
    result_df = scan_licenses(single_partition_df).select(
        "doc_id", "license", "matches"
    )
    assert_rows(result_df, [(doc_id, None, []) for doc_id, _ in rows])
    assert scan_licenses(corpus([])).isEmpty()


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="3 words"):
        Catalogue([License("short", "permissive", ("two words",))])


def test_query_detects_notices_in_sample_data(spark, sample_data):
    notices = {
        "MIT Lic": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    notices["All rights"] = "all-rights-reserved"
    expected = [
        (
            row["doc_id"],
            sorted(
                {
                    notices[marker]
                    for marker in re.findall("|".join(notices), row["text"])
                }
            ),
        )
        for row in read_table_rows(sample_data, "documents")
    ]
    result_df = queries.license_findings(spark, sample_data)
    assert_rows(result_df.selectExpr("doc_id", "sort_array(matches.license)"), expected)
