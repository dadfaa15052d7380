"""Specifications for the six enrichments: prompts, target columns and provenance tags."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tabulith.functions.json import JsonField
from tabulith.operators.changes import fill_missing, overwrite_all, overwrite_matched


class ProvenanceTag(NamedTuple):
    """Rule that sets `data_source` where the `filled` column is non-null, optionally only for source `replaces`."""

    data_source: str
    filled: str
    replaces: str | None = None


@dataclass(frozen=True)
class Enrichment:
    task: str
    table: str
    instruction: str
    # Maps prompt JSON fields to staged columns. The first entry is the key, which replies echo.
    asks_about: Mapping[str, str]
    # Maps target columns in the staged table to the reply JSON fields that populate them.
    fills: Mapping[str, str]
    write_back: Callable[[DataFrame, DataFrame, str], DataFrame]
    tags: Sequence[ProvenanceTag]
    read_key: Callable[[JsonField], Column] = JsonField.text
    read_value: Callable[[JsonField], Column] = JsonField.text
    value_type: str = "string"

    @property
    def key_member(self) -> str:
        return next(iter(self.asks_about))

    @property
    def key_column(self) -> str:
        return self.asks_about[self.key_member]

    @property
    def status_column(self) -> str:
        return f"{self.task}_status"


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


FILM_NATIONALITY = Enrichment(
    task="film_nationality",
    table="films",
    instruction="Give the nationality of this film's director, as JSON with the members name and nationality. ",
    asks_about={"name": "film_name", "director": "director"},
    fills={"d_nationality": "nationality"},
    write_back=overwrite_matched,
    tags=[ProvenanceTag("kaggle_ai", "d_nationality")],
)

FILM_REVIEW = Enrichment(
    task="film_review",
    table="films",
    instruction="Write a short review of this film, as JSON with the members name and review. ",
    asks_about={"name": "film_name", "rank": "film_rank", "director": "director"},
    fills=_identity_mapping("review"),
    write_back=overwrite_matched,
    tags=[ProvenanceTag("kaggle_ai", "review")],
)

CITY_LIVABILITY = Enrichment(
    task="city_livability",
    table="cities",
    instruction="Say how good this city is to live in, as JSON with the members city_id and livability. ",
    asks_about=_identity_mapping(
        "city_id", "name", "country_code", "district", "population"
    ),
    fills=_identity_mapping("livability"),
    write_back=overwrite_all,
    tags=[ProvenanceTag("bird_ai", "livability")],
    read_key=JsonField.identifier,
    read_value=JsonField.fragment,
)

LIFE_EXPECTANCY = Enrichment(
    task="life_expectancy",
    table="countries",
    instruction="Forecast life expectancy in this country, as JSON with the members country_code, "
    "predicted_life_expectancy_2100 and predicted_life_expectancy_3000. ",
    asks_about=_identity_mapping(
        "country_code", "population", "life_expectancy", "local_name"
    ),
    fills={
        "life_expectancy_2100": "predicted_life_expectancy_2100",
        "life_expectancy_3000": "predicted_life_expectancy_3000",
    },
    write_back=overwrite_all,
    tags=[
        ProvenanceTag("bird_ai", "life_expectancy_2100"),
        ProvenanceTag("bird_ai", "life_expectancy_3000"),
    ],
    read_value=JsonField.number,
    value_type="double",
)

POPULATION = Enrichment(
    task="population",
    table="countries",
    instruction="Forecast this country's population, as JSON with the members country_code, "
    "population_2100 and population_3000. ",
    asks_about=_identity_mapping(
        "country_code", "population", "life_expectancy", "local_name"
    ),
    fills=_identity_mapping("population_2100", "population_3000"),
    write_back=overwrite_all,
    tags=[
        ProvenanceTag("bird_ai", "population_2100"),
        ProvenanceTag("bird_ai", "population_3000"),
    ],
    read_value=JsonField.number,
    value_type="double",
)

LANGUAGE_COUNTRIES = Enrichment(
    task="language_countries",
    table="languages",
    instruction="Say where this language is spoken, as JSON with the members language, country_codes and countries. ",
    asks_about=_identity_mapping(
        "language", "country_codes", "countries", "degree_of_endangerment"
    ),
    fills=_identity_mapping("country_codes", "countries"),
    write_back=fill_missing,
    tags=[
        ProvenanceTag("names_ai", "country_codes", replaces="names"),
        ProvenanceTag("codes_ai", "countries", replaces="codes"),
    ],
)

ENRICHMENTS = (
    FILM_NATIONALITY,
    FILM_REVIEW,
    CITY_LIVABILITY,
    LIFE_EXPECTANCY,
    POPULATION,
    LANGUAGE_COUNTRIES,
)
