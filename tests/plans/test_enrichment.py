import hashlib
import json

import pytest

from tabulith.operators.model_calls import ModelService
from tabulith.plans.enrichment import queries, specs, sql, stand_ins
from tabulith.plans.enrichment.generation import enrich_table, review_films
from tabulith.plans.enrichment.jobs import run_enrichments
from tabulith.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows, parametrize_sql_cases

LOG_SCHEMA = "reply_id bigint, task string, reply string"


@parametrize_sql_cases(
    {
        queries.film_reply_generation: sql.OFFLINE_FILM_REPLIES,
        queries.film_nationality_enrichment: sql.FILMS_PER_NATIONALITY,
        queries.film_review_enrichment: sql.REVIEWED_FILMS,
        queries.film_nationality_from_prompts: sql.OFFLINE_FILM_NATIONALITIES,
        queries.film_review_from_prompts: sql.OFFLINE_FILM_REVIEWS,
        queries.film_history_merge: sql.MERGED_FILM_HISTORY,
        queries.reply_echo_audit: sql.ECHO_AUDIT,
    }
)
def test_query_matches_reference_sql(spark, rough_data, query, expected):
    assert_matches_sql(query(spark, rough_data), expected, rough_data)


@pytest.fixture
def staging(spark):
    return Warehouse.scratch(spark, "staging")


def test_resumed_enrichment_does_not_repeat_model_calls(
    frame, staging, warehouse, tmp_path
):
    def fake_model(prompt, temperature, max_output_tokens, top_p, top_k):
        assert (temperature, max_output_tokens, top_p, top_k) == (0, 8192, 0, 1)
        return f"```json\n{json.dumps({'language': 'wrong echo', 'country_codes': 'XX', 'countries': 'Nowhere'})}\n```"

    def raise_connection_error():
        raise ConnectionError

    schema = "language string, country_codes string, countries string, degree_of_endangerment int, data_source string"
    staging.replace(
        "languages",
        frame(
            schema, ("a", None, "Home", None, "names"), ("b", "HM", None, None, "codes")
        ),
    )
    expected = [
        ("a", "XX", "Home", None, "names_ai", "ok"),
        ("b", "HM", "Nowhere", None, "codes_ai", "ok"),
    ]
    for service in (
        ModelService(lambda: fake_model, workers=1),
        ModelService(raise_connection_error),
    ):
        assert_rows(
            enrich_table(
                staging, [specs.LANGUAGE_COUNTRIES], service, str(tmp_path), warehouse
            ),
            expected,
        )


def test_films_with_duplicate_names_get_their_own_replies(
    frame, staging, warehouse, tmp_path
):
    films = [
        ("Twins", "x"),
        ("Twins", "x"),
        ("Twins", "y"),
        ("Twins", None),
        (None, "x"),
    ]
    schema = (
        "film_name string, director string, d_nationality string, data_source string"
    )
    pilot_rows = [(f"A{n}", None, None, "old") for n in range(10)]
    staging.replace(
        "films", frame(schema, *[(*film, "kept", "old") for film in films], *pilot_rows)
    )
    enriched_df = enrich_table(
        staging,
        [specs.FILM_NATIONALITY],
        stand_ins.NATIONALITY_MODEL,
        str(tmp_path),
        warehouse,
    )
    x_digest, y_digest = (
        hashlib.sha256(director).hexdigest() for director in (b"x", b"y")
    )
    actual_df = enriched_df.filter("data_source = 'kaggle_ai'").select(
        "d_nationality", "film_nationality_status"
    )
    assert_rows(
        actual_df,
        [
            (x_digest, "ok"),
            (x_digest, "ok"),
            (y_digest, "ok"),
            ("kept", "invalid"),
            ("kept", "error"),
        ],
    )
    assert_rows(
        warehouse.read("film_nationality_pilot").select("film_name"),
        [row[:1] for row in pilot_rows],
    )
    assert [
        warehouse.read(f"film_nationality_{name}").count()
        for name in ("failures", "quarantine")
    ] == [1, 11]


def test_stale_columns_are_replaced_by_numeric_forecasts(
    frame, staging, warehouse, tmp_path
):
    schema = """country_code string, local_name string, population double, life_expectancy double, data_source string,
        population_2100 string"""
    countries = [
        ("A", None, 10.0, 70.5, "bird", "stale"),
        ("B", None, None, None, "bird", "stale"),
    ]
    staging.replace("countries", frame(schema, *countries))
    tasks = [specs.LIFE_EXPECTANCY, specs.POPULATION]
    enriched_df = enrich_table(
        staging, tasks, stand_ins.FORECAST_MODEL, str(tmp_path), warehouse
    )
    forecasts_df = enriched_df.select(*tasks[0].fills, *tasks[1].fills, "data_source")
    assert_rows(
        forecasts_df,
        [(80.5, 120.5, 20.0, None, "bird_ai"), (None, None, None, None, "bird")],
    )
    assert dict(staging.read("countries").dtypes)["population_2100"] == "double"


def test_pilot_run_selects_top_ranked_films(frame, warehouse, tmp_path):
    films_df = frame(
        "film_rank bigint, film_name string, director string",
        *[(20 - n, "x", None) for n in range(20)],
    )
    assert (
        review_films(films_df, stand_ins.DIGEST_MODEL, str(tmp_path), warehouse).count()
        == 20
    )
    assert_rows(
        warehouse.read("pilot_replies").select("film_rank"),
        [(rank,) for rank in range(1, 11)],
    )


def test_failures_are_isolated_and_restart_retries_only_failed_steps(
    spark, frame, warehouse
):
    # These model replies are synthetic test data.
    reply_log_df = frame(
        LOG_SCHEMA,
        (1, "city_livability", '{"city_id": 1, "livability": {"z": 1, "a": 2}}'),
        (2, "city_livability", '{"city_id": 2, "livability": 5}'),
        (3, "city_livability", '{"city_id": "02", "livability": 6}'),
        (4, "city_livability", "No idea."),
        (5, "city_livability", "{}"),
        (
            6,
            "population",
            '{"country_code": "AA", "population_2100": "7", "population_3000": "lots"}',
        ),
        (
            7,
            "life_expectancy",
            '{"country_code": "AA", "predicted_life_expectancy_3000": 99.5}',
        ),
    )
    steps = [specs.CITY_LIVABILITY, specs.LIFE_EXPECTANCY, specs.POPULATION]
    staging = Warehouse.scratch(spark, "staging")
    cities_df = frame(
        "city_id bigint, livability string, data_source string",
        (1, "?", "x"),
        (2, "?", "x"),
    )
    staging.replace("cities", cities_df)
    with pytest.raises(ExceptionGroup, match="2 of 3"):
        run_enrichments(reply_log_df, staging, warehouse, "nightly", steps)
    assert_rows(
        warehouse.read("cities"), [(1, '{"z":1,"a":2}', "bird_ai"), (2, None, "x")]
    )
    quarantine_df = warehouse.read("city_livability_quarantine").select(
        "reply_id", "reason"
    )
    assert_rows(
        quarantine_df,
        [(2, "ambiguous"), (3, "ambiguous"), (4, "invalid"), (5, "no_key")],
    )

    city_files = warehouse.read("cities").inputFiles()
    staging.replace(
        "countries", frame("country_code string, data_source string", ("AA", "x"))
    )
    assert (
        run_enrichments(reply_log_df, staging, warehouse, "nightly", steps).count() == 3
    )
    assert warehouse.read("cities").inputFiles() == city_files
    assert_rows(warehouse.read("countries"), [("AA", "bird_ai", None, 99.5, 7.0, None)])
