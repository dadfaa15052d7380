"""Fake models for offline dry runs. Their synthetic replies are only useful for checking that a job works.

Like real models, they receive only the prompt, wrap JSON in code fences, and sometimes fail or return plain text.
"""

import hashlib
import json
from collections.abc import Callable

from tabulith.operators.model_calls import ModelService

_NON_JSON_REPLY = "I am not able to say."


def _make_offline_service(generate_reply: Callable[[str], str]) -> ModelService:
    return ModelService(
        lambda: lambda prompt, **parameters: generate_reply(prompt),
        calls_per_minute=None,
    )


def _parse_prompt_row(prompt: str, required_field: str) -> dict:
    row = json.loads(prompt[prompt.index("{") :])
    if row[required_field] is None:
        raise ValueError(f"The prompt gives no {required_field}.")
    return row


def _wrap_in_code_fence(text: str) -> str:
    return f"```json\n{text}\n```"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _fake_digest_reply(prompt: str) -> str:
    if '"name":null' in prompt:
        raise ValueError("The prompt names nothing to write about.")
    return _digest(prompt)


def _fake_nationality_reply(prompt: str) -> str:
    film = _parse_prompt_row(prompt, "name")
    if film["director"] is None:
        return _NON_JSON_REPLY
    return _wrap_in_code_fence(
        json.dumps({"name": film["name"], "nationality": _digest(film["director"])})
    )


def _fake_review_reply(prompt: str) -> str:
    film = _parse_prompt_row(prompt, "name")
    return _wrap_in_code_fence(
        json.dumps({"name": film["name"], "review": f"Ranked {film['rank']}."})
    )


def _fake_livability_reply(prompt: str) -> str:
    city = _parse_prompt_row(prompt, "district")
    if city["city_id"] % 25 == 0:
        return _NON_JSON_REPLY
    scores = (
        f'{{\n    "safety": 1.50,\n    "people": {json.dumps(city["population"])}\n  }}'
    )
    livability = '"quiet"' if city["city_id"] % 2 else scores
    return _wrap_in_code_fence(
        f'{{\n  "city_id": {city["city_id"]},\n  "livability": {livability}\n}}'
    )


def _fake_forecast_reply(prompt: str) -> str:
    if "life expectancy" in prompt.partition("{")[0]:
        years = float(_parse_prompt_row(prompt, "life_expectancy")["life_expectancy"])
        forecast = {
            "predicted_life_expectancy_2100": years + 10,
            "predicted_life_expectancy_3000": str(years + 50),
        }
    else:
        population = float(_parse_prompt_row(prompt, "population")["population"])
        forecast = {
            "population_2100": 2 * population,
            "population_3000": "unknown" if population < 1e6 else population / 2,
        }
    return _wrap_in_code_fence(json.dumps(forecast))


def _fake_language_countries_reply(prompt: str) -> str:
    language = _parse_prompt_row(prompt, "degree_of_endangerment")["language"]
    digest = _digest(language)
    return _wrap_in_code_fence(
        json.dumps(
            {"language": language, "country_codes": digest[:3], "countries": digest}
        )
    )


# Returns the prompt's SHA-256 digest, so the exact prompt text can be verified.
DIGEST_MODEL = _make_offline_service(_fake_digest_reply)
NATIONALITY_MODEL = _make_offline_service(_fake_nationality_reply)
REVIEW_MODEL = _make_offline_service(_fake_review_reply)
LIVABILITY_MODEL = _make_offline_service(_fake_livability_reply)
FORECAST_MODEL = _make_offline_service(_fake_forecast_reply)
LANGUAGE_MODEL = _make_offline_service(_fake_language_countries_reply)
