"""Input table schemas and a reader for the tables in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "actors": "actor_id bigint, actor_name string, gender string",
    "appearances": """appearance_id bigint, actor_id bigint, role_name string, capacity string,
        is_voice_role boolean, segment_id bigint""",
    "episodes": """episode_id bigint, aired_at string, season_id bigint, episode_order_in_season int,
        season_year int, num_episode_in_season int""",
    "segments": """segment_id bigint, segment_name string, category string, episode_id bigint,
        segment_order_in_episode int""",
    "repo_events": """row_no bigint, repo_id bigint, repo_name string, data_collection_date string,
        event_type string, event_datetime string, contributor_name string, pr_merge_status string""",
    "scored_comments": """comment_id bigint, comment_text string, toxic int, severe_toxic int, obscene int,
        threat int, insult int, identity_hate int, score double, rater_verdict string""",
    "weather_reports": """doc_id string, st string, ts timestamp_ntz, call_letters string, report_type string,
        data_source string, quality_control_process string, elevation int,
        geo struct<coordinates: array<double>>,
        pressure struct<value: double, quality: string>,
        air_temperature struct<value: double, quality: string>,
        dew_point struct<value: double, quality: string>,
        wind struct<speed: struct<rate: double, quality: string>>,
        visibility struct<distance: struct<value: int>>,
        sky_condition struct<ceiling_height: struct<value: int>, cavok: string>,
        wave_measurement struct<waves: struct<period: int>>,
        precipitation struct<discrepancy: string>,
        past_weather array<struct<atmospheric_condition: struct<value: string>, period: struct<value: int>>>,
        present_weather array<struct<condition: string>>,
        sections array<string>""",
    "recipe_graph": """element_id bigint, kind string, node_labels array<string>, rel_type string,
        start_id bigint, end_id bigint, prop_id string, node_name string, description string,
        skill_level string, weather string""",
    "climbs": """climb_id bigint, climb_date date, route string, battery_voltage double, temperature double,
        humidity double, wind_speed double, wind_direction double, solar_radiation double, succeeded int""",
    "hand_tasks": """task_id bigint, task_data struct<img: string>,
        annotations array<struct<result: array<struct<value: struct<
            x: double, y: double, keypointlabels: array<string>>>>>>,
        image_file binary""",
    "film_versions": """film_rank bigint, film_name string, director string, d_nationality string, review string,
        data_source string, load_time timestamp_ntz, effective_time timestamp_ntz,
        discontinue_time timestamp_ntz, status_flag boolean""",
    "model_replies": "reply_id bigint, task string, prompt string, reply string, replied_at timestamp_ntz",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")
