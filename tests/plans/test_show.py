from datetime import datetime

import pytest

from tabulith.errors import DataQualityError
from tabulith.plans.show import queries, sql
from tabulith.plans.show.refresh import refresh_warehouse
from tabulith.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_rows, parametrize_sql_cases


@parametrize_sql_cases(
    {
        queries.show_star_schema: sql.APPEARANCE_FACTS,
        queries.show_actor_product: sql.ACTOR_PRODUCT,
        queries.show_segment_product: sql.SEGMENT_PRODUCT,
        queries.show_top_actors: sql.TOP_ACTORS,
        queries.show_gender_ratio: sql.GENDER_RATIO,
        queries.show_segments_per_episode: sql.SEGMENTS_PER_EPISODE,
        queries.show_keyword_mentions: sql.KEYWORD_MENTIONS,
    }
)
def test_query_matches_sql(spark, rough_data, query, expected):
    assert_matches_sql(query(spark, rough_data), expected, rough_data)


def test_refresh_fails_on_duplicate_key_and_succeeds_after_fix(
    spark, warehouse, tmp_path
):
    csv_exports = {
        "actors": "actor_id,actor_name,gender\n1,Ada,female\n1,Bo,male\n",
        "appearances": "appearance_id,actor_id,role_name,capacity,is_voice_role,segment_id\n1,1,,host,,1\n",
        "episodes": "episode_id,aired_at,season_id,episode_order_in_season,season_year,num_episode_in_season\n"
        "1,,1,,,\n",
        "segments": "segment_id,segment_name,category,episode_id,segment_order_in_episode\n1,,,1,\n",
    }
    for name, content in csv_exports.items():
        (tmp_path / f"{name}.csv").write_text(content)
    staging = Warehouse.scratch(spark, "staging")
    with pytest.raises(DataQualityError, match="actors.actor_id"):
        refresh_warehouse(str(tmp_path), staging, warehouse)
    assert warehouse.tables() == []

    (tmp_path / "actors.csv").write_text("actor_id,actor_name,gender\n1,Ada,female\n")
    row_counts = refresh_warehouse(str(tmp_path), staging, warehouse)
    assert len(warehouse.tables()) == 7
    assert_rows(row_counts, [(table, 1) for table in warehouse.tables()])


def test_reports_match_hand_computed_results(spark, dataset):
    data_dir = dataset(
        actors=[
            (1, "Ada", "female"),
            (2, "Ada", "Female"),
            (3, "Bo", "male"),
            (4, None, "female"),
            (5, "ab", None),
        ],
        episodes=[
            (1, "2001-02-30", 1, 1, 2001),
            (2, "2001-01-05", 1, 2, 2001),
            (3, "2000-01-01 10:00:00", 2),
            (4,),
        ],
        segments=[
            (1, "Grumbolds", "", 1),
            (2, "grumbold", "", 2),
            (3, "Grumbold", "", 2),
            (4, "Grumbold", "", 3),
        ]
        + [(5, "Grumbold", "", 4)],
        appearances=[
            (key, actor, "", capacity, False, segment)
            for key, (actor, capacity, segment) in enumerate(
                [
                    (1, "cast", 1),
                    (1, "cast", 1),
                    (2, "Cast", 2),
                    (3, "host", 1),
                    (5, "host", 2),
                    (4, "cast", 4),
                ]
                + [(3, "host", 5), (9, "cast", 3), (1, "cast", 9)]
            )
        ],
    )
    top_actors = [
        ("all", 1, "Ada", 2),
        ("all", 2, "Bo", 1),
        ("all", 3, "ab", 1),
        ("cast", 1, "Ada", 1),
    ]
    assert_rows(
        queries.show_top_actors(spark, data_dir),
        [*top_actors, ("host", 1, "Bo", 1), ("host", 2, "ab", 1)],
    )
    ratios = [
        ("all", 2001, 2, 1, 2.0),
        ("cast", 2001, 2, 0, 2.0),
        ("host", 2001, 0, 1, 0.0),
    ]
    assert_rows(queries.show_gender_ratio(spark, data_dir), ratios)
    episodes = [
        (3, datetime(2000, 1, 1, 10), 1, 1),
        (2, datetime(2001, 1, 5), 2, 2),
        (1, None, 1, 3),
    ]
    assert_rows(queries.show_segments_per_episode(spark, data_dir), episodes)
    assert_rows(queries.show_keyword_mentions(spark, data_dir), [(2001, 1)])
