"""Generate dirty and empty test datasets from the sample tables."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (columns that are never nulled or modified, skewed column whose hot key gets a third of the rows).
TABLES = {
    "actors": (["actor_id"], None),
    "appearances": (["appearance_id"], "actor_id"),
    "episodes": (["episode_id"], None),
    "segments": (["segment_id"], "episode_id"),
    "repo_events": (["event_type", "row_no"], "repo_id"),
    "scored_comments": (["comment_id"], "score"),
    "weather_reports": (["doc_id"], "call_letters"),
    "recipe_graph": (["element_id", "kind"], None),
    "climbs": (["climb_id"], None),
    "hand_tasks": (["task_id"], None),
    "film_versions": (["film_rank", "effective_time", "status_flag"], "film_name"),
    "model_replies": (["reply_id", "task", "prompt"], None),
    "customer": (["c_custkey"], None),
    "orders": (["o_orderkey"], "o_custkey"),
    "part": (["p_partkey"], None),
    "supplier": (["s_suppkey"], None),
    "lineitem": (["l_orderkey"], "l_partkey"),
    "nation": (["n_nationkey", "n_name", "n_regionkey"], None),
}
TABLES_WITH_DUPLICATES = {
    "repo_events",
    "climbs",
    "film_versions",
    "model_replies",
    "lineitem",
}

# Synthetic edge-case values.
EDGE_CASE_TEXTS = [
    "",
    " ",
    '"',
    "a,b",
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "😀",
    " padded ",
    "NULL",
    "#1",
    "ｚ/é",
]
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_TEXTS,
    pa.float64(): [
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        0.0,
        -1.5,
        999.995,
        5000.0,
    ],
    pa.int32(): [-1, 0, 2, 10_000],
    pa.int64(): [-1, 0, 2, 10**12],
    pa.timestamp("us"): [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2022, 3, 13, 2, 30, 0, 1),
    ],
    pa.binary(): [b"", b"BM", b"not an image at all, though long enough to be one"],
}


def _perturb_value(value, data_type: pa.DataType, rng: random.Random):
    draw = rng.random()
    if value is None or draw < 0.015:
        return None
    if pa.types.is_struct(data_type):
        return {
            field.name: _perturb_value(value[field.name], field.type, rng)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return (
            []
            if draw < 0.03
            else [_perturb_value(item, data_type.value_type, rng) for item in value]
        )
    return (
        rng.choice(EDGE_CASE_VALUES.get(data_type, [value])) if draw < 0.035 else value
    )


def write_dirty_dataset(source: Path, target: Path, seed: int = 1) -> None:
    """Copy the tables in random row order, injecting nulls at any nesting level, edge cases, skew and duplicates."""
    rng = random.Random(seed)
    for name, (protected_columns, skew_column) in TABLES.items():
        table = pq.read_table(source / f"{name}.parquet")
        # Deduplicate first and add duplicates after perturbation, so copies of a record stay identical.
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        hot_key = skew_column and next(
            row[skew_column] for row in rows if row[skew_column] is not None
        )
        mutable_fields = [
            (field.name, field.type)
            for field in table.schema
            if field.name not in protected_columns
        ]
        for row in rows:
            if skew_column and rng.random() < 1 / 3:
                row[skew_column] = hot_key
            row.update(
                {
                    column: _perturb_value(row[column], data_type, rng)
                    for column, data_type in mutable_fields
                }
            )
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def write_empty_dataset(source: Path, target: Path) -> None:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
