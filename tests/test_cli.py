import pytest

from tabulith import cli
from tabulith.plans.enrichment.specs import ENRICHMENTS
from tabulith.runtime import make_unique_name
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse
from tests.comparing import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on the `input` directory and reads its output as a DataFrame."""

    def run_command(command, *options):
        args = [
            "--root",
            f"{tmp_path}/tables",
            "--namespace",
            make_unique_name("cli"),
            "--output",
            f"{tmp_path}/result",
        ]
        cli.main([command, f"{tmp_path}/input", *args, *options])
        return spark.read.parquet(f"{tmp_path}/result")

    return run_command


def test_query_is_resolved_by_name(spark, sample_data, capsys):
    cli.main(["query", "graph_census", sample_data])
    assert "relationship" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "nothing", sample_data])
    assert "invalid choice: 'nothing'" in capsys.readouterr().err


def test_stream_without_input_files_produces_empty_table(run, tmp_path):
    (tmp_path / "input").mkdir()
    assert run("stream-stations", "--checkpoints", f"{tmp_path}/checkpoints").isEmpty()


def test_enrich_reads_from_staging_namespace(spark, run, frame, sample_data, tmp_path):
    read_table(spark, sample_data, "model_replies").write.parquet(f"{tmp_path}/input")
    key_schemas = {
        "films": "film_name string",
        "cities": "city_id bigint",
        "countries": "country_code string",
        "languages": "language string",
    }
    staging_tables = {
        name: frame(f"{key_schema}, data_source string")
        for name, key_schema in key_schemas.items()
    }
    Warehouse(spark, "cli_staging", f"{tmp_path}/tables/cli_staging").replace_all(
        staging_tables
    )
    report = run("enrich", "--staging", "cli_staging", "--run-id", "first")
    assert_rows(
        report.filter("usable_keys > 0").select("task"),
        [(enrichment.task,) for enrichment in ENRICHMENTS],
    )
