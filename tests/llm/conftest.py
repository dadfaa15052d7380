import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tabulith.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tabulith.llm.tokenizing import TokenizerFile
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, SCHEMA


@pytest.fixture
def corpus(frame):
    """Return a factory that builds a three-partition corpus from (id, text) rows.

    Extra columns are added to expose column name collisions.
    """
    return (
        lambda rows: frame(SCHEMA, *rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


@pytest.fixture(scope="session")
def corpus_data(data_root, tmp_path_factory) -> str:
    """Write the smallest sample tables with edge-case rows appended and return their directory."""
    data_dir = tmp_path_factory.mktemp("corpus")
    urls = [
        None,
        "",
        "net/",
        "x://A.NET",
        "x://a.net:80/",
        "x://org/fr/?a://b.net/",
        "x://\n.example.net/en/\n#",
    ]
    vectors = [
        None,
        [None] * 64,
        [float("nan")] * 64,
        [float("-inf")] * 64,
        [0.0] * 64,
        *[[0.25] * 64] * 8,
    ]
    edge_case_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)
        ],
        "labels": [{"doc_id": 1000, "quality": None}, {"doc_id": 5000, "quality": 1}],
        "pages": [
            {"page_id": page_id, "url": url} for page_id, url in enumerate(urls, 1000)
        ],
        "embeddings": [
            {"vec_id": -50 * i, "embedding": vector}
            for i, vector in enumerate(vectors, 1)
        ],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def byte_tokenizer() -> TokenizerFile:
    return TokenizerFile.read(BYTE_TOKENIZER)


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def any_tokenizer(request) -> TokenizerFile:
    return TokenizerFile.read(request.param)
