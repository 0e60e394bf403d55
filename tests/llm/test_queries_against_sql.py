"""Check corpus queries that have a SQL equivalent against the results from DuckDB."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, random_text
from tradelake.llm import queries, sql

KEYS = {
    "documents": "doc_id",
    "benchmark": "item_id",
    "pages": "page_id",
    "embeddings": "vec_id",
}
STATEMENTS = {
    queries.url_verdicts: sql.URL_VERDICTS_SQL,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_embeddings: sql.NEAR_DUPLICATE_EMBEDDINGS_SQL,
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    # All texts, URLs and vectors below are synthetic.
    benchmark_items = [
        random_text(1, 30),
        random_text(1, 20),
        "two WORDS",
        None,
        "",
        *(random_text(2, 14) for _ in range(8)),
    ]
    vectors = [
        *np.random.default_rng(0).normal(size=(90, 3)).tolist(),
        None,
        [0.0] * 3,
        [1.0, None, 0.0],
    ]
    vectors += [[math.nan] * 3, [1.0], [2.0], [3.0], [4.0]]
    hosts = ["com", "Example.com", "www.example.com", "notexample.com", "a.net"]
    urls = [
        f"https://{host}{path}"
        for host in hosts
        for path in ("", "/", "/en/x?y", "/es/#z")
    ]
    tables = {
        "documents": {
            "text": [
                *EDGE_CASE_TEXTS,
                *benchmark_items,
                f"{benchmark_items[0]} {random_text(3, 900)} {benchmark_items[-1]}",
            ]
        },
        "benchmark": {"text": benchmark_items},
        "pages": {"url": [None, "", "example.com/en/", *urls]},
        "embeddings": {
            "embedding": vectors,
            "label": [index % 3 or None for index in range(len(vectors))],
        },
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        arrow_table = pa.table(columns)
        pq.write_table(
            arrow_table.add_column(0, KEYS[name], pa.array(range(len(arrow_table)))),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for name in KEYS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    assert_same_rows(
        query(spark, folder).toArrow(),
        connection.sql(STATEMENTS[query]).to_arrow_table(),
    )
