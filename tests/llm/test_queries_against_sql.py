"""Compare corpus queries with their SQL equivalents in DuckDB. Edge-case texts are synthetic."""

import duckdb
import pytest
from pyarrow import parquet

from tallyline.llm import queries, queries_sql
from tests.builders import make_arrow_table, to_multiset
from tests.llm.corpus import DOCUMENT_SCHEMA

SQL_BY_QUERY = {
    queries.infilling_examples: queries_sql.INFILLING_EXAMPLES,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
}
EDGE_CASE_TEXTS = [
    None,
    "",
    "\n",
    "a <M>\nShared line",
    " shared LINE\r\né😀\n",
    "Shared line",
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, data_root, tmp_path, dataset, query):
    data_dir = data_root / "sf0.01" if dataset == "sample" else tmp_path
    rows = [*enumerate(EDGE_CASE_TEXTS, -2)] * 2 if dataset == "odd" else []
    parquet.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    conn = duckdb.connect()
    conn.read_parquet(str(data_dir / "documents.parquet")).create_view("documents")
    expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()

    actual = query(spark, str(data_dir)).toArrow()

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
