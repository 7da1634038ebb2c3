import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample document texts, keyed by `doc_id`."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }


@pytest.fixture
def corpus_sql(sample_dir):
    """Yield a function that runs a DuckDB query against the sample corpus."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield lambda sql: connection.sql(sql).fetchall()
