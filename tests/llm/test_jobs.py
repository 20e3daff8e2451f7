"""Test corpus jobs against their reference SQL and through the CLI."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from tillcast import cli
from tillcast.llm import jobs, jobs_sql


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (jobs.nearest_embeddings, "embeddings", jobs_sql.HIGHEST_INNER_PRODUCTS),
        (jobs.similarity_classes, "documents", jobs_sql.SIMILARITY_CLASSES),
    ],
    ids=["search", "join"],
)
def test_job_matches_reference_sql(spark, small_dir, job, table, sql):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
        assert_same_rows(job(spark, small_dir), conn.sql(sql).to_arrow_table())


def test_cli_passes_options_to_corpus_job(spark, small_dir, tmp_path):
    options = ["--data-dir", small_dir, "--k", "2", "--result", f"{tmp_path}/result"]
    cli.main(["nearest_embeddings", *options], modules=[jobs])
    assert set(pq.read_table(tmp_path / "result")["rank"].to_pylist()) == {1, 2}
