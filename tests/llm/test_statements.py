"""Check that jobs with a SQL equivalent return the same results as that query in DuckDB."""

import duckdb
import pytest

from chatweir.llm import jobs, sql


@pytest.mark.parametrize(
    "job", [jobs.exact_copy_groups, jobs.nearest_vectors, jobs.similarity_classes]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql.get_job_sql(job.__name__))
        result = job(spark, sample_dir)
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
