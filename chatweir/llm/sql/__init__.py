"""Brute-force DuckDB SQL reference implementations of some corpus jobs, used by the tests to verify results."""

from importlib.resources import files


def get_job_sql(job: str) -> str:
    """Return the reference SQL for the function named ``job`` in :mod:`chatweir.llm.jobs`."""
    return files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
