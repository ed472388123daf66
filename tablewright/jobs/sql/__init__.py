"""Independent DuckDB SQL reference queries that the tests use to verify job results."""

from importlib.resources import files


def load_statement(job_name: str) -> str:
    """Load a job's reference query, which expects views named after the source tables."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")


def load_statements() -> dict[str, str]:
    """Load all available reference queries, keyed by job name."""
    job_names = sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )
    return {job_name: load_statement(job_name) for job_name in job_names}
