"""DuckDB reference SQL for the parts of the corpus queries expressible in SQL. Tests validate the queries against it."""

from importlib.resources import files


def _load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


BENCHMARK_OVERLAP = _load_sql("benchmark_overlap")
BEST_INNER_PRODUCTS = _load_sql("best_inner_products")
LICENSE_PHRASES = _load_sql("license_phrases")
SECRET_COUNTS = _load_sql("secret_counts")
