"""Reference SQL (DuckDB dialect) stating the result of the deterministic jobs.

``common.sql`` defines the shared steps (current headers, cleaning, clipping,
features, datasets) as CTEs; each ``<job>.sql`` is the final SELECT of one
job.  The tests run them over the same Parquet inputs and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
INPUT_VIEWS = [
    "aisles",
    "departments",
    "products",
    "user_orders",
    "order_products_prior",
    "order_products_train",
]


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def reference_sql(name: str) -> str:
    """The full statement for one job: shared CTEs, then its SELECT."""
    common = (_HERE / "common.sql").read_text()
    return common + "\n" + (_HERE / f"{name}.sql").read_text()
