"""Helpers that assemble the DuckDB text of the SQL checks."""

from coachlens.operators.repair import REPAIRED_REVIEWS_CTE


def over_repaired(select: str) -> str:
    """A statement over the repaired review view R."""
    return f"WITH {REPAIRED_REVIEWS_CTE} {select}"


def ranked(inner: str, order: str, k: int | None, rank: str = "rank") -> str:
    """Rows of ``inner`` numbered by ``order``, the first ``k`` kept, rank column first."""
    where = f" WHERE {rank} <= {k}" if k is not None else ""
    return (f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS {rank}, g.* "
            f"FROM ({inner}) g){where}")
