"""DuckDB expression fragments used to write reference SQL for tests.

DuckDB's ``avg`` and decimal division return doubles, so means and ratios
are rounded half-up in integer arithmetic instead: for non-negative
integers ``round(a / b)`` is ``(2 * a + b) // (2 * b)``.
"""

from __future__ import annotations


def money_total(expr: str) -> str:
    """Exact sum of a money expression, rounded half-up to cents, as double."""
    return f"CAST(round(sum(CAST({expr} AS DECIMAL(30, 9))), 2) AS DOUBLE)"


def money_total_or_zero(expr: str) -> str:
    """Like :func:`money_total`, 0 instead of NULL when nothing is summed."""
    return f"coalesce({money_total(expr)}, 0.0)"


def money_mean(expr: str) -> str:
    """Exact mean of a positive money expression, rounded half-up to cents."""
    scaled = f"CAST(sum(CAST({expr} AS DECIMAL(30, 9))) * 1000000000 AS HUGEINT)"
    n = f"count({expr})"
    return f"(CAST((2 * {scaled} + {n} * 10000000) // (2 * {n} * 10000000) AS DOUBLE) / 100)"


def count_pct(num: str, den: str, digits: int) -> str:
    """``num / den * 100`` for non-negative counts, half-up; NULL when den is 0."""
    scale = 10**digits
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST((2 * CAST({num} AS HUGEINT) * {100 * scale} + ({den})) "
        f"// (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / {scale} END)"
    )
