"""Expression snippets for the reference SQL that states what each query returns.

The reference SQL runs on DuckDB over the raw extracts (registered as
views under their table names) and is an independent second statement of
each query's result, used to test the Spark jobs.  These helpers spell the
shared conventions once: strict dates, and exact half-away-from-zero
rounding of a ratio done in integer arithmetic.
"""

from __future__ import annotations


def strict_date(col: str) -> str:
    """``yyyy-MM-dd`` after trimming, a real calendar date, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(trim({col}) AS DATE) END"
    )


def half_up(num: str, den: str, scale: int, exact_places: int = 2) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places, as a double.

    Both sides are scaled by ``10^exact_places`` into integers first, which
    is exact for amounts with at most that many decimals.
    """
    k = 10**exact_places
    n = f"CAST(({num}) * {k} AS HUGEINT)"
    d = f"CAST(({den}) * {k} AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * {q} / {10**scale} END)::DOUBLE"


def round_half_away(x: str, scale: int) -> str:
    """Round a double's own value half away from zero, in double arithmetic."""
    k = float(10**scale)
    return f"(sign({x}) * floor(abs({x}) * {k} + 0.5) / {k})"
