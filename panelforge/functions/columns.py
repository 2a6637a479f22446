"""Column-level helpers shared by every factor.

All of them build plain Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(x: ColumnLike) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Floating-point division that yields NULL on a zero or NULL divisor."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))


def fill_constant(x: ColumnLike, value: float) -> Column:
    """Replace NULL by a constant."""
    return F.coalesce(as_column(x), F.lit(value))


def clip_values(x: ColumnLike, lower: float, upper: float) -> Column:
    """Bound a value to ``[lower, upper]``; NULL stays NULL."""
    c = as_column(x)
    return F.when(c < lower, F.lit(lower)).when(c > upper, F.lit(upper)).otherwise(c)


def absolute_gap(a: ColumnLike, b: ColumnLike) -> Column:
    return F.abs(as_column(a) - as_column(b))


def row_max(*cols: ColumnLike) -> Column:
    """Maximum across columns, ignoring NULL terms."""
    return F.greatest(*[as_column(c) for c in cols])


def null_smallest_less(a: ColumnLike, b: ColumnLike) -> Column:
    """``a < b`` where NULL ranks below every number but not below NULL."""
    a, b = as_column(a), as_column(b)
    return F.coalesce(a < b, a.isNull() & b.isNotNull())


def conditional_choice(a: ColumnLike, b: ColumnLike, if_less: ColumnLike, otherwise: ColumnLike) -> Column:
    """Pick ``if_less`` when ``a < b`` under NULL-smallest ordering, else ``otherwise``."""
    return F.when(null_smallest_less(a, b), as_column(if_less)).otherwise(as_column(otherwise))


def below_with_tolerance(b: ColumnLike, mean: ColumnLike, rel_tol: float = 1e-12) -> Column:
    """``b`` strictly below ``mean`` by more than a relative gap; NULL counts as not below."""
    b, mean = as_column(b), as_column(mean)
    return F.coalesce(b < mean - F.lit(rel_tol) * F.abs(mean), F.lit(False))


def normalise_code(x: ColumnLike) -> Column:
    """Security codes compare without surrounding white space and upper-cased."""
    return F.upper(F.btrim(as_column(x), F.lit(" \t\n\r\x0b\x0c\u00a0\u3000")))


def report_round(x: ColumnLike, digits: int = 6) -> Column:
    """Round a double for presentation.

    The value is first snapped to 12 decimals, so that summation-order noise
    of about 1e-16 cannot move a value that sits on a rounding boundary, and
    adding 0.0 turns a negative zero into zero.

    ``round`` goes through decimal text.  Doubles away from a rounding boundary, nearly
    all, take plain arithmetic with the same result instead.
    """
    c, unit = as_column(x), F.lit(10.0**digits)
    exact = F.round(F.round(c, 12), digits)
    if digits > 8:  # the snap to 12 decimals could then reach a boundary
        return exact + F.lit(0.0)
    scaled = c * unit
    nearest = F.rint(scaled)
    plain = (F.abs(scaled) < 1e11) & (F.abs(scaled - nearest) < 0.499)
    return F.when(plain, nearest / unit).otherwise(exact) + F.lit(0.0)
