"""Column expressions shared by the operators.

All helpers build JVM-side expressions, so they stay inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space stripped from text fields: ASCII controls that count as
# space, NEL and every Unicode separator (which includes the no-break spaces).
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\p{Z}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 1) -> Column:
    """Round half to even at ``digits`` decimals, as NumPy does.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion, so both differ from scale-then-round-even; ``rint`` on the
    scaled value matches it. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r1(c: str | Column) -> Column:
    return round_half_even(c, 1)


def r2(c: str | Column) -> Column:
    return round_half_even(c, 2)


def count_true(predicate: Column) -> Column:
    """Rows where ``predicate`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def pct(predicate: Column, total: Column | None = None) -> Column:
    """100 x share of rows where ``predicate`` holds (NULL is false)."""
    total = F.count(F.lit(1)) if total is None else total
    return F.try_divide(F.lit(100.0) * count_true(predicate), total)


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least`` alone would skip it)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi))))


def nan_to_null(c: str | Column) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))


def band(value: Column, ladder: Sequence[tuple[float, str]], default: str,
         op: str = ">") -> Column:
    """First label whose threshold the value passes, else ``default``.

    ``ladder`` is [(threshold, label), ...] tested in order with ``op``
    ('>' or '<'). A NULL value gets ``default``.
    """
    expr = None
    for threshold, label in ladder:
        cond = value > F.lit(threshold) if op == ">" else value < F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def eq_exact(c: str | Column, value: str) -> Column:
    """Exact label match where NULL matches nothing (false, not NULL)."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def in_exact(c: str | Column, values: Iterable[str]) -> Column:
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def utc_month(c: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def unit_hash(key: str | Column, seed: int) -> Column:
    """Uniform value in [0, 1) that is a pure function of ``key`` and ``seed``.

    Based on xxhash64, so it does not depend on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def decimal_text_to_double(c: str | Column) -> Column:
    """Parse plain decimal text to DOUBLE: an optional sign, digits, an
    optional point with fraction digits and an optional exponent.

    Anything else, including NaN, infinity, grouped digits, percent signs
    and a bare point ('.5', '5.'), becomes NULL.
    """
    c = col(c)
    ok = c.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
    return F.when(ok, c.try_cast("double"))


def literal_table(spark, rows, schema):
    """A small fixed table built from literals inside the JVM (a local
    relation), so no Python worker is needed to read it."""
    from pyspark.sql.types import StructType
    fields = schema.fields if isinstance(schema, StructType) else None
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, fields)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name).cast(f.dataType) for f in fields])
