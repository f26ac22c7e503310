"""Monthly score histories stored as JSON text, oldest point first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentgrid.functions.expressions import col
from talentgrid.schemas import HISTORY

# How many of the latest points the velocity looks back over, and the fixed
# divisor of the trend slope (five intervals are divided by six on purpose:
# the trend thresholds were set on that scale).
WINDOW_POINTS = 6
TREND_DIVISOR = 6.0


# The whole text must be one flat array: brackets only at its ends, JSON white space
# around it, and none of the quotes and names (NaN, Infinity) that the parser would take.
FLAT_ARRAY = r"""\A[ \t\n\r]*\[[^\[\]"'NI]*\][ \t\n\r]*\z"""


def parse_history(c: str | Column) -> Column:
    """JSON array text to ARRAY<DOUBLE>; anything that is not an array is NULL.

    ``from_json`` reads the first value of a text and ignores what follows, so the
    outline of the text is tested first; truncated or malformed values parse to NULL.
    """
    c = col(c)
    return F.when(c.rlike(FLAT_ARRAY), F.from_json(c, HISTORY))


def velocity_columns(history: str | Column) -> dict[str, Column]:
    """points, trend_slope and forecast_slope of one history column.

    With n >= 2 points, k = min(6, n); first is the k-th value from the end
    and last the final one. trend_slope = (last - first) / 6 and
    forecast_slope = (last - first) / k. Shorter or unreadable histories
    give NULL slopes.
    """
    arr = parse_history(history)
    n = F.array_size(arr)
    k = F.least(F.lit(WINDOW_POINTS), n)
    first = F.try_element_at(arr, F.greatest(n - F.lit(WINDOW_POINTS - 1), F.lit(1)))
    last = F.try_element_at(arr, F.greatest(n, F.lit(1)))
    diff = F.when(n >= 2, last - first)
    return {
        "points": n.cast("int"),
        "trend_slope": diff / F.lit(TREND_DIVISOR),
        "forecast_slope": diff / k.cast("double"),
    }
