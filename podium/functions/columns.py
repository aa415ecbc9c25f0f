"""Column expressions shared by the analyses.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and works with
ANSI mode on (no expression here can raise on bad data).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Medal values that count as a podium finish, compared exactly.
MEDALS = ("Gold", "Silver", "Bronze")

# Points per medal for the weighted score: Gold 3, Silver 2, Bronze 1.
MEDAL_POINTS = {"Gold": 3, "Silver": 2, "Bronze": 1}

# Team sports excluded from athlete counts when only individual events are wanted.
TEAM_SPORTS = (
    "Basketball", "Bobsleigh", "Curling", "Football", "Handball",
    "Hockey", "Ice Hockey", "Rugby", "Rugby Sevens", "Water Polo",
)

# The wider team-sport list, used for medal counts: the list above plus Cricket.
TEAM_SPORTS_WITH_CRICKET = (
    "Basketball", "Bobsleigh", "Cricket", "Curling", "Football", "Handball",
    "Hockey", "Ice Hockey", "Rugby", "Rugby Sevens", "Water Polo",
)

# Text of a decimal number: optional sign, digits, optional point and digits,
# with at least one digit somewhere.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: str | Column) -> Column:
    """Convert text to a 32-bit integer, truncating any fraction toward zero.

    Blanks around the value are ignored. Text that is not a plain decimal
    number (``NA``, empty, exponents) or whose integer part does not fit in
    32 bits becomes NULL. ``72.5`` gives 72, ``-3.9`` gives -3, ``.5`` gives 0
    and ``1996.0`` gives 1996.
    """
    text = F.trim(col_(c))
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    integer_text = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    # Plain integer text converts directly; only text with a point takes the
    # slower extraction of its integer part (coalesce stops at the first value).
    return F.when(text.rlike(_DECIMAL_TEXT), F.coalesce(text.try_cast("int"), integer_text.try_cast("int")))


def is_convertible_int(c: str | Column) -> Column:
    """True when :func:`lenient_int` gives a value, false otherwise (never NULL)."""
    return F.coalesce(lenient_int(c).isNotNull(), F.lit(False))


def is_medal(c: str | Column = "medal") -> Column:
    """A podium finish: the medal text is exactly Gold, Silver or Bronze."""
    return col_(c).isin(*MEDALS)


def medal_points(c: str | Column = "medal", points: Mapping[str, int] = MEDAL_POINTS) -> Column:
    """Points of one entry: the mapped value of its medal, 0 for anything else."""
    expr = None
    for medal, value in points.items():
        expr = (F.when(col_(c) == medal, F.lit(value)) if expr is None
                else expr.when(col_(c) == medal, F.lit(value)))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-folded substring test, the ``LOWER(x) LIKE '%text%'`` pattern."""
    return F.lower(col_(c)).contains(text.lower())


def is_mixed_event(event: str | Column = "event") -> Column:
    """An entry of a mixed-gender event: the lower-cased event contains ``mixed``."""
    return contains_ci(event, "mixed")


def event_type(event: str | Column = "event") -> Column:
    """Gender class of an event from its text; the first matching rule wins.

    ``women`` gives Women, ``mixed`` gives Mixed, a blank followed by ``men``
    gives Men, anything else (and a NULL event) gives NULL.
    """
    low = F.lower(col_(event))
    return (F.when(low.contains("women"), F.lit("Women"))
            .when(low.contains("mixed"), F.lit("Mixed"))
            .when(low.contains(" men"), F.lit("Men")))


def is_individual(event: str | Column = "event", sport: str | Column = "sport",
                  team_sports: Iterable[str] = TEAM_SPORTS) -> Column:
    """An entry outside team play: the lower-cased event does not end in
    ``team`` and the sport is not a team sport.

    NULL event or sport yields NULL, which filters and conditional
    aggregates treat as false.
    """
    return (~F.lower(col_(event)).endswith("team")) & (~col_(sport).isin(*list(team_sports)))


def round2(c: str | Column) -> Column:
    """Round half up to two decimals."""
    return F.round(col_(c), 2)


def exact_cents(c: str | Column) -> Column:
    """A value already rounded to two decimals, as an exact decimal.

    Sums and means of such values are then exact, so their rounding does not
    depend on the order in which partitions are added up.
    """
    return col_(c).cast("decimal(38,2)")


def exact_mean2(c: str | Column) -> Column:
    """Mean of two-decimal values in exact arithmetic, rounded half up to two decimals."""
    return F.round(F.avg(exact_cents(c)), 2).cast("double")


def exact_sum2(c: str | Column) -> Column:
    """Sum of two-decimal values in exact arithmetic, rounded to two decimals."""
    return F.round(F.sum(exact_cents(c)), 2).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """True division that gives NULL instead of failing when the divisor is 0."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def percent_change(value: str | Column, base: str | Column) -> Column:
    """``(value - base) / base * 100``, rounded half up to two decimals; NULL when the base is NULL or 0.

    Both sides are counts or values rounded to two decimals, so decimal
    arithmetic gives exact halves, which floating point can put on either side.
    """
    exact, start = col_(value).cast("decimal(16,2)"), col_(base).cast("decimal(16,2)")
    return F.round(F.try_divide((exact - start) * F.lit(100), start), 2).cast("double")


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over complete pairs, as an aggregate.

    NULL, never an error, when there are fewer than two pairs or either side
    has no variance.
    """
    sxy = F.regr_sxy(col_(y), col_(x))
    sxx = F.regr_sxx(col_(y), col_(x))
    syy = F.regr_syy(col_(y), col_(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def nullif_zero(c: str | Column) -> Column:
    """NULL where the value is 0: turns a zero count into 'no such group'."""
    return F.when(col_(c) != 0, col_(c))


def normal_two_sided_p(z: str | Column) -> Column:
    """Two-sided tail probability of a standard normal, ``erfc(|z| / sqrt 2)``.

    Uses the rational approximation 7.1.26 of Abramowitz and Stegun for erfc,
    whose absolute error is below 1.5e-7.
    """
    # Coefficients of Abramowitz and Stegun formula 7.1.26: p, then a1 to a5.
    p = 0.3275911
    a1, a2, a3, a4, a5 = 0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429
    x = F.abs(col_(z)) / F.lit(2.0 ** 0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * x)
    poly = t * (F.lit(a1) + t * (F.lit(a2) + t * (F.lit(a3) + t * (F.lit(a4) + t * F.lit(a5)))))
    return poly * F.exp(-x * x)


# Two-sided 97.5% quantile of the standard normal, for 95% intervals.
Z_95 = 1.959964
