"""Money sums that do not depend on the order rows are added in.

Amounts are doubles, and a double sum changes in its last bits with the
order of addition, which on a cluster depends on partitioning. Ranking users
by volume needs equal sums to tie wherever they are computed, so sums are
kept as a small set of partial aggregates:

* the exact sum of the finite amounts, each entering by its shortest
  decimal spelling (how it was sent): amounts with at most four decimals
  and below 1e11 in size are summed as whole ten-thousandths (for them
  ``round(amount * 1e4)`` is exactly that spelling scaled) in two ``long``
  parts, which no number of rows in practice can overflow; the rare others
  as decimals whose scale fits their size,
* counts of NaN, +Infinity and -Infinity amounts,
* a double sum of the amounts that no decimal holds: 1e26 and more, or
  less than 1e-12 in size.

Partials from any split of the rows add up to the same partials, so they can
be stored per micro-batch and merged later. The double total follows IEEE
rules: NaN if any NaN (or both infinities), else the infinity, else the
exact sum rounded once to a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(38,10)"
CENTS_TYPE = "decimal(28,2)"
UNITS_PER_ONE = 10_000
UNITS_LIMIT = 1e11
# Ten-thousandths are summed as multiples of this and what is left over.
UNITS_PART = 10_000_000
# Amounts outside the ten-thousandths path, by size: column, smallest, limit and type of one amount.
# A double has 17 digits, so each type holds all decimals of its amounts.
DECIMAL_TIERS = [
    ("m_fine", 1e-12, 1e8, "decimal(28,18)"),
    ("m_exact", 1e8, 1e18, "decimal(28,9)"),
    ("m_large", 1e18, 1e26, "decimal(28,0)"),
]

# Names of the partial-aggregate columns of one money sum.
PARTS = ["m_n", "m_units", "m_units_high", "m_fine", "m_exact", "m_large", "m_huge", "m_nan", "m_pinf", "m_ninf"]

# Their types as a table stores them.
PARTS_SCHEMA = (
    "m_n long, m_units long, m_units_high long, m_fine decimal(38,18), m_exact decimal(38,9), m_large decimal(38,0),"
    " m_huge double, m_nan long, m_pinf long, m_ninf long"
)


def is_finite(amount: Column) -> Column:
    return ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))


def _units(amount: Column) -> tuple[Column, Column]:
    """Whole ten-thousandths of an amount, and whether that is exact."""
    scaled = F.round(amount * F.lit(float(UNITS_PER_ONE)))
    exact = (F.abs(amount) < F.lit(UNITS_LIMIT)) & (scaled / F.lit(float(UNITS_PER_ONE)) == amount)
    return scaled.cast("long"), exact


def money_aggs(amount: Column) -> list[Column]:
    """Partial aggregates of a money column, named by ``PARTS``."""
    finite = is_finite(amount)
    units, in_units = _units(amount)
    in_units = finite & in_units
    size = F.abs(amount)
    tiers = [
        F.sum(F.when(finite & ~in_units & (size >= low) & (size < limit), amount.try_cast(kind))).alias(name)
        for name, low, limit, kind in DECIMAL_TIERS
    ]
    extreme = (size < F.lit(DECIMAL_TIERS[0][1])) | (size >= F.lit(DECIMAL_TIERS[-1][2]))
    return [
        F.count(amount).alias("m_n"),
        F.sum(F.when(in_units, units % UNITS_PART)).alias("m_units"),
        F.sum(F.when(in_units, (units - units % UNITS_PART) / UNITS_PART).cast("long")).alias("m_units_high"),
        *tiers,
        F.sum(F.when(finite & ~in_units & extreme, amount)).alias("m_huge"),
        F.count_if(F.isnan(amount)).alias("m_nan"),
        F.count_if(amount == F.lit(float("inf"))).alias("m_pinf"),
        F.count_if(amount == F.lit(float("-inf"))).alias("m_ninf"),
    ]


def merge_money_aggs() -> list[Column]:
    """Aggregates that combine stored partials into partials of the union."""
    return [F.sum(c).alias(c) for c in PARTS]


def exact_sum() -> tuple[Column, Column]:
    """The exact sum of the amounts that decimals hold: its floor and what is above it.

    Both are the same for equal sums, whichever amounts they come from.
    """
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind)
    units = zero("m_units_high", "decimal(20,0)") * F.lit(UNITS_PART) + zero("m_units", "decimal(20,0)")
    parts = [
        (units / F.lit(UNITS_PER_ONE)).cast("decimal(36,4)"),
        zero("m_fine", "decimal(38,18)"),
        zero("m_exact", "decimal(38,9)"),
    ]
    over = sum((F.pmod(p, F.lit(1)).cast("decimal(20,18)") for p in parts[1:]), F.pmod(parts[0], F.lit(1)).cast("decimal(20,18)"))
    whole = zero("m_large", "decimal(38,0)")
    for part in [*parts, over]:
        whole = (whole + F.floor(part).cast("decimal(38,0)")).cast("decimal(38,0)")
    return whole, F.pmod(over, F.lit(1)).cast("decimal(19,18)")


def _exact_double() -> Column:
    """The exact sum rounded once to a double."""
    whole, fraction = exact_sum()
    # Above this size a double has no decimals.
    near = whole.try_cast("decimal(18,0)") + fraction
    return F.coalesce(near.cast("double"), whole.cast("double"))


def money_total() -> Column:
    """The double total of a money sum, from its partial columns."""
    n, huge = F.col("m_n"), F.col("m_huge")
    nan, pinf, ninf = F.col("m_nan"), F.col("m_pinf"), F.col("m_ninf")
    finite_total = _exact_double() + F.coalesce(huge, F.lit(0.0))
    return (
        F.when(F.coalesce(n, F.lit(0)) == 0, F.lit(None).cast("double"))
        .when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
        .when(pinf > 0, F.lit(float("inf")))
        .when(ninf > 0, F.lit(float("-inf")))
        .otherwise(finite_total)
    )


def money_rank_keys() -> dict[str, Column]:
    """Non-NULL sort keys of a money sum; larger keys mean larger sums.

    ``mk_class`` orders NaN above +Infinity above finite sums above
    -Infinity above an empty sum; finite sums then compare by their rare
    oversized double part and their exact decimal part.
    """
    nan, pinf, ninf = F.col("m_nan"), F.col("m_pinf"), F.col("m_ninf")
    klass = (
        F.when(F.coalesce(F.col("m_n"), F.lit(0)) == 0, F.lit(0))
        .when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(4))
        .when(pinf > 0, F.lit(3))
        .when(ninf > 0, F.lit(1))
        .otherwise(F.lit(2))
    )
    whole, fraction = exact_sum()
    finite = lambda value, kind: F.when(klass == 2, value).otherwise(F.lit(0)).cast(kind)
    return {
        "mk_class": klass,
        "mk_huge": F.when(klass == 2, F.coalesce(F.col("m_huge"), F.lit(0.0))).otherwise(F.lit(0.0)),
        "mk_whole": finite(whole, "decimal(38,0)"),
        "mk_fraction": finite(fraction, "decimal(19,18)"),
    }


def money_order_desc() -> list[Column]:
    """Sort keys that order money sums from largest to smallest, exactly.

    NaN sorts above every number and +Infinity above every finite sum, as
    Spark orders doubles; finite sums compare by their exact value; a sum of
    no amounts comes last.
    """
    nan, pinf, ninf = F.col("m_nan"), F.col("m_pinf"), F.col("m_ninf")
    klass = (
        F.when(F.coalesce(F.col("m_n"), F.lit(0)) == 0, F.lit(0))
        .when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(4))
        .when(pinf > 0, F.lit(3))
        .when(ninf > 0, F.lit(1))
        .otherwise(F.lit(2))
    )
    finite = [F.when(klass == 2, part).desc_nulls_last() for part in exact_sum()]
    huge = F.when(klass == 2, F.coalesce(F.col("m_huge"), F.lit(0.0)))
    return [klass.desc(), huge.desc_nulls_last(), *finite]


def sum_cents(amount: Column) -> Column:
    """Exact sum of the rounded amounts as ``decimal(28,2)``; NULL if none.

    Amounts on the ten-thousandths path are rounded to cents in ``long``
    arithmetic (half away from zero) and summed as ``long``; the others are
    rounded and summed as decimals. The sum is also NULL where the type can't
    hold it (1e26 and more) or an amount is 1e28 or more.
    """
    finite = is_finite(amount)
    units, in_units = _units(amount)
    in_units = finite & in_units
    whole_cents = F.signum(units).cast("long") * F.floor((F.abs(units) + F.lit(50)) / F.lit(100)).cast("long")
    fast = F.sum(F.when(in_units, whole_cents))
    rounded = F.when(finite & ~in_units, F.round(amount.try_cast(EXACT_TYPE), 2))
    slow = F.try_sum(rounded)
    too_large = (F.count_if(finite & ~in_units) > F.count(rounded)) | (slow.isNull() & (F.count(rounded) > 0))
    fast_dec = (fast.cast("decimal(38,0)") / F.lit(100)).cast(CENTS_TYPE)
    total = F.try_add(F.coalesce(fast_dec, F.lit(0).cast(CENTS_TYPE)), F.coalesce(slow, F.lit(0).cast(CENTS_TYPE)))
    return F.when(~too_large & (fast.isNotNull() | slow.isNotNull()), total.try_cast(CENTS_TYPE))
