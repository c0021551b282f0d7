"""Money arithmetic in integer cents.

Prices arrive as doubles with at most two decimals. A sum of doubles depends on the order of its terms,
and so on partitioning; a sum of 64-bit cents is exact, and much faster than a sum of decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, rounding to absorb floating-point error (4.35 * 100 is just under 435)."""
    return F.rint(amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return cents / 100


def line_cents() -> Column:
    """Return an order line's revenue in cents: quantity times unit price, or null if either is null."""
    return F.col("quantity") * to_cents(F.col("unit_price"))


def revenue() -> Column:
    """Convert a plan's aggregated ``cents`` column to the ``revenue`` output column."""
    return from_cents(F.col("cents")).alias("revenue")
