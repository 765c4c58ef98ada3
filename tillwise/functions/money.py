"""Money arithmetic kept in exact decimals until the final report column.

Sums of exact decimals do not depend on addition order, so a report gives the
same figure however Spark splits the data; columns reported as double are cast
only after summing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NET_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,8)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_net(quantity="quantity", unit_price="unit_price", discount="discount") -> Column:
    """quantity * unit_price - discount, a null discount counting as none."""
    q, p, d = _col(quantity), _col(unit_price), _col(discount)
    return (q * p - F.coalesce(d, F.lit(0))).cast(NET_TYPE)


def to_usd(amount, rate) -> Column:
    """Exact product of an amount and a usd_per_unit rate (decimal(37,10))."""
    return _col(amount).cast(NET_TYPE) * _col(rate).cast(RATE_TYPE)


def as_double(c) -> Column:
    return _col(c).cast("double")
