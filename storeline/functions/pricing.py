"""Offer codes and prices."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.functions.parsing import parse_flag
from storeline.schemas import AMOUNT_TYPE, PAID_TYPE

# Price factor applied to unit_price for each offer code 1..5.
DEFAULT_OFFER_FACTORS: dict[str, str] = {"1": "0.15", "2": "0.25", "3": "0.35", "4": "0.45", "5": "0.50"}

OFFER_FLAGS = ["offer_1", "offer_2", "offer_3", "offer_4", "offer_5"]


def offer_code(flags: list[Column] | None = None, rule: str = "true") -> Column:
    """Collapse the five offer flags into '1'..'5', the lowest qualifying flag winning.

    ``rule="true"`` takes the lowest flag reading true; ``rule="non_null"`` takes
    the lowest flag that is readable at all, false included.  No qualifying
    flag gives NULL.
    """
    if rule not in ("true", "non_null"):
        raise ValueError(f"unknown offer rule {rule!r}")
    parsed = flags if flags is not None else [parse_flag(c) for c in OFFER_FLAGS]
    picks = []
    for k, flag in enumerate(parsed, start=1):
        cond = flag if rule == "true" else flag.isNotNull()
        picks.append(F.when(cond, F.lit(str(k))))
    return F.coalesce(*picks)


def paid_price(unit_price: Column, offer: Column,
               factors: Mapping[str, str | float | Decimal] | None = None,
               basis: str = "rate", units: Column | None = None) -> Column:
    """total_paid_price_after_discount for a line.

    ``basis="rate"`` (the warehouse's rule) is unit_price x the offer's factor,
    units ignored, or unit_price when the offer has no factor.  ``basis="net"``
    gives units x unit_price x (1 - factor) instead.  Exact decimal arithmetic.
    """
    factors = DEFAULT_OFFER_FACTORS if factors is None else factors
    factor = None
    for code, f in factors.items():
        lit = F.lit(Decimal(str(f)))
        factor = F.when(offer == str(code), lit) if factor is None else factor.when(offer == str(code), lit)
    if basis == "rate":
        price = unit_price if factor is None else F.coalesce(unit_price * factor, unit_price)
        return price.cast(PAID_TYPE)
    if basis == "net":
        if units is None:
            raise ValueError("the net basis needs the units column")
        keep = F.lit(Decimal(1)) if factor is None else F.lit(Decimal(1)) - F.coalesce(factor, F.lit(Decimal(0)))
        return (units.cast("decimal(10,0)") * unit_price * keep).cast(PAID_TYPE)
    raise ValueError(f"unknown price basis {basis!r}")


def line_amount(units: Column, unit_price: Column) -> Column:
    """Gross line value units x unit_price as decimal(38,2); NULL if either is NULL."""
    return (units.cast("decimal(10,0)") * unit_price).cast(AMOUNT_TYPE)
