"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
#: A word is a run of anything but the six ASCII spaces.
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and pass it to ``use``.

    The optimizer may copy a column's definition to each place that reads it,
    also into functions that run for every array element; a bound variable
    cannot be copied.
    """
    return F.transform(F.array(value), use)[0]
