"""Compact indexes for 64-bit ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_to_index(column: str) -> Column:
    """Hash an id by XORing its upper and lower halves and keeping the low 31 bits. Collisions are possible."""
    return F.expr(
        f"int((bigint({column}) ^ shiftrightunsigned(bigint({column}), 32)) & 2147483647)"
    )
