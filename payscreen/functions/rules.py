"""The screening rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payscreen.schemas import ACCEPTED, AMOUNT_THRESHOLD, REJECTED


def status(amount: Column, threshold: float = AMOUNT_THRESHOLD) -> Column:
    """Rechazada when the amount exceeds the threshold or is NaN, else Aceptada.

    NaN ranks above every number, so it is rejected; a NULL amount, which every
    unreadable payload has, falls through to Aceptada.
    """
    over = (amount > F.lit(float(threshold))) | F.isnan(amount)
    return F.when(over, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED))


def is_rejected(status_col: Column) -> Column:
    return F.coalesce(status_col == F.lit(REJECTED), F.lit(False))


def amount_text(amount: Column) -> Column:
    """Amount rounded half away from zero to two decimals, as plain text.

    No thousands separators; NaN and the infinities print as NaN, Infinity and
    -Infinity; a NULL amount stays NULL.
    """
    return F.when(amount.isNotNull(), F.format_string("%.2f", amount))


def row_class(status_col: Column) -> Column:
    """Display class of a decision: aceptada only for exactly Aceptada."""
    return F.when(status_col == F.lit(ACCEPTED), F.lit("aceptada")).otherwise(F.lit("rechazada"))
