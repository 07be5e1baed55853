"""Payment-method text reduced to sorted method names without any digit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIFT_CARD_RAW = "Gift Certificate/Card"
GIFT_CARD = "Gift Card"


def normalize_payment(text: Column) -> Column:
    """Strip card digits and reduce a payment text to ``A + B`` method names.

    Steps, in order: drop each ``<space>-<space><digits>`` run, drop every other
    digit, trim, rename the gift card, split on `` and ``, trim the parts, drop
    empty ones, sort by code point and join with `` + ``; nothing left gives
    ``Other``. Repeated methods stay (``Visa + Visa``).
    """
    s = F.coalesce(text, F.lit(""))
    s = F.regexp_replace(s, r"(?U)\s*-\s*\d+", "")
    s = F.regexp_replace(s, r"(?U)\d", "")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    s = F.replace(s, F.lit(GIFT_CARD_RAW), F.lit(GIFT_CARD))
    parts = F.transform(F.split(s, " and "), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    parts = F.array_sort(F.filter(parts, lambda p: p != F.lit("")))
    return F.when(F.size(parts) > 0, F.array_join(parts, " + ")).otherwise(F.lit("Other"))
