"""Exact money parsing and rounding.

Money is kept as DECIMAL throughout. Export text is read leniently: anything
that is not a plain decimal number becomes zero (or null where the caller needs
to tell the two apart). Ratios that must round exactly are computed on integer
units with ``div``, which truncates an exact quotient, so no intermediate
decimal rounding can move a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, surrounded by optional white space.
PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

MONEY = "decimal(18,2)"
RAW_MONEY = "decimal(38,6)"
FINE_MONEY = "decimal(38,18)"
#: Amounts from here on don't fit ``MONEY``.
MONEY_LIMIT = 10 ** 16


def parse_decimal(text: Column, type_: str = RAW_MONEY) -> Column:
    """The text read as a plain decimal number, or null when it is not one."""
    cleaned = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(PLAIN_NUMBER), cleaned.try_cast(type_))


def raw_amount(text: Column) -> Column:
    """Unrounded money at 6 dp; unreadable text and amounts beyond ``MONEY`` give 0."""
    n = parse_decimal(text, RAW_MONEY)
    return F.coalesce(F.when(F.abs(n) < F.lit(MONEY_LIMIT), n), F.lit(0).cast(RAW_MONEY))


def readable_money(text: Column) -> Column:
    """Money at 2 dp, rounded once and half-even; unreadable text and amounts beyond ``MONEY`` give null."""
    return F.bround(parse_decimal(text, FINE_MONEY), 2).try_cast(MONEY)


def money(text: Column) -> Column:
    """:func:`readable_money`, with 0.00 for null."""
    return F.coalesce(readable_money(text), F.lit(0).cast(MONEY))


def quantity(text: Column) -> Column:
    """The number truncated toward zero; 1 when it is zero, unreadable or beyond INT."""
    n = parse_decimal(text, "double")
    return F.coalesce(F.when(n != 0, n).try_cast("int"), F.lit(1))


def _units(c: Column, digits: int) -> Column:
    """``c * 10^digits`` as an integral DECIMAL(38,0) (exact when ``c`` has <= digits dp)."""
    return (c.cast("decimal(38,12)") * F.lit(10 ** digits).cast("decimal(20,0)")).cast("decimal(38,0)")


def _div(n: Column, d: Column) -> Column:
    """Exact truncating division of integral decimals."""
    return F.call_function("div", n, d)


def ratio_half_away(num: Column, den: Column, scale: int, frac_digits: int = 6) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` dp, exactly.

    ``num`` and ``den`` may carry up to ``frac_digits`` decimal places. Null
    when ``den`` is 0 or either side is null.
    """
    n = _units(F.abs(num), scale + frac_digits)
    d = _units(F.abs(den), frac_digits)
    q = _div(n * F.lit(2) + d, d * F.lit(2)).cast("decimal(38,0)")
    signed = q * F.signum(num).cast("int") * F.signum(den).cast("int")
    scaled = (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast("decimal(38,%d)" % scale)
    return F.when(den != 0, scaled)


#: Digits of an amount that one step of :func:`share_half_away` takes, and how many steps hold any amount.
_STEP_DIGITS, _STEPS = 6, 4


def share_half_away(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` rounded half away from zero to 2 dp, exactly; null beyond ``MONEY`` or if ``whole`` is 0.

    Takes :func:`raw_amount` values and sums of up to 100,000 of them. The product has too
    many digits for a decimal, so it is divided in steps, as one does on paper: each takes
    six digits of ``amount`` and carries the remainder on.
    """
    a, t, v = (_units(F.abs(c), 6) for c in (amount, part, whole))
    base = 10 ** _STEP_DIGITS
    digits = F.array(*[(_div(a, F.lit(base ** k).cast("decimal(38,0)")) % base if k else a % base).cast("decimal(38,0)")
                       for k in reversed(range(_STEPS))])
    divisor = (v * 10 ** 4).cast("decimal(38,0)")
    zero = F.lit(0).cast("decimal(38,0)")

    def step(state: Column, digit: Column) -> Column:
        rest = (state["rest"] * base + digit * t).cast("decimal(38,0)")
        return F.struct((state["cents"] * base + _div(rest, divisor)).cast("decimal(38,0)").alias("cents"),
                        (rest % divisor).cast("decimal(38,0)").alias("rest"))

    start = F.struct(zero.alias("cents"), zero.alias("rest"))
    cents = F.aggregate(digits, start, step, lambda s: s["cents"] + F.when(s["rest"] * 2 >= divisor, 1).otherwise(0))
    rough = F.abs(F.try_divide(amount.cast("double") * part.cast("double"), whole.cast("double")))
    signed = cents * (F.signum(amount) * F.signum(part) * F.signum(whole)).cast("int")
    return F.when(rough < MONEY_LIMIT, (signed / 100).try_cast(MONEY))


def ratio_half_up(num: Column, den: Column, scale: int = 0, frac_digits: int = 6) -> Column:
    """``num / den`` rounded half toward positive infinity to ``scale`` dp, exactly.

    This is ``floor(num/den * 10^scale + 1/2)``; null when ``den`` is 0.
    """
    sign_d = F.signum(den).cast("int")
    n = _units(num * sign_d, scale + frac_digits)
    d = _units(F.abs(den), frac_digits)
    top = n * F.lit(2) + d
    bottom = d * F.lit(2)
    # floor division for either sign of ``top`` (``div`` truncates toward zero)
    floor_q = F.when(top >= 0, _div(top, bottom)).otherwise(
        -_div(-top + bottom - F.lit(1), bottom))
    scaled = (floor_q.cast("decimal(38,0)") / F.lit(10 ** scale)).cast("decimal(38,%d)" % scale)
    return F.when(den != 0, scaled)


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` as an unrounded DOUBLE; 0 when ``den`` is 0 or null."""
    return F.coalesce(
        F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double")), F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, 0 on a zero divisor."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
