"""SQL macros for money and ratios. Money is decimal from staging on, as float errors accumulate."""

MONEY_TYPE = "decimal(18,2)"
RATIO_TYPE = "decimal(38,9)"

_RATIO_OPERAND_TYPE = "decimal(21,2)"


def round_money(amount: str) -> str:
    """Round a raw amount to cents: first to 9 decimal places, then to 2, half away from zero.

    The first rounding removes float noise, so 1.005 becomes 1.01. NaN, infinity, unparseable
    strings and values that overflow the type become null.
    """
    return f"try_cast(try_cast({amount} AS decimal(38,9)) AS {MONEY_TYPE})"


def cast_money(total: str) -> str:
    """Cast a sum or difference of amounts, which Spark widens, back to ``MONEY_TYPE``."""
    return f"CAST({total} AS {MONEY_TYPE})"


def money_sum(amount: str) -> str:
    """Sum the non-null amounts, returning 0 if there are none."""
    return cast_money(f"coalesce(sum({amount}), 0)")


def ratio(numerator: str, denominator: str) -> str:
    """Divide amounts or counts to 9 decimal places, half away from zero; null if the divisor is 0.

    Both operands are cast to the same narrow type first. At maximum precision Spark keeps a scale
    of only 6, so 149999.99 / 100000 would round to 1.5 and suppress an alert. The remainder at 10
    decimal places is subtracted beforehand, so the division is exact and avoids double rounding.
    """
    dividend, divisor = (
        f"CAST({operand} AS {_RATIO_OPERAND_TYPE})"
        for operand in (numerator, denominator)
    )
    remainder = f"try_mod({dividend}, {divisor} * 0.0000000001)"
    return f"CAST(try_divide({dividend} - {remainder}, {divisor}) AS {RATIO_TYPE})"


def rate(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"
