"""CUSIP check digits as a native array expression.

The check digit of an 8-character CUSIP maps each character to a value
(0-9 -> 0-9, A-Z -> 10-35, * -> 36, @ -> 37, # -> 38), doubles the values in even
positions (2, 4, 6, 8), adds the decimal digits of all eight values and returns
(10 - sum mod 10) mod 10. It is computed with ``transform`` and ``aggregate`` in
the JVM, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Character alphabet of CUSIPs in value order: position = character value.
CUSIP_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ*@#"

_VALID = r"^[0-9A-Z*@#]{8}\z"


def cusip_check_digit(cusip: Column | str) -> Column:
    """Check digit of an 8-character CUSIP; NULL unless it has 8 valid characters."""
    c = F.col(cusip) if isinstance(cusip, str) else cusip
    chars = F.slice(F.split(c, ""), 1, 8)
    values = F.transform(chars, lambda ch, i: F.when(
        i % 2 == 1, (F.instr(F.lit(CUSIP_ALPHABET), ch) - 1) * 2
    ).otherwise(F.instr(F.lit(CUSIP_ALPHABET), ch) - 1))
    digit_sum = F.aggregate(values, F.lit(0), lambda acc, v: acc + F.floor(v / 10).cast("int") + v % 10)
    check = F.pmod(F.lit(10) - F.pmod(digit_sum, F.lit(10)), F.lit(10)).cast("int")
    return F.when(c.rlike(_VALID), check)


def cusip9(cusip: Column | str) -> Column:
    """The 9-character CUSIP: the 8 characters followed by their check digit."""
    c = F.col(cusip) if isinstance(cusip, str) else cusip
    return F.concat(c, cusip_check_digit(c).cast("string"))
