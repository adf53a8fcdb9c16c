"""Column expressions that round prices and spell them out as the service does.

The text has up to three parts joined by single spaces: ``M млн`` for whole
millions, ``T тыс`` for whole thousands and ``R руб`` for the rest with
kopecks. The arithmetic runs on integer kopecks with floor modulo, so a
negative amount wraps the way floor division does (-1500.5 reads
``998 тыс 499.5 руб``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit words of the price text: millions, thousands, roubles.
MILLIONS = "млн"
THOUSANDS = "тыс"
ROUBLES = "руб"

# From here on, kopecks don't fit a long, and doubles have none.
LARGE = 9e16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_kopecks(amount: Column | str) -> Column:
    """Scale by 100, round half to even, scale back (not Spark's half-up ``round``)."""
    return F.rint(_col(amount) * F.lit(100.0)) / F.lit(100.0)


def _kopecks_text(kopecks: Column) -> Column:
    """Roubles with the fewest decimals that show the value, at least one."""
    whole = F.floor(kopecks / F.lit(100)).cast("long").cast("string")
    frac = F.pmod(kopecks, F.lit(100))
    decimals = (
        F.when(frac == 0, F.lit("0"))
        .when(F.pmod(frac, F.lit(10)) == 0, (frac / F.lit(10)).cast("long").cast("string"))
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    )
    return F.concat(whole, F.lit("."), decimals)


def _large_price_text(price: Column) -> Column:
    """Text of an amount too large to have kopecks, read off its digits."""
    digits = F.format_string("%.0f", F.abs(price))
    last = F.right(digits, F.lit(6)).try_cast("long")
    last = F.when(price < 0, F.pmod(-last, F.lit(1_000_000))).otherwise(last)
    thousands, rest = F.floor(last / F.lit(1000)).cast("long"), F.pmod(last, F.lit(1000))
    text = F.concat_ws(
        " ",
        F.when(price > 0, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 6), F.lit(" " + MILLIONS))),
        F.when(thousands > 0, F.concat(thousands.cast("string"), F.lit(" " + THOUSANDS))),
        F.when(rest > 0, F.concat(rest.cast("string"), F.lit(".0 " + ROUBLES))),
    )
    return F.when(last.isNull(), F.concat(price.cast("string"), F.lit(" " + ROUBLES))).otherwise(text)


def price_text(price: Column | str) -> Column:
    """Russian price text of an amount already rounded to kopecks; no amount is too large."""
    price = _col(price)
    exact = F.abs(price) < F.lit(LARGE)
    return F.when(exact | price.isNull(), _kopeck_price_text(F.when(exact, price))).otherwise(_large_price_text(price))


def _kopeck_price_text(price: Column) -> Column:
    kopecks = F.rint(price * F.lit(100.0)).cast("long")
    millions = F.floor(kopecks / F.lit(100_000_000)).cast("long")
    thousands = F.floor(F.pmod(kopecks, F.lit(100_000_000)) / F.lit(100_000)).cast("long")
    rest = F.pmod(kopecks, F.lit(100_000))
    return F.concat_ws(
        " ",
        F.when(millions > 0, F.concat(millions.cast("string"), F.lit(" " + MILLIONS))),
        F.when(thousands > 0, F.concat(thousands.cast("string"), F.lit(" " + THOUSANDS))),
        F.when((rest > 0) | (kopecks == 0), F.concat(_kopecks_text(rest), F.lit(" " + ROUBLES))),
    )
