"""Free-text dollar amounts to numbers.

Two forms are recognised, tried in this order at each position and ignoring
case: a number followed by million or billion (misspelt ``millon`` allowed),
and a grouped number such as ``$1,234,567`` that is not followed by
``million``.  The first form is scaled by 10^6 or 10^9; the second keeps its
dots, so ``$1.234`` is 1.234 and a token with two dots gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.binding import let
from marquee.functions.text import SPACE, SPACE_CHARS, collapse_ranges

# Form one: "$12.5 million", "$ 4 millon", "$1.5 Billion".
MONEY_FORM_ONE = rf"\${SPACE}*\d+\.?\d*{SPACE}*[mb]illi?on"
# Form two: "$1,234,567", not directly followed by " million".
MONEY_FORM_TWO = rf"\${SPACE}*\d{{1,3}}(?:[,.]\d{{3}})+(?!{SPACE}[mb]illion)"
MONEY_TOKEN = f"(?i){MONEY_FORM_ONE}|{MONEY_FORM_TWO}"


def money_token(text: Column) -> Column:
    """Leftmost money token in ``text``, or NULL."""
    return F.regexp_substr(text, F.lit(MONEY_TOKEN))


def token_to_amount(token: Column) -> Column:
    """Convert a money token to a DOUBLE amount."""
    return let(token, _token_to_amount)


def _token_to_amount(token: Column) -> Column:
    is_form_one = token.rlike(f"(?i)^{MONEY_FORM_ONE}$")
    number = F.regexp_extract(token, rf"^\${SPACE}*(\d+\.?\d*)", 1).try_cast("double")
    scale = F.when(F.lower(F.regexp_extract(token, r"(?i)([mb])illi?on$", 1)) == "b", F.lit(1e9)).otherwise(
        F.lit(1e6)
    )
    grouped = F.regexp_replace(token, f"[$,{SPACE_CHARS}]", "").try_cast("double")
    return F.when(token.isNull(), F.lit(None).cast("double")).when(is_form_one, number * scale).otherwise(grouped)


def parse_money(text: Column, collapse: bool = True, on_error: str = "null") -> Column:
    """Free text to a dollar amount: collapse ranges, take the first token, convert.

    A token that does not convert (such as ``$1.234.567``) gives NULL, or with
    ``on_error='raise'`` fails the job.
    """
    if collapse:
        text = collapse_ranges(text)
    amount = token_to_amount(money_token(text))
    if on_error == "raise":
        return let(F.struct(money_token(text).alias("t"), amount.alias("a")), lambda p: F.when(
            p["t"].isNotNull() & p["a"].isNull(),
            F.raise_error(F.concat(F.lit("money token does not convert: "), p["t"]))).otherwise(p["a"]))
    return amount
