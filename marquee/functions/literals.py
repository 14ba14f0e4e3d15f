"""Lists and dicts of plain values, as Python writes them, read from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.binding import let

# Repeats are possessive, so matching a very long text needs no deep stack.
QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
VALUE = rf"(?:{QUOTED}|None|True|False|-?[0-9]++(?:\.[0-9]++)?)"
ITEM = rf"{QUOTED}\s*+:\s*+{VALUE}"
DICT = rf"\{{\s*+(?:{ITEM}(?:\s*+,\s*+{ITEM})*+)?\s*+\}}"
ONE_DICT = rf"(?s)\A\s*+{DICT}\s*+\z"
DICT_LIST = rf"(?s)\A\s*+\[\s*+(?:{DICT}(?:\s*+,\s*+{DICT})*+)?\s*+\]\s*+\z"

# A piece of a quoted text: one escaped character, or all up to the next.
PIECE = r"(?s)\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\.|[^\\]++"
ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "0": "\0", "'": "'", '"': '"', "\\": "\\"}


def _piece(piece: Column) -> Column:
    code = F.decode(F.unhex(F.lpad(F.substring(piece, 3, 8), 8, "0")), "UTF-32")
    known = F.create_map(*[F.lit(x) for pair in ESCAPES.items() for x in pair])
    plain = F.coalesce(F.element_at(known, F.substring(piece, 2, 1)), piece)
    return F.when(~piece.startswith("\\"), piece).when(piece.rlike(r"\A\\[xuU][0-9a-fA-F]{2}"), code).otherwise(plain)


def unquoted(text: Column) -> Column:
    """The text that a quoted literal stands for; other values stay as written, and None gives NULL."""
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    joined = F.array_join(F.transform(F.regexp_extract_all(inner, F.lit(PIECE), F.lit(0)), _piece), "")
    return F.when(text.rlike("\\A['\"]"), joined).when(text != "None", text)


def dicts(text: Column, single: bool = False) -> Column:
    """The texts of the dicts in a list of dicts, or of a ``single`` one; NULL if the text isn't wholly such a literal."""
    return F.when(text.rlike(ONE_DICT if single else DICT_LIST), F.regexp_extract_all(text, F.lit(f"(?s){DICT}"), F.lit(0)))


def dict_value(text: Column, key: str) -> Column:
    """The value of ``key`` in a dict's text; NULL if it is missing."""
    item = rf"(?s)({QUOTED})\s*+:\s*+({VALUE})"
    keys = F.transform(F.regexp_extract_all(text, F.lit(item), F.lit(1)), unquoted)
    values = F.regexp_extract_all(text, F.lit(item), F.lit(2))
    return let(F.array_position(keys, key), lambda at: F.when(at > 0, unquoted(F.get(values, (at - 1).cast("int")))))
