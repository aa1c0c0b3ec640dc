"""Charset reinterpretation and repair of mis-encoded text.

A value that was written as UTF-8 and then read as Latin-1 shows each
non-ASCII letter as two characters (``Björk`` becomes ``BjÃ¶rk``). Taking the
Latin-1 bytes of such a value and reading them as UTF-8 restores it. Applied
blindly, the same step would corrupt correct text and raise on characters
outside Latin-1, so every pass here is guarded: it only fires when the value
fits the source charset and the resulting bytes are valid in the target one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Charsets that Spark's ``encode`` and ``decode`` accept.
SUPPORTED_CHARSETS = ("US-ASCII", "ISO-8859-1", "UTF-8", "UTF-16BE", "UTF-16LE", "UTF-16")

#: Characters that a source charset cannot hold.
_OUTSIDE = {"US-ASCII": r"[^\x00-\x7F]", "ISO-8859-1": r"[^\x00-\xFF]"}

#: A surrogate without its other half, in hexadecimal UTF-16 code units that end in a blank.
_LONE_SURROGATE = r"\bD[89AB].. (?!D[C-F])|(?<!\bD[89AB].. )\bD[C-F]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _normalise(charset: str) -> str:
    name = charset.upper().replace("_", "-")
    aliases = {"LATIN1": "ISO-8859-1", "LATIN-1": "ISO-8859-1", "ASCII": "US-ASCII",
               "UTF8": "UTF-8", "UTF16": "UTF-16"}
    name = aliases.get(name, name)
    if name not in SUPPORTED_CHARSETS:
        raise ValueError(f"unsupported charset {charset!r}; use one of {SUPPORTED_CHARSETS}")
    return name


def _fits_source(c: Column, charset: str) -> Column:
    pattern = _OUTSIDE.get(charset)
    return ~c.rlike(pattern) if pattern else F.lit(True)


def _valid_in_target(raw: Column, charset: str) -> Column:
    if charset == "UTF-8":
        return F.is_valid_utf8(raw.cast("string"))
    if charset == "US-ASCII":
        return ~raw.cast("string").rlike(r"[^\x00-\x7F]") & F.is_valid_utf8(raw.cast("string"))
    if charset in ("UTF-16BE", "UTF-16LE", "UTF-16"):
        units = F.hex(raw)
        big = F.regexp_replace(units, "(....)", "$1 ")
        little = F.regexp_replace(units, "(..)(..)", "$2$1 ")
        if charset == "UTF-16":  # a byte-order mark decides
            units = F.when(F.startswith(units, F.lit("FFFE")), little).otherwise(big)
        else:
            units = big if charset == "UTF-16BE" else little
        return (F.octet_length(raw) % 2 == 0) & ~units.rlike(_LONE_SURROGATE)
    return F.lit(True)


def transcode(c, from_charset: str = "ISO-8859-1", to_charset: str = "UTF-8") -> Column:
    """One pass: the value's bytes in ``from_charset`` read as ``to_charset``.

    The value is kept unchanged when a character is missing from the source
    charset or when the bytes are invalid in the target. Pure ASCII values
    are returned as they are without any work.
    """
    src, dst = _normalise(from_charset), _normalise(to_charset)
    value = _col(c)
    raw = F.encode(value, src)
    converted = raw.cast("string") if dst == "UTF-8" else F.decode(raw, dst)
    is_ascii = F.octet_length(value) == F.length(value)
    if src in ("US-ASCII", "ISO-8859-1", "UTF-8") and dst in ("US-ASCII", "ISO-8859-1", "UTF-8"):
        # ASCII text has the same bytes in all three charsets.
        guard_ascii = is_ascii
    else:
        guard_ascii = F.lit(False)
    return (F.when(value.isNull() | guard_ascii, value)
            .when(_fits_source(value, src),
                  F.when(_valid_in_target(raw, dst), converted).otherwise(value))
            .otherwise(value))


def latin1_utf8_pass(c) -> Column:
    """One guarded Latin-1 to UTF-8 repair pass."""
    return transcode(c, "ISO-8859-1", "UTF-8")


def repair_text(c, passes: int = 2) -> Column:
    """Undo up to ``passes`` rounds of UTF-8-read-as-Latin-1 mis-encoding."""
    out = _col(c)
    for _ in range(passes):
        out = latin1_utf8_pass(out)
    return out
