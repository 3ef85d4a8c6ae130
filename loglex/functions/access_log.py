"""Column expressions that read fields out of a raw access-log line.

The layout is the Common / Combined Log Format::

    client ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD path PROTO" status size "referer" "agent"

Fields are read by position, each on its own, so a line missing one part still
yields the others; nothing is validated beyond what each field needs:

* ``client``: text before the first whitespace character; empty for an empty line
  or one starting with whitespace; NULL for a line made only of whitespace.
* pieces: the line split at double quotes, trailing empty pieces dropped.
  With at least three pieces the line has a request (piece 2) and a tail (piece 3).
* ``method`` / ``path``: tokens 1 and 2 of the request, right-trimmed of blanks and
  split at single blanks (a double blank gives an empty path).
* ``status`` / ``bytes``: tokens 1 and 2 of the tail once trimmed of characters up
  to U+0020 and split on whitespace, only when there are at least two tokens.
* ``tail_int``: token 2 of the untrimmed tail split on whitespace, where the blank
  after the closing quote yields a leading empty token; for ordinary lines this is
  the status code.
* ``day``: the dd/Mon/yyyy inside the first [...] before any quote, as written.
* ``logged_at``: the bracketed local time minus its written offset, a UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace in the sense of java.util.regex \s: space, tab, LF, VT, FF, CR.
SPACE_CLASS = r"[ \t\n\x0B\f\r]"
NOT_SPACE_CLASS = r"[^ \t\n\x0B\f\r]"

# Month abbreviations as written in log time stamps, in calendar order.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# Written day and written local time with offset, inside the first [...] before any quote.
DAY_PATTERN = r'^[^"\[]*\[(\d{2}/[A-Za-z]{3}/\d{4})'
STAMP_PATTERN = r'^[^"\[]*\[(\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]'
OFFSET_PATTERN = r'^[^"\[]*\[[^\]"]*? ([+-])(\d{2})(\d{2})\]'

# Standard methods counted by the method reports; PATCH and CONNECT are not in it.
DEFAULT_METHODS = (
    "GET", "HEAD", "POST", "PUT", "DELETE", "TRACE", "OPTIONS", "PROPFIND", "SEARCH", "TRACK",
)


def parse_long(token: Column) -> Column:
    """Decimal ASCII digits with an optional sign as bigint; anything else NULL."""
    return F.regexp_extract(token, r"^([+-]?[0-9]+)\z", 1).try_cast("bigint")


def parse_int(token: Column) -> Column:
    """Decimal ASCII digits with an optional sign as a 32-bit int; anything else NULL."""
    return F.regexp_extract(token, r"^([+-]?[0-9]+)\z", 1).try_cast("int")


# The expressions below avoid CASE branches around shared parts: an array index
# that is NULL unless a condition holds yields NULL the same way, and keeps every
# use of the split array unconditional, so Spark computes it once per row.


def client(line: Column) -> Column:
    return F.when(
        ~line.rlike(r"^" + SPACE_CLASS + r"+\z"),
        F.regexp_extract(line, r"^(" + NOT_SPACE_CLASS + r"*)", 1),
    )


def pieces(line: Column) -> Column:
    """The line split at double quotes with trailing empty pieces dropped."""
    return F.split(F.regexp_replace(line, r'"+\z', ""), '"')


def piece(p: Column, index: int, min_pieces: int) -> Column:
    """Piece ``index`` (0-based) when the line has at least ``min_pieces`` pieces."""
    return F.get(p, F.when(F.size(p) >= min_pieces, F.lit(index)))


def request_tokens(p: Column) -> Column:
    return F.split(F.rtrim(piece(p, 1, 3)), " ")


def tail(p: Column) -> Column:
    return F.get(p, 2)


def tail_tokens(t: Column) -> Column:
    """Tokens of the tail trimmed of characters up to U+0020, split on whitespace."""
    return F.split(F.regexp_replace(t, r"^[\x00-\x20]+|[\x00-\x20]+\z", ""), SPACE_CLASS + "+")


def status_of(tt: Column) -> Column:
    return F.get(tt, F.when(F.size(tt) >= 2, F.lit(0)))


def bytes_of(tt: Column) -> Column:
    return parse_long(F.get(tt, 1))


def tail_int_of(t: Column) -> Column:
    return parse_int(F.get(F.split(t, SPACE_CLASS + "+"), 1))


def day(line: Column) -> Column:
    return F.try_to_date(F.regexp_extract(line, DAY_PATTERN, 1), "dd/MMM/yyyy")


def stamp(line: Column) -> Column:
    """The fixed-width ``dd/Mon/yyyy:HH:mm:ss +hhmm`` inside the first [...] before any
    quote, or '' when the line has none. One regular expression per line; the parts
    are then cut out by position."""
    return F.regexp_extract(line, STAMP_PATTERN, 1)


def _part(st: Column, pos: int, length: int) -> Column:
    return F.substring(st, pos, length).try_cast("int")


def local_time(line: Column) -> Column:
    """The written local time stamp as timestamp_ntz; NULL if absent or invalid."""
    st = stamp(line)
    month_at = F.instr(F.lit(MONTHS), F.substring(st, 4, 3))
    month = F.when(month_at % 3 == 1, ((month_at + 2) / 3).cast("int"))
    return F.try_make_timestamp_ntz(
        _part(st, 8, 4), month, _part(st, 1, 2), _part(st, 13, 2), _part(st, 16, 2), _part(st, 19, 2)
    )


def logged_at(line: Column) -> Column:
    """The logged instant: written local time minus written offset, as UTC wall clock."""
    st = stamp(line)
    sign = F.when(F.substring(st, 22, 1) == "-", -1).otherwise(1)
    offset = sign * (_part(st, 23, 2) * 60 + _part(st, 25, 2))
    return F.timestamp_add("MINUTE", -offset, local_time(line))


def offset_minutes(line: Column) -> Column:
    """The written UTC offset after the time inside the first [...] before any quote,
    in minutes (+0100 is 60); NULL if absent."""
    sign = F.when(F.regexp_extract(line, OFFSET_PATTERN, 1) == "-", -1).otherwise(1)
    hours = F.regexp_extract(line, OFFSET_PATTERN, 2).try_cast("int")
    mins = F.regexp_extract(line, OFFSET_PATTERN, 3).try_cast("int")
    return sign * (hours * 60 + mins)
