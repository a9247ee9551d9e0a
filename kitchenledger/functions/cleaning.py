"""Column rules that turn raw export cells into typed values.

Every rule is a pure Column -> Column builder evaluated inside the JVM (regular
expressions, ``when`` chains, date arithmetic); no Python runs per row. Rules
that can reject a value return a (value, error) pair instead of raising, so one
bad cell never aborts a distributed job: the caller decides whether the record
is skipped, quarantined or fails its file.

Intermediate results that a rule needs more than once (the parts of a clock
duration, the groups of a date) are bound once with ``let``, so each cell is
parsed once however many outputs read the parse. Spark evaluates ``let`` without
generated code, so cells in the usual spelling of a number, date or duration
take a plain expression with the same result first.

The input cell is the trimmed text of the CSV cell; a blank or missing cell is
the empty string.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of every cell: ASCII white space, every
# Unicode space separator (no-break spaces included) and the byte-order mark.
EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"

# A quote anywhere in a line, or white space next to a comma or an end of the line.
UNTIDY_LINE = r'(?s)[\s\p{Z}\x{FEFF}"](?:(?<=")|(?<=^.|,.)|(?=,|$))'

# One CSV cell: unquoted characters or quoted segments ("" inside quotes is a
# literal quote; an unterminated quote runs to the end of the line).
# Runs are matched possessively so the regex engine's recursion depth grows with
# the number of quoted segments, not with the length of the line.
CSV_CELL = r'(?<=^|,)(?:[^,"]++|"(?:[^"]++|"")*+(?:"|$))*+'
QUOTED_SEGMENT = r'"((?:[^"]++|"")*+)(?:"|$)'

# Leading decimal number (sign, digits, point, exponent), as a number-prefix reader takes it.
LEADING_FLOAT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# Leading number of a money cell once everything but digits, '.' and '-' is gone.
MONEY_PREFIX = r"^(-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
LEADING_INT = r"^\s*([+-]?[0-9]+)"

ISO_DATETIME = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
                r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$")
US_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:\s+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
UK_DATETIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"
CLOCK_TIME = r"^([0-9]{1,2}):([0-9]{2})$"
# Usual spellings that need no further parsing. Each matches only values that the full rule accepts.
PLAIN_NUMBER = r"^[0-9]{1,15}(?:\.[0-9]{1,15})?$"
PLAIN_MINUTES = r"^[0-9]{1,6}(?:\.[0-9]{1,6})?$"
PLAIN_CLOCK = r"^[0-9]{2}:[0-5][0-9]:[0-5][0-9]$"
PLAIN_ISO = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?$"
PLAIN_US = r"^[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}(?: [0-9]{1,2}:[0-9]{2})?$"
PLAIN_UK = r"^(?:0[1-9]|1[0-9]|2[0-8])/(?:0[1-9]|1[0-2])/[1-9][0-9]{3} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# Separators between the numeric fields of the date shapes above.
DATE_SEPARATORS = r"[-/:T .\s]+"


@dataclass(frozen=True)
class Checked:
    """A cleaned value and a flag for values that would stop a load."""

    value: Column
    error: Column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``)."""
    return F.get(F.transform(F.array(value), body), 0)


# The characters EDGE_SPACE strips, listed so most cells skip the regex: ASCII white
# space, the Unicode space separators, line and paragraph separators, and the BOM.
EDGE_CHARS = ("\x20", "\t", "\n", "\x0b", "\x0c", "\r", "\u00a0", "\u1680", "\u2000", "\u2001", "\u2002",
              "\u2003", "\u2004", "\u2005", "\u2006", "\u2007", "\u2008", "\u2009", "\u200a", "\u2028",
              "\u2029", "\u202f", "\u205f", "\u3000", "\ufeff")


def trim_edges(c: Column) -> Column:
    """Strip white space (Unicode spaces and the byte-order mark included) from both ends."""
    padded = F.substring(c, 1, 1).isin(*EDGE_CHARS) | F.substring(c, -1, 1).isin(*EDGE_CHARS)
    return F.when(padded, F.regexp_replace(c, F.lit(EDGE_SPACE), F.lit(""))).otherwise(c)


def unquote(c: Column) -> Column:
    """Drop quote characters of quoted segments; "" inside quotes becomes one quote."""
    return F.when(F.instr(c, '"') > 0, F.regexp_replace(
        F.regexp_replace(c, F.lit(QUOTED_SEGMENT), F.lit("$1")), F.lit('""'), F.lit('"'))).otherwise(c)


def split_csv_line(line: Column) -> Column:
    """array<string> of trimmed cells of one CSV line (quotes toggle, "" is a literal quote).

    Most lines have neither quotes nor cells to trim and are only split.
    """
    bare = F.split(line, ",", -1)
    cells = F.when(F.instr(line, '"') > 0, F.regexp_extract_all(line, F.lit(CSV_CELL), 0)).otherwise(bare)
    return F.when(line.rlike(UNTIDY_LINE), F.transform(F.transform(cells, unquote), trim_edges)).otherwise(bare)


def blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def leading_float(c: Column) -> Column:
    """The number a prefix reader takes from the start of the text; null if none."""
    return _group(c, LEADING_FLOAT, 1).try_cast("double")


def clean_number(c: Column) -> Column:
    """Money and count cells: drop all but digits, '.' and '-', then read the leading number.

    No match extracts '', which the cast turns into null.
    """
    digits = F.regexp_replace(c, F.lit(r"[^0-9.\-]"), F.lit(""))
    return (F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))
            .when(~blank(c), _group(digits, MONEY_PREFIX, 1).try_cast("double")))


def lenient_boolean(c: Column) -> Column:
    """'on', 'true' or '1' in any case is true; anything else (blank too) is false."""
    return F.coalesce(F.lower(c).isin("on", "true", "1"), F.lit(False))


def exact_boolean(c: Column, true_value: str = "1") -> Column:
    """True only for exactly ``true_value``."""
    return F.coalesce(c == true_value, F.lit(False))


def plain_text(c: Column) -> Column:
    """Blank becomes null; other text is kept."""
    return F.when(~blank(c), c)


def text_or(c: Column, fallback: str) -> Column:
    """Blank becomes ``fallback`` ('' or a placeholder)."""
    return F.when(blank(c), F.lit(fallback)).otherwise(c)


def fold_enum(c: Column, values: Column) -> Column:
    """The first listed spelling equal to the cell ignoring case, else the cell unchanged."""
    hits = F.filter(values, lambda v: F.lower(v) == F.lower(c))
    return F.coalesce(F.get(hits, 0), c)


def fold_enum_literal(c: Column, values: list[str] | None) -> Column:
    """fold_enum for a list known when the plan is built."""
    if not values:
        return c
    low = F.lower(c)
    out = c
    for v in reversed(values):
        out = F.when(low == v.lower(), F.lit(v)).otherwise(out)
    return out


def _ts(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    """Timestamp from parts; null for any out-of-range part (second 60 included)."""
    return F.when(s < 60, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def _fields(c: Column) -> Column:
    """The numeric fields of a date cell, split at its separators."""
    return F.split(c, DATE_SEPARATORS)


def _int(parts: Column, i: int, default: int = 0) -> Column:
    return F.coalesce(F.get(parts, i).try_cast("int"), F.lit(default))


def _iso_value(c: Column) -> Column:
    """An ISO date or date-time (already known to match) as wall-clock UTC."""
    def body(zone: Column) -> Column:
        core = F.when(zone == "", c).otherwise(F.substring(c, F.lit(1), F.length(c) - F.length(zone)))

        def build(p: Column) -> Column:
            frac = F.get(p, 6)
            secs = (_int(p, 5).cast("decimal(16,6)")
                    + F.coalesce(F.concat(F.lit("0."), F.substring(frac, 1, 6)).try_cast("decimal(16,6)"),
                                 F.lit(0).cast("decimal(16,6)")))
            return _ts(_int(p, 0), _int(p, 1), _int(p, 2), _int(p, 3), _int(p, 4), secs)

        local = let(_fields(core), build)
        sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        oh = F.substring(zone, 2, 2).try_cast("int")
        om = F.substring(zone, 5, 2).try_cast("int")
        offset = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(sign * (oh * 60 + om))
        ok = zone.isin("", "Z") | ((oh <= 23) & (om <= 59))
        return F.when(ok, F.timestamp_add("MINUTE", -offset, local))

    return let(_group(c, ISO_DATETIME, 8), body)


def _us_value(c: Column) -> Column:
    """A month-first M/D/YYYY[ H:MM[:SS]] cell (already known to match)."""
    return let(_fields(c), lambda p: _ts(_int(p, 2), _int(p, 0), _int(p, 1), _int(p, 3), _int(p, 4), _int(p, 5)))


def free_timestamp(c: Column) -> Column:
    """ISO dates and date-times (zoned ones shifted to UTC) and month-first M/D/YYYY[ H:MM[:SS]].

    Anything else, out-of-range parts included, is null.
    """
    month, day = F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    year_and_time = F.substring_index(c, "/", -1)
    us_as_iso = F.concat(F.substring(year_and_time, 1, 4), F.lit("-"), month, F.lit("-"), day, F.substring(year_and_time, 5, 6))
    return (F.when(c.rlike(PLAIN_ISO), c.try_cast("timestamp_ntz"))
            .when(c.rlike(PLAIN_US), us_as_iso.try_cast("timestamp_ntz"))
            .when(c.rlike(ISO_DATETIME), _iso_value(c))
            .when(c.rlike(US_DATETIME), _us_value(c))).cast("timestamp_ntz")


def _checked(value: Column, error: Column) -> Column:
    return F.struct(value.alias("value"), error.alias("error"))


def uk_timestamp_struct(c: Column) -> Column:
    """struct<value timestamp_ntz, error boolean> of the day-first rule (see ``uk_timestamp``)."""
    def uk(p: Column) -> Column:
        d, mo, y, h, mi, s = (_int(p, i) for i in range(6))
        in_range = (d >= 1) & (d <= 31) & (mo >= 1) & (mo <= 12) & (h <= 23) & (mi <= 59) & (s <= 59)
        value = F.timestamp_add("DAY", d - 1, _ts(y, mo, F.lit(1), h, mi, s))
        return let(F.when(in_range, value), lambda v: _checked(v, v.isNull()))

    none = F.lit(None).cast("timestamp_ntz")
    as_iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2), F.substring(c, 11, 9))
    return (F.when(blank(c), _checked(none, F.lit(False)))
            .when(c.rlike(PLAIN_UK), _checked(as_iso.try_cast("timestamp_ntz"), F.lit(False)))
            .when(c.rlike(UK_DATETIME), let(_fields(c), uk))
            .otherwise(let(free_timestamp(c), lambda v: _checked(v, v.isNull()))))


def uk_timestamp(c: Column) -> Checked:
    """Day-first D/M/YYYY H:MM:SS with a range check; other shapes fall back to free_timestamp.

    A day past the month's end rolls into the next month. Blank is null without
    error; out-of-range parts or an unreadable value are errors.
    """
    s = uk_timestamp_struct(c)
    return Checked(s["value"], s["error"])


def add_clock_time(date_value: Column, time_cell: Column) -> Column:
    """The date's midnight plus an H:MM or HH:MM time (no range check, so 25:00 rolls over).

    A blank time leaves the date as it is; a time of any other shape gives null.
    """
    midnight = F.date_trunc("day", date_value).cast("timestamp_ntz")
    hours, minutes = (F.substring_index(time_cell, ":", part).try_cast("int") for part in (1, -1))
    return (F.when(date_value.isNull(), F.lit(None))
            .when(blank(time_cell), date_value)
            .when(time_cell.rlike(CLOCK_TIME), F.timestamp_add("MINUTE", hours * 60 + minutes, midnight))).cast("timestamp_ntz")


def duration_struct(c: Column) -> Column:
    """struct<value int, error boolean> of the duration rule (see ``duration_minutes``)."""
    def clock(parts: Column) -> Column:
        nums = F.transform(parts, lambda p: F.coalesce(_group(p, LEADING_INT, 1).try_cast("double"), F.lit(0.0)))

        def assess(v: Column) -> Column:
            hh, mm = F.get(v, 0), F.get(v, 1)
            ss = F.coalesce(F.get(v, 2), F.lit(0.0))
            bad = (F.size(parts) > 3) | (hh < 0) | (mm < 0) | (mm > 59) | (ss < 0) | (ss > 59)
            minutes = hh * 60 + mm + F.when(ss >= 30, F.lit(1)).otherwise(F.lit(0))
            return _checked(F.when(~bad, minutes).try_cast("int"), bad)

        return let(nums, assess)

    def decimal(x: Column) -> Column:
        bad = x.isNull() | (x < 0)
        return _checked(F.when(~bad, F.floor(x + F.lit(0.5))).try_cast("int"), bad)

    none, fine = F.lit(None).cast("int"), F.lit(False)
    hours, minutes = (F.substring(c, at, 2).try_cast("int") for at in (1, 4))
    rounded = F.when(F.substring(c, 7, 2) >= "30", F.lit(1)).otherwise(F.lit(0))
    return (F.when(blank(c), _checked(none, fine))
            .when(c.rlike(PLAIN_CLOCK), _checked(hours * 60 + minutes + rounded, fine))
            .when(c.rlike(PLAIN_MINUTES), _checked(F.floor(c.try_cast("double") + F.lit(0.5)).try_cast("int"), fine))
            .when(F.instr(c, ":") > 0, let(F.split(c, ":"), clock))
            .otherwise(let(leading_float(c), decimal)))


def duration_problem(c: Column) -> Column:
    """What is wrong with a duration cell that has an error."""
    return (F.when(F.size(F.split(c, ":")) > 3, F.lit("Invalid time format"))
            .when(F.instr(c, ":") > 0, F.lit("Invalid time values"))
            .otherwise(F.lit("Invalid numeric time value")))


def timestamp_problem(c: Column) -> Column:
    """What is wrong with a day-first timestamp cell that has an error."""
    return F.when(c.rlike(UK_DATETIME), F.lit("Invalid date/time components")).otherwise(F.lit("Invalid date format"))


def duration_minutes(c: Column) -> Checked:
    """Decimal minutes or H:M[:S] clock durations as whole minutes, halves up.

    Clock parts are read from their leading digits (0 if none); four or more
    parts, negative parts, or minutes/seconds over 59 are errors. A decimal that
    is negative or missing is an error. Blank is null without error.
    """
    s = duration_struct(c)
    return Checked(s["value"], s["error"])


def delivery_type(c: Column) -> Column:
    """'delivery', 'collection' or 'pickup' in any case, upper-cased; anything else UNKNOWN."""
    low = F.lower(c)
    return F.when(low.isin("delivery", "collection", "pickup"), F.upper(c)).otherwise(F.lit("UNKNOWN"))


def percent_label(x: Column) -> Column:
    """round(100 x) with halves up, followed by '%'."""
    return F.concat(F.floor(x * 100 + F.lit(0.5)).cast("bigint").cast("string"), F.lit("%"))


def accept_status(c: Column) -> Column:
    """'on' -> 'accepted'; a leading number x -> round(100x)%; blank -> 'unknown'; else kept."""
    return (F.when(F.lower(c) == "on", F.lit("accepted"))
            .when(blank(c), F.lit("unknown"))
            .otherwise(let(leading_float(c), lambda x: F.when(x.isNotNull(), percent_label(x)).otherwise(c))))


def percentage(c: Column) -> Column:
    """A leading number x -> round(100x)%; anything else 'unknown'."""
    return let(leading_float(c), lambda x: F.when(x.isNotNull(), percent_label(x)).otherwise(F.lit("unknown")))


def platform1_status(c: Column) -> Column:
    """'completed' -> COMPLETED, 'canceled' -> REJECTED_CUSTOMER, anything else REJECTED (any case)."""
    low = F.lower(c)
    return (F.when(low == "completed", F.lit("COMPLETED"))
            .when(low == "canceled", F.lit("REJECTED_CUSTOMER"))
            .otherwise(F.lit("REJECTED")))
