"""Column cleaning rules for the landing feeds.

Every function returns a Spark ``Column`` built from built-in expressions, so the
rules run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Date layouts tried in order; the first one that reads the whole text wins.
# Slashes are day-first, dashes month-first.
DATE_LAYOUTS = ["yyyy-M-d", "d/M/yyyy", "M-d-yyyy", "yyyy-M-d H:m:s"]

# Parts of the day by hour: 0-5, 6-11, 12-17, 18-23.
DAY_PARTS = [(0, 5, "Madrugada"), (6, 11, "Mañana"), (12, 17, "Tarde"), (18, 23, "Noche")]

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_CLOCK = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Money text as the feeds' macro reads it.

    Read the trimmed text as a number; failing that, read it with every ',' as '.';
    round half up to cents; anything unreadable is 0. So '1,234' is 1.23 and
    '1.234,50' or '$100' are 0.
    """
    s = F.trim(_col(c))
    direct = s.try_cast("decimal(38,9)")
    comma = F.regexp_replace(s, ",", ".").try_cast("decimal(38,9)")
    value = F.coalesce(direct, comma)
    return F.coalesce(F.round(value, 2).try_cast(MONEY), F.lit(0).cast(MONEY))


def money_locale(c) -> Column:
    """Money text with currency signs and either thousands convention.

    '$', '€', '£' and outer spaces are removed. With both '.' and ',', the mark that
    comes last is the decimal mark and the other a thousands separator; with only
    ',', the comma is the decimal mark. Rounded half up to cents; unreadable is 0.
    """
    s = F.trim(F.translate(_col(c), "$€£", ""))
    has_dot = F.instr(s, ".") > 0
    has_comma = F.instr(s, ",") > 0
    comma_last = F.locate(",", F.reverse(s)) < F.locate(".", F.reverse(s))
    normal = (
        F.when(has_dot & has_comma & comma_last, F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", "."))
        .when(has_dot & has_comma, F.regexp_replace(s, ",", ""))
        .when(has_comma, F.regexp_replace(s, ",", "."))
        .otherwise(s)
    )
    value = normal.try_cast("decimal(38,9)")
    return F.coalesce(F.round(value, 2).try_cast(MONEY), F.lit(0).cast(MONEY))


def date_text(c) -> Column:
    """Date text read with the first layout of ``DATE_LAYOUTS`` that fits the whole text."""
    s = F.trim(_col(c))
    return F.coalesce(*[F.try_to_date(s, p) for p in DATE_LAYOUTS])


def instant(c, zone: str = "UTC") -> Column:
    """Exported instant text as a timestamp.

    'yyyy-MM-dd HH:mm:ss' (or with 'T' and fractions) without zone is local time in
    ``zone``; a trailing 'Z' or '+hh:mm' offset is honoured. Time-only text, '-',
    blanks and anything else give NULL. Assumes the session time zone is UTC.
    """
    s = F.trim(_col(c))
    ok = s.rlike(_INSTANT)
    parsed = s.try_cast("timestamp")
    zoneless = parsed if zone == "UTC" else F.to_utc_timestamp(parsed, zone)
    return F.when(ok & s.rlike(_HAS_ZONE), parsed).when(ok, zoneless)


def clock_seconds(c, valid_clock: bool) -> Column:
    """'H:MM:SS' text (one or two hour digits) as seconds, without trimming.

    With ``valid_clock`` the value must also be a real clock time (hour < 24,
    minute and second < 60); otherwise any two-digit minute and second is accepted.
    Text that does not match gives NULL.
    """
    s = _col(c)
    h = F.regexp_extract(s, _CLOCK, 1).cast("long")
    m = F.regexp_extract(s, _CLOCK, 2).cast("long")
    sec = F.regexp_extract(s, _CLOCK, 3).cast("long")
    ok = s.rlike(_CLOCK)
    if valid_clock:
        ok = ok & (h < 24) & (m < 60) & (sec < 60)
    return F.when(ok, h * 3600 + m * 60 + sec)


def wait_seconds(c) -> Column:
    """Queue wait: a valid clock time in seconds, else NULL."""
    return clock_seconds(c, valid_clock=True)


def talk_seconds(c) -> Column:
    """Talk time: 'H:MM:SS' up to 99:99:99 in seconds, else 0."""
    return F.coalesce(clock_seconds(c, valid_clock=False), F.lit(0).cast("long"))


def whole_number(c) -> Column:
    """Trimmed integer text as a long; fractions and junk give NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("long"))


def pad_national_id(c) -> Column:
    """National ids that lost their leading zero (exactly 9 characters) get it back."""
    x = _col(c)
    return F.when(F.length(x) == 9, F.concat(F.lit("0"), x)).otherwise(x)


def days_overdue(c) -> Column:
    """Days-overdue text rounded half away from zero; NULL, junk or negative give 0."""
    n = F.round(F.trim(_col(c)).try_cast("decimal(38,9)"), 0).try_cast("long")
    return F.when(n >= 0, n).otherwise(F.lit(0).cast("long"))


def add_country_code(c, code: str = "57") -> Column:
    x = _col(c)
    return F.concat(F.lit(code), x)


def strip_country_code(c, code: str = "57") -> Column:
    x = _col(c)
    return F.when(F.substring(x, 1, len(code)) == code, F.substr(x, F.lit(len(code) + 1))).otherwise(x)


def apply_overrides(c, overrides: dict[str, str] | None) -> Column:
    """Replace listed values one for one; others pass unchanged."""
    x = _col(c)
    if not overrides:
        return x
    out = None
    for raw, new in overrides.items():
        out = (F.when(x == raw, F.lit(new)) if out is None else out.when(x == raw, F.lit(new)))
    return out.otherwise(x)


def full_name(given, family) -> Column:
    """Trimmed given names, one space, trimmed surnames; NULL when either is NULL."""
    return F.concat(F.trim(_col(given)), F.lit(" "), F.trim(_col(family)))


def first_word(c) -> Column:
    """Text up to its first space (empty when it starts with a space)."""
    return F.substring_index(_col(c), " ", 1)


def first_surname(c) -> Column:
    """First surname when longer than 3 characters, else NULL ('De la Cruz' gives NULL)."""
    w = first_word(c)
    return F.when(F.length(w) > 3, w)


def tidy_label(c, case: str) -> Column:
    """Trim, collapse inner white space and fold case; blank becomes NULL."""
    s = F.trim(F.regexp_replace(_col(c), r"\s+", " "))
    s = F.upper(s) if case == "upper" else F.lower(s)
    return F.when(s != "", s)


def clip_low(c, low=0) -> Column:
    """Raise values below ``low`` to it; NULL stays NULL."""
    x = _col(c)
    return F.when(x < low, F.lit(low).cast("decimal(18,2)") if not isinstance(low, Column) else low).otherwise(x)


def format_amount(c) -> Column:
    """Amount rendered as '1,234,567.50' (half-up cents); NULL stays NULL."""
    return F.format_number(F.round(_col(c).cast("decimal(38,2)"), 2), 2)


def day_part(hour_col) -> Column:
    h = _col(hour_col)
    out = None
    for lo, hi, name in DAY_PARTS:
        cond = h.between(lo, hi)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def sha256_key(*cols) -> Column:
    """Lower-case hex SHA-256 of the parts joined by '|': a repeatable surrogate key."""
    return F.sha2(F.concat_ws("|", *[_col(c).cast("string") for c in cols]), 256)


def elapsed_minutes(start, end) -> Column:
    """Whole minutes elapsed between two instants, truncated."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / 60_000_000).cast("long")
