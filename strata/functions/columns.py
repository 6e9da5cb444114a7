"""Column expressions shared by the jobs.  All run inside the JVM, no Python per row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\x0b\f\r"


def upper_trim(c: str | Column) -> Column:
    """Upper case with surrounding white space removed; NULL stays NULL."""
    return F.upper(F.trim(col_of(c), F.lit(WHITE_SPACE)))


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col_of(c), F.lit(WHITE_SPACE)))


def differs(a: str | Column, b: str | Column) -> Column:
    """NULL-safe inequality: NULL against a value is a difference, NULL against NULL is not."""
    return ~col_of(a).eqNullSafe(col_of(b))


def any_differs(pairs: Iterable[tuple[str | Column, str | Column]]) -> Column:
    out = F.lit(False)
    for a, b in pairs:
        out = out | differs(a, b)
    return out


def stable_bigint_key(*parts: str | Column) -> Column:
    """A positive BIGINT determined only by the given values.

    The first 60 bits of SHA-256 over the length-prefixed, NULL-marked values.
    Length prefixes keep ('ab', 'c') and ('a', 'bc') apart.  The same formula is
    easy to state in other engines, so keys can be checked independently.
    """
    return F.conv(F.substring(F.sha2(fingerprint_text(*parts), 256), 1, 15), 16, 10).cast("bigint")


def stable_text_key(*parts: str | Column) -> Column:
    """A 64-hex-digit SHA-256 key determined only by the given values."""
    return F.sha2(fingerprint_text(*parts), 256)


def fingerprint_text(*parts: str | Column) -> Column:
    """Unambiguous text encoding of values: each is ``<length>:<text>`` or ``~`` for NULL."""
    pieces = []
    for p in parts:
        s = col_of(p).cast("string")
        pieces.append(F.when(s.isNull(), F.lit("~")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.concat_ws("|", *pieces)


def row_checksum(cols: Sequence[str]) -> Column:
    """Per-row 64-bit hash over all given columns, for order-independent table checksums."""
    return F.xxhash64(*[F.col(c) for c in cols])


# How a secret stands in a query plan, for the setting that blanks out parts of plans.
SECRET_PATTERN = r"secret:[0-9]+:.*?:end"


def keyed_token(value: str | Column, secret: str) -> Column:
    """Keyed pseudonym of a value: SHA-256 over the secret and the value.

    Equal values give equal tokens in every table and run; without the secret
    a token cannot be reversed to the value.
    """
    return F.sha2(F.concat(F.lit(f"secret:{len(secret)}:{secret}:end"), col_of(value).cast("string")), 256)


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month")


def yyyymmdd_key(c: str | Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def sorted_name_array(flags: dict[str, Column]) -> Column:
    """Sorted array of the names whose flag is TRUE; a NULL flag counts as FALSE."""
    items = [F.when(F.coalesce(flag, F.lit(False)), F.lit(name)) for name, flag in flags.items()]
    return F.array_sort(F.filter(F.array(*items), lambda x: x.isNotNull()))


# A value contains an email address when it holds local@domain.tld: local made of
# letters, digits and . _ % + -, domain of letters, digits, . and -, and a
# top-level domain of at least two letters (ASCII, case-insensitive).
EMAIL_PATTERN = r"(?i)[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def contains_email(c: str | Column) -> Column:
    return col_of(c).rlike(EMAIL_PATTERN)


def mask_email(c: str | Column) -> Column:
    """First character, then ``***@``, then the domain after the last ``@``.

    The address is trimmed and lower-cased first; NULL when there is no ``@``.
    """
    e = lower_trim(c)
    domain = F.substring_index(e, "@", -1)
    return F.when(F.instr(e, "@") > 0, F.concat(F.substring(e, 1, 1), F.lit("***@"), domain))


def boundaries_crossed(unit: str, start: str | Column, end: str | Column) -> Column:
    """Calendar boundaries crossed between two times (31 Dec to 1 Jan is one year).

    Both ends are truncated to the unit first, then the whole units between
    them are counted, unlike an elapsed-time difference.
    """
    s, e = col_of(start), col_of(end)
    if unit == "year":
        return F.year(e) - F.year(s)
    if unit == "quarter":
        return (F.year(e) * 4 + F.quarter(e)) - (F.year(s) * 4 + F.quarter(s))
    if unit == "month":
        return (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))
    if unit == "week":
        return F.floor(F.datediff(F.date_trunc("week", e), F.date_trunc("week", s)) / 7).cast("int")
    if unit == "day":
        return F.datediff(F.to_date(e), F.to_date(s))
    trunc = {"hour": 3600, "minute": 60, "second": 1}[unit]
    return (F.floor(F.unix_seconds(F.date_trunc(unit, e)) / trunc)
            - F.floor(F.unix_seconds(F.date_trunc(unit, s)) / trunc)).cast("bigint")


def truncate_digits(x: str | Column, digits: int) -> Column:
    """Cut to ``digits`` decimals toward zero (no rounding)."""
    c = col_of(x)
    return F.when(c >= 0, F.floor(c, digits)).otherwise(F.ceil(c, digits))


def json_scalar(text: str | Column, path: str) -> Column:
    """The scalar at ``path`` as text; NULL when the value there is an object or array."""
    v = F.try_parse_json(col_of(text))
    kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
    return F.when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")), F.get_json_object(col_of(text), path))
