"""Column expressions for the cleaning and reporting rules.

Everything here returns a built-in Spark ``Column``: no Python runs per
row, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscope import rules

ColumnOrName = Column | str

# Month/day/year with one or two digit month and day and a four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_FORMAT = "M/d/yyyy"
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scalar(df) -> Column:
    """The single value of a one-row, one-column aggregate, as a literal.

    The aggregate runs once (a partially aggregated pass over the pruned
    columns) and only its one value reaches the driver; the literal can then
    be used any number of times without re-running it.
    """
    row = df.first()
    dtype = df.schema.fields[0].dataType.simpleString()
    return F.lit(None if row is None else row[0]).cast(dtype)


def fail(message: str, value: ColumnOrName | None = None) -> Column:
    """An expression that aborts the job with ``message`` when evaluated."""
    text = F.lit(message)
    if value is not None:
        text = F.concat(text, F.lit(": "), F.coalesce(col(value).cast("string"), F.lit("NULL")))
    return F.raise_error(text)


def text_after(c: ColumnOrName, marker: str) -> Column:
    """Text after the first ``marker``; the whole text when there is none."""
    c = col(c)
    pos = F.instr(c, marker)
    return F.when(pos == 0, c).otherwise(c.substr(pos + F.lit(len(marker)), F.length(c) + F.lit(1)))


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip U+0020 spaces from both ends (no other whitespace)."""
    return F.btrim(col(c), F.lit(" "))


def try_decimal(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    return col(c).try_cast(f"decimal({precision},{scale})")


def plain_decimal(c: ColumnOrName) -> Column:
    """Digits with an optional sign and decimal point as money; NULL for any other text."""
    return F.when(col(c).rlike(PLAIN_NUMBER), try_decimal(c))


def strict_decimal(c: ColumnOrName, what: str, precision: int = 10, scale: int = 2) -> Column:
    """Text as a decimal; text that does not parse aborts the job."""
    parsed = try_decimal(c, precision, scale)
    return F.when(col(c).isNotNull() & parsed.isNull(), fail(f"unreadable {what}", c)).otherwise(parsed)


def money_text_to_decimal(c: ColumnOrName, what: str = "price") -> Column:
    """Currency text such as ``A£1,150.75`` to decimal(10,2), strictly."""
    digits = F.replace(text_after(c, "£"), F.lit(","), F.lit(""))
    return strict_decimal(digits, what)


def mdy_date(c: ColumnOrName) -> Column:
    """Month/day/year text to a date; NULL for NULL, empty or unreadable text."""
    c = col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, MDY_FORMAT))


def mdy_date_failed(c: ColumnOrName) -> Column:
    """True where the text is non-empty and not a valid month/day/year date."""
    c = col(c)
    return F.coalesce(c != F.lit(""), F.lit(False)) & mdy_date(c).isNull()


def repaired_mdy_date(c: ColumnOrName, fixes: dict[str, str] | None = None) -> Column:
    """``mdy_date`` after replacing known malformed texts by the ISO date they stand for."""
    c = col(c)
    out = mdy_date(c)
    for bad, iso in (fixes or {}).items():
        out = F.when(c == F.lit(bad), F.lit(iso).cast("date")).otherwise(out)
    return out


def unless(bad: Column, what: str, value: ColumnOrName) -> Column:
    """A condition for ``where`` that always holds, or aborts the job where ``bad`` does.

    As a filter it is checked for every row, even if no later step uses the
    column or keeps the row.
    """
    return F.when(F.coalesce(bad, F.lit(False)), fail(what, value).cast("boolean")).otherwise(F.lit(True))


def require_date(raw: ColumnOrName, parsed: ColumnOrName, what: str) -> Column:
    """``parsed``, aborting where non-empty ``raw`` text gave no date."""
    raw, parsed = col(raw), col(parsed)
    bad = F.coalesce(raw != F.lit(""), F.lit(False)) & parsed.isNull()
    return F.when(bad, fail(f"unreadable {what}", raw)).otherwise(parsed)


def strict_mdy_date(c: ColumnOrName, what: str, fixes: dict[str, str] | None = None) -> Column:
    """Month/day/year text to a date; empty is NULL, unreadable text aborts.

    ``fixes`` maps known malformed texts to the ISO date they stand for.
    For wide tables prefer ``repaired_mdy_date`` in one projection and
    ``require_date`` in the next, so each text is parsed only once.
    """
    return require_date(c, repaired_mdy_date(c, fixes), what)


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole years from ``start`` to ``end``, truncated toward zero.

    The year difference, less one when the later date's month and day come
    before the earlier date's; negative when ``end`` precedes ``start``.
    """
    s, e = col(start), col(end)

    def forward(a: Column, b: Column) -> Column:
        short = (F.month(b) < F.month(a)) | (
            (F.month(b) == F.month(a)) & (F.dayofmonth(b) < F.dayofmonth(a)))
        return F.year(b) - F.year(a) - F.when(short, 1).otherwise(0)

    return F.when(e >= s, forward(s, e)).otherwise(-forward(e, s))


def add_years(date: ColumnOrName, years: ColumnOrName) -> Column:
    """Date plus whole years; 29 February lands on 28 February."""
    return F.add_months(col(date), col(years) * 12)


def latest_date(cols: Iterable[ColumnOrName], missing: str = rules.MISSING_DATE) -> Column:
    """Greatest of several dates, a missing one counting as ``missing``."""
    return F.greatest(*[F.coalesce(col(c), F.lit(missing).cast("date")) for c in cols])


def _as_units(c: ColumnOrName) -> Column:
    # Counts and two-place money both become exact integers (money in cents).
    return (col(c).cast("decimal(38,2)") * 100).cast("decimal(38,0)")


def rounded_ratio(num: ColumnOrName, den: ColumnOrName, places: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero, as a double.

    Computed in exact integer arithmetic so no intermediate rounding can move
    a value across a half-way point; NULL when ``den`` is 0 or NULL. Inputs
    may be counts or decimals with at most two places.
    """
    a, b = _as_units(num), _as_units(den)
    scale = 10 ** places
    # round(x) = floor((2 * scale * factor * |a| + |b|) / (2 * |b|)) / scale
    top = F.abs(a) * F.lit(2 * scale * factor) + F.abs(b)
    bottom = F.abs(b) * 2
    whole = _exact_div(top, bottom)
    sign = F.signum(a) * F.signum(b)
    return F.when(b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise(
        (sign * whole).cast("double") / F.lit(float(scale)))


def _exact_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative integral decimals, exactly."""
    # a - a % b is a multiple of b, so the division below has no remainder.
    return ((a - a % b) / b).cast("decimal(38,0)")


def pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Percentage ``100 * num / den`` rounded half away from zero to 2 places."""
    return rounded_ratio(num, den, places=2, factor=100)


def exact_percentage(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Unrounded ``100 * num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    a = col(num).cast("decimal(38,2)")
    b = col(den).cast("decimal(38,2)")
    return F.when(b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise(
        (a * 100).cast("double") / b.cast("double"))


def money(c: ColumnOrName) -> Column:
    """Whole currency units with comma thousands separators; NULL stays NULL."""
    return F.format_number(F.round(col(c).cast("decimal(38,2)"), 0), 0)


def rank_of(c: ColumnOrName, ordered: Sequence[str]) -> Column:
    """1-based position of the value in ``ordered``; unlisted or NULL ranks last."""
    c = col(c)
    out = F.lit(len(ordered) + 1)
    for i, v in reversed(list(enumerate(ordered, start=1))):
        out = F.when(c == F.lit(v), F.lit(i)).otherwise(out)
    return out


def map_values(c: ColumnOrName, mapping: Sequence[tuple[str, Sequence[str]]], default: str | None) -> Column:
    """Label each value by the first group listing it (exact match)."""
    c = col(c)
    out = F.lit(default)
    for label, values in reversed(list(mapping)):
        out = F.when(c.isin(list(values)), F.lit(label)).otherwise(out)
    return out


def bucket(c: ColumnOrName, ranges: Sequence[tuple[str, object, object]], default: str | None) -> Column:
    """Label inclusive ranges ``(label, low, high)``; first match wins.

    A ``None`` bound is open. NULL input takes the default.
    """
    c = col(c)
    out = F.lit(default)
    for label, low, high in reversed(list(ranges)):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (c >= F.lit(low))
        if high is not None:
            cond = cond & (c <= F.lit(high))
        out = F.when(c.isNotNull() & cond, F.lit(label)).otherwise(out)
    return out
