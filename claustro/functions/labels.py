"""Derived display columns: grade state, seat badge, low-balance flag, content
type of drawings, price by credits, month labels and page counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS_MARK = 5
LOW_BALANCE_FLOOR = 200
PAGE_SIZE = 20
WALK_METRES_PER_MINUTE = 83.3

# Content type served for each lower-cased drawing extension; anything else is a download.
MIME_TYPES = {"png": "image/png", "jpg": "image/jpeg", "jpeg": "image/jpeg", "gif": "image/gif"}
DEFAULT_MIME = "application/octet-stream"

# Subject price by number of credits, as the schema-extension load sets it.
PRICE_BY_CREDITS = {3: "120.00", 4: "160.00", 6: "240.00"}
DEFAULT_PRICE = "150.00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grade_status(grade) -> Column:
    g = _col(grade)
    return (F.when(g.isNull(), F.lit("Pendiente"))
            .when(g >= PASS_MARK, F.lit("Aprobado"))
            .otherwise(F.lit("Suspendido")))


def free_seats(limit, taken) -> Column:
    """limit - taken; null when the limit is null or 0."""
    lim = _col(limit)
    return F.when(lim.isNull() | (lim == 0), F.lit(None).cast("bigint")).otherwise(lim.cast("bigint") - _col(taken))


def seat_badge(free) -> Column:
    f = _col(free)
    return (F.when(f > 3, F.lit("ok"))
            .when(f >= 1, F.lit("pocas"))
            .otherwise(F.lit("completa")))


def balance_low(balance) -> Column:
    """True unless the balance is known and above the floor."""
    b = _col(balance)
    return ~F.coalesce(b > LOW_BALANCE_FLOOR, F.lit(False))


def mime_type(extension) -> Column:
    ext = F.lower(_col(extension))
    lookup = F.create_map(*[x for k, v in MIME_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(lookup, ext), F.lit(DEFAULT_MIME))


def price_by_credits(credits) -> Column:
    c = _col(credits)
    out = F.lit(DEFAULT_PRICE).cast("decimal(8,2)")
    expr = None
    for k, v in PRICE_BY_CREDITS.items():
        expr = (F.when(c == k, F.lit(v).cast("decimal(8,2)")) if expr is None
                else expr.when(c == k, F.lit(v).cast("decimal(8,2)")))
    return expr.otherwise(out)


def month_label(d) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def total_pages(total, per_page: int = PAGE_SIZE) -> Column:
    """max(1, ceil(total / per_page)) as bigint."""
    t = _col(total)
    return F.greatest(F.lit(1).cast("bigint"), F.ceil(t / F.lit(per_page)).cast("bigint"))


def walk_minutes(metres) -> Column:
    """Whole minutes at 83.3 m per minute, rounded half to even."""
    return F.rint(_col(metres) / F.lit(WALK_METRES_PER_MINUTE)).cast("bigint")


def round_half_up_ratio(total_cents, n, out_type: str = "decimal(10,2)") -> Column:
    """Exact quotient total_cents / (100 n) rounded half-up to 2 decimals, with
    integer arithmetic only (no intermediate rounding of the quotient)."""
    s = _col(total_cents).cast("decimal(38,0)")
    cnt = _col(n).cast("decimal(38,0)")
    x = F.abs(s) * 2 + cnt
    y = cnt * 2
    q = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    signed = F.when(s < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / F.lit(100)).cast(out_type)


PREVIEW_CHARS = 120


def money_text(amount) -> Column:
    """Two-decimal amount with the euro sign; an em dash when unknown."""
    a = _col(amount)
    return F.when(a.isNull(), F.lit("—")).otherwise(
        F.concat(F.round(a.cast("decimal(38,4)"), 2).cast("decimal(38,2)").cast("string"), F.lit(" €")))


def preview_text(text, n: int = PREVIEW_CHARS) -> Column:
    """The first n characters followed by '...' when the text is longer."""
    t = _col(text)
    return F.when(F.char_length(t) > n, F.concat(F.substring(t, 1, n), F.lit("..."))).otherwise(t)


def shortened_text(text, most: int = 125, kept: int = 117) -> Column:
    """A text of more than `most` characters cut to `kept` of them, before the last space among these if any, and '...'."""
    t = _col(text)
    head = F.regexp_replace(F.substring(t, 1, kept), r" [^ ]*\z", "")
    return F.when(F.char_length(t) > most, F.concat(head, F.lit("..."))).otherwise(t)
