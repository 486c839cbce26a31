"""Column expressions shared by the operators.

All of these build JVM-side Catalyst expressions; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from dukkan.functions.schemas import MONEY, RATE

# Order statuses counted as revenue (money received) and as sold (keys owed or delivered).
REVENUE_STATUSES = ["paid", "processing", "completed"]
SOLD_STATUSES = ["processing", "completed"]

# Fixed point in time used where the shop would read the clock.
DEFAULT_AS_OF = _dt.datetime(2026, 7, 1, 0, 0, 0)

DEFAULT_VAT_RATE = Decimal("15.00")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ts_lit(value: _dt.datetime | str) -> Column:
    """A timestamp literal interpreted in the session zone (UTC)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def date_lit(value: _dt.date | str) -> Column:
    return F.to_date(F.lit(str(value)))


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; other characters keep their case."""
    return F.translate(col, _UPPER, _LOWER)


def like_term_pattern(term: str) -> str:
    """LIKE pattern for a contains-search: ASCII-folded term wrapped in %, where
    % and _ in the term stay wildcards and a backslash is an ordinary character."""
    folded = term.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return f"%{folded}%"


def contains_like(col: Column, term: str) -> Column:
    """Case-insensitive (ASCII only) contains match with LIKE wildcards; null never matches."""
    return F.coalesce(ascii_lower(col).like(like_term_pattern(term)), F.lit(False))


def money(col: Column) -> Column:
    """Cast to decimal(18,2) riyals."""
    return col.cast(MONEY)


def round_money(col: Column) -> Column:
    """Round half away from zero to cents, as decimal(18,2); null where that is too small."""
    return F.round(col, 2).try_cast(MONEY)


def sum_money(col: Column) -> Column:
    """Sum of money, zero when there is nothing to sum."""
    return F.coalesce(F.sum(col), F.lit(Decimal("0.00"))).cast(MONEY)


def percent_of(amount: Column, percent: Column) -> Column:
    """amount x percent / 100 from the amount as given, to six places; null where the amount is too large."""
    return (amount.try_cast("decimal(24,6)") * percent.try_cast("decimal(10,2)") * F.lit(Decimal("0.01"))).try_cast("decimal(28,6)")


def vat_on(net: Column, rate: Column) -> Column:
    """VAT = net x rate / 100, exact, from an unrounded net amount."""
    return (net.cast("decimal(24,6)") * rate.cast(RATE) * F.lit(Decimal("0.01"))).cast("decimal(34,10)")


def to_halalas(riyals: Column) -> Column:
    """Riyals to whole halalas, rounded half up."""
    return F.round(riyals.cast(MONEY) * F.lit(100), 0).cast("long")


def halalas_to_riyals(halalas: Column) -> Column:
    """Whole halalas (any numeric or numeric text) to riyals as an exact decimal."""
    return (halalas.cast("string").try_cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def is_whole_number_text(text: Column) -> Column:
    """True when the text is a number without a fractional part (1, -1, 1.0)."""
    as_dec = text.try_cast("decimal(38,9)")
    return F.coalesce(as_dec == F.floor(as_dec), F.lit(False))


def whole_number(text: Column) -> Column:
    """The integer value of a whole-number text, else null (12abc, 1.5 and '' give null)."""
    as_dec = text.try_cast("decimal(38,9)")
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("long"))


def json_keys(body: Column) -> Column:
    """Top-level keys of a JSON object text; null when the text is not a valid JSON object."""
    return F.json_object_keys(body)


def is_json_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    The key reader stops after the first object and takes single quotes, so the text
    must also be one element of an array and parse without single quotes.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    strict = F.from_json(body, "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(json_keys(body).isNotNull() & alone & strict, F.lit(False))


def has_key(body: Column, key: str) -> Column:
    """Whether a JSON object text names the key (present, even with a null value)."""
    return F.coalesce(F.array_contains(json_keys(body), F.lit(key)), F.lit(False))


def non_empty(col: Column) -> Column:
    """True when the text is present and not empty."""
    return F.coalesce(col != F.lit(""), F.lit(False))


def trim_whitespace(col: Column) -> Column:
    """Trim all white space (spaces, tabs, CR, LF and other Unicode spaces) at both ends."""
    return F.regexp_replace(col, r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$", "")


def hmac_sha256_hex(message: Column, secret: str) -> Column:
    """HMAC-SHA256 (RFC 2104) of the message's UTF-8 bytes as lower-case hex.

    The secret is fixed per job, so its inner and outer padded keys are
    literals and the whole computation stays two built-in sha2 calls.
    """
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\x00")
    inner_pad = bytes(b ^ 0x36 for b in key)
    outer_pad = bytes(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)



# Arabic display labels of order statuses, as the admin pages show them.
ORDER_STATUS_LABELS_AR = {
    "pending": "انتظار",
    "paid": "مدفوع",
    "processing": "معالجة",
    "completed": "مكتمل",
    "failed": "فشل",
    "cancelled": "ملغي",
    "refunded": "مسترد",
}


def status_label_ar(status: Column) -> Column:
    """Arabic label of an order status; an unknown status shows as itself."""
    mapping = F.create_map(*[F.lit(x) for pair in ORDER_STATUS_LABELS_AR.items() for x in pair])
    return F.coalesce(F.try_element_at(mapping, status), status)
