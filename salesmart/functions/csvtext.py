"""Column expressions that split and type one line of CSV text.

Deliveries arrive as physical lines. These expressions split a line into fields (commas outside
double quotes; a quoted field loses its quotes and doubled quotes become one) and parse each
typed field strictly, giving NULL for anything that does not parse. Everything runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import LINE_FIELDS, PRICE_TYPE

# One field per match, on the line with a comma put in front: a comma, then any run of quoted parts
# and text without commas; a quote that is never closed is text. Every match starts with its own
# comma, so empty fields are never skipped. Possessive quantifiers keep long quoted descriptions
# linear.
FIELD_PATTERN = r',((?:"[^"]*+"|[^,"]++)*+(?:"[^,]*+)?+)'
# A field that its quotes enclose whole, with the quotes inside doubled.
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'

# Strict field formats. They end at the very end of the field; ``$`` would let a carriage return follow.
QUANTITY_PATTERN = r"^[+-]?[0-9]+\z"
INVOICE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,4})?\z"
CUSTOMER_ID_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"

TYPED_FIELDS = ("quantity", "invoice_date", "price", "customer_id")


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return (the CR of a CRLF line end)."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank_line(line: Column) -> Column:
    """An empty line or one holding only a carriage return."""
    return (line == "") | (line == "\r")


def split_fields(line: Column) -> Column:
    """The raw fields of a line, quotes still on, as array<string>."""
    return F.regexp_extract_all(F.concat(F.lit(","), strip_line_end(line)), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove double quotes that enclose the whole field and undouble those inside; a field with
    text around its quotes is unchanged."""
    quoted = field.rlike(QUOTED_PATTERN)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def field_text(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) as text: unquoted, NULL when missing or empty."""
    raw = unquote(F.get(fields, i))
    return F.when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def parse_quantity(text: Column) -> Column:
    """Optional sign and digits within int range, else NULL ('3.0' and 'two' are NULL)."""
    return F.when(text.rlike(QUANTITY_PATTERN), text.try_cast("int"))


def parse_invoice_date(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` as a wall-clock timestamp_ntz, else NULL."""
    return F.when(text.rlike(INVOICE_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_price(text: Column) -> Column:
    """A plain decimal number with at most four decimals, as decimal(12,4), else NULL."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE_TYPE))


def parse_customer_id(text: Column) -> Column:
    """A decimal number with a zero fraction (``12345.0``) as bigint, else NULL."""
    return F.when(
        text.rlike(CUSTOMER_ID_PATTERN),
        F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("long"),
    )


PARSERS = {
    "quantity": parse_quantity,
    "invoice_date": parse_invoice_date,
    "price": parse_price,
    "customer_id": parse_customer_id,
}


def mended_texts(fields: Column) -> dict[str, Column]:
    """The eight fields as text with other ways of writing numbers and dates put into the strict formats.

    A price with a decimal comma has split into two fields of digits, which become one again. A pound
    sign before a price goes, as do a point and zeros after a quantity. ``dd/MM/yyyy HH:mm`` is a time
    with no seconds. Anything else is left as it is written."""
    digits = [unquote(F.get(fields, i)) for i in (5, 6)]
    comma = (F.size(fields) == 9) & digits[0].rlike(r"^[0-9]+\z") & digits[1].rlike(r"^[0-9]+\z")
    texts = {name: field_text(fields, i) for i, name in enumerate(LINE_FIELDS)}
    texts["price"] = F.when(comma, F.concat_ws(".", *digits)).otherwise(
        F.regexp_replace(texts["price"], "^£", ""))
    for i, name in enumerate(LINE_FIELDS[6:], start=6):
        texts[name] = F.when(comma, field_text(fields, i + 1)).otherwise(texts[name])
    texts["quantity"] = F.regexp_replace(texts["quantity"], r"^([+-]?[0-9]+)\.0+\z", "$1")
    texts["invoice_date"] = F.regexp_replace(
        texts["invoice_date"], r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$2-$1 $4:00")
    return texts | {"_n": F.when(comma, F.lit(8)).otherwise(F.size(fields))}


def field_texts(fields: Column) -> dict[str, Column]:
    """The eight fields as text columns (unquoted, empty as NULL), bound by position."""
    return {name: field_text(fields, i) for i, name in enumerate(LINE_FIELDS)}


def typed_fields(texts: dict[str, Column] | None = None) -> dict[str, Column]:
    """The eight typed line columns from their text columns (by default, columns of those names)."""
    texts = texts or {n: F.col(n) for n in LINE_FIELDS}
    return {n: PARSERS[n](texts[n]) if n in PARSERS else texts[n] for n in LINE_FIELDS}


def quarantine_reason(field_count: Column, texts: dict[str, Column] | None = None,
                      expected: int = len(LINE_FIELDS)) -> Column:
    """Why a line is rejected, or NULL: ``field_count`` if it has other than ``expected`` fields,
    else the first typed field (quantity, invoice_date, price, customer_id) that is non-empty and
    does not parse."""
    texts = texts or {n: F.col(n) for n in LINE_FIELDS}
    reason = F.when(field_count != expected, F.lit("field_count"))
    for name in TYPED_FIELDS:
        text = texts[name]
        reason = reason.when(text.isNotNull() & PARSERS[name](text).isNull(), F.lit(name))
    return reason
