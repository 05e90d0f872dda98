"""Reading raw id text as an integer key, the way a JavaScript ``Number(text)`` does.

The job API takes ids from URL path text and converts them with ``Number``: white space
around the text is ignored, an empty text is 0, decimals may carry a sign, a fraction and
an exponent, and ``0x`` hexadecimal is read. A value is a usable key only when it is a
whole number inside the bigint range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.predicates import c

# Characters JavaScript strips around a number: ASCII white space, line terminators,
# no-break and other Unicode spaces, and the byte order mark.
_JS_SPACE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_HEX = r"\A0[xX][0-9a-fA-F]+\z"

# Bounds of a signed 64-bit key, as doubles (2^63 is not representable as a bigint).
_BIGINT_BOUND = 9.223372036854775807e18


def js_number_key(text: str | Column) -> Column:
    """The bigint key the text denotes, or null when it is not a whole in-range number."""
    trimmed = F.regexp_replace(c(text), rf"\A{_JS_SPACE}+|{_JS_SPACE}+\z", "")
    as_double = trimmed.try_cast("double")
    decimal_value = F.when(trimmed == "", F.lit(0.0)) \
        .when(trimmed.rlike(_DECIMAL), as_double)
    whole_decimal = F.when(
        ((decimal_value % 1) == 0)
        & (decimal_value >= -_BIGINT_BOUND) & (decimal_value < _BIGINT_BOUND),
        decimal_value.cast("bigint"))
    digits = trimmed.substr(F.lit(3), F.length(trimmed))
    hex_value = F.when(
        trimmed.rlike(_HEX) & (F.length(F.ltrim(digits, F.lit("0"))) <= 16),
        F.conv(digits, 16, 10).try_cast("decimal(20,0)"))
    # Number holds every value as a double, so a key above 2^53 is the nearest of these.
    hex_value = hex_value.cast("double")
    whole_hex = F.when(hex_value < _BIGINT_BOUND, hex_value.cast("bigint"))
    return F.coalesce(whole_decimal, whole_hex)
