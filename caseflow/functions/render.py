"""Text rendering of payload fields: taxonomy path, XML escaping and the SOAP envelope."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.predicates import c

# Level names of the flattened taxonomy, from the top level down.
TAXONOMY_NAME_COLUMNS = ("request_type_name", "topic_name", "issue_name", "sub_issue_name")

PATH_SEPARATOR = " > "

# Fixed text of the SOAP 1.1 envelope that carries one case to the receiver.
ENVELOPE_HEAD = (
    '<?xml version="1.0" encoding="utf-8"?>\n'
    '<soap:Envelope xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" '
    'xmlns:xsd="http://www.w3.org/2001/XMLSchema" '
    'xmlns:soap="http://schemas.xmlsoap.org/soap/envelope/">\n'
    "  <soap:Body>\n"
    "    <VocData>\n"
)
ENVELOPE_TAIL = (
    "    </VocData>\n"
    "  </soap:Body>\n"
    "</soap:Envelope>"
)

# Envelope elements in document order, with the payload field each one carries.
ENVELOPE_FIELDS = (
    ("VocNo", "voc_no"),
    ("CcCode", "cc_code"),
    ("Description", "desc"),
    ("Status", "status"),
    ("TrackingDetail", "detail"),
)


def taxonomy_path(name_cols=TAXONOMY_NAME_COLUMNS, sep: str = PATH_SEPARATOR) -> Column:
    """Join the non-null level names with ``sep``: nulls skipped, '' kept, all null -> ''."""
    return F.concat_ws(sep, *[c(n) for n in name_cols])


def xml_escape(col: str | Column) -> Column:
    """Escape text for an XML element: '&' first, then '<', then the CDATA end ']]>'.

    Everything else (white space, newlines, Unicode, '>' on its own) is kept, so values
    without these characters render byte for byte as they would unescaped.
    """
    value = F.replace(c(col), F.lit("&"), F.lit("&amp;"))
    value = F.replace(value, F.lit("<"), F.lit("&lt;"))
    return F.replace(value, F.lit("]]>"), F.lit("]]&gt;"))


def soap_envelope(escape: bool = True) -> Column:
    """The envelope for one payload row (columns voc_no, cc_code, desc, status, detail).

    A null value renders as ''. Built from plain string concatenation so that the layout
    is exact: two spaces per level, LF line ends, no final newline.
    """
    parts = [F.lit(ENVELOPE_HEAD)]
    for element, field in ENVELOPE_FIELDS:
        value = F.coalesce(c(field), F.lit(""))
        if escape:
            value = xml_escape(value)
        parts += [F.lit(f"      <{element}>"), value, F.lit(f"</{element}>\n")]
    parts.append(F.lit(ENVELOPE_TAIL))
    return F.concat(*parts)


def unsafe_xml(col: str | Column) -> Column:
    """True when the value holds '&', '<' or ']]>', which escaping would change."""
    value = F.coalesce(c(col), F.lit(""))
    return value.contains("&") | value.contains("<") | value.contains("]]>")
