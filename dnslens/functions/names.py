"""Name and record-type expressions."""

from pyspark.sql import Column, functions as F

# DNS record type codes that have a name in reports; any other code is shown as UNKNOWN(n).
RECORD_TYPE_NAMES = {
    1: "A",
    2: "NS",
    5: "CNAME",
    6: "SOA",
    15: "MX",
    16: "TXT",
    28: "AAAA",
    33: "SRV",
    255: "ANY",
}


def text_of(raw: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def clean_name(raw: Column) -> Column:
    """A wire name as report text: decoded, every trailing dot removed, case kept."""
    return F.rtrim(text_of(raw), F.lit("."))


def record_type_name(code: Column) -> Column:
    """Type code to its name, else ``UNKNOWN(n)``."""
    expr = None
    for num, name in RECORD_TYPE_NAMES.items():
        expr = (F.when(code == num, F.lit(name)) if expr is None
                else expr.when(code == num, F.lit(name)))
    return expr.otherwise(F.format_string("UNKNOWN(%d)", code))
