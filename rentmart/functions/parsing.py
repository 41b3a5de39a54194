"""Spark SQL expressions for strictly parsing CSV text into typed values.

Spark's casts are lenient: they trim spaces, read ``2021`` as a date and ``yes`` as true, but turn
``$1,200.00`` into null. These parsers accept only the formats allowed in delivered files and
return null otherwise, so loaders can distinguish invalid values from empty ones.
"""

from __future__ import annotations

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Accepted format for each type, in order of precedence for type inference.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:t|f|true|false)",
}

# A field is quoted only if it starts with a quote. It can span multiple lines if the next unescaped
# quote ends the field within this many line breaks. Otherwise the quote is treated as unclosed and
# the record ends at the end of the line.
MAX_QUOTED_LINE_BREAKS = 100_000
# Possessive quantifiers prevent backtracking, so long fields cannot overflow the stack.
QUOTED_TEXT = r'(?:[^"\n]++|"")*+'
FIELD_END = r'"(?=,|\r?\n|\r?\z)'
CONTINUATION_LINES = rf"(?:\n{QUOTED_TEXT}){{1,{MAX_QUOTED_LINE_BREAKS}}}+{FIELD_END}"
FIELD = rf'(?:"{QUOTED_TEXT}(?:"|{CONTINUATION_LINES})?+)?+[^,\n]*+'
LINE_START = rf"[{BYTE_ORDER_MARK}\r]*+"
RECORD = f"{LINE_START}{FIELD}(?:,{FIELD})*+"
OPEN_QUOTE = '"(?:[^"]++|"")*+'
UNFINISHED_RECORD = rf'\A{LINE_START}(?:(?:{OPEN_QUOTE}"|(?!"))[^,]*+,)*+{OPEN_QUOTE}\z'


def parse(text: str, type_name: str) -> str:
    """Build SQL to parse ``text`` as the given type. Doubles may contain ``$`` and commas."""
    if type_name == "string":
        return f"nullif({text}, '')"
    if type_name == "double":
        text = f"replace(replace({text}, '$'), ',')"
    pattern = rf"r'\A{TYPE_PATTERNS[type_name]}\z'"
    return f"CASE WHEN {text} RLIKE {pattern} THEN try_cast({text} AS {type_name}) END"


def split_fields_sql(record: str) -> str:
    """Build SQL to split a CSV record into an array of unquoted fields."""
    raw_fields = f"regexp_extract_all(',' || {record}, r',({FIELD})')"
    unquote_expr = (
        """if(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    unquoted_fields = f"transform({raw_fields}, f -> {unquote_expr})"
    return f"""if(contains({record}, '"'), {unquoted_fields}, split({record}, ','))"""


def strip_carriage_return_sql(line: str) -> str:
    """Build SQL to strip the trailing CR left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
