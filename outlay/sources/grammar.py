"""Regular expressions for the report file format, compatible with both Python and Java.

Fields are delimited by ``;`` and records by LF or CRLF. A quote is special only at the start of a
field. Quoted fields may contain delimiters and line breaks, and escape quotes by doubling them.
Every repeated group is possessive, so matching takes linear time and does not grow the stack.
"""

ENCODING = "ISO-8859-1"
METADATA_LINES = 3

QUOTED_TEXT_PATTERN = r'[^"]*(?:""[^"]*)*+'
CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?)?+[^;]*'
RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^;\n])"{QUOTED_TEXT_PATTERN}"?|"|\r(?!\n))++'

PREAMBLE_PATTERN = rf"\A(?:[^\n]*\n?){{{METADATA_LINES}}}+"
# Captures the first record after any empty lines.
HEADER_PATTERN = rf"(?:\r?\n)*+((?:{RECORD_PATTERN})?+)"
