"""CSV read and write options for the roster and report files.

The dialect is spreadsheet-compatible: a header row, quotes escaped by doubling, and multiline
quoted fields. An unquoted empty field is null and `""` is an empty string, so every value survives
a round trip.
"""

import uuid

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

WRITE_OPTIONS = {**_DIALECT, "nullValue": "", "emptyValue": '""'}

# The reader always parses an unquoted empty field as null, as well as any value equal to
# `nullValue`. The default would also match `""`, so use a random sentinel that no file contains.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}
