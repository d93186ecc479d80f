"""Column expressions for parsing file contents into lines, CSV records and cells.

Spark's CSV reader cannot report a record's field count, distinguish an empty cell from a missing
one or skip the first line without parsing it, and its text reader strips byte-order marks. The
feeds' parsing rules require control over all of these.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql import functions as F

from adweir.functions.typed import ascii_lower

# A quote is special only at the start of a cell, and a CR only before an LF.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf'((?>[^"\r\n]*)|{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)'


def text_lines(text: Column) -> Column:
    """Split on LF, CR or CRLF, keeping empty lines. A trailing terminator adds no extra line."""
    return F.regexp_extract_all(
        text, F.lit(r"(?!\z)((?>[^\r\n]*))(?:\r\n|\r|\n|\z)"), 1
    )


def drop_first_line(text: Column) -> Column:
    return F.get(F.split(text, "\n", 2), 1)


def has_byte_order_mark(content: Column) -> Column:
    return F.substring(content, 1, len(BOM_UTF8)) == F.lit(BOM_UTF8)


def strip_byte_order_mark(content: Column) -> Column:
    without_bom = F.substr(content, F.lit(len(BOM_UTF8) + 1))
    return F.when(has_byte_order_mark(content), without_bom).otherwise(content)


def parse_header_names(text: Column) -> Column:
    """Split the first line on every comma, lowercasing names and trimming spaces and quotes."""
    cells = F.split(ascii_lower(F.regexp_extract(text, r"\A[^\r\n]*", 0)), ",")
    return F.transform(cells, lambda cell: F.btrim(cell, F.lit(' "')))


def extract_csv_records(text: Column) -> Column:
    """Extract non-empty CSV records, keeping quoted line breaks and dropping record terminators."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), "")


def csv_cells(record: Column) -> Column:
    """Split a CSV record into unquoted cells without trimming whitespace."""
    cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    unquoted = F.transform(cells, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unescaped).otherwise(cell)
