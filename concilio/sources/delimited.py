"""Parse CSV files that have a preamble before the header and columns that vary between files.

Spark's CSV source applies one schema to all files and does not track line numbers. This parser resolves
column positions from each file's header and keeps line numbers, so row order is recoverable and malformed
lines can be located. Multiline fields are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    exists,
    expr,
    get,
    lit,
    transform,
)

from concilio.functions.dates import month_day_year
from concilio.functions.numbers import parse_plain_number
from concilio.functions.text import WHITE_SPACE

# Strips any byte-order mark and splits into lines. A truncated file may end with the CR of a CRLF.
_SPLIT_LINES_SQL = r"split(regexp_replace(file_text, r'^\x{FEFF}', ''), r'\r?\n|\r\z')"
# Matches one field and its leading comma. The field is either double-quoted (inner quotes doubled) or unquoted.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?![^,])|[^,]*)'


@dataclass(frozen=True)
class Field:
    """A column to extract. Its header equals one of ``headers``, tried in order, or contains one of ``fragments``.

    ``type`` is 'string', 'date' (month/day/year) or a numeric type. Values that fail to parse become null.
    A file missing a ``required`` column is unreadable; a missing optional column is null.
    """

    name: str
    type: str = "string"
    headers: Sequence[str] = ()
    fragments: Sequence[str] = ()
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """The schema of one file type. Methods take a DataFrame with ``file_text`` and pass its other columns through."""

    fields: Sequence[Field]
    preamble_lines: int = 0

    def lines(self, files: DataFrame) -> DataFrame:
        """Return each non-empty data ``line`` of readable files, with ``line_no``, ``malformed`` and parsed fields.

        A line is malformed if its field count differs from the header's; its fields are then null.
        """
        passthrough_cols = [name for name in files.columns if name != "file_text"]
        first_data_line = self.preamble_lines + 2
        tokenized = (
            self._with_headers(files)
            .selectExpr(
                "*",
                "size(headers) AS width",
                f"posexplode(IF(readable, slice(lines, {first_data_line}, size(lines)), NULL)) AS (below, line)",
            )
            .filter("line != ''")
            .selectExpr(
                "*",
                f"below + {first_data_line} AS line_no",
                f"{_split_cells_sql('line')} AS cells",
            )
        )
        projected = tokenized.selectExpr(
            *passthrough_cols,
            "line_no",
            "line",
            "size(cells) != width AS malformed",
            *(
                f"IF(size(cells) = width, get(cells, place_{index} - 1), NULL) AS cell_{index}"
                for index in range(len(self.fields))
            ),
        )
        parsed_cols = [
            _parse_field(field, f"cell_{index}")
            for index, field in enumerate(self.fields)
        ]
        return projected.select(
            *passthrough_cols, "line_no", "line", "malformed", *parsed_cols
        )

    def records(self, files: DataFrame) -> DataFrame:
        """Return the well-formed lines as typed records."""
        return filter_valid_records(self.lines(files))

    def unreadable(self, files: DataFrame) -> DataFrame:
        """Return the files missing a header or a required column, with their actual ``headers``."""
        passthrough_cols = [name for name in files.columns if name != "file_text"]
        return (
            self._with_headers(files)
            .filter("NOT readable")
            .select(*passthrough_cols, "headers")
        )

    def _with_headers(self, files: DataFrame) -> DataFrame:
        header_line = f"get(lines, {self.preamble_lines})"
        required_checks = [
            f"place_{index} > 0"
            for index, field in enumerate(self.fields)
            if field.required
        ]
        return (
            files.selectExpr("*", f"{_SPLIT_LINES_SQL} AS lines")
            .selectExpr(
                "*",
                f"transform({_split_cells_sql(header_line)}, cell -> {_unquote_sql('cell')}) AS headers",
            )
            .selectExpr(
                "*",
                f"transform(headers, name -> lower(btrim(name, '{WHITE_SPACE}'))) AS names",
            )
            .withColumns(
                {
                    f"place_{index}": _place(field)
                    for index, field in enumerate(self.fields)
                }
            )
            .selectExpr(
                "*",
                f"({' AND '.join(['headers IS NOT NULL', *required_checks])}) IS TRUE AS readable",
            )
        )


def filter_valid_records(lines: DataFrame) -> DataFrame:
    """Return the well-formed records from the output of ``Layout.lines``."""
    return lines.filter("NOT malformed").drop("line", "malformed")


def malformed(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name and line number."""
    return lines.filter("malformed").select("file_name", "line_no", "line")


def _split_cells_sql(line: str) -> str:
    return f"IF(contains({line}, '\"'), regexp_extract_all(',' || {line}, r'{_FIELD_PATTERN}', 1), split({line}, ','))"


def _unquote_sql(cell: str) -> str:
    unquoted_sql = f"replace(substring({cell}, 2, length({cell}) - 2), '\"\"', '\"')"
    return f"IF({cell} LIKE '\"%\"', {unquoted_sql}, {cell})"


def _place(field: Field) -> Column:
    """Return the field's 1-based position in the normalized header ``names``, or null if it is absent."""
    positions = [
        array_position("names", header.lower())
        for header in field.headers or [field.name]
    ]
    if field.fragments:
        fragments = lit([fragment.lower() for fragment in field.fragments])
        matches = transform(
            "names",
            lambda name: exists(fragments, lambda fragment: name.contains(fragment)),
        )
        positions.append(array_position(matches, True))
    return get(array_remove(array(*positions), 0), 0).cast("int")


def _parse_field(field: Field, cell: str) -> Column:
    text = expr(f"nullif({_unquote_sql(cell)}, '')")
    if field.type == "string":
        return text.alias(field.name)
    return (
        month_day_year(text)
        if field.type == "date"
        else parse_plain_number(text, field.type)
    ).alias(field.name)
