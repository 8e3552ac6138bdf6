"""Splittable reader for delimited files of any size, with support for multiline values and UTF-16.

The parser state of a byte range is whether it starts inside quotes. An escaped (doubled) quote never
changes the state, so only odd-length runs of quotes matter. At the start of a field, such a run toggles
the state. Anywhere else it either closes a quoted value or is literal text, so the state resets to unquoted.
"""

import codecs
import csv
import io
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame

from fleetwatt.operators.conform import snake_case
from fleetwatt.session import register_pickle_by_value
from fleetwatt.sources.byte_ranges import ByteRange, read_in_ranges

register_pickle_by_value(__name__)
register_pickle_by_value(snake_case.__module__)

_QUOTE = ord('"')
_LINE_BREAKS = [ord("\n"), ord("\r")]
_UTF16_DTYPES = {"utf-16-le": "<u2", "utf-16-be": ">u2"}
_LOOKAHEAD_BYTES = 1 << 14


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file.

    Without a ``header``, fields are matched by position. If ``quoted`` is false, quotes are literal text.
    The encoding must be UTF-16LE, UTF-16BE, or an ASCII-compatible encoding such as UTF-8.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    header: bool = True
    quoted: bool = True

    def __post_init__(self):
        if '"'.encode(self.encoding) != np.array(_QUOTE, self.unit).tobytes():
            raise ValueError(
                f"A file in {self.encoding} cannot be read in ranges. Name its byte order."
            )

    @property
    def unit(self) -> np.dtype:
        """The NumPy dtype of one code unit."""
        return np.dtype(_UTF16_DTYPES.get(codecs.lookup(self.encoding).name, "u1"))


class _BoundaryScanner:
    """Finds line and record boundaries in a file."""

    def __init__(self, part: ByteRange, dialect: Dialect):
        self._part = part
        self._dialect = dialect
        self._width = dialect.unit.itemsize
        bom = "\ufeff".encode(dialect.encoding, "ignore")
        self.first = len(bom) if part.read(0, len(bom)) == bom else 0

    def text(self, start: int, end: int) -> str:
        return str(self.units(start, end).data, self._dialect.encoding, "replace")

    def units(self, start: int, end: int) -> np.ndarray:
        data = self._part.read(start, end)
        return np.frombuffer(data, self._dialect.unit, len(data) // self._width)

    def line_start(self, offset: int) -> int:
        """Return the first line start at or after ``offset``. It never splits a character or a run of quotes."""
        if offset <= self.first:
            return self.first
        for start in range(
            (offset - 1) // self._width * self._width,
            self._part.file.size(),
            _LOOKAHEAD_BYTES,
        ):
            if len(
                breaks := np.flatnonzero(
                    np.isin(self.units(start, start + _LOOKAHEAD_BYTES), _LINE_BREAKS)
                )
            ):
                return start + (int(breaks[0]) + 1) * self._width
        return self._part.file.size()

    def states(self, code_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where quotes may change the state, and the resulting state sequences.

        Each start state has one row, holding the states before, between and after those positions.
        """
        quotes = (
            np.flatnonzero(code_units == _QUOTE)
            if self._dialect.quoted
            else np.zeros(0, int)
        )
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        positions = quotes[run_starts[np.diff(run_starts, append=len(quotes)) % 2 == 1]]
        toggles = (positions == 0) | np.isin(
            code_units[positions - 1], [ord(self._dialect.separator), *_LINE_BREAKS]
        )
        toggle_counts = np.arange(2)[:, None] + np.append(0, np.cumsum(toggles))
        counts_at_reset = np.maximum.accumulate(
            toggle_counts * np.append(False, ~toggles), axis=1
        )
        return positions, (toggle_counts - counts_at_reset) % 2

    def record_start(self, offset: int, state: int) -> int:
        """Return the first record start at or after ``offset``, given the state at its :meth:`line_start`."""
        start = self.line_start(offset)
        return self.record_end(start, state) if state else start

    def record_end(self, start: int, state: int = 0) -> int:
        """Return the offset after the first unquoted line break, searching from the start of a line."""
        while start < self._part.file.size():
            end = self.line_start(start + _LOOKAHEAD_BYTES)
            code_units = self.units(start, end)
            breaks, (positions, states) = np.flatnonzero(
                np.isin(code_units, _LINE_BREAKS)
            ), self.states(code_units)
            if len(
                unquoted_breaks := breaks[
                    states[state, np.searchsorted(positions, breaks)] == 0
                ]
            ):
                return start + (int(unquoted_breaks[0]) + 1) * self._width
            start, state = end, states[state, -1]
        return start

    def header(self) -> tuple[list[str], int]:
        """Return the normalised column names in the first non-empty record, and that record's end offset."""
        end, line = self.first, ""
        while not line and end < self._part.file.size():
            start, end = end, self.record_end(end)
            line = self.text(start, end).strip("\r\n")
        fields = next(
            csv.reader(
                io.StringIO(line, newline=""), delimiter=self._dialect.separator
            ),
            [],
        )
        return list(map(snake_case, fields)), end


def _split_fields(
    text: str, field_count: int, dialect: Dialect
) -> Iterator[list[pa.Array]]:
    """Yield column arrays for records with ``field_count`` fields, then for ragged records grouped by field count."""
    if "\0" in text:
        # Arrow misses quotes that closely follow a NUL, so use a private-use character as a placeholder.
        placeholder = next(
            char for char in map(chr, range(0xF0000, 0x110000)) if char not in text
        )
        for fields in _split_fields(
            text.replace("\0", placeholder), field_count, dialect
        ):
            yield [pc.replace_substring(field, placeholder, "\0") for field in fields]
        return
    ragged_rows = defaultdict(list)
    names = list(map(str, range(field_count)))

    def collect_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows[row.actual_columns].append(row.text)
        return "skip"

    # Pad with line breaks, or Arrow would drop a leading U+FEFF and misread an empty last field.
    data = f"\n{text}\n".encode()
    table = arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            column_names=names, block_size=len(data) + 1, use_threads=False
        ),
        arrow_csv.ParseOptions(
            delimiter=dialect.separator,
            quote_char=dialect.quoted and '"',
            newlines_in_values=True,
            invalid_row_handler=collect_ragged_row,
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    yield from (batch.columns for batch in table.to_batches(10_000))
    for actual_count, records in ragged_rows.items():
        yield from _split_fields("\n".join(records), actual_count, dialect)


def has_columns(dialect: Dialect, names: Sequence[str], part: ByteRange) -> bool:
    """Return whether the file's header contains all the given columns."""
    return set(names) <= set(_BoundaryScanner(part, dialect).header()[0])


def range_endings(dialect: Dialect, part: ByteRange) -> list[int]:
    """Return the quote state at the end of a range's lines for each start state (unquoted, then quoted)."""
    if not dialect.quoted:
        return [0]
    scanner = _BoundaryScanner(part, dialect)
    _, states = scanner.states(
        scanner.units(scanner.line_start(part.start), scanner.line_start(part.end))
    )
    return states[:, -1].tolist()


def parse_range(
    dialect: Dialect, names: Sequence[str], part: ByteRange
) -> Iterator[pa.RecordBatch]:
    """Parse the records that belong to one byte range and yield the requested columns."""
    scanner = _BoundaryScanner(part, dialect)
    source_names, data_start = (
        scanner.header() if dialect.header else (list(names), scanner.first)
    )
    start = max(scanner.record_start(part.start, part.first_state), data_start)
    if text := scanner.text(start, scanner.record_start(part.end, part.last_state)):
        for fields in _split_fields(text, len(source_names), dialect):
            columns = dict(reversed(list(zip(source_names, fields, strict=False))))
            yield pa.record_batch(
                {
                    name: columns.get(name, pa.nulls(len(fields[0]), pa.string()))
                    for name in names
                }
            )


def read_fields(files: DataFrame, names: Sequence[str], dialect: Dialect) -> DataFrame:
    """Read the named fields as strings from files listed by ``build_file_listing``, appending the file metadata.

    Fields are matched by normalised header, using the first of any duplicates. Missing and unquoted empty
    fields are null, whereas ``""`` is an empty string. Extra fields and empty lines are dropped, and invalid
    byte sequences become U+FFFD. The result does not depend on how the files are split.
    """
    schema = ", ".join(f"`{name}` string" for name in names)
    return read_in_ranges(
        files,
        partial(range_endings, dialect),
        partial(parse_range, dialect, names),
        schema,
    )
