"""Split arbitrarily large JSON arrays into small arrays that Spark can parse in parallel.

An array can only be split at a comma between top-level elements, which depends on the preceding quotes
and brackets. The parser state of a byte range is therefore encoded as twice the nesting depth, plus one
inside a string. Each range reports two state deltas: for starting outside a string and for starting inside one.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetwatt.session import register_pickle_by_value
from fleetwatt.sources.byte_ranges import ByteRange, read_in_ranges

register_pickle_by_value(__name__)

# A chunk ends with the first element that crosses a multiple of this size.
_CHUNK_BYTES = 1 << 20
_LOOKAHEAD_BYTES = 1 << 14
_WHITESPACE = b" \t\r\n"

# Lookup tables indexed by byte value: the change in nesting depth, and whether the byte is a delimiter.
_DEPTH_STEPS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_DELIMITER = np.array([byte in b'[]{},"' for byte in range(256)])


def _is_escaped(part: ByteRange, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes the offset."""
    for end in range(offset, 0, -_LOOKAHEAD_BYTES):
        start = max(end - _LOOKAHEAD_BYTES, 0)
        if stripped := part.read(start, end).rstrip(b"\\"):
            return (offset - start - len(stripped)) % 2 == 1
    return offset % 2 == 1


def _find_delimiters(
    part: ByteRange, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte values of brackets, commas and unescaped quotes.

    Scanning raw bytes is safe because these values never occur inside a multi-byte UTF-8 character.
    """
    escape = b"\\" * _is_escaped(part, start)
    unescaped = (
        (escape + part.read(start, end)).replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    )
    data = np.frombuffer(unescaped, np.uint8)[len(escape) :]
    indices = np.flatnonzero(_IS_DELIMITER[data])
    return start + indices, data[indices]


def _compute_parser_states(delimiters: np.ndarray, first: int) -> np.ndarray:
    """Return the parser state before each delimiter and after the last one, starting from state ``first``."""
    in_string = (first + np.cumsum(delimiters == ord('"'))) % 2
    depths = first // 2 + np.cumsum(_DEPTH_STEPS[delimiters] * (1 - in_string))
    return np.append(first, 2 * depths + in_string)


def range_changes(part: ByteRange) -> list[int]:
    """Return a range's parser state deltas for starting outside a string and for starting inside one."""
    outside, inside = 0, 1
    for start in range(part.start, part.end, _CHUNK_BYTES):
        _, delimiters = _find_delimiters(
            part, start, min(start + _CHUNK_BYTES, part.end)
        )
        outside, inside = (
            int(_compute_parser_states(delimiters, state)[-1])
            for state in (outside, inside)
        )
    return [outside, inside - 1]


def state_after(changes: Sequence[int], state: int) -> int:
    """Return the parser state at the end of a range, given its :func:`range_changes` and initial state."""
    return state + changes[state % 2]


def _find_split_points(
    part: ByteRange, block_starts: range, state: int
) -> Iterator[int]:
    """For each block, yield the offsets of the first top-level comma and the array's closing bracket, if present."""
    for start in block_starts:
        offsets, delimiters = _find_delimiters(
            part, start, min(start + block_starts.step, block_starts.stop)
        )
        states = _compute_parser_states(delimiters, state)
        is_top_level, state = states[:-1] == 2, states[-1]
        commas, ends = (
            offsets[is_top_level & mask][:1]
            for mask in (delimiters == ord(","), states[1:] == 0)
        )
        yield from sorted([*commas.tolist(), *ends.tolist()])


def _wrap_as_json_array(chunk: bytes, is_first: bool, is_last: bool) -> str | None:
    """Convert a chunk, including both split points, to a standalone array; return None if its structure is invalid."""
    if is_last:
        return "[]" if not is_first and chunk.rstrip(_WHITESPACE) == b"]" else None
    chunk = chunk.removeprefix("\ufeff".encode()).lstrip(_WHITESPACE)
    opening = chunk[:1]
    elements = chunk[1:-1]
    closing = chunk[-1:]
    if opening != (b"[" if is_first else b",") or closing == b"}":
        return None
    # A comma requires an element on both sides.
    return (
        f"[{elements.decode(errors='replace')}]"
        if elements.strip(_WHITESPACE) or opening + closing == b"[]"
        else None
    )


def cut_lists(part: ByteRange) -> Iterator[pa.RecordBatch]:
    """Yield the ``body`` of each chunk that starts in the byte range."""
    size = part.file.size()
    starts = [0] * (part.start == 0) + list(
        _find_split_points(
            part, range(part.start, part.end, _CHUNK_BYTES), part.first_state
        )
    )
    if not starts:
        return
    last_end = next(
        _find_split_points(
            part, range(part.end, size, _LOOKAHEAD_BYTES), part.last_state
        ),
        size,
    )
    for start, end in pairwise([*starts, last_end]):
        # Without a closing bracket the remainder is malformed regardless of its length, so skip reading it.
        is_truncated = end == size and part.read(start, start + 1) != b"]"
        body = (
            None
            if is_truncated
            else _wrap_as_json_array(part.read(start, end + 1), start == 0, end == size)
        )
        yield pa.record_batch({"body": pa.array([body], pa.string())})


def read_list_chunks(files: DataFrame) -> DataFrame:
    """Split each UTF-8 file from ``build_file_listing`` into small arrays in ``body``, keeping the file's columns.

    Every element belongs to exactly one chunk. A file is a well-formed array if and only if all its chunks are.
    ``body`` is null when splitting alone shows that the file is malformed.
    """
    return read_in_ranges(
        files, range_changes, cut_lists, "body string", follow=state_after
    )
