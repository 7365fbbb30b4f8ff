"""Executor-side parsing of the blocks (input splits) that Spark divides CSV files into.

Each line has two flags that together determine record boundaries: ``opens`` (it leaves a quoted
field open when it starts a record) and ``stays_open`` (it does so when it starts inside quotes).
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LineBatch = pa.RecordBatch


@dataclass
class BlockBoundaries:
    """Parser state at a block's boundaries. The defaults describe a single-block file.

    Records that span blocks are assembled separately, so each block skips its fragments of them.
    """

    in_quotes: bool = False
    is_past_header: bool = False
    skips_head: bool = False
    skips_tail: bool = False


@dataclass
class BlockParseResult:
    """The result of parsing a block from one initial state: inside or outside quotes.

    ``head`` continues an earlier record and ``tail`` starts an incomplete one. Either is ``None``
    if it exceeds the record size limit.
    """

    in_quotes: bool
    in_head: bool
    head: bytes | None = b""
    tail: bytes | None = b""

    def advance(self, lines: LineBatch, max_bytes: int) -> None:
        ends = _find_record_ends(lines, self.in_quotes)
        if self.in_head:
            self.head = _append_lines(
                self.head, lines[: ends[0]] if len(ends) else lines, max_bytes
            )
        if len(ends):
            self.in_head, self.tail = False, _append_lines(
                b"", lines[ends[-1] :], max_bytes
            )
        elif not self.in_head:
            self.tail = _append_lines(self.tail, lines, max_bytes)
        self.in_quotes = len(lines) not in ends


def iter_blocks(
    batches: Iterable[LineBatch],
) -> Iterator[tuple[dict, Iterator[LineBatch]]]:
    """Group a task's lines by ``block``, yielding each block with its batch slices."""

    def split_batches() -> Iterator[LineBatch]:
        for batch in filter(len, batches):
            keys = batch["block"].field("key").to_numpy()
            splits = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            yield from (
                batch[start:end] for start, end in pairwise([0, *splits, len(batch)])
            )

    return groupby(split_batches(), lambda lines: lines["block"][0].as_py())


def summarise_block(batches: Iterable[LineBatch], max_bytes: int) -> dict:
    outside = BlockParseResult(False, False)
    inside = BlockParseResult(True, True)
    has_text = False
    for lines in batches:
        outside.advance(lines, max_bytes)
        inside.advance(lines, max_bytes)
        has_text = has_text or _find_first_nonblank_line(lines) is not None
    return {"has_text": has_text, "outside": vars(outside), "inside": vars(inside)}


def link(summaries: Iterable[dict], max_bytes: int) -> list[dict]:
    """Return each block's `BlockBoundaries` and any cross-block ``record`` that ends in it.

    ``summaries`` must describe the blocks of a single file, in order.
    """
    links, spanned_blocks, record = [], [], b""
    in_quotes = is_past_header = False
    for summary in summaries:
        boundaries, completed = BlockBoundaries(in_quotes, is_past_header), None
        parsed = BlockParseResult(**summary["inside" if in_quotes else "outside"])
        if in_quotes:
            spanned_blocks.append(boundaries)
            within_limit = (
                None not in (record, parsed.head)
                and len(record) + len(parsed.head) <= max_bytes
            )
            record = record + parsed.head if within_limit else None
            if within_limit and not parsed.in_head:
                completed, spanned_blocks[0].skips_tail = record[:-1], True
                for continuation in spanned_blocks[1:]:
                    continuation.skips_head = True
        if not parsed.in_head:
            spanned_blocks, record = [boundaries], parsed.tail
        links.append((summary["block"]["key"], boundaries, completed))
        in_quotes = parsed.in_quotes
        is_past_header = is_past_header or summary["has_text"]
    return [
        {"key": key, **vars(boundaries), "record": completed}
        for key, boundaries, completed in links
    ]


def skip_header(
    batches: Iterator[LineBatch], columns: list[str], path: str
) -> Iterator[LineBatch]:
    """Validate the first non-blank line against ``columns`` and yield the lines after it."""
    for lines in batches:
        if (header_index := _find_first_nonblank_line(lines)) is not None:
            if parse_header(lines["line"][header_index].as_py()) != columns:
                raise ValueError(f"unexpected header in {path}")
            yield lines[header_index + 1 :]
            yield from batches


def parse_header(line: bytes) -> list[str]:
    return next(csv.reader([_decode_line(line)]))


def iter_records(
    batches: Iterable[LineBatch], boundaries: BlockBoundaries, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's records, splitting unclosed or oversized ones into one record per line."""
    in_quotes = boundaries.in_quotes
    skip_head = boundaries.skips_head
    pending = []
    for lines in batches:
        if in_quotes:
            ends = _find_record_ends(lines, in_quotes=True)
            in_quotes = not len(ends)
            n_lines = min(ends, default=len(lines))
            if not skip_head:
                yield _to_single_line_records(lines[:n_lines])
            lines = lines[n_lines:]
        lines = pa.concat_batches([*pending, lines])
        line_offsets, byte_offsets = np.append(
            0, _find_record_ends(lines, in_quotes=False)
        ), _cumulative_byte_offsets(lines)
        oversized = np.flatnonzero(np.diff(byte_offsets[line_offsets]) > max_bytes)
        splits = [
            np.arange(line_offsets[i] + 1, line_offsets[i + 1]) for i in oversized
        ]
        yield _join_lines_into_records(
            lines, np.sort(np.concatenate([line_offsets, *splits]))
        )
        pending = [lines[line_offsets[-1] :]]
        if byte_offsets[-1] - byte_offsets[line_offsets[-1]] > max_bytes:
            in_quotes, skip_head = True, False
            yield _to_single_line_records(pending.pop())
    if not boundaries.skips_tail:
        yield from map(_to_single_line_records, pending)


def _find_record_ends(lines: LineBatch, in_quotes: bool) -> np.ndarray:
    """Return the exclusive line offsets at which records end, i.e. no quoted field is open.

    A line with equal flags resets the quote state to their value. Others preserve or toggle it.
    """
    opens = np.append(in_quotes, lines["opens"].to_numpy(zero_copy_only=False))
    stays_open = np.append(
        in_quotes, lines["stays_open"].to_numpy(zero_copy_only=False)
    )
    n_toggles = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    is_closed = (opens[last_reset] + n_toggles - n_toggles[last_reset]) % 2 == 0
    return np.flatnonzero(is_closed[1:]) + 1


def _cumulative_byte_offsets(lines: LineBatch) -> np.ndarray:
    return np.append(0, pc.binary_length(lines["line"]).to_numpy() + 1).cumsum()


def _append_lines(
    fragment: bytes | None, lines: LineBatch, max_bytes: int
) -> bytes | None:
    if (
        fragment is None
        or len(fragment) + _cumulative_byte_offsets(lines)[-1] > max_bytes
    ):
        return None
    return fragment + b"".join(line + b"\n" for line in lines["line"].to_pylist())


def _join_lines_into_records(
    lines: LineBatch, line_offsets: np.ndarray
) -> pa.RecordBatch:
    grouped = pa.ListArray.from_arrays(line_offsets.astype(np.int32), lines["line"])
    opens = lines["opens"].to_numpy(zero_copy_only=False)[line_offsets[:-1]]
    is_unclosed = opens & (np.diff(line_offsets) == 1)
    return pa.record_batch(
        {"record": pc.binary_join(grouped, b"\n"), "is_unclosed": is_unclosed}
    )


def _to_single_line_records(lines: LineBatch) -> pa.RecordBatch:
    return _join_lines_into_records(lines, np.arange(len(lines) + 1))


def _decode_line(line: bytes) -> str:
    return line.decode("utf-8-sig", errors="replace").removesuffix("\r")


def _find_first_nonblank_line(lines: LineBatch) -> int | None:
    stripped_lines = (_decode_line(line.as_py()).strip(" ") for line in lines["line"])
    return next((i for i, text in enumerate(stripped_lines) if text), None)
