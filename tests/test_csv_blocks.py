"""CSV parsing yields the same records regardless of block and batch boundaries."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.sources.csv_blocks import (
    BlockBoundaries,
    link,
    iter_records,
    summarise_block,
)


def split_records_sequentially(lines: list[dict], max_record_bytes: int) -> list[bytes]:
    records, pending_lines = [], []
    for line in lines:
        in_quotes = line["stays_open" if pending_lines else "opens"]
        pending_lines.append(line["line"])
        if not in_quotes:
            record = b"\n".join(pending_lines)
            records += [record] if len(record) < max_record_bytes else pending_lines
            pending_lines = []
    return records + pending_lines


@settings(database=None, max_examples=500, deadline=None)
@given(
    marks=st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1, max_size=30),
    cuts=st.sets(st.integers(0, 30)),
    batch_lines=st.integers(1, 9),
    limit=st.integers(1, 30),
)
def test_block_parsing_matches_sequential_parsing(marks, cuts, batch_lines, limit):
    lines = [
        {"line": b"%d" % i, "opens": a, "stays_open": b}
        for i, (a, b) in enumerate(marks)
    ]
    offsets = sorted(
        {0, len(lines), *(offset for offset in cuts if offset < len(lines))}
    )
    blocks = [
        pa.Table.from_pylist(lines[start:end]).to_batches(batch_lines)
        for start, end in pairwise(offsets)
    ]
    links = link(
        (
            {"block": {"key": 0}, **summarise_block(batches, limit)}
            for batches in blocks
        ),
        limit,
    )
    records = [block_link["record"] for block_link in links if block_link["record"]]
    for batches, block_link in zip(blocks, links):
        boundaries = BlockBoundaries(
            *(block_link[name] for name in vars(BlockBoundaries()))
        )
        for batch in iter_records(batches, boundaries, limit):
            records += batch["record"].to_pylist()
    assert sorted(records) == sorted(split_records_sequentially(lines, limit))
