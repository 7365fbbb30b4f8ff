"""Tests for reading and writing CSV. All malformed records are synthetic."""

from __future__ import annotations

import csv
import math
import random
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import concat, lit, spark_partition_id
from ledgersift.operators.conformance import cast_columns
from ledgersift.runtime import create_small_dataframe
from ledgersift.sources.csv_files import (
    read_csv,
    read_records,
    restore_source,
    write_csv,
)
from ledgersift.streaming.bronze import BronzeIngest
from tests.awkward_data import EDGE_CASE_STRINGS
from tests.compare import assert_rows_equal

PARAMETRIZE_N_BLOCKS = pytest.mark.parametrize(
    "n_blocks", [1, 7], ids=["whole_files", "split_files"]
)


@pytest.fixture
def read_in(spark, configure):
    """Return a reader that splits the source's largest file into `n_blocks` blocks."""

    def read(n_blocks: int, source: str, **options):
        max_file_bytes = max(file.stat().st_size for file in Path(source).glob("*.csv"))
        configure(
            {
                "spark.sql.files.maxPartitionBytes": str(
                    math.ceil(max_file_bytes / n_blocks)
                )
            }
        )
        return read_records(spark, source, **options)

    return read


def write_source_files(tmp_path, *contents: str) -> str:
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for i, content in enumerate(contents):
        (source_dir / f"{i}.csv").write_bytes(content.encode())
    return str(source_dir)


@PARAMETRIZE_N_BLOCKS
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("start", ["", "\N{BYTE ORDER MARK}", " \n"])
def test_parses_csv_dialect(read_in, tmp_path, n_blocks, ending, start):
    records = {
        '"x,y","say ""hi"""': ("x,y", 'say "hi"', None),
        '"two\nlines","cr\r\nlf"': ("two\nlines", "cr\r\nlf", None),
        ' padded ,"back\\"': (" padded ", "back\\", None),
        '#1,5" disk': ("#1", '5" disk', None),
        "short": ("short", None, None),
        '" "': (" ", None, None),
        ",": (None, None, None),
        "a,b": ("a", "b", None),
        "1,2,": ("1", "2", "1,2,"),
    }
    source = write_source_files(
        tmp_path, start + ending.join(["a,b", "", "   ", *records])
    )
    assert_rows_equal(read_in(n_blocks, source), records.values())


@PARAMETRIZE_N_BLOCKS
def test_random_text_round_trip(spark, read_in, tmp_path, n_blocks):
    rng = random.Random(1)
    alphabet = 'a ,"\\\n\r\t#\0\x1a\x85\N{LINE SEPARATOR}\N{BYTE ORDER MARK}'
    rows = [
        (str(i), "".join(rng.choices(alphabet, k=rng.randrange(1, 6))))
        for i in range(3000)
    ]
    assert_rows_equal(
        write_csv(
            create_small_dataframe(spark, rows, "no string, text string"), str(tmp_path)
        ),
        rows,
    )
    assert_rows_equal(read_in(n_blocks, str(tmp_path)), [(*row, None) for row in rows])


@pytest.mark.parametrize("n_blocks", [1, 2, 5])
@pytest.mark.parametrize(
    ("contents", "expected"),
    [
        (["a,b\n1,NA\r\n\r\n2,x\r\n"], [("1", "NA", None), ("2", "x", None)]),
        (
            ["a,b\n1,x\n", 'a,b\r\n2,"p\r\nq"\r\n'],
            [("1", "x", None), ("2", "p\r\nq", None)],
        ),
        (
            ["a,b\n1,x\n", "   \n" * 5 + "a,b\n2,y"],
            [("1", "x", None), ("2", "y", None)],
        ),
        (['a,b\n5" disk,"p\nq"\n'], [('5" disk', "p\nq", None)]),
        (['a,b\n1,"x\n' + "2,y\n" * 3], [("1", '"x', '1,"x'), *[("2", "y", None)] * 3]),
    ],
    ids=[
        "mixed_endings",
        "mixed_files",
        "blank_start",
        "stray_quote",
        "unclosed_quote",
    ],
)
def test_parsing_is_consistent_across_block_sizes_and_streaming(
    spark, read_in, tmp_path, contents, expected, n_blocks
):
    source = write_source_files(tmp_path, *contents)
    assert_rows_equal(read_in(n_blocks, source), expected)
    job = BronzeIngest(spark, str(tmp_path / "job"), ["a", "b"])
    job.catch_up(source)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    streamed_df = job.set_aside().unionByName(job.bronze(), allowMissingColumns=True)
    assert_rows_equal(streamed_df.drop("reject_reasons"), expected)


@pytest.mark.parametrize("n_blocks", [1, 3, 20])
def test_quote_closed_past_record_size_limit_corrupts_only_its_line(
    read_in, tmp_path, n_blocks
):
    valid_rows = [(str(i), "y", None) for i in range(300)]
    lines = [
        "a,b",
        '1,"x',
        *(f"{row_id},y" for row_id, *_ in valid_rows),
        '2,"z"',
        '3,"p\nq"',
    ]
    records = read_in(
        n_blocks, write_source_files(tmp_path, "\n".join(lines)), max_record_bytes=200
    )
    assert_rows_equal(
        records,
        [("1", '"x', '1,"x'), *valid_rows, ("2", "z", None), ("3", "p\nq", None)],
    )


@pytest.mark.parametrize("odd_line", ["", "\t", "x\r"])
def test_large_file_is_partitioned_without_shuffle(
    spark, tmp_path, configure, capsys, odd_line
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('a ,"\\\r\t#\0', k=rng.randrange(1, 6)))
        for _ in range(2000)
    ]
    quoted = [f'{i},"' + text.replace('"', '""') + '"' for i, text in enumerate(texts)]
    ragged = {
        "short": ("short", None, None),
        "1,2,": ("1", "2", "1,2,"),
        '" "': (" ", None, None),
    }
    source = write_source_files(
        tmp_path, "\n".join(["a,b", "  ", odd_line, *quoted, *ragged])
    )
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    records = read_records(spark, source)
    expected = [
        *((str(i), text, None) for i, text in enumerate(texts)),
        *ragged.values(),
    ]
    assert_rows_equal(records, expected + [(odd_line[:1], None, None)] * bool(odd_line))
    records.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert records.select(spark_partition_id()).distinct().count() > 3


@PARAMETRIZE_N_BLOCKS
def test_very_wide_record_is_flagged_without_failing_read(read_in, tmp_path, n_blocks):
    wide_record = ",".join("1" * 30_000)
    source = write_source_files(tmp_path, f"a,b\n{wide_record}\n2,3\n")
    assert_rows_equal(
        read_in(n_blocks, source), [("1", "1", wide_record), ("2", "3", None)]
    )


@pytest.mark.parametrize("unit", ["", '" disk'])
def test_unclosed_quote_in_archived_record_does_not_corrupt_other_records(spark, unit):
    line = concat("id", lit(f'{unit},"x')).alias("line")
    source = restore_source(
        spark.range(40_000, numPartitions=2).select(line), ["no", "text"]
    )
    restored_df = read_records(spark, source)
    assert len(restored_df.inputFiles()) > 3
    assert_rows_equal(restored_df, [(f"{i}{unit}", "x", None) for i in range(40_000)])


@pytest.mark.parametrize("block_bytes", [37, 500])
def test_splitting_file_across_tasks_preserves_record_boundaries(
    spark, tmp_path, configure, block_bytes
):
    rng = random.Random(block_bytes)
    texts = [*EDGE_CASE_STRINGS[:-1], "long\n" * 40, '"\n"\n', '\n"",x\n']
    rows = [(str(i), rng.choice(texts), rng.choice(texts)) for i in range(150)]
    with open(tmp_path / "large.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerows([("a", "b", "c"), *rows[:70]])
        file.write('stray,5" disk,x\n')
        writer.writerows(rows[70:])
    configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    records = read_records(spark, str(tmp_path / "large.csv"))
    assert_rows_equal(
        records, [(*row, None) for row in [*rows, ("stray", '5" disk', "x")]]
    )


@PARAMETRIZE_N_BLOCKS
@pytest.mark.parametrize("field", ["2", '"two\nlines"'])
def test_read_fails_on_header_mismatch(read_in, tmp_path, n_blocks, field):
    source = write_source_files(tmp_path, f"a,b\n1,{field}\n", "b,a\n2,1\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_in(n_blocks, source).collect()


@pytest.mark.parametrize("content", ["", "a,a\n1,2\n"])
def test_source_requires_header_with_unique_column_names(spark, tmp_path, content):
    with pytest.raises(ValueError, match="header"):
        read_records(spark, write_source_files(tmp_path, content))


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    header = "id,amount,flag,bit,day.booked,code,void"
    content = f"{header}\n1,NA,True,0,2024-01-06,1d,\nNULL,2.5,false,1,,2,"
    df = read_csv(spark, write_source_files(tmp_path, content))
    expected_types = [
        "bigint",
        "double",
        "boolean",
        "bigint",
        "string",
        "string",
        "double",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert_rows_equal(
        df,
        [
            (1, None, True, 0, "2024-01-06", "1d", None),
            (None, 2.5, False, 1, None, "2", None),
        ],
    )


def test_header_only_file_returns_empty_dataframe(spark, tmp_path):
    df = read_csv(spark, write_source_files(tmp_path, "a,b\n"))
    assert (df.columns, df.count()) == (["a", "b"], 0)


def test_typed_read_fails_on_record_with_extra_fields(spark, tmp_path):
    with pytest.raises(Exception, match="more fields than the header: 1,2,"):
        read_csv(spark, write_source_files(tmp_path, "a,b\n1,2,\n"))


def test_column_pruning_preserves_records(spark, tmp_path):
    df = read_csv(spark, write_source_files(tmp_path, "a,b,c\n1,2,3\n  \n4\n"))
    assert df.count() == 2
    assert_rows_equal(df.select("b"), [(2,), (None,)])


@pytest.mark.parametrize(
    ("sql_type", "fit", "unfit"),
    [
        (
            "bigint",
            {
                "17.0": 17,
                " +0017 ": 17,
                "9007199254740993": 2**53 + 1,
                str(-(2**63)): -(2**63),
            },
            ["17.5", "17.", "1e3", "TX-17", str(2**63), "17\n", "\t17", "١٧", " "],
        ),
        (
            "double",
            {
                "12.": 12.0,
                ".5": 0.5,
                " 1.2E+3": 1200.0,
                "-INF": -math.inf,
                "Infinity": math.inf,
            },
            ["12,50", "12.5d", "0x1p3", "NAN", ".", "1e"],
        ),
        (
            "boolean",
            {"TRUE": True, " false": False, "1": True, "0": False},
            ["y", "F", "1.0"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-01-06 junk"],
        ),
    ],
)
def test_casts_valid_values_and_flags_invalid_values(spark, sql_type, fit, unfit):
    texts = [*fit, *unfit, "NA", None]
    df = create_small_dataframe(spark, list(enumerate(texts)), "no int, value string")
    expected = [
        (i, fit.get(t), "value" if t in unfit else None) for i, t in enumerate(texts)
    ]
    assert_rows_equal(cast_columns(df, {"value": sql_type}), expected)


def test_export_overwrites_previous_output_with_standard_csv(spark, tmp_path):
    ddl = "text string, amount double"
    special_rows = [("NA", math.inf), (None, -math.inf), ("nan", math.nan)]
    write_csv(create_small_dataframe(spark, [("old", 1.0)], ddl), str(tmp_path))
    rows = [*((text, 0.1 + 0.2) for text in EDGE_CASE_STRINGS), *special_rows]
    write_csv(create_small_dataframe(spark, rows, ddl), str(tmp_path))
    records = []
    for path in tmp_path.glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == ["text", "amount"]
        records += data_rows
    serialized_rows = [("NA", "inf"), ("", "-inf"), ("nan", "")]
    assert_rows_equal(
        records,
        [
            *((text, "0.30000000000000004") for text in EDGE_CASE_STRINGS),
            *serialized_rows,
        ],
    )
