"""Tests for delimited text parsing: split sizes, parity with `csv.reader` and corrupt bytes."""

import csv
import gzip
import io
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from doseledger.jobs import panels, salvage
from doseledger.schemas import SchemaError
from doseledger.sources import delimited, records
from doseledger.sources.dialect import Dialect
from doseledger.sources.records import CORRUPT_RECORD_COLUMN
from tests.comparison import assert_rows
from tests.plans import plan_of

ENCODINGS = ["UTF-8", "UTF-16LE", "UTF-16BE"]
# In UTF-16, these characters produce byte sequences that match line breaks, tabs and quotes
# across code unit boundaries.
LOOKALIKES = "ક一ਊĊ∀Ģऀഀč"
ALPHABET = '\t\t""\n\r a\\é𝔸\0\x85\N{BYTE ORDER MARK}' + LOOKALIKES


def reference_rows(text, num_columns):
    rows = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter="\t"))
    return [
        tuple(cell or None for cell in [*row, *[""] * num_columns][:num_columns])
        for row in rows
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.text(ALPHABET, max_size=40), st.sampled_from(ENCODINGS))
def test_dialect_split_matches_csv_reader(text, encoding):
    parsed = Dialect("\t", encoding).split(text.encode(encoding))
    columns = (parsed.column(index).to_pylist() for index in range(4))
    cells = [
        tuple(cell and cell.decode(encoding) for cell in row) for row in zip(*columns)
    ]
    assert cells == reference_rows(text, 4)


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("split_bytes", [3, 37, 10**6])
def test_random_unicode_parses_identically_across_split_sizes(
    spark, tmp_path, configure, monkeypatch, encoding, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    monkeypatch.setattr(records, "_FIRST_READ_BYTES", 4)
    monkeypatch.setattr(records, "_MAX_READ_BYTES", 16)
    original_in_tasks = records.in_tasks
    monkeypatch.setattr(
        records, "in_tasks", lambda *args: original_in_tasks(*args[:2], args[2] % 4)
    )
    rng, expected = random.Random(split_bytes), []
    for file_index in range(40):
        text = "".join(rng.choices(ALPHABET, k=rng.randint(0, 150)))
        prefix = rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(["", "\r\n\n"])
        (tmp_path / str(file_index)).write_bytes(
            f'{prefix}a\t"b\n"\tc\r\n{text}'.encode(encoding)
        )
        expected += reference_rows(text, 3)
    cells = delimited.read_cells(spark, str(tmp_path), "\t", encoding)
    assert cells.columns == ["a", "b\n", "c"]
    assert_rows(cells, expected)


def test_single_file_is_parsed_once_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1001)
    text = "n\tname\n" + "".join(f"{n}\tક一\n" for n in range(500))
    (tmp_path / "export.xls").write_text(text, "utf-16-le")
    cells = delimited.read_cells(spark, str(tmp_path), "\t", "UTF-16LE")
    assert_rows(cells, [(str(n), "ક一") for n in range(500)])
    assert cells.select(F.spark_partition_id()).distinct().count() >= 6
    assert plan_of(cells).count("MapInArrow") == 1


@pytest.mark.parametrize("split_bytes", [700, 10**6])
def test_quarantines_only_records_with_invalid_bytes(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    # Synthetic data, deliberately corrupted with Latin-1 bytes, some just before a comma or quote.
    corrupt = [
        b"C\xf4te,2020",
        b"Tom\xe9,2021",
        b'"a ""\xe9""\n\xe9",2022',
        b"x,\xff,\xfe",
    ]
    corrupt += [b"y,2023,\xc3"]
    valid = [f'"Côte\n{n} �",{n}'.encode() for n in range(300)]
    content = b"\r\n".join([b"name,year", *valid[:150], *corrupt, *valid[150:]])
    path = tmp_path / "income.csv"
    path.write_bytes(content)
    result = salvage.salvage_csv(
        spark, str(path), {"year": "int", "name": "string"}, str(tmp_path / "out")
    )
    assert_rows(result.sound, [(n, f"Côte\n{n} �") for n in range(300)])
    assert_rows(
        result.damaged.select(
            "year",
            "name",
            f"{CORRUPT_RECORD_COLUMN}.heading",
            f"{CORRUPT_RECORD_COLUMN}.cell",
        ),
        [
            (2020, None, "name", b"C\xf4te"),
            (2021, None, "name", b"Tom\xe9"),
            (2022, None, "name", b'a "\xe9"\n\xe9'),
            (None, "x", "year", b"\xff"),
            (2023, "y", None, b"\xc3"),
        ],
    )
    assert_rows(
        result.damaged.select(f"{CORRUPT_RECORD_COLUMN}.*").select(
            "file", "offset", "record"
        ),
        [(f"file:{path}", content.index(record), record) for record in corrupt],
    )


def test_applies_fallback_encoding_and_flags_extra_cells_as_corrupt(spark, tmp_path):
    # Synthetic data, deliberately corrupted.
    lines = [
        b"name,note",
        "Côte,é,,".encode(),
        b"C\xf4te,\xc3\xa9",
        b"\x81,x",
        b"Korea, Rep.,y",
    ]
    (tmp_path / "kept.csv").write_bytes(b"\n".join(lines))
    parsed = delimited.read_records(spark, str(tmp_path), Dialect(fallback="cp1252"))
    assert_rows(
        parsed.select(
            "name",
            "note",
            f"{CORRUPT_RECORD_COLUMN}.reason",
            f"{CORRUPT_RECORD_COLUMN}.record",
        ),
        [
            ("Côte", "é", None, None),
            ("Côte", "é", "undecodable", lines[2]),
            (None, "x", "undecodable", lines[3]),
            ("Korea", " Rep.", "surplus_cell", lines[4]),
        ],
    )


def test_flags_unpaired_surrogate_and_truncated_code_unit_as_corrupt(spark, tmp_path):
    # Synthetic data, deliberately corrupted.
    text = "ISO\tWEO Subject Code\tUnits\tEstimates Start After\t2024\n"
    text += "A\tNGDP_D\t\ud83d\t\t1\nB\tNGDP_D\t\t\t2\nC\tNGDP_D\t\t\t35"
    (tmp_path / "export.xls").write_bytes(
        text.encode("utf-16-le", "surrogatepass")[:-1]
    )
    args = (spark, str(tmp_path / "export.xls"), str(tmp_path / "panel"))
    panel = panels.import_macro_export(*args)
    assert_rows(panel.select("country_code", "ngdp_d"), [("A", 1), ("B", 2)])
    quarantined = spark.read.parquet(str(tmp_path / "panel_damaged")).select(
        f"{CORRUPT_RECORD_COLUMN}.*"
    )
    assert_rows(
        quarantined.select("heading", "cell"),
        [("units", b"=\xd8"), ("y2024", b"3\x005")],
    )

    (tmp_path / "export.xls").write_text(text.partition("\n")[0], "utf-16-le")
    assert panels.import_macro_export(*args).isEmpty()
    assert pq.read_table(tmp_path / "panel_damaged").num_rows == 0


def test_gni_load_quarantines_corrupt_records_and_continues(spark, tmp_path, caplog):
    paths = [tmp_path / "current.csv", tmp_path / "constant.csv"]
    # Synthetic data, deliberately corrupted.
    paths[0].write_bytes(
        b"country_code,year,current_gni_usd\nA,2020,1\n\xc5,2020,2\nB,,3\n"
    )
    paths[1].write_text("country_code,year,constant_gni_2015_usd")
    loaded = panels.load_gni_files(spark, *map(str, paths), str(tmp_path / "rejected"))
    assert_rows(loaded["gni_current"], [("A", 2020, 1)])
    for name, amount in (("gni_current", "3"), ("gni_current_damaged", 2)):
        rejected = pq.read_table(tmp_path / "rejected" / name)
        assert rejected["current_gni_usd"].to_pylist() == [amount]
    assert "1 records have undecodable bytes" in caplog.text


def test_handles_gzip_empty_and_viewfs_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 50)
    (tmp_path / "empty.csv").touch()
    with pytest.raises(SchemaError, match="no file has a header"):
        delimited.read_cells(spark, str(tmp_path))
    (tmp_path / "a 100%.csv.gz").write_bytes(gzip.compress(b"n\n" + b"\xe9\n" * 30_000))
    mount_key = "fs.viewfs.mounttable.texts.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    cells = delimited.read_cells(spark, "viewfs://texts/in/*.gz", encoding="latin-1")
    assert_rows(cells, [("é",)] * 30_000)


def test_unclosed_quote_fails_at_record_size_limit_with_file_and_offset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "_MAX_RECORD_BYTES", 50_000)
    (tmp_path / "open.csv").write_text('a\nfine\n"open\n' + "more\n" * 50_000)
    with pytest.raises(Exception, match="open.csv: the record at byte 7 never ends"):
        delimited.read_cells(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    "arguments", [(",", "UTF-16"), (",", "UTF-32LE"), ('"',), (";;",)]
)
def test_rejects_unsplittable_dialect(arguments):
    with pytest.raises(ValueError):
        Dialect(*arguments)
