"""Tests for reading and writing files and stored tables."""

import json
import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from doseledger import schemas, scratch
from doseledger.schemas import SchemaError
from doseledger.sources import delimited, parquet
from doseledger.sources.tables import Tables
from doseledger.sources.versioned import KeyedTable, YearlyTable
from tests.builders import NAN
from tests.comparison import assert_rows

EXPORT_HEADER = "ISO\tWEO Subject Code\tUnits\t2024\tEstimates Start After\t"


def test_schema_check_reports_all_errors_at_once(table):
    with pytest.raises(
        SchemaError, match="bop: required column 'name' is missing; .*'year' is string"
    ):
        schemas.BOP.check(table("year string, bop double", []))


def test_conform_accepts_case_differences_narrower_types_and_extra_columns(table):
    df = table(
        "BOP float, extra string, YEAR bigint, NAME string", [(NAN, "x", 2020, "A")]
    )
    conformed_df = schemas.BOP.conform(df)
    assert conformed_df.dtypes == [
        ("country", "string"),
        ("year", "int"),
        ("bop", "double"),
    ]
    assert_rows(conformed_df, [("A", 2020, None)])


def test_missing_table_error_names_the_table_and_missing_labels_use_defaults(
    spark, tmp_path
):
    tables = Tables(spark, str(tmp_path))
    assert tables.labels.count() == 16
    with pytest.raises(FileNotFoundError, match="no input table 'finance'"):
        tables.stored(schemas.FINANCE)


@pytest.mark.parametrize(("mark", "line_end"), [("", "\n"), ("\ufeff", "\r\n")])
def test_export_is_read_verbatim_with_or_without_bom(spark, tmp_path, mark, line_end):
    lines = [
        EXPORT_HEADER,
        'NA\tLP\t" a\t""b""\nc\\ 𝔸 "\tn/a\t\t',
        "",
        "Source: a footer",
    ]
    path = tmp_path / "outlook.xls"
    path.write_bytes((mark + line_end.join(lines)).encode("utf-16-le"))
    export = delimited.read_export(spark, str(path))
    assert export.columns == [
        "iso",
        "subject_code",
        "units",
        "y2024",
        "estimates_start_after",
    ]
    footer = ("Source: a footer", None, None, None, None)
    assert_rows(export, [("NA", "LP", ' a\t"b"\nc\\ 𝔸 ', "n/a", None), footer])


@pytest.mark.parametrize(
    ("encoding", "line_end"), [("UTF-16LE", "\r\n"), ("UTF-8", "\n")]
)
def test_large_multiline_file_parses_identically_when_split_across_partitions(
    spark, tmp_path, configure, encoding, line_end
):
    rng = random.Random(0)
    tokens = ["Ç", "𝔸", "\n", "\n\n", "\r\n", "\r", "\t", '"', '""', " ", "\\", "word"]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(300)]
    notes[100] = "a very long note\n" * 400
    quoted = ['"' + note.replace('"', '""') + '"' for note in notes]
    lines = ['\N{BYTE ORDER MARK}n\t"the\nnote"\tsize', "", "footer"]
    lines += [f'{n}\t{cell}\t{n}" disk' for n, cell in enumerate(quoted)]
    path = tmp_path / "notes [1].xls"
    path.write_bytes(line_end.join(lines).encode(encoding))
    expected = [
        ("footer", None, None),
        *((str(n), note, f'{n}" disk') for n, note in enumerate(notes)),
    ]

    assert_rows(delimited.read_cells(spark, str(tmp_path), "\t", encoding), expected)
    configure("spark.sql.files.maxPartitionBytes", 2_001)
    cells = delimited.read_cells(spark, str(tmp_path), "\t", encoding)
    assert cells.columns == ["n", "the\nnote", "size"]
    assert cells.select(F.spark_partition_id()).distinct().count() > 3
    assert_rows(cells, expected)


def test_export_files_with_different_years_are_unioned_by_name(spark, tmp_path):
    for year in (2023, 2024):
        header = EXPORT_HEADER.replace("2024", f"{year}\t{year + 1}")
        (tmp_path / f"{year}.xls").write_text(
            f"{header}\nA\tLP\t\t{year}\t{year + 1}\t\t", "utf-16-le"
        )
    export = delimited.read_export(spark, str(tmp_path)).select(
        "y2023", "y2024", "y2025"
    )
    assert_rows(export, [("2023", "2024", None), (None, "2024", "2025")])


def test_export_without_key_column_raises_schema_error(spark, tmp_path):
    (tmp_path / "outlook.txt").write_bytes("ISO\t2024\nAAA\t1\n".encode("utf-16-le"))
    (tmp_path / "sound.txt").write_text(EXPORT_HEADER, "utf-16-le")
    with pytest.raises(SchemaError, match="'subject_code' is missing"):
        delimited.read_export(spark, str(tmp_path))


def test_csv_reader_resolves_columns_by_name_and_rejects_records_without_year(
    spark, tmp_path
):
    (tmp_path / "gni.csv").write_text(
        "remark,current_gni_usd,year,country_code\n"
        '"a, ""b""\nc",1.5,2020.0,NA\n,NaN,2021,\nx,3,,B\n'
    )
    path = str(tmp_path / "gni.csv")
    records = delimited.read_typed_csv(
        spark, path, schemas.GNI_CURRENT.required, "year"
    )
    assert_rows(records.accepted, [("NA", 2020, 1.5), (None, 2021, None)])
    assert_rows(records.rejected, [("x", "3", None, "B")])
    with pytest.raises(SchemaError, match="'constant_gni_2015_usd' is missing"):
        delimited.read_typed_csv(spark, path, schemas.GNI_CONSTANT.required, "year")


def test_files_with_different_column_order_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    assert_rows(
        delimited.read_cells(spark, str(tmp_path)).select("a", "b"), [("1", "2")] * 2
    )


def test_read_by_prefix_unions_yearly_files_despite_schema_drift(spark, tmp_path):
    pq.write_table(pa.table({"value": [1]}), tmp_path / "pop_2018.parquet")
    pq.write_table(
        pa.table({"extra": ["x"], "value": [1.5]}), tmp_path / "pop_2019.parquet"
    )
    pq.write_table(pa.table({"value": [9]}), tmp_path / "bop_2019.parquet")
    assert_rows(
        parquet.read_by_prefix(spark, str(tmp_path), "pop"), [(1.0, None), (1.5, "x")]
    )
    with pytest.raises(FileNotFoundError, match=r"named finance\*"):
        parquet.read_by_prefix(spark, str(tmp_path), "finance")


def test_read_by_prefix_job_count_does_not_grow_with_file_count(spark, tmp_path):
    def count_spark_jobs(n_files):
        for n in range(n_files):
            columns = {"value": [n], "extra": ["x"]} if n % 2 else {"value": [float(n)]}
            pq.write_table(pa.table(columns), tmp_path / f"t{n_files}_{n}.parquet")
        jobs_before = spark._jsc.sc().dagScheduler().numTotalJobs()
        combined_df = parquet.read_by_prefix(spark, str(tmp_path), f"t{n_files}_")
        totals = combined_df.selectExpr("sum(value)", "count(extra)").first()
        assert totals == (sum(range(n_files)), n_files // 2)
        return spark._jsc.sc().dagScheduler().numTotalJobs() - jobs_before

    assert count_spark_jobs(2_000) == count_spark_jobs(100) <= 10


def test_read_by_prefix_handles_mixed_schema_partitioned_and_empty_directories(
    spark, tmp_path
):
    for name, value in (
        ("t_1/a", 1),
        ("t_1/b", 2.5),
        ("t_[2]/a", 3),
        ("t_3/part=x/a", 4),
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"value": [value]}), tmp_path / name)
    (tmp_path / "t_4").mkdir()
    (tmp_path / "t_4" / "_SUCCESS").touch()
    expected = [(1, None), (2.5, None), (3, None), (4, "x")]
    assert_rows(parquet.read_by_prefix(spark, str(tmp_path), "t_"), expected)
    (tmp_path / "t_notes.txt").write_text("not a table")
    with pytest.raises(Exception, match="t_notes.txt is not a Parquet file"):
        parquet.read_by_prefix(spark, str(tmp_path), "t_")


def test_column_is_widened_to_string_if_any_year_stores_strings(spark, tmp_path):
    for year, group in enumerate([None, 7, "High income"]):
        pq.write_table(
            pa.table({"GROUP": [group], "A.B": [NAN]}), tmp_path / f"t_{year}.parquet"
        )
    combined_df = parquet.read_by_prefix(spark, str(tmp_path), "t_")
    assert_rows(combined_df, [(None, None), ("7", None), ("High income", None)])


def test_csv_with_utf8_bom_preserves_first_column_name(spark, tmp_path):
    (tmp_path / "gni.csv").write_bytes("year,code\r\n2020,A\r\n".encode("utf-8-sig"))
    records = delimited.read_typed_csv(spark, str(tmp_path), {"year": "int"}, "year")
    assert_rows(records.accepted, [(2020,)])


def test_write_partitions_preserves_other_years_and_write_table_overwrites_all(
    table, tmp_path
):
    path = str(tmp_path / "t")
    schema = "year int, v int"
    parquet.write_partitions(table(schema, [(2018, 1), (2019, 1)]), path, "year")
    updated_df = parquet.write_partitions(table(schema, [(2019, 2)]), path, "year")
    assert_rows(updated_df, [(2018, 1), (2019, 2)])
    assert_rows(parquet.write_table(table(schema, []), path, "year"), [])


def test_yearly_table_preserves_data_on_failed_overwrite_and_can_drop_a_year(
    spark, table, tmp_path
):
    yearly_table = YearlyTable(spark, str(tmp_path))
    schema = "year int, v int"
    yearly_table.overwrite(table(schema, [(2018, 1), (2019, 1), (2020, 1)]))
    snapshot = yearly_table.read()
    with pytest.raises(Exception, match="stopped"):
        yearly_table.overwrite(
            snapshot.withColumn("v", F.raise_error("stopped").cast("int"))
        )
    assert yearly_table.read().count() == 3
    yearly_table.replace_years(table(schema, [(2019, 2)]), [2019, 2020])
    assert_rows(yearly_table.read(), [(2018, 1), (2019, 2)])
    assert snapshot.count() == 3


def test_keyed_table_deduplicates_by_precedence_across_upserts_and_compaction(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["k"], precedence=["edition"], max_parts=2
    )
    batches = [
        [("a", 2, 9), ("b", 1, 9)],
        [("a", 1, 5), ("b", 1, 5)],
        [("a", 1, 5)],
        [("c", 1, None)],
    ]
    for batch in batches:
        keyed_table.upsert(table("k string, edition int, v int", batch))
    assert_rows(keyed_table.read(), [("a", 2, 9), ("b", 1, 5), ("c", 1, None)])
    assert_rows(keyed_table.read(matching=table("k string", [("b",)])), [("b", 1, 5)])
    superseded = keyed_table.superseded_folders()
    assert len(superseded) == 3
    assert not any(
        folder in path
        for folder in superseded
        for path in keyed_table.read().inputFiles()
    )


def test_keyed_table_reads_and_compacts_only_affected_buckets(spark, table, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["k"], max_parts=2, bucket_by=["k"], n_buckets=4
    )
    keyed_table.upsert(table("k int, v int", [(k, 0) for k in range(40)]))
    files_before = set(keyed_table.read().inputFiles())
    for version in (1, 2):
        keyed_table.upsert(table("k int, v int", [(7, version)]))
    matched_df = keyed_table.read(matching=table("k bigint", [(7,)]))
    assert_rows(matched_df, [(7, 2)])
    (bucket,) = {path.split("/")[-2] for path in matched_df.inputFiles()}
    assert files_before & set(keyed_table.read().inputFiles()) == {
        path for path in files_before if bucket not in path
    }
    assert_rows(keyed_table.read(), [(k, 2 if k == 7 else 0) for k in range(40)])


def read_strict_json(path):
    return json.loads(path.read_text(), parse_constant=pytest.fail)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises_error(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
