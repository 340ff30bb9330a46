import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from driftloom import scratch
from driftloom.plans.loans.ingest import json_loan_ingest
from driftloom.plans.monitoring.quality import model_score_quality
from driftloom.sources import files
from driftloom.sources.delimited import Dialect, check_delimited_schema, parse_delimited
from driftloom.sources.json_records import PARSER_SETTINGS, parse_json_records
from driftloom.sources.tables import read_table
from tests.helpers import assert_rows, get_physical_plan, collect_values

SCHEMA = "id bigint, x double, day date, at timestamp_ntz, s string"
EDGE_CASE_STRINGS = [" a ", "NA", 'q"q', "a,b", "a\r\nb", "\\", "\xc7\U0001f600", None]
ROWS = [
    (
        2**62 + k,
        0.1 + 0.2 * k,
        date(2024, 2, 29),
        datetime(2024, 1, 1, 0, 0, 0, k),
        text,
    )
    for k, text in enumerate(EDGE_CASE_STRINGS)
]


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_write_read_round_trip(spark, table, tmp_path, file_format):
    path = f"{tmp_path}/out"
    rows = [*ROWS, ROWS[0], (1, None, None, None, None)]
    files.write_files(table(SCHEMA, rows), path, file_format, compression="gzip")
    assert_rows(files.read_files(spark, path, file_format, SCHEMA), rows)
    file_sizes = [file.stat().st_size for file in Path(path).glob("part-*")]
    assert collect_values(files.folder_size(spark, path), "n_bytes") == [
        sum(file_sizes)
    ]


def test_json_array_length_is_capped_with_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "RECORDS_PER_ARRAY", 100)
    files.write_files(spark.range(1000).selectExpr("1 AS x"), f"{tmp_path}/out", "json")
    lengths = [
        len(json.loads(file.read_text() or "[]"))
        for file in tmp_path.glob("out/part-*")
    ]
    assert sum(lengths) == 1000
    assert max(lengths) <= 100


def test_read_csv_resolves_columns_by_name_with_multiple_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text("note;b;a\nx;NA;1\ny;n/a;many\nz;text;\n")
    df = files.read_csv(
        spark, str(tmp_path), "a int, b string, c int", ["NA", "n/a"], sep=";"
    )
    assert df.columns == ["a", "b"]
    assert_rows(df, [(1, None), (None, None), (None, "text")])


def test_infers_types_when_schema_is_omitted(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,NaN\n2,0.5\n")
    assert_rows(files.read_files(spark, str(tmp_path), "csv"), [(1, None), (2, 0.5)])


def make_files_df(table, file_format, *contents):
    rows = [
        (k, f"{k}.{file_format}", file_format, content)
        for k, content in enumerate(contents)
    ]
    return table(
        "file_id int, file_name string, file_format string, content string", rows
    )


# The malformed files in the tests below are synthetic.
def test_malformed_lines_are_flagged_and_keep_record_numbers(table):
    content = 's,n\r\n"a,""b""",1\n\n"open,2\nshort\nNA,x\n'
    parsed_df = parse_delimited(
        make_files_df(table, "csv", content, None), {"n": "int", "s": "string"}
    )
    assert_rows(
        parsed_df.select("record_no", "n", "s", "problem"),
        [
            (1, 1, 'a,"b"', None),
            (2, None, '"open,2', "open_quote"),
            (3, None, "short", "field_count"),
            (4, None, None, None),
        ],
    )


@pytest.mark.parametrize("separator", ["|", "\t", "^"])
def test_headerless_file_uses_dialect_column_names(table, separator):
    content = '\ntitle\n1,"a,b"\n2,c\n3,d'.replace(",", separator)
    dialect = Dialect(separator, skip_lines=2, names=["n", "s"])
    parsed_df = parse_delimited(
        make_files_df(table, "txt", content), {"s": "string"}, dialect, limit=2
    )
    assert_rows(parsed_df.select("record_no", "s"), [(1, f"a{separator}b"), (2, "c")])


def test_schema_check_infers_widest_type_per_column(table):
    files_df = make_files_df(table, "csv", "a,b\n1,NA\n1.5,\nx", "a,b\n1,2", "a")
    result = check_delimited_schema(
        files_df, {"a": "bigint", "b": "double"}, keep=["file_id"]
    )
    assert_rows(
        result.drop("expected_type"),
        [
            (0, "a", "wrong_type", "double"),
            (1, "b", "wrong_type", "bigint"),
            (2, "b", "missing", None),
        ],
    )


def test_json_values_are_not_coerced_and_malformed_input_is_flagged(table):
    lines = '{"n":1,"n":2,"r":{"s":"x"}}\n{"n":1.0,"r":{"s":1}}\n[]\n{"n":1}]'
    files_df = make_files_df(table, "jsonl", lines).union(
        make_files_df(table, "json", '[7,{"n":"1"}]', "[{}")
    )
    parsed_df = parse_json_records(
        files_df, {"n": "bigint", "r.s": "string"}, keep=["file_format"]
    )
    assert_rows(
        parsed_df.drop("text"),
        [
            ("jsonl", 1, 2, "x", None),
            ("jsonl", 2, None, None, None),
            ("jsonl", 3, None, None, "not_an_object"),
            ("jsonl", 4, None, None, "malformed_line"),
            ("json", 1, None, None, "not_an_object"),
            ("json", 2, None, None, None),
            ("json", None, None, None, "malformed_file"),
        ],
    )


def test_json_file_must_contain_exactly_one_valid_array(table):
    malformed_inputs = [
        "[{}] x",
        "[{}],[{}]",
        "[{}]]",
        "{}",
        "[{'n':1}]",
        '[{"n":NaN}]',
        "[{},]",
        "null",
        "",
    ]
    parsed_df = parse_json_records(
        make_files_df(table, "json", *malformed_inputs, " [ ]\n"), {"n": "bigint"}
    )
    assert collect_values(parsed_df, "problem") == ["malformed_file"] * len(
        malformed_inputs
    )


def test_parses_json_array_exceeding_variant_size_limit(spark):
    record_expr = """concat('{"n":1,"pad":"', repeat('x', 1000000 + int(id)), '"}')"""
    content_expr = f"concat('[', repeat(concat({record_expr}, ','), 140), {record_expr}, ']') AS content"
    large_file_df = spark.range(1).selectExpr(
        "id AS file_id", "'json' AS file_format", content_expr
    )
    assert_rows(
        parse_json_records(large_file_df, {"n": "bigint"}).selectExpr("sum(n)"),
        [(141,)],
    )


def test_json_ingest_accepts_duplicate_keys_regardless_of_session_config(
    spark, tmp_path, configure
):
    configure(dict.fromkeys(PARSER_SETTINGS, "false"))
    (tmp_path / "a.json").write_text('[{"user_id":1},{"user_id":2,"x":1,"x":2}]')
    (tmp_path / "b.jsonl").write_text('{"user_id":3,"x":1,"x":2}')
    loans = json_loan_ingest(spark, "", folder=str(tmp_path))
    assert_rows(loans.select("user_id"), [(1,), (2,), (3,)])
    assert loans.sparkSession is spark
    assert {spark.conf.get(key) for key in PARSER_SETTINGS} == {"false"}


def test_double_column_filter_is_pushed_down_and_excludes_nan(
    spark, awkward_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    pushed_filters = (
        "GreaterThanOrEqual(pred_score,0.0), LessThanOrEqual(pred_score,1.0)"
    )
    assert pushed_filters in get_physical_plan(model_score_quality(spark, awkward_data))
    high_latency_df = read_table(
        spark, awkward_data, "prediction_logs", where="latency_ms > 150"
    )
    assert "GreaterThan(latency_ms,150.0)" in get_physical_plan(high_latency_df)
    assert all(
        latency > 150 for latency in collect_values(high_latency_df, "latency_ms")
    )


def test_materialize_writes_to_shared_folder(spark):
    [file] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file


def test_rejects_cluster_without_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
