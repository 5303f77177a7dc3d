"""CSV files read in blocks, tables replaced in one step, and scoring pipelines saved to one path."""

from __future__ import annotations

import numpy as np
import pytest
from payrisk.plans import feature_jobs
from payrisk.session import feature_session
from payrisk.sources import export_csv

GOOD = "t{},b,a,s,c,UGX,256,p,{},airtime,ch,5.5,6,2023-01-09T10:00:00Z,2,0"
"""A made-up export line."""


def test_large_files_are_numbered_over_their_blocks(spark, tmp_path):
    texts = {"a b+c%.csv": 3000, "b.csv": 1, "empty.csv": 0}
    for name, n in texts.items():
        (tmp_path / name).write_text("".join(f"{name} {i}\n" for i in range(1, n + 1)) + ("last" if n == 1 else ""))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    files = export_csv.read_files(session.read, str(tmp_path))
    assert files.select("path", "block").distinct().count() > 5
    rows = {(row.file_name, row.line_number): row.line for row in export_csv.file_lines(files).collect()}
    assert rows == {(name, i): f"{name} {i}" for name, n in texts.items() for i in range(1, n + 1)} | {("b.csv", 2): "last"}


def test_lines_with_very_many_quotes_are_parsed(spark):
    long = '"' + '""' * 100_000 + '"'
    fields = {1: "p", 2: '"a, ""b"" \x1f,c"', 3: long, 4: '"open, one', 5: "\x1f0", 6: ",".join("x" * 50_000)}
    lines = [("f", i + 1, GOOD.format(i, field)) for i, field in fields.items()]
    parsed = export_csv.parse_lines(spark.createDataFrame(lines, "file_name string, line_number long, line string")).collect()
    found = {row.line_number - 1: row.ProductId for row in parsed if row.reason is None}
    assert found == {1: "p", 2: 'a, "b" \x1f,c', 3: '"' * 100_000, 5: "\x1f0"}
    assert {row.reason for row in parsed if row.line_number in (5, 7)} == {export_csv.WRONG_FIELD_COUNT}


def test_feature_table_is_replaced_and_read_back(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "tables")
    once = feature_jobs.write_feature_table(spark, odd_dir, folder)
    again = feature_jobs.write_feature_table(spark, odd_dir, folder)
    read = feature_jobs.scan_feature_table(spark, "no such folder", folder)
    assert read.columns == once.columns and read.count() == once.count() == read.select("TransactionId").distinct().count()
    assert sorted(map(str, read.collect())) == sorted(map(str, again.collect()))


def test_small_lookups_leave_transactions_in_place(spark, odd_dir):
    session = feature_session(spark)
    rows, state = feature_jobs.fit_full(session, odd_dir)
    plan = state.raw_inputs(rows.drop("is_high_risk"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 5 and "_WOE" in plan and "hashpartitioning(cast" not in plan and "hashpartitioning(coalesce" not in plan


def test_feature_table_takes_less_room_than_its_text(spark, tmp_path):
    table = spark.range(20_000).selectExpr("cast(id as string) as TransactionId", "sqrt(id % 100) as num__Amount", "cast(id % 2 as int) as is_high_risk")
    feature_jobs.write_table(table, f"{tmp_path}/features")
    rows = sorted(table.collect())
    assert sorted(feature_jobs.read_table(spark, f"{tmp_path}/features", table.columns[1:]).collect()) == rows
    text = sum(len(",".join(map(str, row))) + 1 for row in rows)
    assert sum(file.stat().st_size for file in (tmp_path / "features").glob("part-*")) < text / 2


def test_labels_are_joined_once_for_all_readers(spark, odd_dir, capsys):
    feature_jobs.labelled(feature_jobs.clean(spark, odd_dir, feature_jobs.FEATURE_INPUTS)).explain()
    assert "Join" in capsys.readouterr().out
    rows, _ = feature_jobs.fit_full(spark, odd_dir)
    rows.explain()
    assert "Join" not in capsys.readouterr().out
