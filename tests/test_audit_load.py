"""Table audit against its reference SQL, and bulk loading in order."""

from __future__ import annotations

import pytest

from helpers import assert_frames_match, data_dir, duck
from edupulse.operators.audit_sql import AUDIT_CONSTRAINTS_SQL
from edupulse.plans import report_jobs as jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_reference_sql(spark, scale):
    folder = data_dir(scale)
    got = jobs.audit_constraints(spark, folder)
    assert got.count() == 24
    assert_frames_match(got, duck(folder, AUDIT_CONSTRAINTS_SQL), ["table_name", "rule", "column_name"])


def test_bulk_load_appends_or_truncates(spark, scratch_dir):
    folder = data_dir("odd")
    first = {r.table_name: r.rows_loaded for r in jobs.bulk_load_tables(spark, folder, scratch_dir).collect()}
    want = {n: spark.read.parquet(f"{folder}/{n}.parquet").count() for n in ["cohorts", "students", "lms_events"]}
    assert first == want
    again = {r.table_name: r.rows_loaded for r in jobs.bulk_load_tables(spark, folder, scratch_dir).collect()}
    assert again == want
    assert spark.read.parquet(f"{scratch_dir}/students").count() == 2 * want["students"]
    jobs.bulk_load_tables(spark, folder, scratch_dir, truncate=True)
    assert spark.read.parquet(f"{scratch_dir}/lms_events").count() == want["lms_events"]


def test_bulk_load_skips_a_missing_input(spark, scratch_dir, tmp_path):
    spark.read.parquet(f"{data_dir('odd')}/cohorts.parquet").write.parquet(str(tmp_path / "cohorts.parquet"))
    out = jobs.bulk_load_tables(spark, str(tmp_path), scratch_dir).collect()
    assert [r.table_name for r in out] == ["cohorts"]


def test_truncating_empties_a_target_without_input(spark, scratch_dir, tmp_path):
    folder = data_dir("odd")
    jobs.bulk_load_tables(spark, folder, scratch_dir)
    spark.read.parquet(f"{folder}/cohorts.parquet").write.parquet(str(tmp_path / "cohorts.parquet"))
    jobs.bulk_load_tables(spark, str(tmp_path), scratch_dir, truncate=True)
    assert spark.read.parquet(f"{scratch_dir}/students").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/cohorts").count() == spark.read.parquet(f"{folder}/cohorts.parquet").count()


def test_conform_table_fills_absent_columns(spark):
    from edupulse.sources.bulk_load import conform_table

    # A made-up student record without status, flags or timestamps.
    df = spark.createDataFrame([(5, "a@b.c")], "student_id long, email string")
    row = conform_table(df, "students").first()
    assert row.status == "enrolled" and row.has_job is False and row.scholarship is False
    assert row.created_at is not None and row.cohort_id is None
