"""Platform table rules, counted: required values, keys, unique columns, references and domains.

Each table is read once for its null and domain counts (one aggregate with
a column per rule); key and unique checks are a count per value with
partial aggregation; reference checks are anti-joins against the distinct
referenced keys. Every rule gives exactly one output row, 0 when clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.schemas import EVENT_TYPES, RISK_LABELS, SEVERITIES, STATUSES

# Required columns per table.
NOT_NULL = {
    "cohorts": ["name", "start_date"],
    "students": ["email"],
    "lms_events": ["student_id", "event_type", "event_ts"],
    "predictions": ["student_id", "dropout_prob"],
    "alerts": ["student_id"],
}

# Primary key per table.
KEYS = {
    "cohorts": "cohort_id",
    "students": "student_id",
    "lms_events": "event_id",
    "predictions": "prediction_id",
    "alerts": "alert_id",
}

# Columns whose non-null values must be unique.
UNIQUE = {"students": ["email", "uuid"]}

# References: (table, column) -> (referenced table, key).
FOREIGN_KEYS = [
    ("students", "cohort_id", "cohorts", "cohort_id"),
    ("lms_events", "student_id", "students", "student_id"),
    ("predictions", "student_id", "students", "student_id"),
    ("alerts", "student_id", "students", "student_id"),
]

# Allowed values, compared exactly.
DOMAINS = {
    ("students", "status"): STATUSES,
    ("lms_events", "event_type"): EVENT_TYPES,
    ("predictions", "risk_label"): RISK_LABELS,
    ("alerts", "severity"): SEVERITIES,
}

OUTPUT = "table_name string, rule string, column_name string, violations long"


def _row(table: str, rule: str, column: str, count: DataFrame) -> DataFrame:
    return count.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


def _single_pass(table: str, df: DataFrame) -> list[DataFrame]:
    """Null and domain counts of one table in one aggregate, one output row per rule."""
    rules = [("not_null", c, F.count_if(F.col(c).isNull())) for c in NOT_NULL.get(table, [])]
    rules += [
        ("domain", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
        for (t, c), allowed in DOMAINS.items() if t == table
    ]
    if not rules:
        return []
    wide = df.agg(*[expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(rules)])
    stack = ", ".join(f"'{rule}', '{c}', _{i}" for i, (rule, c, _) in enumerate(rules))
    longer = wide.select(F.expr(f"stack({len(rules)}, {stack}) AS (rule, column_name, violations)"))
    return [longer.select(
        F.lit(table).alias("table_name"), "rule", "column_name", F.col("violations").cast("long").alias("violations")
    )]


def _repeated_rows(df: DataFrame, column: str, skip_null: bool) -> DataFrame:
    vals = df.select(column)
    if skip_null:
        vals = vals.filter(F.col(column).isNotNull())
    counts = vals.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("violations"))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, column) with the number of offending rows."""
    parts: list[DataFrame] = []
    for table, df in tables.items():
        parts += _single_pass(table, df)
    for table, key in KEYS.items():
        parts.append(_row(table, "duplicate_key", key, _repeated_rows(tables[table], key, skip_null=False)))
    for table, cols in UNIQUE.items():
        for c in cols:
            parts.append(_row(table, "unique", c, _repeated_rows(tables[table], c, skip_null=True)))
    for table, column, ref, key in FOREIGN_KEYS:
        known = tables[ref].select(F.col(key).alias(column)).distinct()
        orphans = tables[table].select(column).filter(F.col(column).isNotNull()).join(known, column, "left_anti")
        parts.append(_row(table, "foreign_key", column, orphans.agg(F.count(F.lit(1)).alias("violations"))))
    return reduce(DataFrame.unionByName, parts)
