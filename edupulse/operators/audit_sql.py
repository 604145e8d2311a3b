"""Reference SQL (DuckDB dialect) for the table audit."""

from edupulse.schemas import EVENT_TYPES, RISK_LABELS, SEVERITIES, STATUSES


def _in(values):
    return ", ".join(f"'{v}'" for v in values)


def _nn(t, c):
    return f"SELECT '{t}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}"


def _dup(t, c, skip_null=False):
    where = f" WHERE {c} IS NOT NULL" if skip_null else ""
    rule = "unique" if skip_null else "duplicate_key"
    return (f"SELECT '{t}', '{rule}', '{c}', coalesce(sum(n) FILTER (WHERE n > 1), 0) "
            f"FROM (SELECT {c}, count(*) AS n FROM {t}{where} GROUP BY {c})")


def _fk(t, c, r, k):
    return (f"SELECT '{t}', 'foreign_key', '{c}', count(*) FROM {t} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {r} WHERE {k} IS NOT NULL)")


def _dom(t, c, values):
    return f"SELECT '{t}', 'domain', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_in(values)})) FROM {t}"


_PARTS = [
    _nn("cohorts", "name"), _nn("cohorts", "start_date"), _nn("students", "email"),
    _nn("lms_events", "student_id"), _nn("lms_events", "event_type"), _nn("lms_events", "event_ts"),
    _nn("predictions", "student_id"), _nn("predictions", "dropout_prob"), _nn("alerts", "student_id"),
    _dup("cohorts", "cohort_id"), _dup("students", "student_id"), _dup("lms_events", "event_id"),
    _dup("predictions", "prediction_id"), _dup("alerts", "alert_id"),
    _dup("students", "email", True), _dup("students", "uuid", True),
    _fk("students", "cohort_id", "cohorts", "cohort_id"), _fk("lms_events", "student_id", "students", "student_id"),
    _fk("predictions", "student_id", "students", "student_id"), _fk("alerts", "student_id", "students", "student_id"),
    _dom("students", "status", STATUSES), _dom("lms_events", "event_type", EVENT_TYPES),
    _dom("predictions", "risk_label", RISK_LABELS), _dom("alerts", "severity", SEVERITIES),
]

AUDIT_CONSTRAINTS_SQL = (
    "SELECT col0 AS table_name, col1 AS rule, col2 AS column_name, CAST(col3 AS BIGINT) AS violations FROM ("
    + " UNION ALL ".join(f"SELECT * FROM ({p}) AS t(col0, col1, col2, col3)" for p in _PARTS)
    + ")"
)
