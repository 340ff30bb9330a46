from datetime import date

from driftloom.operators.gate import QualityGate
from driftloom.operators.validation import (
    Constraint,
    SchemaProblem,
    delivery_alerts,
    validate,
)
from tests.helpers import assert_rows

EXPECTED_TYPES = {"age": "int", "label": "int", "grade": "string"}
CONSTRAINTS = {
    "age": Constraint(required=True, minimum=0, maximum=120),
    "label": Constraint(one_of=(0, 1)),
    "grade": Constraint(one_of=("A", "B")),
}
SCHEMA = "batch int, age int, label int, grade string"


def test_boundary_values_pass_validation(table):
    rows = [(1, 0, 0, "A")] * 8 + [(1, 120, None, "B"), (1, 5, 1, None)]
    result = validate(table(SCHEMA, rows), EXPECTED_TYPES, CONSTRAINTS)
    assert_rows(result.report, [("*", "passed", 0, 10, [])])
    assert result.passed()


def test_constraint_violations_are_reported_per_batch(table):
    rows = [
        (1, 5, 1, "A"),
        (None, -1, 10, "a"),
        (None, None, 2, None),
        (None, 121, 2, "A"),
    ]
    result = validate(table(SCHEMA, rows), EXPECTED_TYPES, CONSTRAINTS, ["batch"])
    assert not result.passed()
    assert_rows(
        result.report,
        [
            (1, "*", "passed", 0, 1, []),
            (None, "age", "not_nullable", 1, 3, []),
            (None, "age", "below_min", 1, 3, []),
            (None, "age", "above_max", 1, 3, []),
            (None, "label", "not_allowed", 3, 3, ["10", "2"]),
            (None, "grade", "null_share", 1, 3, []),
            (None, "grade", "not_allowed", 1, 3, ["a"]),
        ],
    )


def test_constraints_are_checked_despite_schema_mismatch(table):
    df = table("age string, label string", [("200", "1"), ("old", "yes")])
    result = validate(df, EXPECTED_TYPES, CONSTRAINTS)
    assert result.schema_problems == [
        SchemaProblem("age", "wrong_type", "int", "string"),
        SchemaProblem("label", "wrong_type", "int", "string"),
        SchemaProblem("grade", "missing", "string", None),
    ]
    violations = [
        ("age", "above_max", 1, 2, []),
        ("label", "not_allowed", 1, 2, ["yes"]),
    ]
    assert_rows(result.report, violations)


def test_schema_mismatch_alone_fails_validation(table):
    assert not validate(table("other int", [1]), EXPECTED_TYPES, CONSTRAINTS).passed()


def test_alerts_on_low_volume_high_null_rate_and_stale_data(table):
    values_by_day = {1: [1] * 4, 2: [1], 4: [1, 1, 1, None], 5: [1] * 4}
    rows = [
        ("web", date(2024, 1, day), x)
        for day, values in values_by_day.items()
        for x in values
    ]
    df = table("feed string, day date, x int", rows)
    assert_rows(
        delivery_alerts(df, "feed", "day", ["x"], as_of=date(2024, 1, 7)).drop("feed"),
        [
            (date(2024, 1, 2), "LOW_VOLUME", 1.0, 2.0),
            (date(2024, 1, 3), "LOW_VOLUME", 0.0, 2.0),
            (date(2024, 1, 4), "HIGH_NULL_RATE", 0.25, 0.1),
            (date(2024, 1, 5), "STALE_DATA", 2.0, 1.0),
        ],
    )


def test_quality_gate_reports_first_rejection_reason_and_warnings(table):
    gate = QualityGate({"no_id": "id IS NULL", "negative": "x < 0"})
    df = table("id int, x int", [(None, -1), (1, -1), (2, None), (3, 4)])
    assert_rows(gate.rejected(df), [(None, -1, "no_id"), (1, -1, "negative")])
    assert_rows(gate.accepted(df), [(2, None), (3, 4)])
    assert gate.inspect(df).warnings == [
        "2 of 4 rows were rejected",
        "x is null in 50.0% of the accepted rows",
    ]
