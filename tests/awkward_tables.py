"""Small synthetic tables covering the edge cases that the table definitions allow.

Nullable columns often contain nulls and doubles often contain NaN. Values tie and fall on bin
edges, one skewed key holds about a third of the rows, and rows are duplicated where permitted.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftloom.sources.tables import SCHEMAS, table_path

MODELS = ["alder"] * 4 + ["birch", "birch", "cedar", "fir", "fir ", "Oak", "All", ""]
USERS = [1] * 14 + list(range(2, 30)) + [5_000_000_000]
NAMES = [
    "ann lee",
    " Ann Lee",
    "ann le",
    "anne lee",
    "anne lea",
    "nan lee",
    "\xe9n",
    "en",
    "e",
    " ",
]
NAMES += ["\U0001f600a", "\U0001f601a", "x" * 80, "x" * 81]

# Synthetic, deliberately malformed input files as (format, content) pairs.
DELIVERIES = [
    ("csv", None),
    ("csv", ""),
    ("csv", "user_id,age\n"),
    (
        "csv",
        '\n\ncategory,"user_id",extra,age\r\n"a,""b""",7,x,1.5\r\n\r\nNA,-8,,2\r\n',
    ),
    (
        "csv",
        'user_id,age,approved\n1,"2,1\n1,2\n1,2,1,4\n 1,1e3,2\n99999999999999999999,.5,0',
    ),
    ("csv", "income,credit_score\n" + "".join(f"{i},{i}.5\n" for i in range(14))),
    ("txt", "only a title"),
    (
        "txt",
        '\n\n1;2;3;4;5;1;"A;B"\n\n1;2\n+1;x;N/A;4.0;-5.25;0; a \n1;2;3;4;5;1;"open\n',
    ),
    ("jsonl", None),
    (
        "jsonl",
        '{"user_id":1,"age":3,"category":"\\u00c7\\n"}\r\n\n[1]\n{"age":\n{}\nnull\n \n',
    ),
    (
        "jsonl",
        '{"user_id":1.0,"age":"3","credit_score":1e2,"income":1e2,"category":5}\n{"age":1} x',
    ),
    (
        "jsonl",
        '{"user_id":99999999999999999999,"review":{"remark":"ok","age":9}}\n{"review":[1]}',
    ),
    (
        "json",
        json.dumps([{"approved": True, "income": -0.5}, 3, None, "{}", {"user_id": 2}]),
    ),
    ("json", '[{"user_id": 1}, {"user_id"'),
    ("json", '{"user_id": 1}'),
    ("json", '[{"user_id": 1}] ['),
    ("json", "[]"),
    ("json", ""),
    ("xml", "<loans/>"),
]


class RandomDataGenerator(random.Random):
    def maybe(self, *options):
        return None if self.random() < 0.12 else self.choice(options)

    def double(self, low, high, *edge_values):
        value = round(self.uniform(low, high), 1)
        return self.maybe(
            *[value] * (6 + len(edge_values)), math.nan, *map(float, edge_values)
        )

    def time(self):
        day_offset = self.choice([*range(-1, 40), *range(55, 75)])
        micros_of_day = self.choice([0, 0, 1, 43_200 * 10**6, 86_400 * 10**6 - 1])
        return datetime(2024, 1, 1) + timedelta(
            days=day_offset, microseconds=micros_of_day
        )

    def label(self):
        return self.maybe(0, 0, 0, 1, 1, 1, 1, 2, -1)

    def vector(self, size):
        values = [round(self.gauss(0, 2) * 8) / 8 for _ in range(size - 1)] + [0.1]
        invalid_vectors = [[], values[1:], [None, *values[1:]], [*values[1:], math.nan]]
        return self.maybe(*[values] * 12, *invalid_vectors)

    def repeated(self, rows):
        return rows + self.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 4)


def generate_edge_case_rows(seed):
    rng = RandomDataGenerator(seed)
    image = [[rng.randrange(256) for _ in range(8)] for _ in range(8)]
    ragged_image = [image[0] + [1], image[1][1:], *image[2:]]
    weights = [[rng.uniform(-300, 300) for _ in range(5)] for _ in range(10)]

    def make_prediction(row_id):
        ts = rng.time() if row_id % 4 else datetime(2024, 2, 6, 12)
        labels = rng.label(), rng.label()
        metrics = rng.double(1, 200, 0, 150, 5000), rng.maybe(0, 0, 3)
        features = rng.double(18, 22, 20, 20), rng.double(-1e4, 1e5, 0)
        score = rng.double(0, 1, 0, 1, 1.5)
        return (
            row_id,
            ts,
            ts,
            rng.choice(MODELS),
            rng.maybe(*USERS),
            score,
            *labels,
            *metrics,
            *features,
        )

    def make_serving_report(row_id):
        dimensions = (
            rng.maybe(*MODELS),
            rng.maybe("prod", "dev", "canary"),
            rng.maybe("n", "s", "All"),
        )
        metrics = (
            rng.double(1, 200, 0, 150),
            rng.double(0, 1),
            rng.maybe(0, 1, 3),
            rng.maybe(0, 9, 100),
        )
        return (
            row_id,
            rng.choice([1] * 5 + list(range(2, 12))),
            rng.time(),
            *dimensions,
            *metrics,
        )

    def make_loan_application():
        numerics = (
            rng.double(10, 110, 18, 25),
            rng.double(-9, 9e4, -9999),
            rng.double(250, 900, 300, 850),
        )
        loan = rng.double(-50, 900, 100), rng.maybe(0, 12)
        purpose = rng.maybe("auto", " Home\xa0", "", "UNKNOWN")
        categoricals = purpose, rng.maybe("\tEmployed", "unemployed", "x")
        raw_ts = rng.maybe(
            "2023-04-01 23:59:59", "2023-02-30 00:00:00", "2023-04-03", "2023-4-3 1:2:3"
        )
        return (
            rng.maybe("L1", "", f"L{rng.randrange(60)}"),
            *numerics,
            *loan,
            *categoricals,
            rng.label(),
            raw_ts,
        )

    def make_loan_record(row_id):
        feed = rng.choice(["training", "training", "web", "web", "mobile", "kiosk"])
        day = date(2024, 1, rng.choice([20, 20, 21, 24, 29 if feed == "web" else 30]))
        numerics = (
            rng.double(-2, 125, 0, 120),
            rng.double(-9e3, 3e5, 5e4, 5e4),
            rng.maybe(299, 300, 850),
        )
        category = rng.maybe("A", "A", "B", "", "NA", " A", 'q"', "a,\r\nb", "\\")
        return (
            row_id,
            feed,
            day,
            rng.maybe(*USERS),
            *numerics,
            rng.double(1, 9),
            rng.label(),
            category,
        )

    def make_subscriber(row_id):
        numerics = (
            rng.maybe(18, 19, 30, 45, 75, 76),
            rng.maybe(0, 1, 1, 24, 25),
            rng.double(9, 99, 20, 20),
        )
        usage = rng.double(0, 900, -1, -5, 0), rng.maybe(0, 5, 6)
        categoricals = (
            rng.maybe("basic", "premium", "Basic", ""),
            rng.maybe("one-year", "x"),
            rng.maybe(*"aabc"),
        )
        return (
            row_id,
            *numerics,
            *usage,
            *categoricals,
            rng.maybe(rng.time() - timedelta(days=60)),
            rng.maybe(0, 1),
        )

    def make_user_profile(row_id):
        score = rng.double(0, 100, 40, 70, 80)
        numerics = rng.double(18, 60, 30, 40), rng.double(-2e4, 9e4, 0, 1e7), score
        categoricals = rng.maybe(
            "NYC", "\xa0new york ", "La", "", "\xc9vry", "new_york"
        ), rng.maybe("A", "B")
        signup_date = rng.maybe(
            "2023-01-02", "2023-01-02", "2023-01-02 03:04:05", "2023-14-01", ""
        )
        salary = rng.maybe("$41,620", " -$5.50 ", "$9k", "", "1e3")
        account = (
            rng.maybe("gold", "Gold", "bronze", "UNKNOWN"),
            rng.maybe(True, False),
            rng.maybe(3, 46),
        )
        return (
            row_id,
            rng.maybe(*NAMES),
            *numerics,
            *categoricals,
            signup_date,
            salary,
            *account,
            rng.maybe("n", None),
        )

    def make_user_event(row_id):
        event_type = rng.maybe("purchase", "purchase", "Purchase", "view")
        return row_id, rng.maybe(*USERS), rng.time(), event_type, rng.double(-20, 90, 0)

    def make_class_prediction(row_id):
        classes = rng.maybe("owl", "Owl", "vole"), rng.maybe("owl", "newt")
        pixels = rng.maybe(
            *[image] * 5, image[1:], ragged_image, [None, *image[1:]], [[None] * 8] * 8
        )
        return (
            row_id,
            rng.choice(MODELS),
            *classes,
            rng.double(0, 1),
            rng.vector(10),
            pixels,
        )

    def make_matrix_cell():
        i, j = (rng.choice([0, 0, 0, 3, 4, 7, 8, 9, 10**9]) for _ in range(2))
        return rng.choice("aabbA"), i, j, rng.maybe(-1.5, 1.5, 0.0, 0.25, 2.0, math.nan)

    feedback = [
        (i, rng.choice([1, rng.randrange(700)]), rng.label(), rng.time())
        for i in range(120)
    ]
    applications = rng.repeated([make_loan_application() for _ in range(120)])
    return {
        "prediction_logs": rng.repeated([make_prediction(i) for i in range(600)]),
        "label_feedback": rng.repeated(feedback),
        "model_registry": [
            ("alder", 1, True, 0.9, 10, weights, [0.5] * 5),
            ("birch", 2, False, None, None, weights[1:], [0.5] * 5),
            ("cedar", 3, True, math.nan, 5, weights, [0.5, None, 0.5, 0.5, 0.5]),
            ("fir", 1, True, 0.8, 5, [[0.0] * 5] * 10, [1.0] * 5),
            ("idle", 1, False, 0.7, 5, None, None),
        ],
        "serving_stats": [make_serving_report(i) for i in range(400)],
        "raw_loans": [(3 * i, *row) for i, row in enumerate(applications)],
        "loan_records": [make_loan_record(i) for i in range(200)],
        "loan_files": [
            (i, f"loans.{file_format}", file_format, rng.time(), text)
            for i, (file_format, text) in enumerate(DELIVERIES)
        ],
        "subscribers": [make_subscriber(i) for i in range(150)],
        "user_profiles": rng.repeated(
            [*map(make_user_profile, range(1, 160, 2)), (200, *[None] * 12)]
        ),
        "user_events": rng.repeated([make_user_event(i) for i in range(200)]),
        "class_predictions": [make_class_prediction(i) for i in range(90)],
        "matrix_cells": [make_matrix_cell() for _ in range(250)],
    }


def write_part(data_dir, table_name, rows):
    """Write rows to a new Parquet part file in the table's directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    temp_path = table_dir / f".{file_name}"
    pq.write_table(
        pa.Table.from_pylist(records, schema), temp_path, write_statistics=False
    )
    temp_path.rename(table_dir / file_name)


def write_edge_case_tables(data_dir, seed=7):
    for table_name, rows in generate_edge_case_rows(seed).items():
        random.Random(seed).shuffle(rows)
        write_part(data_dir, table_name, rows[::2])
        write_part(data_dir, table_name, rows[1::2])
