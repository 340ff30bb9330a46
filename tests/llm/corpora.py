"""Small synthetic document corpora for tests."""

import random
import re
import string

# These extra columns deliberately collide with the operators' internal column names.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "ids",
    "spans",
    "block",
    "row_key",
    "verdict",
    "kept",
    "_range",
]
DOCUMENT_SCHEMA = ", ".join(
    [
        "doc_id long, text string, source string",
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
    ]
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioulnrstéü", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_rows():
    """Return documents with nulls, blank and very long texts, duplicate rows and a duplicate ID."""
    rows = [
        (1, generate_text(1, 60), "a"),
        (1, generate_text(1, 60), "a"),
        (2, generate_text(1, 60), "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\n\x0b\x0c\r", "b"),
        (6, "One", "é"),
        (7, "one", None),
        (8, generate_text(8, 60_000), "a"),
        (9, "x" * 20_000, "Z"),
        (10, generate_text(10, 40), "b"),
        (10, generate_text(11, 45), "b"),
        (None, generate_text(12, 50), None),
        (-4, "\U0001f600 no break here\x00 ÉCOLE İ " + generate_text(13, 30), "Z"),
    ]
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]
