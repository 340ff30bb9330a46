from collections import Counter

import corpus_pipeline
from driftloom.llm.jobs import BYTE_TOKENIZER
from driftloom.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    words_of,
)


def test_each_stage_consumes_previous_stage_output(spark, table, plain_ids):
    # Synthetic rows: low-quality text, a near-duplicate and an email address.
    extra_rows = [
        (20, "$$$ ".join(generate_text(20, 50).split()), "a"),
        (21, generate_text(21, 100) + " write to someone@example.org", "Z"),
        (22, generate_text(21, 100), "Z"),
    ]
    docs = table(
        DOCUMENT_SCHEMA,
        edge_case_rows() + [(*row, *CONFLICTING_COLUMNS) for row in extra_rows],
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    expected_dtypes, results = docs.dtypes, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, ""))
        results[stage_name] = docs.collect()

    def count_by_id(stage_name):
        return Counter(row.doc_id for row in results[stage_name])

    def count_words(stage_name):
        return sum(len(words_of(row.text)) for row in results[stage_name])

    assert count_by_id("quality_rules") == Counter(
        [1, 1, 2, 8, 10, 10, None, -4, 21, 22]
    )
    assert (
        count_by_id("near_duplicates")
        == count_by_id("personal_data")
        == Counter([1, 8, 10, None, -4, 21])
    )
    assert {row.text[-7:] for row in results["source_mix"] if row.doc_id == 21} == {
        "[EMAIL]"
    }
    assert all(row.n_chars == len(row.text) for row in results["source_mix"])
    assert abs(count_words("source_mix") - 1.5 * count_words("personal_data")) <= 2
    n_tokens = sum(
        len(plain_ids(BYTE_TOKENIZER, row.text)) + 1 for row in results["source_mix"]
    )
    assert sum(segment.length for segment in results["packing"]) == n_tokens


def test_empty_corpus_produces_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
