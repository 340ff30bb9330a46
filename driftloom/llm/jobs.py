"""Jobs that run each text operator over a full table and return a compact report."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.llm.chat import format_conversations
from driftloom.llm.html_text import extract_main_text, train_extractor
from driftloom.llm.jaccard_join import JaccardJoin
from driftloom.llm.language_model import encode_documents, score_documents, train_model
from driftloom.llm.mixing import MixConfig, allocate_words
from driftloom.llm.neighbours import search, tune_bucket_width, filter_valid_vectors
from driftloom.llm.packing import pack_documents
from driftloom.llm.personal_data import PII_DETECTORS, TERM_KIND, find_personal_data
from driftloom.llm.quality import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    evaluate_quality,
    plan_cascade,
)
from driftloom.llm.token_store import read_token_store, write_token_store
from driftloom.llm.tokenizing import Vocabulary
from driftloom.llm.unigram import compute_unigram_scores
from driftloom.scratch import resolve_hadoop_path, materialize, create_scratch_folder
from driftloom.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TRAINING_MIX = MixConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20

logger = logging.getLogger(__name__)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning by id if it has fewer input splits than there are cores."""
    path = table_path(data_dir, table_name)
    id_col = "page_id" if table_name == "pages" else "doc_id"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    n_splits = summary.getFileCount() + summary.getLength() // MIN_SPLIT_BYTES
    return df.repartition(parallelism, id_col) if n_splits < parallelism else df


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and report its basic counts.

    ``base_failed`` flags documents that are too short or too repetitive. Other documents may still
    fail one of the remaining rules.
    """
    docs = read_corpus(spark, data_dir)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    evaluated_df = evaluate_quality(docs, plan_cascade(docs), count_cols)
    return evaluated_df.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to a token store, read it back, and return a checksum per document."""
    store_path = f"{out_dir or create_scratch_folder(spark)}/token_store"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    write_token_store(docs, store_path, Vocabulary.load(spark, tokenizer), end_id)
    stored_df = read_token_store(spark, store_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = BYTE_TOKENIZER,
    length: int = 2048,
) -> DataFrame:
    """Pack all documents in Hilbert curve order and return every piece with a checksum."""
    return build_packing_report(read_corpus(spark, data_dir), tokenizer, length)


def build_packing_report(
    docs: DataFrame,
    tokenizer: str = BYTE_TOKENIZER,
    length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Pack ``docs`` into sequences and return the pieces, with a checksum in place of token ids."""
    pieces_df = pack_documents(
        docs, Vocabulary.load(docs.sparkSession, tokenizer), end_id, length
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = ["doc_tokens", "sequence_id", "offset"]
    return pieces_df.select("doc_id", "start", "length", checksum, *placement_cols)


def source_mix(
    spark: SparkSession, data_dir: str, recipe: MixConfig = TRAINING_MIX
) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return allocate_words(read_corpus(spark, data_dir), recipe).drop("row_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return JaccardJoin.build(
        spark.read.parquet(table_path(data_dir, "documents"))
    ).groups()


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII matches by kind, and list the spans as ``kind:start:end``.

    ``base_sha256`` hashes the list of pattern matches only; ``spans`` also has the sensitive terms.
    """

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    def concat_spans(kinds: Iterable[str]) -> Column:
        return F.array_join(F.concat(*map(format_spans, kinds)), ",")

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ),
        F.sha2(concat_spans(PII_DETECTORS), 256).alias("base_sha256"),
        concat_spans([*PII_DETECTORS, TERM_KIND]).alias("spans"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every logged conversation that is neither a duplicate nor a prefix of another."""
    return format_conversations(
        spark.read.parquet(table_path(data_dir, "conversations"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an extractor on the pages table and use it to extract each page's main text."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages))


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Train the attention model on a 6/7 split of the documents, then score all of them.

    ``score`` is the model's log10 probability of a text's subwords, which the default tokenizer
    lowercases. ``base_score`` and the counts come from the word-level unigram baseline.
    """
    docs = read_corpus(spark, data_dir)
    is_training = ~F.expr("crc32(CAST(doc_id AS string)) % 7 <=> 2")
    baseline_df = materialize(compute_unigram_scores(docs, is_training))
    vocabulary = Vocabulary.load(spark, tokenizer)
    encoded_df = encode_documents(docs, vocabulary, vocabulary.size - 1, is_training)
    scores_df = score_documents(
        encoded_df, vocabulary, train_model(encoded_df, vocabulary)
    )
    held_out = (~F.col("is_training")).alias("held_out")
    return scores_df.join(baseline_df, "row_key").select(
        "doc_id", held_out, *baseline_df.drop("row_key").columns, "score", "n_subwords"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``every``."""
    vectors_df = filter_valid_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    queries_df = vectors_df.filter(F.col("vec_id") % every == 0)
    lsh_config, recall = tune_bucket_width(vectors_df, queries_df, k)
    logger.info(
        "%s reaches a recall of %.3f on the sampled queries", lsh_config, recall
    )
    return search(vectors_df, queries_df, k, lsh_config)
