"""Pipeline that transforms raw documents into packed training sequences.

Quality filtering runs first because it is the cheapest way to shrink the corpus. Deduplication
runs before PII redaction so that duplicates neither diverge through their placeholders nor inflate
the counts used for redaction. The source mix is then computed on the final text and packed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.llm.jaccard_join import drop_near_duplicates
from driftloom.llm.jobs import TRAINING_MIX, build_packing_report, read_corpus
from driftloom.llm.mixing import mix_sources
from driftloom.llm.personal_data import sanitize
from driftloom.llm.quality import filter_quality, plan_cascade
from driftloom.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_quality(docs, plan_cascade(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest ID; keep null-ID rows."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, without dropping rows."""
    return _with_n_chars(sanitize(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target and drop blank text; upsampled rows keep their ID."""
    return _with_n_chars(mix_sources(docs, TRAINING_MIX))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and report each chunk's position."""
    return build_packing_report(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", hide_personal_data),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
