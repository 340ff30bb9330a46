"""Mix data sources according to target weights, with exact word budgets.

Each source is ordered by a seeded document hash and read until its word budget is reached. A budget
larger than the source is filled with full epochs first. Distributed prefix sums compute each
document's offset within its source, so even the largest source is never processed in a single task.
Only keys and sizes are sorted; texts are selected by comparing their keys with the source's cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.llm.texts import WORD_PATTERN, fingerprint, text_or_empty
from driftloom.operators.joins import join_null_safe, with_scalar_columns
from driftloom.operators.prefix_sums import with_prefix_sums
from driftloom.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much of each ``source`` is sampled into a mix.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get weight 0; or a list of
            weights assigned round-robin to the sources in code point order, nulls last.
        scale: The size of the mix as a multiple of the total input word count.
        max_epochs: The maximum number of passes over a source. Budget above this cap is
            redistributed to the other sources by weight; if all are capped, the mix is smaller
            than requested.
        seed: The random seed for the document order within each source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def allocate_words(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's word count (``size``) and the words it contributes to the mix (``taken``).

    Also returns ``doc_id``, ``source``, ``source_size``, the source's ``target``, and ``row_key``,
    a fingerprint of the row. Per source, ``taken`` sums to the target, rounded to a whole word.

    Null or blank texts have size 0 and contribute nothing. A null source is treated as its own
    source. Rows with null or duplicate ids are processed normally. Empty input returns no rows.
    """
    taken = F.expr(
        "epochs * size + greatest(0, least(size, remainder - before))"
    ).alias("taken")
    offsets = _place(docs, config)
    return offsets.select(
        "doc_id", "size", "source_size", "target", taken, "source", "row_key"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, with each row of ``docs`` repeated once per epoch that includes it.

    The document at a source's budget cutoff is truncated after the last word that fits. Repeated
    rows keep their id. Edge cases are handled as in :func:`allocate_words`. If the cutoff falls
    among rows with the same id, source and text, one of them represents all in the last epoch.

    Texts are joined to a materialized table with one row per source. They are not shuffled if that
    table is small enough to broadcast; otherwise, adaptive query execution splits skewed sources.
    """
    cutoff = F.struct("draw", "row_key", F.expr("remainder - before AS words"), "size")
    within_budget = _place(docs, config).filter("before <= remainder")
    cutoffs = materialize(
        within_budget.groupBy("source", "epochs").agg(F.max(cutoff).alias("cut"))
    )
    keyed_docs = docs.select(*_sort_keys(config), F.struct("*").alias("row"))
    joined = join_null_safe(
        keyed_docs.filter(F.col("row.text").rlike(WORD_PATTERN)), cutoffs, ["source"]
    )

    is_before_cutoff = "draw < cut.draw OR (draw = cut.draw AND row_key < cut.row_key)"
    full_docs = joined.selectExpr(
        "row", f"explode(array_repeat(0, int(epochs) + int({is_before_cutoff})))"
    )
    cutoff_docs = (
        joined.filter("row_key = cut.row_key AND cut.words > 0")
        .dropDuplicates(["row_key"])
        .selectExpr(
            "row",
            "cut.size",
            "explode(sequence(cut.words, 1, -cut.size)) AS words_left",
        )
    )
    prefix_pattern = F.format_string(r"^(?:\s*+\S++){%d}+", "words_left")
    truncated_text = F.when(
        F.expr("words_left < size"), F.regexp_substr("row.text", prefix_pattern)
    )
    truncated_row = F.col("row").withField(
        "text", truncated_text.otherwise(F.col("row.text"))
    )
    return (
        full_docs.select("row").union(cutoff_docs.select(truncated_row)).select("row.*")
    )


def _sort_keys(config: MixConfig) -> list[Column]:
    """Return ``source`` and the ``draw`` and ``row_key`` columns that order rows within it."""
    row_key = fingerprint("doc_id", "source", "text")
    sort_hash = F.xxhash64(row_key, F.lit(config.seed))
    return [
        F.col("source").cast("string"),
        sort_hash.alias("draw"),
        row_key.alias("row_key"),
    ]


def _place(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's ``size``, word offset in its source (``before``), and source targets."""
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = materialize(
        docs.select(F.col("doc_id").cast("long"), word_count, *_sort_keys(config))
    )
    offsets = with_prefix_sums(
        sizes, ["draw", "row_key"], {"before": F.col("size")}, by=["source"]
    )
    targets = _compute_source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    return join_null_safe(offsets, materialize(targets), ["source"])


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget across sources by weight, subject to each source's cap.

    Each target is ``min(cap, rate * weight)`` for a common rate. Sources reach their caps in order
    of cap per unit weight. Assuming that exactly the sources before a given one are capped gives a
    lower bound on the rate. The bound is exact for one source, so the rate is the maximum.
    """
    sources = _with_weights(sources, config.weights).withColumn(
        "most",
        F.when(F.col("weight") > 0, F.col("source_size") * config.max_epochs).otherwise(
            0.0
        ),
    )
    totals = sources.agg(
        (F.sum("source_size") * config.scale).alias("words"),
        F.sum("weight").alias("weights"),
    )
    ranked = with_prefix_sums(
        sources.filter("weight > 0").withColumn(
            "full_at", F.col("most") / F.col("weight")
        ),
        ["full_at", "source"],
        {"words_before": F.col("most"), "weights_before": F.col("weight")},
    )
    rate = F.expr(
        "max(try_divide(words - words_before, weights - weights_before))"
    ).alias("rate")
    return (
        with_scalar_columns(sources, with_scalar_columns(ranked, totals).agg(rate))
        .selectExpr("source", "source_size", "least(most, rate * weight) AS target")
        .selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS remainder",
        )
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        return materialize(sources.withColumn("weight", _lookup_source_weight(weights)))
    nulls_last = sources.withColumn("unnamed", F.isnull("source"))
    numbered = with_prefix_sums(nulls_last, ["unnamed", "source"], {"number": F.lit(1)})
    weight_index = (F.col("number") % len(weights)).cast("int")
    weight = F.get(F.lit([float(w) for w in weights]), weight_index)
    return materialize(numbered.select(*sources.columns, weight.alias("weight")))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit([*named_weights]).cast("array<string>"), F.lit([*named_weights.values()])
    )
    source_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        source_weight
    )
