"""Convert chat logs to training text, dropping duplicate and prefix conversations.

A chat service that logs the whole history with every request stores a conversation once per turn.
Each turn gets a rolling hash of the conversation up to that turn. A conversation whose final hash
occurs inside another is a prefix of it, and an anti-join drops it before rendering. Everything
runs in Spark SQL, and deduplication shuffles hashes rather than text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.llm.texts import fingerprint, text_or_empty
from driftloom.operators.ordering import Ordering, Running
from driftloom.scratch import materialize

UNKNOWN_ROLE = "unknown"
MAX_TURN = (1 << 63) - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: ``opening``, role, newline, text, ``closing``, newline.

    The loss covers the text and closing marker of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: Sequence[str] = ("assistant",)

    def defuse(self, value: Column) -> Column:
        """Escape template markers in logged text by inserting a space, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            value = F.replace(value, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return value


def format_conversations(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Deduplicate and render a chat log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Conversations that are a prefix of a longer one are dropped.

    Returns ``conv_id``, ``part``, the conversation's ``n_turns``, ``n_copies`` (the number of
    identical conversations, of which the lowest id is kept), ``text``, and ``loss_spans``
    (zero-based code point offsets, end exclusive). A conversation longer than ``turns_per_part``
    is split into parts, numbered from 0, so that it does not have to fit in a single task.

    Duplicate rows count once. Turns are ordered by number, nulls last, with ties broken by a
    content hash. A null text becomes an empty string and a null role becomes ``unknown``.
    Rows with a null ``conv_id`` are dropped.
    """
    turns_df = (
        log_df.filter("conv_id IS NOT NULL")
        .select(
            "conv_id",
            F.coalesce(F.col("turn").cast("long"), F.lit(MAX_TURN)).alias("turn"),
            F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
            text_or_empty(),
        )
        .withColumn("digest", F.hex(fingerprint("role", "text")))
    )
    turn_keys = ["conv_id", "turn", "digest"]
    prefixes_df = materialize(
        _rolling_hashes(materialize(turns_df.select(*turn_keys).distinct()))
    )
    later_parts_df = materialize(
        prefixes_df.filter(F.col("position") > turns_per_part).selectExpr(
            *turn_keys, f"(position - 1) div {turns_per_part} AS part"
        )
    )
    escaped_cols = (
        template.defuse(F.col(name)).alias(name) for name in ("role", "text")
    )
    turn_struct = F.struct("turn", "digest", *escaped_cols)
    parts_df = (
        turns_df.join(later_parts_df, turn_keys, "left")
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(F.sort_array(F.collect_set(turn_struct)).alias("turns"))
    )
    part_numbers = F.expr(f"explode(sequence(0, (n_turns - 1) div {turns_per_part}))")
    deduplicated_df = parts_df.join(
        _drop_prefix_conversations(prefixes_df).withColumn("part", part_numbers),
        ["conv_id", "part"],
    )
    return deduplicated_df.select(
        "conv_id", "part", "n_turns", "n_copies", *_render(template)
    )


def _rolling_hashes(turns_df: DataFrame) -> DataFrame:
    """Number the turns and hash each prefix as a running sum of 96-bit (position, digest) hashes."""
    ordering = Ordering.measure(turns_df, ["turn", "digest"], by=["conv_id"])
    one = F.lit(1)
    counts = {"position": Running("sum", one), "n_turns": Running("sum", one, "all")}
    md5_sql = "md5(concat(position, ':', digest))"
    high, low = (
        f"CAST(conv(substr({md5_sql}, {start}, 12), 16, 10) AS decimal(15))"
        for start in (1, 13)
    )
    turn_hash = F.expr(f"{high} * {1 << 48} + {low}")
    return ordering.running(
        ordering.running(turns_df, counts), {"prefix": Running("sum", turn_hash)}
    )


def _drop_prefix_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Deduplicate conversations by content and drop any that are a prefix of a longer one.

    Both sides are aggregated before the join, so a common prefix does not become a hot key.
    """
    by_final_hash = prefixes_df.filter("position = n_turns").groupBy("prefix")
    distinct_df = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"),
        F.min("n_turns").alias("n_turns"),
        F.count("*").alias("n_copies"),
    )
    proper_prefixes_df = (
        prefixes_df.filter("position < n_turns").select("prefix").distinct()
    )
    return distinct_df.join(proper_prefixes_df, "prefix", "left_anti").drop("prefix")


def _render(template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(F.lit(template.opening), turn["role"], F.lit("\n"))

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"].isin(*template.trained_roles), appended).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    rendered_turns = F.transform(
        "turns",
        lambda turn: F.concat(render_header(turn), render_body(turn), F.lit("\n")),
    )
    initial = F.expr(
        "struct(0 AS at, CAST(array() AS array<struct<start:int, end:int>>) AS spans)"
    )
    spans = F.aggregate("turns", initial, accumulate_spans)["spans"]
    return [F.array_join(rendered_turns, "").alias("text"), spans.alias("loss_spans")]
