"""Parse delivered JSON files: one object per line (``jsonl``) or an array of objects (``json``)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.functions.conditions import first_match
from driftloom.sources.deliveries import content_lines

# JSON value types accepted for each column type, using Spark's variant type names.
ACCEPTED_JSON_TYPES = {
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
}
# Without this setting, Spark treats objects with duplicate keys as malformed.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_json_records(
    files: DataFrame,
    column_types: Mapping[str, str],
    keep: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Parse each file into records, numbered from 1 and typed according to ``column_types``.

    A dotted path selects a nested field, and its last component becomes the column name.
    Values of the wrong JSON type become null instead of being coerced. ``problem`` is
    ``malformed_line``, ``not_an_object``, or ``malformed_file`` for an array that fails to parse.
    In a session with ``PARSER_SETTINGS``, duplicate keys resolve to the last value.
    """
    files = files.filter(F.isnotnull("content"))
    jsonl_records = (
        files.filter("file_format = 'jsonl'")
        .select(*keep, F.posexplode(content_lines()).alias("_index", "text"))
        .withColumn("_value", _parse_json_value(F.col("text")))
    )
    elements = _parse_json_array(F.col("content"))
    # Give a malformed file one null element so that it still produces a row to report.
    placeholder = F.array(F.lit(None).cast("variant"))
    array_records = (
        files.filter("file_format = 'json'")
        .select(*keep, "content", elements.alias("_elements"))
        .select(
            *keep,
            "_elements",
            F.when(F.isnull("_elements"), F.col("content")).alias("text"),
        )
        .select(
            "*",
            F.posexplode(F.coalesce("_elements", placeholder)).alias(
                "_index", "_value"
            ),
        )
        .withColumn("_index", F.when(F.isnull("text"), F.col("_index")))
        .drop("_elements")
    )

    is_object = F.isnotnull(F.try_variant_get("_value", "$", "struct<>"))
    error_cases = [
        (F.isnull("_index"), "malformed_file"),
        (F.isnull("_value"), "malformed_line"),
        (~is_object, "not_an_object"),
    ]
    return jsonl_records.unionByName(array_records).select(
        *keep,
        (F.col("_index").cast("bigint") + 1).alias("record_no"),
        *(
            _extract_typed_field(path, data_type).alias(path.rpartition(".")[2])
            for path, data_type in column_types.items()
        ),
        first_match(error_cases).alias("problem"),
        F.coalesce("text", F.when(~is_object, F.to_json("_value"))).alias("text"),
    )


def _parse_json_value(text: Column) -> Column:
    """Parse text as exactly one JSON value, returning null if it is invalid.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an
    array and followed by a sentinel. The sentinel is the text's hash, so the input cannot forge it.
    """
    sentinel = F.xxhash64(text)
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(parsed, "$[0]", "variant"))

    return F.transform(F.array(pair), unwrap)[0]


def _parse_json_array(text: Column) -> Column:
    """Parse text as exactly one JSON array, returning null if it is invalid.

    Uses the same sentinel check as :func:`_parse_json_value`. Each element becomes a separate
    variant, so the variant size limit applies per element rather than per file.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(",["), sentinel.cast("string"), F.lit("]]")
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.get(F.get(pair, 1), 0).try_cast("bigint") == sentinel
        return F.when(sentinel_matches, F.get(pair, 0))

    return F.transform(
        F.array(F.from_json(wrapped, "array<array<variant>>", strict_options)), unwrap
    )[0]


def _extract_typed_field(path: str, data_type: str) -> Column:
    value = F.try_variant_get("_value", f"$.{path}", "variant")
    json_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        json_type.isin(*ACCEPTED_JSON_TYPES[data_type]), value.try_cast(data_type)
    )
