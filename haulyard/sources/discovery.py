"""Schema inference and field profiling for JSON Lines files with an unknown schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    expr,
    flatten,
    from_json,
    regexp_replace,
)
from pyspark.sql.types import StructType

from haulyard.functions.json_text import STRICT_JSON_OPTIONS, STRING_PATTERN, is_object

# Each pattern captures the text before the next value of its type, then matches that value.
_NEXT_STRING_VALUE = rf'\G((?:{STRING_PATTERN}\s*+:|[^"]++)*+){STRING_PATTERN}'
_NEXT_NUMBER = rf'\G((?:{STRING_PATTERN}|[^"\d-]++)*+)[\d-][\d.eE+-]*+'

# In a normalized line (`outline`), a value's first character identifies its JSON type.
_JSON_TYPE_SQL = """CASE left(field.json, 1) WHEN '{' THEN 'object' WHEN '[' THEN 'array'
    WHEN '' THEN 'string' WHEN '0' THEN 'number' ELSE 'boolean' END"""
_NODES_SCHEMA = "array<struct<path: string, is_field: boolean, json: string>>"
_CHILD_NODES_SQL = """filter(flatten(transform(walk.level, node -> CASE left(node.json, 1)
    WHEN '{' THEN transform(map_entries(from_json(node.json, 'map<string, string>')), member ->
        struct(concat_ws('.', node.path, member.key) AS path, true AS is_field,
               member.value AS json))
    WHEN '[' THEN transform(from_json(node.json, 'array<string>'), entry ->
        struct(node.path AS path, false AS is_field, entry AS json))
    ELSE array() END)), node -> node.json IS NOT NULL)"""
# The opening bracket count bounds the nesting depth, so that many iterations reach every level.
_ALL_NODES_SQL = f"""aggregate(
    sequence(0, regexp_count(outline, r'[\\[{{]')),
    struct(cast(array(struct(NULL, false, outline)) AS {_NODES_SCHEMA}) AS level,
           cast(array() AS {_NODES_SCHEMA}) AS seen),
    (walk, step) -> IF(size(walk.level) = 0, walk,
                       struct({_CHILD_NODES_SQL} AS level, concat(walk.seen, walk.level) AS seen)),
    walk -> walk.seen)"""


def read_raw_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the files under `input_dir` into a `value` column, one row per line."""
    return spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)


def infer_schema(spark: SparkSession, input_dir: str) -> StructType:
    """Infer a schema covering all JSON lines. Fields with conflicting types become strings."""
    reader = spark.read.options(**STRICT_JSON_OPTIONS)
    return reader.json(
        input_dir, mode="DROPMALFORMED", lineSep="\n", recursiveFileLookup=True
    ).schema


def export_with_inferred_schema(
    spark: SparkSession, input_dir: str, output_dir: str
) -> None:
    """Export JSON lines to Parquet for exploration, with one column per top-level field.

    A malformed line produces a row of nulls. Nothing is written if the inferred schema is empty.
    """
    # JSON keys may differ only in case, which Spark rejects by default.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    schema = infer_schema(session, input_dir)
    if schema.fields:
        parsed = from_json("value", schema, STRICT_JSON_OPTIONS).alias("parsed")
        read_raw_lines(session, input_dir).select(parsed).select(
            "parsed.*"
        ).write.parquet(output_dir)


def profile_json_fields(lines_df: DataFrame) -> DataFrame:
    """Return the JSON types and line count for each dotted field path of the objects in `value`.

    Schema inference cannot provide this: it omits anything nested under a field with conflicting
    types. Lines are first normalized by replacing string values with "" and numbers with 0. This
    leaves few distinct structures, and each is traversed once, breadth-first, to any depth.
    """
    masked_json = regexp_replace("value", _NEXT_STRING_VALUE, '$1""')
    structures_df = (
        lines_df.where(is_object(col("value")))
        .groupBy(regexp_replace(masked_json, _NEXT_NUMBER, r"$1\0").alias("outline"))
        .agg(count("*").alias("lines"))
    )
    fields_df = (
        structures_df.selectExpr(
            "unhex(md5(outline)) AS outline", "lines", f"{_ALL_NODES_SQL} AS nodes"
        )
        .selectExpr("outline", "lines", "explode_outer(nodes) AS field")
        .where("field.is_field")
        .groupBy("outline", "lines", col("field.path").alias("field_path"))
        .agg(collect_set(expr(_JSON_TYPE_SQL)).alias("kinds"))
    )
    json_types = array_sort(array_distinct(flatten(collect_set("kinds"))))
    return fields_df.groupBy("field_path").agg(
        array_join(json_types, ",").alias("json_kinds"),
        F.sum("lines").alias("line_count"),
    )
