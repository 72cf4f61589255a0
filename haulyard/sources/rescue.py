"""Parse JSON lines against a declared schema and rescue any data that does not match it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, when
from pyspark.sql.types import ArrayType, DataType, StructType

from haulyard.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_single_value,
    parse_with_sentinel,
)

RESCUED_DATA_COLUMN = "_rescued_data"

# With this setting, a duplicate key keeps its last value. Without it, the entire line is rescued.
DUPLICATE_KEY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# This can also match inside string values, but a false positive only triggers a second parse.
_NON_NULL_FIELD_PATTERN = r'"\s*+:(?! ?null)'


def parse_with_rescue(df: DataFrame, schema: str, json_col: str = "value") -> DataFrame:
    """Replace `json_col` with the parsed fields of `schema`, and add `_rescued_data`.

    `_rescued_data` is null if the record matches the schema. Otherwise it is a JSON object mapping
    the dotted path of each undeclared or type-mismatched field to its value, or to an array of
    values for a field inside an array. A line that is not a single complete JSON object yields null
    fields and is rescued in full. No line is dropped or raises an error.

    A line with fewer parsed values than non-null JSON fields is re-parsed as a variant to find the
    missing fields. Only built-in expressions are used.
    """
    struct_type = StructType.fromDDL(schema)
    n_parsed = _non_null_count_sql("_parsed.content", struct_type)
    n_raw = f"regexp_count({json_col}, r'{_NON_NULL_FIELD_PATTERN}')"
    is_object = rf"_sent IS NOT NULL AND {json_col} RLIKE r'^\s*[{{]'"
    rescued_fields = _rescued_fields_sql("_sent", "_parsed.content", struct_type, "")
    json_entry = "concat(to_json(cast(misfit.path AS variant)), ':', misfit.json)"
    json_entries = (
        f"array_join(transform({rescued_fields}, misfit -> {json_entry}), ',')"
    )
    return (
        df.withColumn(
            "_parsed", parse_with_sentinel(col(json_col), f"struct<{schema}>")
        )
        .withColumn("_whole", col("_parsed.closed") & is_single_value(col(json_col)))
        .withColumn(
            "_fits", F.expr(f"_parsed.content IS NOT NULL AND {n_raw} = {n_parsed}")
        )
        .withColumn(
            "_sent",
            when(~col("_fits"), from_json(json_col, "variant", STRICT_JSON_OPTIONS)),
        )
        .withColumns(
            {
                "_readable": F.expr(f"_whole AND (_fits OR {is_object})"),
                "_members": F.expr(f"IF(_sent IS NULL, '', {json_entries})"),
            }
        )
        .withColumn("_fields", F.expr("IF(_readable, _parsed.content, NULL)"))
        .selectExpr(
            "_fields.*",
            *(column for column in df.columns if column != json_col),
            f"""CASE WHEN _readable IS NOT TRUE THEN {json_col}
                     WHEN _members != '' THEN concat('{{', _members, '}}') END AS {RESCUED_DATA_COLUMN}""",
        )
    )


def _contains_structs(dtype: DataType) -> bool:
    return isinstance(
        dtype.elementType if isinstance(dtype, ArrayType) else dtype, StructType
    )


def _non_null_count_sql(expr: str, dtype: DataType) -> str:
    """Build SQL that recursively counts the non-null fields in a struct or array of structs."""
    if isinstance(dtype, ArrayType):
        merge = (
            f"(total, item) -> total + {_non_null_count_sql('item', dtype.elementType)}"
        )
        return f"coalesce(aggregate({expr}, 0, {merge}), 0)"
    field_counts = [f"int({expr}.`{field.name}` IS NOT NULL)" for field in dtype]
    nested_fields = (field for field in dtype if _contains_structs(field.dataType))
    nested_counts = [
        _non_null_count_sql(f"{expr}.`{f.name}`", f.dataType) for f in nested_fields
    ]
    return f"({' + '.join(field_counts + nested_counts)})"


def _rescued_fields_sql(raw: str, parsed: str, dtype: DataType, prefix: str) -> str:
    """Build SQL for the `path` and `json` of each field of variant `raw` missing from `parsed`."""
    if isinstance(dtype, ArrayType):
        item_fields = _rescued_fields_sql(
            "sent_item", "kept_item", dtype.elementType, prefix
        )
        rescued = f"""flatten(zip_with(try_cast({raw} AS array<variant>), {parsed},
            (sent_item, kept_item) -> IF(kept_item IS NULL, array(), {item_fields})))"""
        json_array = "concat('[', array_join(filter(found, one -> one.path = name).json, ','), ']')"
        return f"""transform(array({rescued}), found -> transform(array_distinct(found.path),
            name -> named_struct('path', name, 'json', {json_array})))[0]"""
    null_checks = " ".join(
        f"WHEN '{f.name}' THEN {parsed}.`{f.name}` IS NULL" for f in dtype
    )
    top_level = f"""transform(
        filter(map_entries(try_cast({raw} AS map<string, variant>)), member ->
            CASE member.key {null_checks} ELSE true END AND NOT is_variant_null(member.value)),
        member -> named_struct('path', '{prefix}' || member.key, 'json', to_json(member.value)))"""
    parts = [top_level]
    for field in (field for field in dtype if _contains_structs(field.dataType)):
        raw_value = f"variant_get({raw}, '$.{field.name}')"
        value = f"{parsed}.`{field.name}`"
        nested = _rescued_fields_sql(
            raw_value, value, field.dataType, f"{prefix}{field.name}."
        )
        parts.append(f"IF({value} IS NULL, array(), coalesce({nested}, array()))")
    return f"concat({', '.join(parts)})"
