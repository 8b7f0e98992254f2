"""Relational operators as ``DataFrame -> DataFrame`` functions and table writers."""

from meadowlark.operators.aggregates import grouped_measures, grouped_sum, repeated_keys, row_count, value_counts
from meadowlark.operators.catalog import (
    CachedLookup,
    create_annotated_table,
    create_schema,
    drop_table,
    list_tables,
    namespace_publish,
    replace_annotated_table,
    resolve_schema_name,
    table_annotations,
    table_profile,
    temp_view_sql,
    view_model,
)
from meadowlark.operators.joins import (
    join_inner,
    join_left_composite,
    join_matched_rows,
    join_sql_hint,
    join_unmatched_rows,
)
from meadowlark.operators.merge import AmbiguousMergeError, merge_columns, upsert_by_key
from meadowlark.operators.ordering import limit_preview, sort_desc, top_k
from meadowlark.operators.quality import expect_or_drop, rule_counts, violations
from meadowlark.operators.sinks import (
    append_load,
    bucketed_write,
    csv_write,
    current_load,
    json_records,
    load_history,
    partitioned_write,
    path_table_write,
    replace_path_table,
    table_append,
    table_create_or_replace,
    table_overwrite,
    truncate_reload,
)
from meadowlark.operators.windows import (
    dedup_by_key,
    evaluate_once,
    latest_by_key,
    row_number_by_key,
    spread_small_input,
)

__all__ = [
    "AmbiguousMergeError",
    "CachedLookup",
    "append_load",
    "bucketed_write",
    "create_annotated_table",
    "create_schema",
    "csv_write",
    "current_load",
    "dedup_by_key",
    "drop_table",
    "evaluate_once",
    "expect_or_drop",
    "grouped_measures",
    "grouped_sum",
    "join_inner",
    "join_left_composite",
    "join_matched_rows",
    "join_sql_hint",
    "join_unmatched_rows",
    "json_records",
    "latest_by_key",
    "limit_preview",
    "list_tables",
    "load_history",
    "merge_columns",
    "namespace_publish",
    "partitioned_write",
    "path_table_write",
    "repeated_keys",
    "replace_annotated_table",
    "replace_path_table",
    "resolve_schema_name",
    "row_count",
    "row_number_by_key",
    "rule_counts",
    "sort_desc",
    "spread_small_input",
    "table_annotations",
    "table_append",
    "table_create_or_replace",
    "table_overwrite",
    "table_profile",
    "temp_view_sql",
    "top_k",
    "truncate_reload",
    "upsert_by_key",
    "value_counts",
    "view_model",
    "violations",
]
