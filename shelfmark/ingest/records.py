"""Parse dump fragments into typed records and validate them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from shelfmark.functions import dump_syntax
from shelfmark.functions.columns import listed, named
from shelfmark.functions.dump_syntax import LABELS, LINE_PREFIX_PATTERNS, number, tokens
from shelfmark.ingest.stitch import merge_fragment_stats
from shelfmark.model import Table
from shelfmark.operators.constraints import too_long

RECORD_KEY = ["file_name", "record_no"]

# Load order of the fragments. When records conflict, the latest takes precedence.
DUMP_ORDER = "struct(batch_no, file_name, block, part_no)"

# Quarantined records with their raw text. A record may span several rows, numbered from 0.
REJECTED_RECORDS = Table(
    "rejected_records",
    "batch_no int, file_name string, record_no bigint, outcome string, fragment_no bigint, raw_text string",
)

_RAW_HEADER_COLUMNS = [f"{label.lower()}_text" for label in ("Id", *LABELS)]

# Fragment-level validation checks for path and review lines.
_ENTRY_ERROR_CHECKS = {
    "has_bad_date": "exists(reviews, review -> review.review_date IS NULL)",
    "has_bad_number": """exists(reviews, r -> r.rating IS NULL OR r.votes IS NULL OR r.helpful IS NULL)
        OR exists(flatten(paths), node -> node.category_id IS NULL)""",
    "has_long_entry": f"""exists(reviews, review -> {too_long("customer_id", "review.customer_id")})
        OR exists(flatten(paths), node -> {too_long("category_name", "node.category_name")})""",
    "has_looping_path": "exists(paths, path -> size(array_distinct(path.category_id)) < size(path))",
}

# Record-level error types and their conditions. A missing count line is treated as a count of 0.
_RECORD_ERROR_CHECKS = {
    "no_asin": "asin IS NULL",
    "bad_number": "product_id IS NULL OR (salesrank_text IS NOT NULL AND sales_rank IS NULL) OR has_bad_number",
    "bad_date": "has_bad_date",
    "path_count": f"NOT path_count <=> if(categories_text IS NULL, 0, {number('categories_text', 'bigint')})",
    "review_count": f"NOT review_count <=> if(reviews_text IS NULL, 0, {number('downloaded_text', 'bigint')})",
}

# The columns populated by each line kind, and their defaults by type when that kind is absent.
_COLUMNS_BY_LINE_KIND = {
    "path": ("paths", "path_count", "paths_before", "has_looping_path"),
    "review": ("reviews", "review_count", "reviews_before", "has_bad_date"),
    **{label: (f"{label.lower()}_text",) for label in LABELS},
}
_DEFAULTS_BY_TYPE = {"bigint": "0", "boolean": "false", "string": "NULL"}


def parse_records(
    fragments: DataFrame,
    by_batch: bool = False,
    keep_text: bool = False,
    kinds: Collection[str] = tuple(LINE_PREFIX_PATTERNS),
) -> DataFrame:
    """Parse the fragments read by ``shelfmark.sources.dump_files``, keeping invalid and duplicate records.

    Returns one row per record fragment; ``opens`` marks the first, so filtering on it gives
    one row per record. Each row has its own ``paths`` and ``reviews``, their starting offsets
    ``paths_before`` and ``reviews_before``, and its ``raw_text`` if ``keep_text`` is set.

    The other columns describe the whole record: the five product columns, ``similar_asins``,
    ``declared_reviews`` (the total reported by the source), ``review_count`` (the lines present),
    ``faults`` (validation errors), ``too_long`` (a value exceeds a catalog length limit) and
    ``repeats_key`` (the record contains a duplicate key). Missing or unparseable values are null.

    If the fragments contain only some line kinds, pass those as ``kinds``. Columns for the other
    kinds are then neither computed nor written to the intermediate table.
    """
    raw_text_columns = ["raw_text"] if keep_text else []
    metadata_columns = [column for column in fragments.columns if column != "text"]
    parsed = (
        fragments.selectExpr(
            *metadata_columns,
            "text AS raw_text",
            f"{dump_syntax.normalize_newlines('text')} AS text",
        )
        .selectExpr(
            *metadata_columns,
            *raw_text_columns,
            f"{dump_syntax.record_id('text')} AS id_text",
            f"{dump_syntax.header_lines('text')} AS headers",
            f"{dump_syntax.paths('text')} AS paths",
            f"{dump_syntax.reviews('text')} AS reviews",
        )
        .selectExpr(
            "* EXCEPT (headers)",
            "id_text IS NOT NULL AS opens",
            "bigint(size(paths)) AS path_count",
            "bigint(size(reviews)) AS review_count",
            *(
                f"{dump_syntax.label_value('headers', label)} AS {label.lower()}_text"
                for label in LABELS
            ),
            *(
                f"{condition} AS {error_flag}"
                for error_flag, condition in _ENTRY_ERROR_CHECKS.items()
            ),
        )
    )
    aggregations = {
        **dict.fromkeys(_RAW_HEADER_COLUMNS, "first"),
        **dict.fromkeys(["path_count", "review_count"], "sum"),
        **dict.fromkeys(_ENTRY_ERROR_CHECKS, "max"),
    }
    offsets = {
        "fragment_no": "1",
        "paths_before": "path_count",
        "reviews_before": "review_count",
    }
    dtypes = dict(parsed.dtypes) | dict.fromkeys(offsets, "bigint")
    unused = {
        name: dtypes[name]
        for kind, names in _COLUMNS_BY_LINE_KIND.items()
        if kind not in kinds
        for name in names
    }
    aggregations, offsets = (
        {name: rules[name] for name in rules if name not in unused}
        for rules in (aggregations, offsets)
    )
    merged = merge_fragment_stats(
        parsed.drop(*unused), aggregations, offsets, by_batch
    ).filter("id_text IS NOT NULL")
    defaults = (
        f"CAST({_DEFAULTS_BY_TYPE.get(sql_type, 'array()')} AS {sql_type}) AS {name}"
        for name, sql_type in unused.items()
    )
    return _with_typed_header(merged.selectExpr("*", *defaults))


def assign_record_keys(fragments: DataFrame) -> DataFrame:
    """Tag each unparsed fragment with the ``record_no``, ``batch_no`` and ``asin`` of its record."""
    asin_expr = dump_syntax.first_label_value(
        dump_syntax.normalize_newlines("text"), "ASIN"
    )
    return merge_fragment_stats(
        fragments.selectExpr("*", f"{asin_expr} AS asin"),
        {"asin": "first"},
        {},
        by_batch=True,
    )


def nest_records(parsed: DataFrame) -> DataFrame:
    """Return one nested row per record, with all its ``paths`` and ``reviews`` in file order.

    Each record must fit in a single row. Loads do not use this format and have no such limit.
    """
    header_columns = [
        *RECORD_KEY,
        "batch_no",
        "product_id",
        "asin",
        "title",
        "group_name",
        "sales_rank",
        "similar_asins",
    ]
    array_aggs = {
        name: f"flatten(sort_array(collect_list(struct(fragment_no, {name}))).{name})"
        for name in ("paths", "reviews")
    }
    reassembled = (
        parsed.filter("NOT whole").groupBy(*header_columns).agg(*named(**array_aggs))
    )
    return (
        parsed.filter("whole")
        .selectExpr(*header_columns, *array_aggs)
        .unionByName(reassembled)
    )


def _with_typed_header(records: DataFrame) -> DataFrame:
    """Cast the header values and add the validation results for each record."""
    error_exprs = listed(
        f"if({condition}, '{error}', NULL)"
        for error, condition in _RECORD_ERROR_CHECKS.items()
    )
    return (
        records.selectExpr(
            "*",
            f"{number('id_text', 'bigint')} AS product_id",
            "asin_text AS asin",
            "title_text AS title",
            "group_text AS group_name",
            f"{number('salesrank_text', 'int')} AS sales_rank",
            # The first token is a count, which is often wrong and never needed.
            f"coalesce(slice({tokens('similar_text')}, 2, length(similar_text)), array()) AS similar_asins",
            f"get({tokens('reviews_text')}, 1) AS total_text",
            f"get({tokens('reviews_text')}, 3) AS downloaded_text",
        )
        .selectExpr(
            "*",
            f"{number('total_text', 'int')} AS declared_reviews",
            f"array_compact(array({error_exprs})) AS faults",
            f"""has_long_entry OR {too_long("asin")} OR {too_long("title")} OR {too_long("group_name")}
                OR exists(similar_asins, target -> {too_long("similar_asin", "target")}) AS too_long""",
            "has_looping_path OR size(array_distinct(similar_asins)) < size(similar_asins) AS repeats_key",
        )
        .drop(
            *_RAW_HEADER_COLUMNS, *_ENTRY_ERROR_CHECKS, "total_text", "downloaded_text"
        )
    )
