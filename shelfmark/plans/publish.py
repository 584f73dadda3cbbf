"""Publish the catalog as a new version with a column profile, or export it as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.model import CATALOG_TABLES, PRODUCTS, Catalog
from shelfmark.operators.skew import salted_join
from shelfmark.sources.tables import read_catalog, write_catalog

DOCUMENT_SCHEMA = (
    f"{PRODUCTS.schema}, similar_asins array<string>, "
    "paths array<array<struct<category_id: bigint, category_name: string>>>"
)


def publish_catalog(
    spark: SparkSession, source_dir: str, catalog_dir: str
) -> DataFrame:
    """Write the seven tables in ``source_dir`` as the next version in ``catalog_dir`` and profile the result."""
    write_catalog(read_catalog(spark, source_dir), catalog_dir)
    return profile_catalog(read_catalog(spark, catalog_dir))


def profile_catalog(catalog: Catalog) -> DataFrame:
    """Return each column's data type, row count, null count, exact distinct count and maximum string length."""

    def build_profile_sql(column_name: str, sql_type: str) -> str:
        max_length_sql = (
            f"max(length({column_name}))" if sql_type == "string" else "int(NULL)"
        )
        return f"""named_struct(
            'column_name', '{column_name}', 'data_type', '{sql_type}', 'row_count', count(*),
            'null_count', count_if({column_name} IS NULL), 'distinct_count', count(DISTINCT {column_name}),
            'max_length', {max_length_sql})"""

    return union_all(
        catalog[table]
        .selectExpr(
            f"array({listed(build_profile_sql(*column) for column in catalog[table].dtypes)}) AS columns"
        )
        .selectExpr(f"'{table.name}' AS table_name", "inline(columns)")
        for table in CATALOG_TABLES
    )


def build_product_documents(
    products: DataFrame, links: DataFrame, categories: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build one nested row per product, with its sorted similar ASINs and category paths."""
    similar_df = links.groupBy("asin").agg(
        *named(similar_asins="sort_array(collect_list(similar_asin))")
    )
    paths_df = (
        salted_join(nodes, categories, "category_id", "left")
        .groupBy("asin", "path_no")
        .agg(
            *named(
                path="sort_array(collect_list(struct(depth, struct(category_id, category_name) AS node))).node"
            )
        )
        .groupBy("asin")
        .agg(*named(paths="sort_array(collect_list(struct(path_no, path))).path"))
    )
    return (
        products.join(similar_df, "asin", "left")
        .join(paths_df, "asin", "left")
        .selectExpr(
            *PRODUCTS.columns,
            "coalesce(similar_asins, array()) AS similar_asins",
            "coalesce(paths, array()) AS paths",
        )
    )


def write_documents(documents_df: DataFrame, output_dir: str) -> None:
    """Write documents as JSON Lines, keeping null fields. ``output_dir`` must not already exist."""
    documents_df.write.json(str(output_dir), lineSep="\n", ignoreNullFields=False)


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read product documents, failing on a malformed line instead of returning a row of nulls."""
    return spark.read.json(
        str(input_dir), schema=DOCUMENT_SCHEMA, lineSep="\n", mode="FAILFAST"
    )
