"""Table definitions: schemas, keys and constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Maximum string length, in code points, that the catalog accepts for each column.
MAX_LENGTH = {
    "asin": 10,
    "similar_asin": 10,
    "customer_id": 14,
    "group_name": 50,
    "category_name": 100,
    "title": 500,
}

# The shop's featured product, used as the default ASIN in the ``queries`` modules.
FEATURED_ASIN = "0412730953"


@dataclass(frozen=True)
class Table:
    """A flat table definition: Spark DDL schema, primary key and non-nullable columns."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def quarantine(self) -> Table:
        """The quarantine table that stores this table's rejected rows with their rejection reason."""
        return Table(f"rejected_{self.name}", f"{self.schema}, reason string")


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of ``child`` must be null or match the primary key of ``parent``."""

    child: Table
    columns: tuple[str, ...]
    parent: Table


PRODUCT_GROUPS = Table(
    "product_groups", "group_name string", key=("group_name",), required=("group_name",)
)
PRODUCTS = Table(
    "products",
    "asin string, product_id bigint, title string, sales_rank int, group_name string",
    key=("asin",),
    required=("asin",),
)
SIMILAR_PRODUCTS = Table(
    "similar_products",
    "asin string, similar_asin string",
    key=("asin", "similar_asin"),
    required=("asin", "similar_asin"),
)
REVIEWS = Table(
    "reviews",
    "asin string, review_date date, customer_id string, review_no bigint, rating int, votes int, helpful int",
    key=("asin", "review_date", "customer_id", "review_no"),
    required=(
        "asin",
        "review_date",
        "customer_id",
        "review_no",
        "rating",
        "votes",
        "helpful",
    ),
)
CATEGORIES = Table(
    "categories",
    "category_id bigint, category_name string",
    key=("category_id",),
    required=("category_id",),
)
CATEGORY_PATHS = Table(
    "category_paths",
    "asin string, path_no bigint",
    key=("asin", "path_no"),
    required=("asin", "path_no"),
)
CATEGORY_PATH_NODES = Table(
    "category_path_nodes",
    "asin string, path_no bigint, category_id bigint, depth int",
    key=("asin", "path_no", "category_id"),
    required=("asin", "path_no", "category_id", "depth"),
)

CATALOG_TABLES = (
    PRODUCT_GROUPS,
    PRODUCTS,
    SIMILAR_PRODUCTS,
    REVIEWS,
    CATEGORIES,
    CATEGORY_PATHS,
    CATEGORY_PATH_NODES,
)

FOREIGN_KEYS = (
    ForeignKey(PRODUCTS, ("group_name",), PRODUCT_GROUPS),
    ForeignKey(SIMILAR_PRODUCTS, ("asin",), PRODUCTS),
    ForeignKey(SIMILAR_PRODUCTS, ("similar_asin",), PRODUCTS),
    ForeignKey(REVIEWS, ("asin",), PRODUCTS),
    ForeignKey(CATEGORY_PATHS, ("asin",), PRODUCTS),
    ForeignKey(CATEGORY_PATH_NODES, ("asin", "path_no"), CATEGORY_PATHS),
    ForeignKey(CATEGORY_PATH_NODES, ("category_id",), CATEGORIES),
)

# A text dump archived as one row per line.
DUMP_LINES = Table(
    "dump_lines", "file_name string, line_no bigint, batch_no int, line string"
)

# Staging tables hold parsed but unvalidated rows. Any catalog column may be null; ``required`` lists those
# that must be non-null in the catalog. ``seq`` is the source order, and ``batch_no`` the ingestion batch.
STAGED_PRODUCTS = Table(
    "staged_products",
    f"seq bigint, batch_no int, received_at timestamp, {PRODUCTS.schema}",
    required=PRODUCTS.required,
)
STAGED_SIMILAR = Table(
    "staged_similar",
    f"{SIMILAR_PRODUCTS.schema}, batch_no int, received_at timestamp",
    required=SIMILAR_PRODUCTS.required,
)
STAGED_REVIEWS = Table(
    "staged_reviews",
    f"seq bigint, batch_no int, received_at timestamp, {REVIEWS.schema}",
    required=REVIEWS.required,
)
STAGED_PATH_NODES = Table(
    "staged_path_nodes",
    f"seq bigint, batch_no int, {CATEGORY_PATH_NODES.schema}, category_name string",
    required=CATEGORY_PATH_NODES.required,
)

STAGED_TABLES = (STAGED_PRODUCTS, STAGED_SIMILAR, STAGED_REVIEWS, STAGED_PATH_NODES)

# Unmoderated reviews from a partner shop with the same ASINs and customer IDs. Not read by any load job.
PARTNER_REVIEWS = Table(
    "partner_reviews",
    "review_id bigint, asin string, review_date date, customer_id string, rating int",
)


@dataclass(frozen=True)
class Catalog:
    """A consistent snapshot of the seven catalog tables."""

    product_groups: DataFrame
    products: DataFrame
    similar_products: DataFrame
    reviews: DataFrame
    categories: DataFrame
    category_paths: DataFrame
    category_path_nodes: DataFrame

    def __getitem__(self, table: Table) -> DataFrame:
        return getattr(self, table.name)
