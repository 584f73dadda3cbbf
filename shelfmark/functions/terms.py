"""SQL expressions for business definitions shared across jobs."""

# A positive review with at least one helpful vote.
HELPFUL_POSITIVE = "rating > 3 AND helpful > 0"

# Best sellers first. Ranks of 0 or less mean "not ranked yet", so they sort after all positive ranks.
BEST_SELLERS_FIRST = "sales_rank <= 0, sales_rank, asin"

# The columns an upsert overwrites, wrapped in a struct for null-safe comparison.
PRODUCT_DETAILS = "struct(product_id, title, sales_rank, group_name)"

# True for a product that is for sale, false for a discontinued one or a placeholder.
IS_LISTED = "(title IS NOT NULL OR sales_rank IS NOT NULL OR group_name IS NOT NULL)"

# Distinct lowercase title tokens, where a token is a sequence of Unicode letters and numbers.
TITLE_WORDS = r"array_distinct(regexp_extract_all(lower(title), r'[\p{L}\p{N}]+', 0))"


def zero_if_negligible(value: str) -> str:
    """Return SQL that replaces ``value`` with 0 when it is within floating-point tolerance of zero."""
    return f"if(abs({value}) < 1e-9, 0D, {value})"
