"""SQL expression builders for parsing product dumps. The expressions never raise on malformed input.

A record runs from its ``Id`` line to the next one, or to the end of the file::

    Id:   7
    ASIN: 0500000007
      title: River Atlas
      group: Book
      salesrank: 912
      similar: 2  ZQ000000A1  ZQ000000B2
      categories: 1
       |Books[100]|Travel [maps][4711]
      reviews: total: 3  downloaded: 1  avg rating: 4.5
        2019-3-7  customer:  U00000000000A  rating: 5  votes:  10  helpful:   9

Lines are identified by prefix, never by position or by a declared count. The ``text`` passed to
the parsing functions can span any number of lines, in the format produced by ``normalize_newlines``.
"""

from collections.abc import Iterable

# The prefix that starts a record, and the labels of its other header lines.
RECORD_START = "Id:   "
LABELS = ("ASIN", "title", "group", "salesrank", "similar", "categories", "reviews")

# Prefix of the banner line that declares a file's record count.
BANNER_TOTAL = "Total items: "

# Prefix regex for each kind of line, matched after any leading spaces.
LINE_PREFIX_PATTERNS = {
    "path": r"\|",
    "review": "[0-9]+-[0-9]+-[0-9]+",
    **{label: f"{label}: " for label in LABELS},
}


def matches_line_kinds(line: str, kinds: Iterable[str]) -> str:
    """Check whether a single line starts a record or matches any of ``kinds`` in ``LINE_PREFIX_PATTERNS``."""
    return f"{line} RLIKE r'^({RECORD_START}| *+({'|'.join(LINE_PREFIX_PATTERNS[kind] for kind in kinds)}))'"


def normalize_newlines(text: str) -> str:
    """Add a leading and a trailing line feed to ``text``, then convert CRLF to LF."""
    return rf"replace(concat('\n', {text}, '\n'), '\r\n', '\n')"


def number(value: str, sql_type: str) -> str:
    """Parse ASCII digits with an optional minus sign as ``sql_type``; null if malformed or out of range."""
    return rf"if({value} RLIKE r'^-?[0-9]+\z', try_cast({value} AS {sql_type}), NULL)"


def tokens(value: str) -> str:
    """Split ``value`` on spaces and drop empty tokens."""
    return f"array_remove(split({value}, ' '), '')"


def record_id(text: str) -> str:
    """Extract the raw id from the first line; null if that line does not start a record."""
    id_expr = rf"substring(substring_index({text}, '\n', 2), {len(RECORD_START) + 2})"
    return rf"if(startswith({text}, '\n{RECORD_START}'), {id_expr}, NULL)"


def header_lines(text: str) -> str:
    """Extract the lines that start with one of the ``LABELS``, with indentation removed."""
    return rf"regexp_extract_all({text}, r'\n *+((?:{'|'.join(LABELS)}): [^\n]*)')"


def label_value(headers: str, label: str) -> str:
    """Extract the untrimmed value of the first ``header_lines`` entry with this label; null if there is none."""
    return f"substring(get(filter({headers}, line -> startswith(line, '{label}: ')), 0), {len(label) + 3})"


def first_label_value(text: str, label: str) -> str:
    """Extract a single ``label_value`` directly from ``text``, stopping at the first match."""
    line_expr = rf"regexp_extract({text}, r'\n *+({label}: [^\n]*)')"
    return f"substring(nullif({line_expr}, ''), {len(label) + 3})"


def banner_total(text: str) -> str:
    """Extract the first parseable record count from the banner lines."""
    counts_expr = rf"regexp_extract_all({text}, r'\n{BANNER_TOTAL}(-?[0-9]+)(?=\n)')"
    return f"get(array_compact(try_cast({counts_expr} AS array<bigint>)), 0)"


def filled_lines(text: str) -> str:
    """Count the non-empty lines."""
    return rf"regexp_count({text}, r'\n[^\n]')"


def paths(text: str) -> str:
    """Parse each category path line into an array of nodes, ordered from root to leaf.

    The id comes from the node's trailing brackets and the name ends at its first bracket, so
    ``Best of [1999][77]`` is category 77, named ``"Best of "``.
    """
    node_expr = r"""named_struct(
        'category_id', try_cast(regexp_extract(node, r'\[(-?[0-9]+)\]\z') AS bigint),
        'category_name', nullif(substring_index(node, '[', 1), ''))"""
    lines_expr = (
        rf"regexp_extract_all({text}, r'\n *+{LINE_PREFIX_PATTERNS['path']}([^\n]*)')"
    )
    return rf"transform({lines_expr}, line -> transform(split(line, r'\|'), node -> {node_expr}))"


def reviews(text: str) -> str:
    """Parse each review line into a struct. Fields are read by position because their labels vary."""
    review_expr = f"""named_struct(
        'review_date', {parse_date("words[0]")},
        'customer_id', get(words, 2),
        'rating', {number("get(words, 4)", "int")},
        'votes', {number("get(words, 6)", "int")},
        'helpful', {number("get(words, 8)", "int")})"""
    lines_expr = rf"regexp_extract_all({text}, r'\n *+({LINE_PREFIX_PATTERNS['review']}(?=[ \n])[^\n]*)')"
    return f"transform(transform({lines_expr}, line -> {tokens('line')}), words -> {review_expr})"


def parse_date(value: str) -> str:
    """Parse a numeric ``year-month-day`` date with any zero padding; null if the date is invalid."""
    year, month, day = (
        f"try_cast(split_part({value}, '-', {part}) AS int)" for part in (1, 2, 3)
    )
    # Spark's cast is several times faster, but only accepts standard padding.
    return rf"""CASE
        WHEN {value} RLIKE r'^[1-9][0-9]{{3}}-[0-9][0-9]?-[0-9][0-9]?\z' THEN try_cast({value} AS date)
        WHEN {year} >= 1 AND {year} <= 9999 THEN date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0))
        END"""
