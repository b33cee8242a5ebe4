"""Parse and format edge-list text.

A line whose first character is ``#`` is a comment. An edge line is two 64-bit integers in ASCII
digits with an optional sign, separated and optionally surrounded by ASCII whitespace. Any other
line, including a blank one, is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT_PREFIX = "#"

# In Java, \s and \d match ASCII only. Possessive quantifiers prevent backtracking, so matching
# takes linear time on very long lines.
_EDGE_LINE_PATTERN = r"\A\s*+([+-]?\d++)\s++([+-]?\d++)\s*+\z"


def parse_edge_endpoint(line_col: str, group_index: int) -> Column:
    """Extract the first or second id of an edge line; null for any other line or on overflow."""
    return F.regexp_extract(line_col, _EDGE_LINE_PATTERN, group_index).try_cast(
        "bigint"
    )


def format_edge_line(src: str = "src", dst: str = "dst") -> Column:
    """Format an edge as a tab-separated line."""
    return F.concat_ws("\t", src, dst)
