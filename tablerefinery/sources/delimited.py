"""Parse unquoted, delimited text from archive members, handling schema drift between files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablerefinery.functions.names import quoted, text_literal
from tablerefinery.functions.text import ascii_lower_sql, strip_whitespace_sql


def parse_line_blocks(
    blocks: DataFrame,
    columns: Sequence[str],
    separator: str = ";",
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Parse the output of `read_archive_line_blocks` into one row per non-empty line.

    Headers are trimmed, lowercased and matched to `columns` by name; missing columns and empty
    fields are null. If a line's field count differs from its header's, `accepted` is false.
    The raw text is kept in `line`.
    """
    separator_regex = text_literal(re.escape(separator))
    charset = text_literal(encoding)
    headers_sql = f"split(decode(header, {charset}), {separator_regex})"
    # Resolve column positions once per block rather than per line.
    positions_sql = ", ".join(
        f"int(array_position(headers, {text_literal(column)})) - 1"
        for column in columns
    )
    lines = (
        blocks.filter("block IS NOT NULL")
        .withColumn(
            "headers",
            expr(
                f"transform({headers_sql}, h -> {ascii_lower_sql(strip_whitespace_sql('h'))})"
            ),
        )
        .selectExpr(
            "nome AS archive",
            "member_path",
            "first_line_no",
            "size(headers) AS width",
            f"array({positions_sql}) AS positions",
            rf"posexplode(split(replace(decode(block, {charset}), '\r\n', '\n'), '\n')) AS (offset, line)",
        )
        .filter("line != ''")
        .withColumn("fields", expr(f"split(line, {separator_regex})"))
    )
    parsed = lines.withColumn(
        "picked", expr("transform(positions, at -> nullif(get(fields, at), ''))")
    )
    return parsed.selectExpr(
        "archive",
        "member_path",
        "first_line_no + offset AS line_no",
        *(
            f"get(picked, {index}) AS {quoted(name)}"
            for index, name in enumerate(columns)
        ),
        "size(fields) = width AS accepted",
        "line",
    )
