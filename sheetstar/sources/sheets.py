"""Read CSV sheet exports into cell grids.

A grid has one row per sheet line: the file name ``arquivo``, the line number
``linha`` (0 for the first line) and every cell as text in ``c0``, ``c1`` ….
The exports arrive as whole files in a binary column, one row each, so files
spread over the cluster, and each is split with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
#: Stand for a line break and a comma inside quotes. Unicode keeps both for internal use, so no text holds them.
_BREAK, _COMMA = "\ufdd0", "\ufdd1"


def decoded(content: Column | str) -> Column:
    """The UTF-8 text of a file without its byte order mark; null if the bytes are not UTF-8."""
    text = F.try_validate_utf8((F.col(content) if isinstance(content, str) else content).cast("string"))
    return F.when(F.startswith(text, F.lit(BYTE_ORDER_MARK)), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def split_records(text: Column) -> Column:
    """The records of a CSV text, each as an array of cells; null cells are empty or missing.

    Every second piece between quotes is quoted. Its line breaks and commas are
    set aside, after which records and cells can simply be split. A doubled
    quote closes one quoted piece and opens the next, so it needs no rule here.
    A quote that is never closed reaches to the end of the text.
    """
    pieces = F.transform(
        F.split(text, '"'), lambda piece, k: F.when(k % 2 == 1, F.translate(piece, "\n,", _BREAK + _COMMA)).otherwise(piece)
    )
    lines = F.split(F.array_join(pieces, '"'), "\n")
    # What follows the last line break is a record only if there is something.
    lines = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)

    def cell(raw: Column) -> Column:
        bare = F.when(F.startswith(raw, F.lit('"')), F.regexp_replace(raw, '^"|"$', "")).otherwise(raw)
        return F.nullif(F.translate(F.replace(bare, F.lit('""'), F.lit('"')), _BREAK + _COMMA, "\n,"), F.lit(""))

    return F.transform(lines, lambda line: F.transform(F.split(F.regexp_replace(line, "\r$", ""), ","), cell))


def sheet_grid(files: DataFrame, cells: int, content: str = "conteudo") -> DataFrame:
    """One row per record of every CSV file in ``files``.

    Keeps the other columns of ``files``, among them ``arquivo``, and adds
    ``linha`` and ``cells`` text columns. Headers and empty lines count as
    lines; an empty line is a row of null cells. Files without content, and
    those that are not UTF-8, give no rows.
    """
    kept = [name for name in files.columns if name != content]
    records = files.select(*kept, F.posexplode(split_records(decoded(content))).alias("linha", "__cells"))
    return records.select(*kept, "linha", *[F.get("__cells", F.lit(k)).alias(f"c{k}") for k in range(cells)])


def unreadable_files(files: DataFrame, content: str = "conteudo") -> DataFrame:
    """The ``files`` that have content which is not UTF-8, without the content, and their size in bytes."""
    kept = [name for name in files.columns if name != content]
    return files.filter(F.col(content).isNotNull() & decoded(content).isNull()).select(
        *kept, F.octet_length(content).alias("bytes")
    )


def read_sheet_grid(spark: SparkSession, path: str, cells: int, base: str | None = None) -> DataFrame:
    """Read every file under ``path`` as a grid of ``cells`` text columns.

    ``arquivo`` is the file's path relative to ``base`` (default: ``path``).
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    prefix = F.regexp_replace(F.lit((base or path).rstrip("/") + "/"), "^file:(//)?", "")
    name = F.regexp_replace("path", "^file:(//)?", "")
    relative = F.when(F.startswith(name, prefix), F.substring(name, F.length(prefix) + 1, F.length(name))).otherwise(name)
    return sheet_grid(found.select(relative.alias("arquivo"), "content"), cells, "content")
