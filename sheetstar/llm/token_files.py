"""Document lengths from flat token files that have no index.

A token file holds the ids of many documents one after the other, each closed
by an end-of-document id. Files are scanned in blocks of equal size; documents
that cross blocks are stitched with a running maximum over the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetstar.llm.storage import create_file, new_folder, open_file
from sheetstar.llm.tokens import TextEncoder, default_tokenizers
from sheetstar.sources.scratch import written

END_ID = 50256
BLOCK_TOKENS = 1 << 20
BLOCKS_PER_TASK = 8
#: Bytes of an id in the files. Two are enough for a vocabulary of up to 65,536 tokens.
ID_BYTES = 2


def _write(folder: str, tokenizers: str, id_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, count = TextEncoder(tokenizers), None, 0
        kind = np.dtype(f"<u{id_bytes}")
        for batch in batches:
            if not batch.num_rows:
                continue
            if file is None:
                address, file = create_file(folder, ".tokens")
            for text in batch.column(1):
                ids = encoder.encode(text.as_py())
                file.write(np.append(ids[ids != END_ID], END_ID).astype(kind).tobytes())
            numbers = np.arange(count, count + batch.num_rows)
            count += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([address] * batch.num_rows), pa.array(numbers)], ["doc_id", "file", "number"]
            )
        if file:
            file.close()

    return write


def write_token_files(documents: DataFrame, tokenizers: str | None = None, id_bytes: int = ID_BYTES) -> DataFrame:
    """Encode ``documents`` into flat files and return which document is where.

    Returns ``doc_id``, ``file`` and ``number`` (from 0, in the file's order).
    A null or empty text is only its end id. An end id that a text spells out
    is left out, since it would cut the document in two. Every id takes
    ``id_bytes`` bytes, little-endian.
    """
    folder = new_folder(documents.sparkSession, "tokens")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return written(
        texts.mapInArrow(_write(folder, tokenizers or default_tokenizers(), id_bytes), "doc_id long, file string, number long"),
        "token-documents",
    )


def _blocks(block_tokens: int, id_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                with open_file(address) as file:
                    tokens = file.size() // id_bytes
                starts = np.arange(0, tokens, block_tokens)
                yield pa.RecordBatch.from_arrays([pa.array([address] * len(starts)), pa.array(starts)], ["file", "start"])

    return blocks


def _separators(
    end_id: int, block_tokens: int, id_bytes: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with open_file(address) as file:
                    file.seek(start * id_bytes)
                    ids = np.frombuffer(file.read(block_tokens * id_bytes), dtype=f"<u{id_bytes}")
                ends = pa.array([start + np.flatnonzero(ids == end_id)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([address]), pa.array([start]), ends], ["file", "start", "ends"])

    return scan


def scan_token_files(
    files: DataFrame, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS, id_bytes: int = ID_BYTES
) -> DataFrame:
    """Count the tokens of every document in the flat files that column ``file`` names.

    Returns ``file``, ``number`` (from 0, in the file's order), ``start`` (ids
    before the document) and ``n_tokens`` (with the end id). Ids after the last
    end id belong to no finished document and are not reported.
    """
    blocks = files.select("file").distinct().mapInArrow(_blocks(block_tokens, id_bytes), "file string, start long")
    # The rows are small but each stands for a whole block, so the number of tasks follows the blocks.
    blocks = blocks.repartition(1 + blocks.count() // BLOCKS_PER_TASK, "file", "start")
    found = blocks.mapInArrow(_separators(end_id, block_tokens, id_bytes), "file string, start long, ends array<bigint>")
    found = written(found, "separators")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "start", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file",
        "start",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("previous"),
    )
    stitched = found.join(carried, ["file", "start"])
    begin = F.transform("ends", lambda end, k: F.coalesce(F.get("ends", k - 1), F.col("previous")) + 1)
    documents = stitched.select("file", "before", F.posexplode(F.arrays_zip("ends", begin.alias("begins"))))
    return documents.select(
        "file",
        (F.col("before") + F.col("pos")).alias("number"),
        F.col("col.begins").alias("start"),
        (F.col("col.ends") - F.col("col.begins") + 1).alias("n_tokens"),
    )
