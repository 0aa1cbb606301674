"""Documents in flat token files without an index, counted by their separators.

A file is a plain run of fixed-width token ids in which one id ends each document. Blocks of the files
are scanned in parallel; each returns where its separators stand. A prefix scan over the blocks of a
file then tells each block where its first document began and which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from metricforge.llm.session import saved, ship_package

#: Bytes that a task reads at once.
BLOCK_BYTES = 1 << 24


def open_file(path: str):
    """A file for random reads, on any store that Arrow knows, by its URI."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def count_document_tokens(spark: SparkSession, path: str, separator: int, token_type: str = "uint16", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A row (path, document, start, length, closed) for each document in the files that match `path`.

    `document` counts from 0 within a file, `start` and `length` are tokens, the separator not
    included. Two separators in a row enclose an empty document. Tokens after the last separator are a
    document that is not `closed`. Empty files have no documents; bytes beyond the last whole token
    are not read.
    """
    ship_package(spark)
    width = np.dtype(token_type).itemsize
    per_block = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").load(path).select("path", F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0")
    blocks = files.select("path", "tokens", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / per_block))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * per_block
                with open_file(row["path"]) as file:
                    file.seek(first * width)
                    tokens = np.frombuffer(file.read(min(per_block, row["tokens"] - first) * width), token_type)
                ends = first + np.flatnonzero(tokens == separator)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], k) for x, k in ((row["path"], pa.string()), (row["tokens"], pa.int64()), (row["block"], pa.int64()), (ends, pa.list_(pa.int64())))],
                    ["path", "tokens", "block", "ends"],
                )

    spread = blocks.repartition("path", "block")
    scanned = saved(spread.mapInArrow(scan, "path string, tokens long, block long, ends array<long>"))
    # the scan over blocks sees one small row for each
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select(
        "path", "block", F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)).alias("open_since"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
    )
    # the end of a file closes its last block
    last = F.col("block") == F.floor((F.col("tokens") - 1) / per_block)
    ends = F.when(last & (F.coalesce(F.array_max("ends"), F.lit(-1)) < F.col("tokens") - 1), F.array_append("ends", F.col("tokens"))).otherwise(F.col("ends"))
    joined = scanned.withColumn("ends", ends).join(carried, ["path", "block"])
    starts = F.concat(F.array("open_since"), F.transform("ends", lambda e: e + 1))
    rows = joined.select("path", "documents", "tokens", F.posexplode(F.zip_with("ends", starts, lambda e, s: F.struct(s.alias("start"), e.alias("end")))).alias("n", "d"))
    return rows.where("d.end IS NOT NULL").select(
        "path", (F.col("documents") + F.col("n")).alias("document"), "d.start", (F.col("d.end") - F.col("d.start")).alias("length"),
        (F.col("d.end") < F.col("tokens")).alias("closed"),
    )
