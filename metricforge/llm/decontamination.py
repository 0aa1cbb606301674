"""Find benchmark items that occur in documents.

Each document is cut into windows as long as the items, at every position. A window and an item are
compared by 64-bit SimHash fingerprints: tables of 8-bit blocks return all items within RADIUS bits,
since two such fingerprints are within RADIUS // 8 bits of each other in some block. What they return is
verified by the exact similarity of the runs of words, each weighted by how often it occurs.

A window can only reach the similarity if most of its runs occur in some item, so windows where they
do not are not fingerprinted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricforge.llm.session import ship_package
from metricforge.llm.words import shingle_hashes, text_chunks

RUN_WORDS, SIMILARITY = 5, 0.8
#: Share of the runs of a window that must occur in an item for that similarity, less what rounding may take.
LEAST_KNOWN = 2 * SIMILARITY / (1 + SIMILARITY) - 1e-9
#: Fingerprints of texts with that similarity differ in about 10 bits, and in more than 23 practically never.
RADIUS = 23
#: Items that one pass over the documents looks for; more take further passes.
ITEMS_PER_PASS = 1 << 14
#: Windows of a text compared at once.
WINDOWS = 1 << 12


def fingerprints(runs: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the runs `starts[i]` to `starts[i] + size` for each i."""
    bits = np.unpackbits(runs.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0)])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1)


class BenchmarkIndex:
    """Items by the number of their words, and by the blocks of their fingerprints."""

    def __init__(self, ids: list, texts: list[str | None]):
        items = [(i, words.hashes[a:b]) for first, _, words in text_chunks(pa.array(texts, pa.string()))
                 for i, a, b in zip(ids[first:], words.offsets, words.offsets[1:], strict=False) if b > a]
        self.ids = [i for i, _ in items]
        self.words = np.array([len(w) for _, w in items], np.int64)
        runs = [shingle_hashes(w, RUN_WORDS) for _, w in items]
        self.runs = [Counter(r.tolist()) for r in runs]
        distance = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        #: words of an item: the items, their fingerprints, and [block, value]: a bit for each item whose block is near that value
        self.lengths: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for n in np.unique(self.words).tolist():
            own = np.flatnonzero(self.words == n)
            prints = np.concatenate([fingerprints(runs[i], np.zeros(1, int), len(runs[i])) for i in own])
            near = np.packbits((distance <= RADIUS // 8)[:, prints.T].transpose(1, 0, 2), axis=2)
            self.lengths[n] = own, prints, near
        #: words of a run: all runs of the items, and whether some run ends in these bits
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {min(RUN_WORDS, n) for n in self.lengths}:
            known = np.unique(np.concatenate([r for r, n in zip(runs, self.words, strict=True) if min(RUN_WORDS, n) == size]))
            ending = np.zeros(1 << (8 * len(known)).bit_length(), bool)
            ending[known & np.uint64(len(ending) - 1)] = True
            self.known[size] = known, ending

    def search(self, words: np.ndarray, offsets: np.ndarray) -> list[dict[int, tuple[float, int]]]:
        """For each text (words `offsets[i]` to `offsets[i + 1]`) and item found there, by its place in the index: similarity and first word of the best window."""
        found: list[dict[int, tuple[float, int]]] = [{} for _ in offsets[1:]]
        for size, (known, ending) in self.known.items():
            if len(words) < size:
                continue
            runs = shingle_hashes(words, size)
            hit = ending[runs & np.uint64(len(ending) - 1)]
            likely = np.flatnonzero(hit)
            hit[likely] = known[np.minimum(np.searchsorted(known, runs[likely]), len(known) - 1)] == runs[likely]
            hits = np.concatenate([[0], np.cumsum(hit)])
            lengths = [n for n in self.lengths if min(RUN_WORDS, n) == size]
            starts = np.minimum(offsets[:-1], len(runs))
            ends = np.clip(offsets[1:] - size + 1, starts, len(runs))  # later runs reach into the next text
            for i in np.flatnonzero(hits[ends] - hits[starts] >= LEAST_KNOWN * (min(lengths) - size + 1)).tolist():
                a, b = int(starts[i]), int(ends[i])
                for n in lengths:
                    self._compare(n, n - size + 1, runs[a:b], hits[a : b + 1], found[i])
        return found

    def _compare(self, n: int, width: int, runs: np.ndarray, hits: np.ndarray, found: dict[int, tuple[float, int]]) -> None:
        """Add to `found` the items of `n` words, thus `width` runs, in a text."""
        if len(runs) < width or hits[-1] - hits[0] < LEAST_KNOWN * width:
            return
        starts = np.flatnonzero(hits[width:] - hits[:-width] >= LEAST_KNOWN * width)
        if not len(starts):
            return
        items, item_prints, near = self.lengths[n]
        low = starts[0]
        prints = fingerprints(runs[low : starts[-1] + width], starts - low, width)
        for part in range(0, len(starts), WINDOWS):
            own = prints[part : part + WINDOWS]
            blocks = near[0, own[:, 0]]
            for k in range(1, 8):
                blocks |= near[k, own[:, k]]
            window, item = np.nonzero(np.unpackbits(blocks, axis=1, count=len(items)))
            close = np.bitwise_count(item_prints[item] ^ own[window]).sum(axis=1) <= RADIUS
            for start, i in zip(starts[part + window[close]].tolist(), items[item[close]].tolist(), strict=True):
                both = (Counter(runs[start : start + width].tolist()) & self.runs[i]).total()
                similarity = both / (2 * width - both)
                if similarity >= SIMILARITY and similarity > found.get(i, (0, 0))[0]:
                    found[i] = similarity, start


def _searcher(shared):
    """A column function that searches texts for the items of a broadcast index."""
    kind = pa.list_(pa.struct([("item", pa.int64()), ("similarity", pa.float64()), ("start", pa.int64()), ("words", pa.int64())]))

    @F.arrow_udf("array<struct<item: long, similarity: double, start: long, words: long>>")
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        for column in texts:
            out = []
            for _, _, words in text_chunks(column):
                for found in index.search(words.hashes, words.offsets):
                    out.append([{"item": index.ids[i], "similarity": s, "start": at, "words": int(index.words[i])} for i, (s, at) in sorted(found.items())])
            yield pa.array(out, kind)

    # else Spark would search each text once to filter by the result and again to return it
    return search.asNondeterministic()


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", result: str = "benchmark_items"
) -> DataFrame:
    """`docs` with a column `result`: structs (item, similarity, start, words) of the items in each text.

    `items` is a table of texts to look for; NULL and blank ones are in no text, and repeated items are
    all found. NULL and blank documents hold none. A column of that name is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = []
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(passes)) == n) if passes > 1 else items
        rows = part.select(F.col(item_id).cast("long"), item_text).collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows]))

        found.append(_searcher(index)(F.col(text)))
    return docs.withColumn(result, F.concat(*found))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item in every document: doc_id, item_id, similarity, first word and number of words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("benchmark_items").alias("m")).select("doc_id", F.col("m.item").alias("item_id"), "m.similarity", "m.start", "m.words")
