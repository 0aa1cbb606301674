"""Brown class-based language model: a word depends on the class of the word before it.

Exchange clustering puts every word into one of a fixed number of classes. The probability of a word
is that of its class after the previous class, times its share of its class, mixed with its share of
the whole corpus so that no word is impossible.

Frequent words are clustered one by one; all others move together with the words that share their
last two bytes. That bounds what the driver and the tasks hold, while the counts of all words, also
the rarest, come from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricforge.llm.session import saved, ship_package
from metricforge.llm.toxicity import id_fold
from metricforge.llm.words import text_chunks

CLASSES = 64
#: Exchange passes; each counts the corpus anew under the current classes.
PASSES = 6
#: Words that tasks hold with their counts, and those of them that are clustered one by one, at most.
HELD_WORDS, SINGLE_WORDS = 1 << 18, 1 << 14
#: Groups of words by their last two bytes.
ENDINGS = 4096
UNITS = 1 + ENDINGS + SINGLE_WORDS
#: Weight of a word's share of the whole corpus.
BACKGROUND = 0.05
#: The end of a text counts as a word.
END = np.uint64(0x5EED0FE2D)
#: Units whose counts travel in one row.
SLICE = 512
#: Words counted or encoded at once in a task.
BLOCK_WORDS = 1 << 21


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of the texts and their ends, summed over blocks of text."""
    held: list[np.ndarray] = []
    size = 0

    def flush() -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    for batch in batches:
        for _, _, words in text_chunks(batch["text"]):
            held += [words.hashes, np.full(len(words), END)]
            size += len(words.hashes) + len(words)
            if size >= BLOCK_WORDS:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


class Vocabulary:
    """The most frequent words with their counts, and the unit in which any word is clustered."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(words)
        self.words, self.counts, self.total, self.distinct = words[order], counts[order], total, distinct
        rank = np.empty(len(words), np.int64)
        rank[np.lexsort((self.words, -self.counts))] = np.arange(len(words))
        self.units = np.where(rank < SINGLE_WORDS, 1 + ENDINGS + rank, -1).astype(np.int32)

    def look_up(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Units of all words and text ends in order, their counts (0: not held), and their hashes."""
        last = words.ends - 1
        ending = 1 + (words.data[last].astype(np.int64) * 31 + words.data[np.maximum(words.starts, last - 1)] * 7) % ENDINGS
        hashes = np.insert(words.hashes, words.offsets[1:], END)
        units = np.insert(ending, words.offsets[1:], 0)
        counts = np.zeros(len(hashes))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            held = self.words[at] == hashes
            counts[held] = self.counts[at[held]]
            own = held & (self.units[at] >= 0) & (hashes != END)
            units[own] = self.units[at[own]]
        return units, counts, hashes


def _exchange(right: np.ndarray, left: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move each unit in turn to the class with which the likelihood of the corpus is highest.

    `right[u, c]` and `left[u, c]` count the words of class c after and before unit u.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-9))

    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs, classes, right)
    size = right.sum(1)
    members = np.bincount(classes, weights=size, minlength=CLASSES)
    classes = classes.copy()
    for u in np.argsort(-size, kind="stable"):
        if u == 0 or not size[u]:  # the end of a text keeps its own class
            continue
        old, r, l = classes[u], right[u], left[u]
        pairs[old] -= r
        pairs[:, old] -= l
        np.maximum(pairs, 0, out=pairs)
        members[old] -= size[u]
        a, b = np.flatnonzero(r), np.flatnonzero(l)
        after, before = pairs[:, a], pairs[b].T
        gain = (f(after + r[a]) - f(after)).sum(1) + (f(before + l[b]) - f(before)).sum(1) - 2 * (f(members + size[u]) - f(members))
        gain[0] = -np.inf
        new = int(np.argmax(gain))
        classes[u] = new
        pairs[new] += r
        pairs[:, new] += l
        members[new] += size[u]
    return classes


def _context_counts(units: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often words of each class follow and precede each unit; at most UNITS x CLASSES numbers each."""
    cells = UNITS * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, cells), np.int64)
        for batch in batches:
            for row in batch["units"]:
                unit = np.frombuffer(row.as_buffer(), np.uint16).astype(np.int64)
                group = classes[unit]
                before = np.concatenate([[0], group[:-1]])
                sums[1] += np.bincount(unit * CLASSES + before, minlength=cells)
                sums[0] += np.bincount(np.concatenate([[0], unit[:-1]]) * CLASSES + group, minlength=cells)
        yield from rows(sums.reshape(2, UNITS, CLASSES))

    def rows(sums: np.ndarray, only: int | None = None) -> Iterator[pa.RecordBatch]:
        for part in range(0, UNITS, SLICE) if only is None else [only]:
            block = sums[:, part : part + SLICE] if only is None else sums
            if block.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.ascontiguousarray(block).tobytes()])], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, block in zip(batch["part"].to_pylist(), batch["sums"], strict=True):
                block = np.frombuffer(block.as_buffer(), np.int64)
                sums[part] = sums[part] + block if part in sums else block
        for part, block in sums.items():
            yield from rows(block, part)

    schema = "part int, sums binary"
    total = np.zeros((2, UNITS, CLASSES))
    for row in units.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        block = np.frombuffer(row["sums"], np.int64).reshape(2, -1, CLASSES)
        total[:, row["part"] : row["part"] + SLICE] = block
    return total[0], total[1]


class ClassModel:
    """Classes, their transitions, and the table of all word counts."""

    def __init__(self, vocabulary: Vocabulary, counts: DataFrame, classes: np.ndarray, right: np.ndarray):
        self.vocabulary, self.counts, self.classes = vocabulary, counts, classes
        pairs = np.zeros((CLASSES, CLASSES))
        np.add.at(pairs, classes, right)
        members = np.maximum(np.bincount(classes, weights=right.sum(1), minlength=CLASSES), 1)
        smoothed = pairs + members / members.sum()
        #: [previous class, class]: the class's probability divided by its number of words
        self.steps = smoothed / smoothed.sum(1, keepdims=True) / members


def fit_class_model(docs: DataFrame, text: str = "text") -> ClassModel:
    """Learn from all texts. NULL texts are empty: only their end counts."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"))
    counts = saved(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    # the smallest count that leaves at most HELD_WORDS words, to an eighth of a power of two
    level = (F.log2("n") * 8).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    held, lowest = 0, 1 << 30
    for row in levels:
        held += row["words"]
        if held > HELD_WORDS:
            break
        lowest = row["level"]
    top = counts.where(level >= lowest).toPandas()
    vocabulary = Vocabulary(
        top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64),
        sum(r["n"] for r in levels), sum(r["words"] for r in levels),
    )
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, words in text_chunks(batch["text"]):
                held.append(shared.value.look_up(words)[0].astype(np.uint16))
                size += len(held[-1])
                if size >= BLOCK_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(held).tobytes()])], ["units"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(held).tobytes()])], ["units"])

    units = saved(texts.mapInArrow(encode, "units binary"))
    classes = np.arange(UNITS) % (CLASSES - 1) + 1
    classes[0] = 0
    for _ in range(PASSES):
        right, left = _context_counts(units, classes)
        classes = _exchange(right, left, classes)
    return ClassModel(vocabulary, counts, classes, _context_counts(units, classes)[0])


def score_texts(docs: DataFrame, model: ClassModel, text: str = "text") -> DataFrame:
    """`docs` without its text and with `lm`: n_tokens, n_known, base_score (word shares alone) and score, as log10 probabilities.

    The end of a text is a token, so an empty or NULL text has one. Each repeated row is scored; a
    column called `lm` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.classes, model.steps))
    total, distinct = model.vocabulary.total, model.vocabulary.distinct
    scale = total + 0.5 * (distinct + 1)
    result = "n_tokens long, known long, base double, score double, words array<long>, steps array<double>"

    @F.arrow_udf(result)
    def part(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, classes, steps = shared.value
        for column in texts:
            out: list[list] = [[], [], [], []]
            rare: list[np.ndarray] = []
            rare_steps: list[np.ndarray] = []
            ends = [0]
            for _, _, words in text_chunks(column):
                units, counts, hashes = vocabulary.look_up(words)
                group = classes[units]
                step = steps[np.concatenate([[0], group[:-1]]), group]
                base = (counts + 0.5) / scale
                held = counts > 0
                bounds = words.offsets[:-1] + np.arange(len(words))
                out[0].append(np.diff(np.append(bounds, len(units))))
                out[1].append(np.add.reduceat(held.astype(np.int64), bounds))
                out[2].append(np.add.reduceat(np.where(held, np.log10(base), 0), bounds))
                mixed = (1 - BACKGROUND) * step * counts + BACKGROUND * base
                out[3].append(np.add.reduceat(np.where(held, np.log10(mixed), 0), bounds))
                rare.append(hashes[~held].view(np.int64))
                rare_steps.append(step[~held])
                ends += (ends[-1] + np.cumsum(np.add.reduceat((~held).astype(np.int64), bounds))).tolist()
            join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
            offsets = pa.array(ends, pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(join(x, k), t) for x, k, t in zip(out, (int, int, float, float), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)]
                + [pa.ListArray.from_arrays(offsets, pa.array(join(rare, np.int64), pa.int64())),
                   pa.ListArray.from_arrays(offsets, pa.array(join(rare_steps, float), pa.float64()))],
                ["n_tokens", "known", "base", "score", "words", "steps"],
            )

    # only the scores are saved, with what identifies the row; the text itself is not needed again
    kept = [c for c in docs.columns if c not in ("lm", text)]
    parts = saved(docs.select(F.struct(F.lit(0), *kept).alias("row"), part(F.col(text)).alias("p"), F.monotonically_increasing_id().alias("at")))
    # words that are not held: their counts come from the table of all words
    pairs = parts.select("at", F.explode(F.arrays_zip("p.words", "p.steps")).alias("x")).select("at", F.col("x.words").alias("word"), F.col("x.steps").alias("step"))
    n = F.coalesce("n", F.lit(0))
    base = (n + 0.5) / scale
    rare = pairs.join(model.counts, "word", "left").groupBy("at").agg(
        F.sum((n > 0).cast("long")).alias("known"), F.sum(F.log10(base)).alias("base"),
        F.sum(F.log10((1 - BACKGROUND) * F.col("step") * n + BACKGROUND * base)).alias("score"),
    )
    plus = lambda name: F.col(f"p.{name}") + F.coalesce(rare[name], F.lit(0))
    return parts.join(rare, "at", "left").select(*[F.col(f"row.`{c}`") for c in kept], F.struct(
        F.col("p.n_tokens").alias("n_tokens"), plus("known").alias("n_known"), plus("base").alias("base_score"), plus("score").alias("score"),
    ).alias("lm"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from the documents outside fold 1 of 5, which is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = id_fold(F.col("doc_id"), 5) == 1
    model = fit_class_model(docs.where(~held_out))
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "lm.n_tokens", "lm.n_known", F.lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        "lm.base_score", "lm.score",
    )
