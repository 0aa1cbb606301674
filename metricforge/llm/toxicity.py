"""Toxic passages of texts: maximum-scoring segments of word log-odds.

Labelled documents give each word, and each beginning that several words share, a log-odds weight
under a Dirichlet prior; words without clear evidence cost a little. A linear-time scan finds every maximal segment of a text. Extreme-value
statistics say how surprising a segment is in clean text of that length, and the labelled documents
turn that into the probability of the label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from metricforge.llm.session import saved, ship_package
from metricforge.llm.words import Words, text_chunks

#: Labelled documents that the model is learned from, at most; fewer labels are all used.
MAX_LABELLED = 200_000
#: Words with a weight, at most: those with the clearest evidence.
MAX_WORDS = 1 << 16
#: Evidence, in standard deviations, from which a word has a weight; pseudo-count of the Dirichlet prior.
MIN_Z, PRIOR = 4.0, 0.5
#: Bytes of the word beginnings that have weights of their own, so that inflected and new words are known.
BEGINNINGS = (5, 6, 7, 8)
#: What a word without a weight costs a segment.
PENALTY = 0.2
#: Evidence beyond this counts as this much.
MAX_EVIDENCE = 200.0
#: A document is predicted toxic from this score on.
THRESHOLD = 0.3


def segments(at: np.ndarray, weights: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a text, best first.

    `at` are the positions of words with a positive weight; every other word costs `penalty`. Each
    segment outscores all its parts and cannot be extended or joined with a gain.
    """
    before = np.concatenate([[0.0], np.cumsum(weights)[:-1]]) - penalty * (at - np.arange(len(at)))
    stack: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, nearest earlier one that began lower
    for left, right, start in zip(before.tolist(), (before + weights).tolist(), at.tolist(), strict=True):
        end = start + 1
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][0] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][1] >= right:
                stack.append((left, right, start, end, j))
                break
            left, start = stack[j][0], stack[j][2]
            del stack[j:]
    return sorted(((s, e, r - lo) for lo, r, s, e, _ in stack), key=lambda x: -x[2])


class ToxicityModel:
    """Word weights, the extreme-value parameter and the calibration curve."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, clean_share: np.ndarray):
        order = np.argsort(words)
        self.words, self.weights = words[order], weights[order]
        self.decay = self._decay(weights, clean_share)
        self.levels, self.shares = np.array([0.0]), np.array([0.0])

    @staticmethod
    def _decay(weights: np.ndarray, share: np.ndarray) -> float:
        """The positive root x of E[exp(x * word score)] = 1 in clean text: segment scores s there are as rare as exp(-x s)."""
        low, high = 0.0, 1.0
        excess = lambda x: float(share @ np.exp(np.minimum(x * weights, 700)) + (1 - share.sum()) * np.exp(-x * PENALTY) - 1)
        while excess(high) < 0 and high < 1e3:
            low, high = high, high * 2
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if excess(middle) < 0 else (low, middle)
        return high

    def evidence(self, column: pa.Array) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
        """For each text: how far its segments exceed what clean text of its length shows by chance, and the segments."""
        for _, _, words in text_chunks(column):
            weights = np.zeros(len(words.hashes))
            for hashes in _features(words) if len(self.words) else ():
                found = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
                np.maximum(weights, np.where(self.words[found] == hashes, self.weights[found], 0), out=weights)
            hits = np.flatnonzero(weights)
            for start, end, a, b in zip(words.offsets, words.offsets[1:], *np.searchsorted(hits, [words.offsets[:-1], words.offsets[1:]]), strict=False):
                if a == b:
                    yield 0.0, []
                    continue
                best = segments(hits[a:b] - start, weights[hits[a:b]])
                # -log of the chance of a score as high anywhere in the text; the sum over segments rewards repeated passages
                chance = np.array([self.decay * s for _, _, s in best]) - np.log(end - start)
                yield min(float(np.logaddexp(0, chance).sum()), MAX_EVIDENCE), best

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> None:
        """Fit the share of toxic documents as a rising function of the evidence (pooling neighbours that fall)."""
        pools: list[list[float]] = []
        for level, t, n in sorted(zip(evidence, toxic, rows, strict=True)):
            pools.append([level, t, n])
            while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
                _, t, n = pools.pop()
                pools[-1][1] += t
                pools[-1][2] += n
        if pools:
            self.levels = np.array([p[0] for p in pools])
            self.shares = np.array([(p[1] + 0.1) / (p[2] + 1) for p in pools])

    def score(self, evidence: float) -> float:
        return float(np.interp(evidence, self.levels, self.shares))


def _features(words: Words) -> list[np.ndarray]:
    """Hashes of the words and of their beginnings (0 where a word is too short)."""
    return [words.hashes, *(words.beginnings(size) for size in BEGINNINGS)]


def _word_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, toxic documents, clean documents) of a batch of labelled texts."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
        for first, _, words in text_chunks(batch["text"]):
            features = np.stack(_features(words))
            per_doc = [np.unique(features[:, a:b]) for a, b in zip(words.offsets, words.offsets[1:], strict=False)]
            flags = np.repeat(toxic[first : first + len(per_doc)], [len(x) for x in per_doc])
            found, where = np.unique(np.concatenate(per_doc), return_inverse=True)
            n = np.bincount(where, minlength=len(found))
            bad = np.bincount(where, weights=flags, minlength=len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bad), pa.array(n - bad)], ["word", "toxic", "clean"])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic 0/1) covers.

    Rows with a NULL id, text or label are left out; of repeated labels the highest counts. Without
    both kinds of documents every text scores 0.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    counts = texts.mapInArrow(_word_labels, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    counts = saved(counts)
    total = counts.agg(F.sum("t").alias("t"), F.sum("c").alias("c")).first()
    if not total["t"] or not total["c"]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))
    t, c = F.col("t") + PRIOR, F.col("c") + PRIOR
    odds = F.log(t / (total["t"] - F.col("t") + 1)) - F.log(c / (total["c"] - F.col("c") + 1))
    rated = counts.select("word", "c", odds.alias("weight"), (odds / F.sqrt(1 / t + 1 / c)).alias("z")).where((F.col("z") >= MIN_Z) & (F.col("word") != 0))
    words = rated.orderBy(F.desc("z"), "word").limit(MAX_WORDS).toPandas()
    weights = words["weight"].to_numpy()
    model = ToxicityModel(words["word"].to_numpy().astype(np.int64).view(np.uint64), weights, words["c"].to_numpy() / total["c"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = [round(x, 1) for x, _ in model.evidence(batch["text"])]
            yield pa.RecordBatch.from_arrays([pa.array(levels, pa.float64()), batch["toxic"].cast(pa.int64())], ["evidence", "toxic"])

    levels = texts.mapInArrow(weigh, "evidence double, toxic long").groupBy("evidence")
    curve = levels.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()  # a row for each tenth up to MAX_EVIDENCE
    model.calibrate(curve["evidence"].to_numpy(), curve["toxic"].to_numpy(), curve["n"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", result: str = "toxicity") -> DataFrame:
    """`docs` with a column `result`: score (0 to 1) and the toxic segments (start and end word, score), best first.

    NULL and empty texts have no segments and get the score of texts without evidence. Repeated rows
    stay; a column of that name is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    segment = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    @F.arrow_udf("score double, segments array<struct<start: long, end: long, score: double>>")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for column in texts:
            scores, found = [], []
            for evidence, best in model.evidence(column):
                scores.append(model.score(evidence))
                found.append([{"start": s, "end": e, "score": x} for s, e, x in best])
            yield pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(found, pa.list_(segment))], ["score", "segments"]
            )

    # else Spark would judge each text once to filter by the result and again to return it
    return docs.withColumn(result, judge.asNondeterministic()(F.col(text)))


def id_fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document, from the checksum of its id as text; a NULL id is in fold 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels outside fold 2 of 4, which is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(id_fold(F.col("doc_id"), 4) != 2))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", (id_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"), "toxicity.segments",
    )
