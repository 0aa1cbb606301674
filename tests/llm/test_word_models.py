import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from metricforge.llm.class_ngrams import BACKGROUND, fit_class_model, score_texts
from metricforge.llm.toxicity import fit_toxicity, score_toxicity, segments
from metricforge.llm.words import text_chunks
from tests.llm.texts import ODD, prose, table, words


def test_word_hashes_agree_exactly_when_words_do():
    texts = ["Ab c", "c ab", None, "", "x", "y", *(t for _, t in ODD)]
    seen = {}
    for first, _, found in text_chunks(pa.array(texts)):
        for i in range(len(found)):
            own = found.hashes[found.offsets[i] : found.offsets[i + 1]].tolist()
            expected = words(texts[first + i])
            assert len(own) == len(expected)
            for word, value in zip(expected, own):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_class_model_base_scores_and_gain_on_ordered_text(spark):
    # two made-up kinds of words that always take turns, which classes can learn and word shares cannot
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{'ab'[k % 2]}{rng.integers(30)}" for k in range(80)) for _ in range(60)]
    train = table(spark, [*enumerate(texts[:50]), *ODD])
    model = fit_class_model(train)
    test = [(100 + i, t) for i, t in enumerate(texts[50:])] + [(200, "never seen"), *ODD]
    rows = score_texts(table(spark, test).withColumnRenamed("doc_id", "lm_id"), model).collect()
    assert len(rows) == len(test)
    counts = Counter(w for _, t in [*enumerate(texts[:50]), *ODD] for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.vocabulary.total, model.vocabulary.distinct) == (total, distinct)
    by_id = dict(test)
    for row in rows:
        tokens = [*words(by_id[row["lm_id"]]), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert row["lm"]["n_tokens"] == len(tokens)
        assert row["lm"]["n_known"] == sum(w in counts for w in tokens)
        assert row["lm"]["base_score"] == pytest.approx(base, rel=1e-9)
        assert row["lm"]["score"] >= base + len(tokens) * math.log10(BACKGROUND) - 1e-6
    ordered = [r["lm"] for r in rows if r["lm_id"] is not None and 100 <= r["lm_id"] < 200]
    assert sum(r["score"] for r in ordered) > sum(r["base_score"] for r in ordered)


def test_class_model_of_an_empty_table(spark):
    empty = table(spark, [])
    assert score_texts(empty, fit_class_model(empty)).count() == 0


def test_segments_are_the_maximal_ones():
    def brute(scores):
        """Take the best segment, then search left and right of it."""
        best = max(((sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        _, a, b = best
        return [*brute(scores[:a]), (a, b), *[(x + b, y + b) for x, y in brute(scores[b:])]]

    rng = np.random.default_rng(1)
    for _ in range(200):
        weights = np.where(rng.random(14) < 0.4, rng.random(14) * 3, 0)
        at = np.flatnonzero(weights)
        found = sorted((s, e) for s, e, _ in segments(at, weights[at], 0.7123)) if len(at) else []
        assert found == brute(np.where(weights > 0, weights, -0.7123).tolist())


def test_toxicity_separates_held_out_texts(spark):
    # "vile" and "awful" stand for abuse in these made-up texts
    texts = [(i, prose(i) + (" vile awful vile" if i % 4 == 0 else "")) for i in range(400)]
    labels = table(spark, [(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(table(spark, [*texts, *ODD]), labels)
    rows = score_toxicity(table(spark, [*texts[300:], *ODD]), model).collect()
    assert len(rows) == 100 + len(ODD)
    for row in rows:
        toxic = row["doc_id"] is not None and row["doc_id"] < 400 and row["doc_id"] % 4 == 0
        assert (row["toxicity"]["score"] >= 0.3) == toxic
    # without labels nothing is toxic
    none = fit_toxicity(table(spark, texts), labels.limit(0))
    assert score_toxicity(table(spark, texts[:3]), none).where("toxicity.score > 0").count() == 0
