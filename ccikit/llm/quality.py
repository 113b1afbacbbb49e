"""Quality classification by co-training a text view and a metadata view.

One classifier sees only words of the text, the other only what is known about the page:
source, language, length and make-up. Over several rounds each labels all the unlabelled
documents it is sure of. How often every feature occurs among those it called good and bad
tells the other which features matter, also ones that no labelled document has. Both are
then calibrated on rows that neither has seen, and combined with the weights that explain
those rows best. The same is done for toxicity; a document is kept when it is good and not
toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .linear import SparseRegression
from .sampling import hash_limit, hash_place
from .words import spaced_words

TEXT_FEATURES = 1 << 17
PAGE_FEATURES = 1 << 10
LABELLED_ROWS = 9000
SURE = 0.97
TARGETS = ("quality", "toxic")


def text_features(text: bytes | None) -> np.ndarray:
    """Distinct features of a whole text: its words, their first four and last three bytes, and how often words repeat."""
    words = spaced_words(text)
    distinct = set(words)
    seen = {b"length %d distinct %d" % (len(words).bit_length(), 16 * len(distinct) // max(1, len(words)))}
    for word in distinct:
        seen.update((word, b"<" + word[:4], b">" + word[-3:]))
    return np.unique(np.fromiter(map(crc32, seen), np.int64, len(seen)) % TEXT_FEATURES)


def page_features(source: str | None, lang: str | None, size: int) -> np.ndarray:
    """Features of what is known about a document without reading it."""
    known = (f"source={source}", f"lang={lang}", f"size={int(size).bit_length()}", f"{lang}/{int(size).bit_length()}")
    return np.unique(np.fromiter((crc32(x.encode()) for x in known), np.int64, len(known)) % PAGE_FEATURES)


def margin(view: np.ndarray, at: np.ndarray) -> float:
    """Calibrated log odds of the positive class, from a view's weight for each feature and its intercept."""
    return float(view[at].sum() + view[-1])


class CoTrained(NamedTuple):
    """Both views of one target and how far each counts."""

    text: np.ndarray
    page: np.ndarray
    blend: np.ndarray  # weights of the text margin, the page margin and 1

    def chance(self, text: np.ndarray, page: np.ndarray) -> float:
        z = self.blend @ (margin(self.text, text), margin(self.page, page), 1.0)
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def _blend(margins: np.ndarray, labels: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression of the labels on both margins, by Newton's method, drawn towards the text view."""
    x, start = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0, 0.0])
    weights = start.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (p - labels) + weights - start
        weights = weights - np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(3), slope)
    return weights


def feature_odds(counts: np.ndarray, prior: float = 5.0, least_support: float = 3.0) -> np.ndarray:
    """How much each feature speaks for the positive class, from documents counted by feature and class.

    The last row of ``counts`` holds all documents. Features whose counts chance explains
    (fewer than ``least_support`` standard deviations off) say nothing, nor does a single class.
    """
    share = counts[-1] / max(1, counts[-1].sum())
    if not share.all():
        return np.zeros(len(counts) - 1)
    counts = counts[:-1].astype(float)
    seen = counts.sum(axis=1)
    odds = np.log(counts[:, 1] / share[1] + prior) - np.log(counts[:, 0] / share[0] + prior)
    return np.where(np.abs(counts[:, 1] - seen * share[1]) > least_support * np.sqrt(seen * share[0] * share[1]), odds, 0.0)


def train_view(rows: Sequence[np.ndarray], labels: Sequence[int], counts: np.ndarray, l1: float) -> np.ndarray:
    """Weights of one view from labelled rows and what the other view's labels say of each feature.

    A row's feature odds, summed, are one more feature of the row. It counts from the start,
    since new words may stand in no labelled row, and the labelled rows correct how much.
    Every fifth row only sets the temperature.
    """
    odds = feature_odds(counts) / 10
    told = [(np.r_[x, len(odds)], np.r_[np.ones(len(x)), odds[x].sum()]) for x in rows]
    used = [k for k in range(len(rows)) if k % 5] or range(len(rows))
    model = SparseRegression(len(odds) + 1, 2, rate=1.0, l1=l1, l2=0.1)
    # A word makes about three features, so each speaks for a third; half of that goes to either class.
    model.pull[len(odds)] = np.array([1, -1]) * (10 / 6 * (1 / model.rate + model.l2) + l1)
    model.fit([told[k] for k in used], [labels[k] for k in used], epochs=2)
    model.calibrate(told[::5], labels[::5])
    weights = (model.weights[:, 1] - model.weights[:, 0]) / model.temperature
    return np.r_[weights[:-2] + weights[-2] * odds, weights[-1]].astype(np.float32)


def count_sure(documents: DataFrame, views: dict[str, tuple[np.ndarray, np.ndarray]]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """What both views of each target teach each other, from every row of ``documents`` without a label for it.

    For the text and the page view: by feature, the documents that the other view is sure are
    negative and positive, and in the last row all of them.
    """
    sizes = [len(v) for pair in views.values() for v in pair]
    starts = np.cumsum([0, *sizes])
    sure = np.log(SURE / (1 - SURE))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((starts[-1], 2), np.int64)
        for batch in batches:
            marks = [batch.column(TARGETS.index(t) + 4).to_pylist() for t in views]
            for text, source, lang, *marked in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist(), *marks):
                data = text.as_py()
                rows = text_features(data), page_features(source, lang, len(data or b""))
                for k, (pair, mark) in enumerate(zip(views.values(), marked)):
                    for view in (0, 1) if mark is None else ():
                        odds = margin(pair[view], rows[view])
                        if abs(odds) >= sure:
                            other = 2 * k + 1 - view
                            counts[starts[other] + rows[1 - view], int(odds > 0)] += 1
                            counts[starts[other + 1] - 1, int(odds > 0)] += 1
        at = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch([pa.array(at), *(pa.array(counts[at, c]) for c in (0, 1))], names=["feature", "negative", "positive"])

    # One row per feature at most.
    found = (documents.mapInArrow(count, "feature long, negative long, positive long").groupBy("feature")
             .agg(F.sum("negative").alias("negative"), F.sum("positive").alias("positive")).toArrow())
    counts = np.zeros((starts[-1], 2), np.int64)
    counts[found["feature"].to_numpy()] = np.c_[found["negative"].to_numpy(), found["positive"].to_numpy()]
    parts = np.split(counts, starts[1:-1])
    return {t: (parts[2 * k], parts[2 * k + 1]) for k, t in enumerate(views)}


def _views(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.col("source").cast("string"),
                            F.col("lang").cast("string"))


def train_quality_model(documents: DataFrame, labels: DataFrame, rounds: int = 3) -> dict[str, CoTrained]:
    """A model per target, from ``labels`` (doc_id, quality, toxic; 0, 1 or null) and the documents' own columns.

    Learns from about ``LABELLED_ROWS`` labelled documents at most, chosen by a hash of their
    id, and from all others as far as one view is sure of them. A target without a label of
    either kind has no model.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*(F.max(F.col(t).cast("int")).alias(t) for t in TARGETS))
    # About as many rows as the sample size, so few enough to send to every task.
    sample = F.broadcast(marks.where(hash_place("doc_id") < hash_limit(LABELLED_ROWS, marks.count())))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, source, lang, *marked in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.record_batch([
                    pa.array([doc], pa.int64()), *(pa.array([m], pa.int32()) for m in marked),
                    pa.array([text_features(text).astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([page_features(source, lang, len(text or b"")).astype(np.int32)], pa.list_(pa.int32())),
                ], names=["doc_id", *TARGETS, "text", "page"])

    table = (_views(documents).join(sample, "doc_id").select("doc_id", "text", "source", "lang", *TARGETS)
             .mapInArrow(features, "doc_id long, quality int, toxic int, text array<int>, page array<int>").toArrow().sort_by("doc_id"))
    texts, pages = ([x.values.to_numpy() for x in table[c]] for c in ("text", "page"))
    known = {}
    for target in TARGETS:
        marked = table[target].to_pylist()
        if {0, 1} <= set(marked):
            at = [k for k, y in enumerate(marked) if y is not None]
            known[target] = [texts[k] for k in at], [pages[k] for k in at], [marked[k] for k in at]
    taught = {t: (np.zeros((TEXT_FEATURES + 1, 2), np.int64), np.zeros((PAGE_FEATURES + 1, 2), np.int64)) for t in known}
    others = _views(documents).join(sample, "doc_id", "left").select("doc_id", "text", "source", "lang", *TARGETS)
    views: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for k in range(rounds if known else 0):
        if k:
            taught = count_sure(others, views)
        views = {t: (train_view(text, y, taught[t][0], 3.0), train_view(page, y, taught[t][1], 0.3)) for t, (text, page, y) in known.items()}
    models = {}
    for target, (text, page, y) in known.items():
        margins = np.array([[margin(v, x) for v, x in zip(views[target], both)] for both in zip(text[::5], page[::5])])
        models[target] = CoTrained(*views[target], _blend(margins, np.array(y[::5], float)))
    return models


def score_quality(documents: DataFrame, models: dict[str, CoTrained]) -> DataFrame:
    """(doc_id, score, toxicity, keep) for every row of ``documents`` (doc_id, text, source, lang).

    ``score`` is the chance of good quality and ``toxicity`` that of toxic text, null without a
    model. Null texts count as empty. ``keep`` is true unless the document is more likely bad
    than good, or more likely toxic than not.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {t: [] for t in TARGETS}
            for text, source, lang in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                data = text.as_py()
                views = text_features(data), page_features(source, lang, len(data or b""))
                for target in TARGETS:
                    found[target].append(models[target].chance(*views) if target in models else None)
            yield pa.record_batch([batch.column(0), *(pa.array(found[t], pa.float64()) for t in TARGETS)],
                                  names=["doc_id", "score", "toxicity"])

    scored = _views(documents).mapInArrow(score, "doc_id long, score double, toxicity double")
    good = (F.coalesce("score", F.lit(1.0)) >= 0.5) & (F.coalesce("toxicity", F.lit(0.0)) < 0.5)
    return scored.withColumn("keep", good)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the ``documents`` table, learned from the ``labels`` table."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(documents, train_quality_model(documents, labels))
