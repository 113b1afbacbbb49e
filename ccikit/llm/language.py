"""Language identification by sparse logistic regression on character n-grams.

Runs of one to three characters of the lower-cased text are hashed into a fixed number
of features and weighted by TF-IDF. Document frequencies cover every training document;
the regression itself learns from a bounded number of documents per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .linear import Row, SparseRegression, softmax
from .sampling import hash_limit, hash_place

FEATURES = 1 << 15
LEARNED_ROWS = 4000
UNKNOWN = "und"
_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def gram_counts(text: str) -> np.ndarray:
    """How often each feature occurs among the text's runs of one to three characters."""
    counts = np.zeros(FEATURES, np.int64)
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    for start in range(0, len(points), 1 << 18):  # two characters of overlap keep the runs across borders
        part = points[start:start + (1 << 18) + 2]
        grams = part * _MIX[0]
        for length in range(1, 4):
            if length > 1:
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * _MIX[length - 1] + part[length - 1:]
            own = grams[:min(1 << 18, len(points) - start)]
            counts += np.bincount((own * _MIX[0]) >> np.uint32(17), minlength=FEATURES)
    return counts


def _tf_idf(counts: np.ndarray, rarity: np.ndarray) -> Row:
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * rarity[at]
    return at, values / max(1e-9, np.sqrt((values**2).sum()))


class LanguageModel(NamedTuple):
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, probability); ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        at, values = _tf_idf(gram_counts(text), self.rarity)
        chances = softmax((values.astype(np.float32) @ self.weights[at] + self.weights[-1]) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a null label or no letter teach nothing.

    Frequencies are counted over all rows. The regression takes at most about
    ``LEARNED_ROWS`` of them, shared evenly among the languages; a fifth of these only sets
    the temperature.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += gram_counts(text.as_py()) > 0
                rows += 1
        yield pa.record_batch([pa.array(np.arange(-1, FEATURES)), pa.array(np.r_[rows, seen])], names=["feature", "documents"])

    documents = np.zeros(FEATURES + 1)
    counted = labelled.select("text").mapInArrow(frequencies, "feature long, documents long").groupBy("feature").agg(F.sum("documents"))
    for feature, n in counted.collect():  # one row per feature at most
        documents[feature] = n
    rarity = np.log((1 + documents[-1]) / (1 + documents[:-1])) + 1
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], rarity, np.zeros((FEATURES + 1, 0), np.float32), 1.0)
    limit = F.create_map(*[x for lang in languages
                           for x in (F.lit(lang), F.lit(hash_limit(LEARNED_ROWS / len(languages), sizes[lang])).cast("long"))])
    chosen = labelled.where(hash_place("doc_id", "lang") < limit[F.col("lang")])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                if has_letter(text.as_py()):
                    at, values = _tf_idf(gram_counts(text.as_py()), rarity)
                    yield pa.record_batch([pa.array([lang.as_py()]), pa.array([at.astype(np.int32)]), pa.array([values.astype(np.float32)])],
                                          names=["lang", "at", "values"])

    table = chosen.select("lang", "text").mapInArrow(features, "lang string, at array<int>, values array<float>").toArrow()
    rows = [(at.values.to_numpy(), v.values.to_numpy()) for at, v in zip(table["at"], table["values"])]
    labels = [languages.index(x) for x in table["lang"].to_pylist()]
    order = sorted(range(len(rows)), key=lambda k: (float(rows[k][1].sum()), labels[k]))  # the same however rows arrive
    held, used = order[::5], [k for i, k in enumerate(order) if i % 5] or order
    model = SparseRegression(FEATURES, len(languages), l1=0.02, l2=0.01).fit([rows[k] for k in used], [labels[k] for k in used])
    model.calibrate([rows[k] for k in held], [labels[k] for k in held])
    return LanguageModel(languages, rarity, model.weights, float(model.temperature))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents`` (doc_id, text), from the text alone."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_from_own_labels(documents: DataFrame) -> DataFrame:
    """Predictions for all ``documents``, learned from the labels of those not held out."""
    return identify_languages(documents, train_language_model(documents.where(~is_held_out(F.col("doc_id")))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of the ``documents`` table."""
    found = identify_from_own_labels(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def with_known_language(documents: DataFrame, least_score: float = 0.4) -> DataFrame:
    """The documents whose language can be told; a missing ``lang`` is filled in.

    A text without a letter has no language and goes, as does one whose likeliest language has
    a probability under ``least_score``. Without any labelled document there is no model: then
    all texts with a letter stay, as they are. Each row stands for itself, whatever its doc_id.
    """
    model = train_language_model(documents.where(~is_held_out(F.col("doc_id"))))
    text_at, lang_at = documents.columns.index("text"), documents.columns.index("lang")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() for text in batch.column(text_at)]
            if not model.languages:
                yield batch.filter(pa.array(map(has_letter, texts), pa.bool_()))
                continue
            found = [model.predict(text) for text in texts]
            langs = pc.coalesce(batch.column(lang_at), pa.array([lang for lang, _ in found], batch.column(lang_at).type))
            keep = pa.array([lang != UNKNOWN and score >= least_score for lang, score in found], pa.bool_())
            yield batch.set_column(lang_at, batch.schema.field(lang_at), langs).filter(keep)

    return documents.mapInArrow(known, documents.schema)
