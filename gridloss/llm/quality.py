"""Scoring documents for quality with an additive model over features of the whole text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.additive_model import AdditiveModel, fit
from gridloss.llm.corpus import read
from gridloss.llm.repeats import keyed, text_slices

_CLASS = np.full(256, 7)
_CLASS[np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)] = 0
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[np.frombuffer(b".,", np.uint8)] = 4
_CLASS[np.frombuffer(b"!?", np.uint8)] = 5
_CLASS[np.frombuffer(b"|<>{}[]#*=_~^\\/@$%&+;", np.uint8)] = 6


def text_features(text: bytes) -> list[float]:
    """Length, character classes, repetition of words and lines, and sentence form of one whole text."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    classes = np.bincount(_CLASS, counts, 8) / size
    shares = counts[counts > 0] / size
    words = text.split()
    number = max(1, len(words))
    common = Counter(words)
    top = max(common.values(), default=0)
    pairs = len(set(zip(words, words[1:], strict=False)))
    lines = [line for line in text.split(b"\n") if line]
    return [
        np.log1p(len(words)),
        len(text) / number,
        *classes,
        float(-(shares * np.log2(shares)).sum()),
        len(common) / number,
        top / number,
        pairs / number,
        len(set(lines)) / max(1, len(lines)),
        number / max(1, len(lines)),
        counts[ord(".")] / number,
        counts[ord("|")] / number,
    ]


def _features(texts: list[bytes]) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float)


def held_out() -> Column:
    """A quarter of the documents, fixed by their id, from which nothing is learnt."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> AdditiveModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) outside the held-out quarter.

    At most ``most`` different labels are used, chosen by a hash of their id, each with
    one row of ``docs`` even where several share the id.  Their number doesn't grow
    with the corpus, so they are broadcast and the fit is local.
    Without labels of both kinds every document gets the same score.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality").distinct()
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = keyed(docs.select("doc_id", "text")).withColumn("doc_id", F.col("doc.doc_id"))
    rows = rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "text_hash", "n_bytes", "quality")

    def measure(batches):
        for part, texts in text_slices(batches):
            columns = [part.column("doc_id"), part.column("text_hash"), part.column("quality").cast(pa.int32())]
            columns.append(pa.array(list(_features(texts)), pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "quality", "features"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    measured = rows.mapInArrow(measure, f"doc_id {kind}, text_hash long, quality int, features array<double>")
    found = measured.groupBy("doc_id", "quality").agg(F.min_by("features", "text_hash").alias("features")).toPandas()
    # the same order whatever the partitions, so that sums and thus the model are the same
    table = np.array(sorted([q, *f] for q, f in zip(found["quality"], found["features"], strict=True)), float)
    if not len(table):
        return AdditiveModel(0.0)
    return fit(table[:, 1:], table[:, 0])


def scored(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc`` (all columns but the text), ``text`` and ``score`` of every whole text; null texts count as empty."""

    def score(batches):
        for part, texts in text_slices(batches):
            columns = [part.column("doc"), part.column("text"), pa.array(model.score(_features(texts)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "text", "score"])

    rows = keyed(docs).select("doc", "text", "n_bytes")
    return rows.mapInArrow(score, f"doc {rows.schema['doc'].dataType.simpleString()}, text string, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more."""
    rows = scored(docs, train(docs, labels)).where(F.col("score") >= least)
    return rows.select(*["text" if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, root: str, least: float = 0.7) -> DataFrame:
    """Every document's quality score, and whether it reaches ``least``."""
    docs = read(spark, root, "documents", "doc_id", "text")
    rows = scored(docs, train(docs, read(spark, root, "labels", "doc_id", "quality")))
    return rows.select("doc.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )
