"""Language identification, by words first and character n-grams second.

A text is scored word by word.  A word that the model knows counts with its log
frequency in each language.  For any other word the longest character n-grams
known to the model stand in, so made-up names and rare forms still tell.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}+")
UNKNOWN = "und"
LONGEST = 4
#: Weight of one sighting when a language has never shown a known word or n-gram.
SMOOTHING = 0.5
COUNTS = "lang string, kind int, item string, n long"


def letter_words(text: str | None) -> Counter[str]:
    """The lower-cased letter runs of a text with their numbers."""
    return Counter(WORD.findall((text or "").lower()))


def ngrams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with a mark on either end."""
    padded = f"<{word}>"
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies of words (kind 0) and n-grams (kind n) per language."""

    languages: list[str]
    scores: list[dict[str, np.ndarray]]
    seen: dict[str, np.ndarray] = field(default_factory=dict)

    def word_score(self, word: str) -> np.ndarray:
        """Log score of one word in each language."""
        known = self.scores[0].get(word)
        if known is not None:
            return known
        if (cached := self.seen.get(word)) is not None:
            return cached
        result = np.zeros(len(self.languages))
        for n in range(LONGEST, 0, -1):
            parts = [self.scores[n][x] for x in ngrams(word, n) if x in self.scores[n]]
            if parts:
                result = np.sum(parts, axis=0) / n  # letters overlap in n n-grams
                break
        if len(self.seen) >= 200_000:
            self.seen.clear()
        self.seen[word] = result
        return result

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a text and its share of the probability."""
        found = letter_words(text)
        if not found or not self.languages:
            return UNKNOWN, 0.0
        total = np.array(list(found.values()), float) @ np.array([self.word_score(word) for word in found])
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and n-grams per language in each batch of (lang, text)."""
    for batch in batches:
        words: dict[str, Counter[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words.setdefault(lang, Counter()).update(letter_words(text))
        for lang, counts in words.items():
            for kind in range(LONGEST + 1):
                found = counts
                if kind:
                    found = Counter()
                    for word, n in counts.items():
                        for part in ngrams(word, kind):
                            found[part] += n
                columns = [[lang] * len(found), [kind] * len(found), list(found), list(found.values())]
                kinds = [pa.string(), pa.int32(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["lang", "kind", "item", "n"])


def fit(labelled: DataFrame, sample_rows: int = 20_000, most_items: int = 15_000) -> LanguageModel:
    """Learns a model from rows with ``doc_id``, ``text`` and ``lang``.

    ``sample_rows`` bounds the rows read: beyond that many, about so many are
    chosen by a hash of doc_id.  The model keeps the ``most_items`` most frequent
    words of every language, and as many of its n-grams of each length, so a
    rare language keeps its own.
    """
    usable = labelled.where("text is not null and lang is not null")
    share = min(1.0, sample_rows / max(1, labelled.where("lang is not null").count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    counts = chosen.select("lang", "text").mapInArrow(_count_batches, COUNTS)
    items = counts.groupBy("kind", "item", "lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("kind", "lang").orderBy(F.desc("n"), "item")
    ranked = items.withColumn("rank", F.row_number().over(order)).groupBy("kind", "item")
    known = ranked.agg(F.min("rank").alias("best"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    kept: list[list[Row]] = [[] for _ in range(LONGEST + 1)]
    for row in known.where(F.col("best") <= most_items).orderBy("kind", "item").collect():
        kept[row["kind"]].append(row)
    languages = sorted({lang for row in kept[1] for lang in row["by"]})
    scores = []
    for rows in kept:
        table = np.array([[row["by"].get(lang, 0) for lang in languages] for row in rows], float).reshape(len(rows), len(languages))
        logs = np.log(table + SMOOTHING) - np.log(table.sum(axis=0) + SMOOTHING * max(1, len(rows)))
        scores.append({row["item"]: log for row, log in zip(rows, logs)})
    return LanguageModel(languages, scores)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its text alone.

    A text that is null or has no letter gets ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by fit()'s most_items for each language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            langs, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), langs, scores], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Learns from the documents outside the held-out quarter and predicts all."""
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def identify_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of all documents."""
    return identify_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
