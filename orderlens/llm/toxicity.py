"""Toxicity by multiple-instance learning: documents carry labels, sentences get scores.

A sentence's chance of being toxic is a logistic function of the markers in it, and
a document is toxic unless every sentence is clean: the scores combine by noisy-or. The
weights are fitted to document labels only, and the sentence scores then show where the
offending passage is. Markers are words and word beginnings, so an inflected or compound form
counts even if no labelled document holds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import slices, utf8

#: Labelled documents that fitting holds in memory. All their markers are used.
SAMPLE_DOCUMENTS = 20_000
#: Labelled documents that must hold a word before it can be a marker, and how many standard
#: errors its shares of toxic and clean documents must lie apart.
LEAST_DOCUMENTS = 5
LEAST_ERRORS = 4
#: Bytes of a word that count as its beginning, and those that complete the last character.
STEM_BYTES = 5

#: Lower-cases A-Z, ends a line with every sentence and blanks all other ASCII but letters.
_PLAIN = bytes(
    10 if chr(c) in ".!?\n" else ord(chr(c).lower()) if c > 127 or chr(c).isalpha() else 32 for c in range(128)
) + bytes(range(128, 256))


def word_features(words: Iterable[bytes], stem: int) -> set[bytes]:
    """The distinct words and their beginnings of ``stem`` bytes, which end in ``*``."""
    words = set(words)
    return words | {(word[:stem] if word[stem : stem + 1] < b"\x80" else _whole(word, stem)) + b"*" for word in words if len(word) >= stem}


def _whole(word: bytes, stop: int) -> bytes:
    """The beginning of a word up to ``stop``, and further to the end of a character."""
    while stop < len(word) and word[stop] & 0xC0 == 0x80:
        stop += 1
    return word[:stop]


@dataclass
class ToxicityModel:
    """Marker weights of a sentence, its score without any marker (log-odds) and the length of beginnings."""

    base: float
    weights: dict[bytes, float] = field(default_factory=dict)
    stem: int = STEM_BYTES

    def sentence_scores(self, text: bytes) -> list[tuple[bytes, float]]:
        """Sentences that hold a marker, each with its toxicity."""
        plain = text.translate(_PLAIN)
        if self.weights.keys().isdisjoint(word_features(plain.split(), self.stem)):
            return []
        found, start = [], 0
        for sentence in plain.split(b"\n"):
            stop = start + len(sentence) + 1
            markers = self.weights.keys() & word_features(sentence.split(), self.stem)
            if markers:
                odds = self.base + sum(self.weights[word] for word in sorted(markers))
                found.append((text[start:stop].strip(), float(_logistic(odds))))
            start = stop
        return found

    @staticmethod
    def score(sentences: list[tuple[str, float]]) -> float:
        """Noisy-or of the sentence scores and a small background chance."""
        clean = 1 - float(_logistic(BACKGROUND))
        for _, chance in sentences:
            clean *= 1 - chance
        return 1 - clean


#: Log-odds that a document is toxic for reasons that no marker word shows.
BACKGROUND = -5.0


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_noisy_or(
    documents: list[list[list[int]]], labels: list[int], n_words: int, steps: int = 400, penalty: float = 1e-3
) -> tuple[float, np.ndarray]:
    """Fit ``P(toxic) = 1 - (1 - background) * prod(1 - p(sentence))`` by gradient ascent.

    ``documents`` holds, per document, the marker word numbers of each sentence that has
    any. Returns the log-odds of a sentence without markers and the word weights.
    """
    sentence_doc, word_sentence, words = [], [], []
    for number, sentences in enumerate(documents):
        for markers in sentences:
            word_sentence += [len(sentence_doc)] * len(markers)
            words += markers
            sentence_doc.append(number)
    sentence_doc, word_sentence, words = (np.array(x, np.int64) for x in (sentence_doc, word_sentence, words))
    target = np.array(labels, float)
    base, weights = -3.0, np.zeros(n_words)
    speed = [np.zeros(n_words + 1), np.zeros(n_words + 1)]
    for step in range(1, steps + 1):
        odds = base + np.bincount(word_sentence, weights[words], len(sentence_doc))
        chance = _logistic(odds)
        clean = np.bincount(sentence_doc, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(target)) + np.log1p(-_logistic(BACKGROUND))
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        by_document = np.where(target == 1, (1 - toxic) / toxic, -1.0)
        by_sentence = by_document[sentence_doc] * chance
        slope = np.append(
            np.bincount(words, by_sentence[word_sentence], n_words) - penalty * len(target) * weights / 10,
            by_sentence.sum() - penalty * len(target) * (base + 3),
        ) / max(1, len(target))
        speed[0] = 0.9 * speed[0] + 0.1 * slope
        speed[1] = 0.99 * speed[1] + 0.01 * slope**2
        move = 0.1 * (speed[0] / (1 - 0.9**step)) / (np.sqrt(speed[1] / (1 - 0.99**step)) + 1e-8)
        weights, base = weights + move[:-1], base + move[-1]
    return float(base), weights


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
    stem: int = STEM_BYTES,
    least_errors: float = LEAST_ERRORS,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with 0 or 1; null labels are left out.

    At most ``sample_documents`` labels (chosen by hash of the id, so reruns agree) set
    the markers and the weights. Words and their beginnings become markers when they are more
    than twice as frequent in toxic documents, beyond what chance explains. Without toxic examples every score is low.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_documents)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text").persist()
    try:
        counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
        toxic, clean = counts.get(1, 0), counts.get(0, 0)
        share = lambda found, total: (found + F.lit(0.5)) / F.lit(total + 1.0)
        bad, good = F.col("bad"), F.col("found") - F.col("bad")
        overall = F.col("found") / (toxic + clean)
        error = F.sqrt(overall * (1 - overall) * (1 / max(1, toxic) + 1 / max(1, clean)))
        apart = bad / max(1, toxic) - good / max(1, clean)
        markers = [
            bytes(row["word"])
            for row in sample.mapInArrow(_document_words(stem), "label int, words array<binary>")
            .select("label", F.explode("words").alias("word"))
            .groupBy("word")
            .agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("found"))
            .where(F.col("found") >= LEAST_DOCUMENTS)
            .where((share(bad, toxic) > 2 * share(good, clean)) & (apart >= least_errors * error))
            .orderBy(F.desc(share(bad, toxic) - share(good, clean)), "word")
            .collect()
        ]
        numbers = {word: number for number, word in enumerate(markers)}

        def sentence_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in slices(batches):
                sentences = [text.translate(_PLAIN).split(b"\n") for text in utf8(rows.column(1))]
                found = [
                    [sorted(numbers[word] for word in words) for part in parts if (words := numbers.keys() & word_features(part.split(), stem))]
                    for parts in sentences
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(found, pa.list_(pa.list_(pa.int32())))], ["label", "sentences"]
                )

        if not markers or not toxic:
            return ToxicityModel(BACKGROUND)
        rows = sample.mapInArrow(sentence_markers, "label int, sentences array<array<int>>").collect()
    finally:
        sample.unpersist()
    rows.sort()
    base, weights = fit_noisy_or([row["sentences"] for row in rows], [row["label"] for row in rows], len(markers))
    return ToxicityModel(base, dict(zip(markers, map(float, weights))), stem)


def _document_words(stem: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = [list(word_features(text.translate(_PLAIN).split(), stem)) for text in utf8(rows.column(1))]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(words, pa.list_(pa.binary()))], ["label", "words"])

    return run


def toxicity_column(model: ToxicityModel, text: Column) -> Column:
    """The document score of :func:`score_toxicity` as a column, to filter rows in place."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(model.sentence_scores(text)) for text in utf8(texts)], pa.float64())

    return score(text)


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score, worst_score, worst_sentence)`` per row.

    ``score`` is the noisy-or of the sentence scores, from 0 to 1. A text that is null,
    empty or free of marker words gets the background score and no sentence. Repeated
    rows get equal results. Other columns are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            scores, worst = [], []
            for text in utf8(rows.column(1)):
                sentences = model.sentence_scores(text)
                scores.append(model.score(sentences))
                worst.append(max(sentences, key=lambda found: found[1], default=(None, None)))
            columns = [
                rows.column(0),
                pa.array(scores, pa.float64()),
                pa.array([chance for _, chance in worst], pa.float64()),
                pa.array([sentence and sentence.decode() for sentence, _ in worst], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "score", "worst_score", "worst_sentence"])

    kind = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, score double, worst_score double, worst_sentence string"
    return df.select(id_col, text_col).mapInArrow(score, schema)
