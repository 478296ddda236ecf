"""Expected quality grade of documents, by ordinal regression on graded examples.

Every text gets one score from hashed words and stems, and from its mix of letters, signs
and spaces.  All grades share these weights; ordered thresholds on the score
part them: P(grade <= k) = sigmoid(threshold_k - score).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.llm.graph import small_or_not
from benchscope.llm.words import slices, utf8, word_hashes
from benchscope.session import materialise

# Grades of labelled documents
JUNK, TOXIC, CLEAN = 0, 1, 2

# At most so many labelled rows are fitted on; all rows are graded.
MOST_EXAMPLES = 8_000

WORD_BUCKETS = 1 << 20
# Words also count by their first bytes, for inflected and compound forms
STEMS = (4, 5, 6)
# Texts in which more of the words repeat the one before get bucket 0 as well
REPEATED_SHARE = 0.1
LEAST_TEXTS = 3
# With one degree of freedom, chance gives this likelihood ratio once in 10,000 words.
TELLING = 15.1
# What one text with the word must tell about its grade, in nats
TELLING_EACH = 0.5
WORD_PENALTY, PAIR_PENALTY = 2e-5, 2e-4
_NOT_IN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Byte classes: every ASCII sign alone; digits, small, capital and other letters together
_CLASSES = np.arange(256)
_CLASSES[[b for b in range(128) if chr(b).isdigit()]] = 1
_CLASSES[[b for b in range(128) if chr(b).islower()]] = 2
_CLASSES[[b for b in range(128) if chr(b).isupper()]] = 3
_CLASSES[128:] = 4
_CLASSES = np.unique(_CLASSES, return_inverse=True)[1]
N_CLASSES = int(_CLASSES.max()) + 1
_PAIR_SCALE = 20.0
# Short texts are mixed with so many bytes of the usual mix
USUAL_BYTES = 100


@dataclass
class GradeModel:
    words: np.ndarray
    pairs: np.ndarray
    usual_pairs: np.ndarray
    thresholds: np.ndarray


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of the words and stems of each text, and where each text begins among them."""
    hashes, firsts = word_hashes(texts, _NOT_IN_WORDS, STEMS)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    buckets = owner * WORD_BUCKETS + (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64)
    again = owner[1:][(hashes[0, 1:] == hashes[0, :-1]) & (owner[1:] == owner[:-1])]
    stuck = np.flatnonzero(np.bincount(again, minlength=len(texts)) > REPEATED_SHARE * np.diff(firsts))
    distinct = np.unique(np.concatenate((buckets.ravel(), stuck * WORD_BUCKETS)))
    return distinct % WORD_BUCKETS, np.searchsorted(distinct, np.arange(len(texts) + 1) * WORD_BUCKETS)


def byte_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Class pair at every byte (with the one before), and where each text begins."""
    raw, bounds = utf8(texts)
    classes = _CLASSES[raw]
    pairs = classes * N_CLASSES
    pairs[1:] += classes[:-1]
    return pairs, bounds


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=float)))[bounds])


def scores(model: GradeModel, texts: pa.Array) -> np.ndarray:
    """Score of each text; minus infinity without any word."""
    buckets, firsts = word_features(texts)
    pairs, bounds = byte_pairs(texts)
    usual = float(model.pairs @ model.usual_pairs)
    mixed = (_sums(model.pairs[pairs], bounds) + USUAL_BYTES * usual) / (np.diff(bounds) + USUAL_BYTES)
    total = _sums(model.words[buckets], firsts) + _PAIR_SCALE * mixed
    return np.where(np.diff(firsts) > 0, total, -np.inf)


def telling_words(buckets: list[np.ndarray], grades: np.ndarray, levels: int) -> np.ndarray:
    """Buckets whose texts have clearly other grades than the rest, by a likelihood-ratio test.

    Most words are rare and say nothing; with weights, they would only learn
    the examples by heart.
    """
    seen = np.zeros((levels, WORD_BUCKETS), np.int32)
    for one, grade in zip(buckets, grades):
        seen[grade, one] += 1
    texts = seen.sum(axis=0)
    ratio = np.zeros(WORD_BUCKETS)
    for count, share in zip(seen, np.bincount(grades, minlength=levels) / len(grades)):
        at = np.flatnonzero(count)
        ratio[at] += 2 * count[at] * np.log(count[at] / (share * texts[at]))
    return np.flatnonzero((ratio >= TELLING) & (ratio >= 2 * TELLING_EACH * texts) & (texts >= LEAST_TEXTS))


def mixed_shares(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class pairs that several texts have, their smoothed share in each text, and the usual share of all pairs."""
    usual, texts = np.zeros(N_CLASSES ** 2), np.zeros(N_CLASSES ** 2, np.int64)
    lengths = np.array([times.sum() for _, times in pairs])
    for (places, times), length in zip(pairs, lengths):
        usual[places] += times / max(length, 1) / len(pairs)
        texts[places] += 1
    common = np.flatnonzero(texts >= LEAST_TEXTS)
    column = np.full(N_CLASSES ** 2, -1)
    column[common] = np.arange(len(common))
    shares = np.tile((USUAL_BYTES * usual[common]).astype(np.float32), (len(pairs), 1))
    for row, (places, times) in enumerate(pairs):
        known = column[places] >= 0
        shares[row, column[places[known]]] += times[known]
    shares *= (_PAIR_SCALE / (lengths + USUAL_BYTES)).astype(np.float32)[:, None]
    return common, shares, usual


def fit(buckets: list[np.ndarray], pairs: list[np.ndarray], grades: np.ndarray, levels: int,
        steps: int = 400, rate: float = 0.1) -> GradeModel:
    """Maximum likelihood with a quadratic penalty, by Adam over all examples."""
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    used = telling_words(buckets, grades, levels)
    buckets = [np.searchsorted(used, one[np.isin(one, used)]) for one in buckets]
    flat, counts = np.concatenate(buckets), np.array([len(one) for one in buckets])
    bounds = np.concatenate(([0], np.cumsum(counts)))
    common_pairs, pair_shares, usual = mixed_shares(pairs)
    n, n_pairs = len(grades), len(common_pairs)
    # words, class pairs, first threshold, logarithms of the steps to the next ones
    weights = np.zeros(len(used) + n_pairs + levels - 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    below, above = np.maximum(grades - 1, 0), np.minimum(grades, levels - 2)
    for step in range(1, steps + 1):
        words, mix, cuts = np.split(weights, [len(used), len(used) + n_pairs])
        thresholds = np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))
        score = _sums(words[flat], bounds) + pair_shares @ mix.astype(np.float32)
        high = np.where(grades < levels - 1, sigmoid(thresholds[above] - score), 1.0)
        low = np.where(grades > 0, sigmoid(thresholds[below] - score), 0.0)
        chance = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / chance / n, low * (1 - low) / chance / n
        by_score = d_high - d_low
        by_cut = (np.bincount(below, d_low * (grades > 0), levels - 1)
                  - np.bincount(above, d_high * (grades < levels - 1), levels - 1))
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate((
            np.bincount(flat, np.repeat(by_score, counts), len(used)) + WORD_PENALTY * words,
            by_score.astype(np.float32) @ pair_shares + PAIR_PENALTY * mix, later[:1], later[1:] * np.exp(cuts[1:])))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    words, mix, cuts = np.split(weights, [len(used), len(used) + n_pairs])
    all_words, all_pairs = np.zeros(WORD_BUCKETS, np.float32), np.zeros(N_CLASSES ** 2, np.float32)
    all_words[used], all_pairs[common_pairs] = words, mix
    return GradeModel(all_words, all_pairs, usual, np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:])))))


def fit_grades(documents: DataFrame, ratings: DataFrame, levels: int, most_rows: int = MOST_EXAMPLES) -> GradeModel:
    """Fit on ``ratings(doc_id, grade)`` of at most ``most_rows`` documents, chosen by a hash of the id.

    Rows with a null id or grade are left out.  Without any rating, all texts
    with words get the top grade.
    """
    chosen = materialise(ratings.where("doc_id is not null and grade is not null")
                         .groupBy("doc_id").agg(F.min("grade").cast("bigint").alias("grade"))
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                buckets, firsts = word_features(rows.column("text"))
                pairs, bounds = byte_pairs(rows.column("text"))
                counts = [np.bincount(pairs[a:b], minlength=N_CLASSES ** 2) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([
                    rows.column("grade"),
                    pa.array([buckets[a:b].astype(np.int32).tobytes() for a, b in zip(firsts[:-1], firsts[1:])], pa.binary()),
                    pa.array([_nonzero(one) for one in counts], pa.binary())], names=["grade", "buckets", "pairs"])

    examples = (documents.select("doc_id", "text").join(small_or_not(chosen), "doc_id").select("grade", "text")
                .mapInArrow(features, "grade bigint, buckets binary, pairs binary").collect())
    if not examples:
        return GradeModel(np.zeros(WORD_BUCKETS, np.float32), *np.zeros((2, N_CLASSES ** 2), np.float32),
                          np.full(levels - 1, -np.inf))
    return fit([np.frombuffer(example.buckets, np.int32) for example in examples],
               [np.frombuffer(example.pairs, "<i4").reshape(2, -1) for example in examples],
               np.array([example.grade for example in examples]), levels)


def _nonzero(counts: np.ndarray) -> bytes:
    places = np.flatnonzero(counts)
    return np.array([places, counts[places]], "<i4").tobytes()


def grade_documents(documents: DataFrame, model: GradeModel) -> DataFrame:
    """Add ``expected_grade`` and ``top_grade`` (the chance of the highest grade) to every row.

    Null texts and texts without words have grade 0 for certain.
    """
    columns = [name for name in documents.columns if name not in ("expected_grade", "top_grade")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                score = scores(model, rows.column("text"))
                with np.errstate(over="ignore", invalid="ignore"):
                    beyond = np.where(np.isfinite(score)[:, None],
                                      1 / (1 + np.exp(model.thresholds - score[:, None])), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(name) for name in columns), pa.array(beyond.sum(axis=1)), pa.array(beyond[:, -1])],
                    names=[*columns, "expected_grade", "top_grade"])

    kept = documents.select(*columns)
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema)
    return kept.mapInArrow(run, f"{fields}, expected_grade double, top_grade double")


def label_grades(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``grade`` of ``labels(doc_id, quality, toxic)``: junk, toxic or clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, JUNK).when(F.col("toxic") == 1, TOXIC)
                         .when(F.col("quality") == 1, CLEAN).alias("grade"))


def keep_top_grade(documents: DataFrame, labels: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """``documents`` that are at least so likely of the top grade, by a model of ``labels``."""
    model = fit_grades(documents, label_grades(labels), levels=3)
    return grade_documents(documents, model).where(F.col("top_grade") >= least_chance).select(*documents.columns)


def graded_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely clean than not."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_grades(documents, label_grades(labels), levels=3)
    return grade_documents(documents.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", "top_grade", (F.col("top_grade") >= 0.5).alias("selected"))
