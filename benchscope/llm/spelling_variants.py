"""Groups of spelling variants: rare words that are one edit away from a frequent one.

Words are compared in blocks.  One edit changes the letter counts of a word by
at most a squared distance of two, and NumPy gets the distances between all
words of two blocks from one matrix product.  Only the pairs that pass are
compared letter by letter.

A block holds words with equal counts of some letter classes, and so of one
length.  One edit adds a letter to a class, takes one, or moves one between two
classes: a block only meets those of the same or the next length that differ
from it in this way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchscope.llm.words import slices
from benchscope.session import materialise

LATIN_WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
FORM_RATIO = 10

BLOCK_WORDS = 2048
MOST_VISITORS = 8192
HELD_WORDS = 200_000
# Letters are counted by the lowest bits of their code point, classes by those of that number:
# letters that share a column or a class only let more pairs through.
COLUMNS = 32
CLASSES = 6


def lower_ascii(text: str) -> str:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    return text.encode().lower().decode()


def count_words(documents: DataFrame, pattern: str = LATIN_WORD, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words of whole texts, A-Z lower-cased, that are long and frequent enough.

    Null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, found = re.compile(pattern), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    found.update(one for one in word.findall(lower_ascii(text or "")) if len(one) >= least_letters)
                if len(found) > HELD_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return (documents.select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def letters(words: np.ndarray, width: int) -> np.ndarray:
    """Code points of each word, filled up with zeros."""
    return words.astype(f"<U{width}").view(np.uint32).reshape(len(words), width)


def letter_counts(points: np.ndarray, columns: int = COLUMNS) -> np.ndarray:
    """How often each word has a letter of each column."""
    rows, places = np.nonzero(points)
    cells = rows * columns + points[rows, places] % columns
    return np.bincount(cells, minlength=len(points) * columns).reshape(len(points), columns)


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each row of ``words`` is one replaced or one missing letter away from that of ``others``.

    Both hold code points; the words of ``others`` fill their rows, those of
    ``words`` may leave the last place empty.
    """
    equal = words == others
    one_replaced = (words[:, -1] != 0) & (np.count_nonzero(equal, axis=1) == equal.shape[1] - 1)
    ahead = np.cumprod(equal[:, :-1], axis=1).sum(axis=1)
    behind = np.cumprod((words[:, :-1] == others[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return one_replaced | (words[:, -1] == 0) & (ahead + behind >= equal.shape[1] - 1)


def near_words(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` and ``others`` of all pairs that are one edit apart.

    The words of ``others`` have one length, those of ``words`` the same or one less.
    """
    width = len(others[0])
    points, other_points = letters(words, width), letters(others, width)
    counts, other_counts = (letter_counts(one).astype(np.float32) for one in (points, other_points))
    # |a|^2 + |b|^2 - 2ab as one product of rows with two more columns; exact, since all numbers are small and whole.
    ones = lambda counts: np.ones((len(counts), 1), np.float32)
    squares = lambda counts: np.square(counts).sum(axis=1, keepdims=True)
    distances = (np.hstack([-2 * counts, squares(counts), ones(counts)])
                 @ np.hstack([other_counts, ones(other_counts), squares(other_counts)]).T)
    a, b = np.divmod(np.flatnonzero(distances.ravel() <= 2), len(others))
    near = one_edit_apart(points[a], other_points[b])
    return a[near], b[near]


def word_blocks(words: DataFrame) -> DataFrame:
    """The stored ``words(word, n)`` in blocks of equal ``classes``, numbered by ``block``, of up to ``BLOCK_WORDS``."""
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = np.array(batch.column("word").to_pylist())
                points = letters(words, words.dtype.itemsize // 4)
                folded = np.where(points, points % COLUMNS % CLASSES + 1, 0)
                classes = letter_counts(folded, CLASSES).astype(np.int32)
                bounds = np.arange(0, classes.size + 1, CLASSES, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), pa.array(classes.ravel())),
                                                  *batch.columns], names=["classes", "word", "n"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = np.asarray(batch.column("classes").flatten()).reshape(-1, CLASSES)
            cuts = np.flatnonzero(np.any(classes[1:] != classes[:-1], axis=1)) + 1
            edges = [0, *cuts.tolist(), batch.num_rows] if batch.num_rows else []
            for start, stop in zip(edges[:-1], edges[1:]):
                for first in range(start, stop, BLOCK_WORDS):
                    rows = batch.slice(first, min(BLOCK_WORDS, stop - first))
                    bounds = pa.array([0, rows.num_rows], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("classes").slice(0, 1), pa.ListArray.from_arrays(bounds, rows.column("word")),
                         pa.ListArray.from_arrays(bounds, rows.column("n"))], names=["classes", "words", "counts"])

    stored = materialise(words.select("word", "n").mapInArrow(classify, "classes array<int>, word string, n bigint"))
    # The word spreads classes with very many words over several tasks.
    blocks = (stored.repartitionByRange("classes", "word").sortWithinPartitions("classes", "word")
              .mapInArrow(gather, "classes array<int>, words array<string>, counts array<bigint>"))
    return materialise(blocks.withColumn("block", F.monotonically_increasing_id()))


def _neighbours(classes: str) -> str:
    """The class counts that one edit can turn ``classes`` into, each pair of blocks from one side only."""
    steps = [[int(place == at) for place in range(CLASSES)] for at in range(CLASSES)]
    steps += [[int(place == more) - int(place == less) for place in range(CLASSES)]
              for more in range(CLASSES) for less in range(more)]
    steps.append([0] * CLASSES)
    changes = ", ".join(f"array({', '.join(map(str, step))})" for step in steps)
    return f"transform(array({changes}), step -> zip_with({classes}, step, (a, b) -> a + b))"


def _best(words: np.ndarray, others: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """For each of ``words``, how many of ``others`` it is paired with and the most frequent of them."""
    order = np.lexsort((np.unique(others, return_inverse=True)[1], -counts, np.unique(words, return_inverse=True)[1]))
    words, others, counts = words[order], others[order], counts[order]
    firsts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    return pa.RecordBatch.from_arrays(
        [pa.array(words[firsts].tolist(), pa.string()), pa.array(np.diff(np.append(firsts, len(words)))),
         pa.array(-counts[firsts]), pa.array(others[firsts].tolist(), pa.string())], names=["word", "n_near", "less", "near"])


def near_counts(blocks: DataFrame) -> DataFrame:
    """For every word with near words: how many (``n_near``) and the most frequent one (``best``: ``-n``, ``word``).

    Every block travels to those it meets.  A block also meets itself, and
    comes first there, so that its words are at hand for the others.
    """
    homes = blocks.select("classes", F.col("block").alias("home"))
    visits = blocks.select(F.explode(F.expr(_neighbours("classes"))).alias("classes"),
                           F.col("classes").alias("own"), F.col("block").alias("visitor"))
    pairs = homes.join(visits, "classes").where("own != classes or visitor <= home").select("home", "visitor")
    meetings = (pairs.join(blocks.select(F.col("block").alias("visitor"), "words", "counts"), "visitor")
                .repartition("home").sortWithinPartitions("home", F.col("visitor") != F.col("home"))
                .select("home", "words", "counts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, words, sizes = None, None, None
        for batch in batches:
            homes, ends = np.asarray(batch.column("home")), np.cumsum(np.asarray(batch.column("words").value_lengths()))
            visitors = np.array(batch.column("words").flatten().to_pylist())
            visitor_sizes = np.asarray(batch.column("counts").flatten())
            found, row = [], 0
            while row < batch.num_rows:
                first = ends[row - 1] if row else 0
                itself = homes[row] != home
                if itself:
                    home, words, sizes = homes[row], visitors[first:ends[row]], visitor_sizes[first:ends[row]]
                # The following blocks that visit the same one, as many as fit in a product of bounded size.
                stop = np.searchsorted(ends, first + MOST_VISITORS, side="right")
                stop = max(row + 1, min(stop, np.searchsorted(homes[row:], home, side="right") + row))
                a, b = near_words(visitors[first:ends[stop - 1]], words)
                if itself:
                    once = (a >= ends[row] - first) | (a < b)
                    a, b = a[once], b[once]
                found.append((visitors[first + a], visitor_sizes[first + a], words[b], sizes[b]))
                row = stop
            left, left_sizes, right, right_sizes = (np.concatenate(one) for one in zip(*found)) if found else [np.empty(0)] * 4
            if len(left):
                yield _best(np.concatenate([left, right]), np.concatenate([right, left]), np.concatenate([right_sizes, left_sizes]))

    return (meetings.mapInArrow(compare, "word string, n_near bigint, less bigint, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for ``forms(word, form)``: follow forms until a word has none.

    Every turn doubles the steps taken.  A form is always more frequent than
    its word, so there are no circles.
    """
    reached = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialise(reached.join(onward, "root", "left"))
        reached = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return reached


def spelling_variants(documents: DataFrame, pattern: str = LATIN_WORD, least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word of ``documents(text)`` with the spelling it is a variant of.

    ``n`` counts the word, ``n_near`` the words one inserted, deleted or
    replaced letter away.  The most frequent of those (ties: the first in
    code-point order) is the word's ``form`` if it occurs at least ``ratio`` times as
    often; ``form_n`` is its count.  ``root`` follows forms to the last, or is the
    word itself.  Repeated rows count each; null texts have no words.
    """
    words = materialise(count_words(documents, pattern, least_letters, least_count))
    near = near_counts(word_blocks(words))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = materialise(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
