"""Log probability of documents under a byte model: prediction by partial matching (PPM).

The model is a trie of contexts of up to ``ORDER`` bytes with the counts of the
bytes that followed.  A byte not seen after its context costs an escape to the
next shorter one, where the bytes of the longer context are excluded.  Counts
come from all training texts, and every branch counts, however rare.

The trie grows with the corpus, so it stays a partitioned table.  The score of a
byte depends only on the ``ORDER`` bytes before it: what has more than a fixed
share of all bytes (a bounded number) is looked up in memory, everything else goes to
its part of the trie and is scored there.  A part holds all contexts that end
in the same ``SHARED_ORDER + 1`` bytes; shorter contexts are sent to every task.

A unigram word model serves as a yardstick, with frequent words in memory and
the others joined in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.llm.words import LOWER, mix, slices, utf8, word_hashes
from benchscope.session import materialise

ORDER = 6
SHARED_ORDER = 2
GRAM_SHARE = 2.0 ** -22
WORD_SHARE = 2.0 ** -18

# Keys counted before a task hands them on
HELD_KEYS = 1_500_000
# Bytes with their context in one part of the trie, about
PART_GRAMS = 250_000
# Bytes scored together, so that memory does not grow with the number of texts
ASKED_AT_ONCE = 500_000
END = np.uint64(0xE0D)

U8 = np.uint64(8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``ORDER`` bytes before it (0 before the text) as one number, and the texts' starts."""
    raw, bounds = utf8(texts)
    count = len(bounds) - 1
    place = np.arange(len(raw)) + np.repeat(ORDER * np.arange(1, count + 1), np.diff(bounds))
    padded = np.zeros(len(raw) + ORDER * (count + 1), np.uint64)
    padded[place] = LOWER[raw]
    codes = padded.copy()
    for back in range(1, ORDER + 1):
        codes[back:] |= padded[:-back] << np.uint64(8 * back)
    return codes[place], bounds


class Tally:
    """Sums counts by key, and gives them up when it holds many."""

    def __init__(self, kind: int):
        self.kind, self.keys, self.counts, self.held = kind, [], [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.held += len(keys)
        if self.held > 2 * HELD_KEYS:
            self._merge()
            if self.held > HELD_KEYS:
                yield from self.rest()

    def _merge(self) -> None:
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        self.keys, self.counts = [], []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        self.keys, self.counts, self.held = [keys[firsts]], [np.add.reduceat(counts, firsts)], len(firsts)

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.keys:
            self._merge()
            for first in range(0, self.held, 100_000):
                keys = self.keys[0][first:first + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(keys), self.kind, np.int32)), pa.array(keys),
                    pa.array(self.counts[0][first:first + 100_000])], names=["kind", "key", "n"])
        self.keys, self.counts, self.held = [], [], 0


def count_corpus(documents: DataFrame) -> DataFrame:
    """Stored counts ``(kind, key, n)`` of words (kind 0) and of bytes with their context (kind 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bytes_ = Tally(0), Tally(1)
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = rows.column("text")
                yield from words.add(np.concatenate((word_hashes(texts)[0], np.full(len(texts), END))))
                yield from bytes_.add(grams(texts)[0])
        yield from words.rest()
        yield from bytes_.rest()

    return materialise(documents.select("text").mapInArrow(run, "kind int, key bigint, n bigint")
                       .groupBy("kind", "key").agg(F.sum("n").alias("n")))


class Table:
    """Finds many 64-bit keys at once: an open hash table in two arrays."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(2 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.rows = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        self.mask, self.probes = np.int64(size - 1), 0
        waiting, slots = np.arange(len(keys)), self._slots(keys)
        while len(waiting):
            free = self.rows[slots] < 0
            self.rows[slots[free]] = waiting[free]  # of several for one slot the last stays
            self.keys[slots[free]] = keys[waiting[free]]
            left = self.rows[slots] != waiting
            waiting, slots = waiting[left], (slots[left] + 1) & self.mask
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        slots = self._slots(keys)
        rows = self.rows[slots]
        open_ = np.flatnonzero((rows >= 0) & (self.keys[slots] != keys))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & self.mask
            rows[open_] = self.rows[slots[open_]]
            open_ = open_[(rows[open_] >= 0) & (self.keys[slots[open_]] != keys[open_])]
        rows[open_] = -1
        return rows


def _log(x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log10(x)


class ByteTrie:
    """Contexts of each length with their escape costs, prepared for scoring whole arrays."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, most: int = ORDER, shorter: ByteTrie | None = None):
        """Contexts of up to ``most`` bytes, from counts of bytes with that many before them.

        The levels of ``shorter`` are taken over, so ``keys`` may be a part of
        the corpus that is complete for the longer contexts.
        """
        self.levels = list(shorter.levels) if shorter else []
        branches = []
        for order in range(most, len(self.levels) - 1, -1):
            keys, same = np.unique(keys & np.uint64((1 << (8 * (order + 1))) - 1), return_inverse=True)
            counts = np.bincount(same, counts, len(keys))
            branches.append((order, keys, counts))
        for order, keys, counts in reversed(branches):
            contexts, node = np.unique(keys >> U8, return_inverse=True)
            distinct, total = np.bincount(node, minlength=len(contexts)), np.bincount(node, counts, len(contexts))
            level = {"branch": Table(keys), "node": Table(contexts), "count": _log(counts), "distinct": distinct,
                     "total": total, "counts": counts, "escape": _log(distinct / (total + distinct)),
                     "direct": _log(counts) - _log(total + distinct)[node]}
            if order and len(keys):
                # the same byte after the context without its first byte, and what is left there for others
                below, mask = self.levels[-1], np.uint64((1 << (8 * order)) - 1)
                under = below["node"].find(contexts & (mask >> U8))
                taken = np.bincount(node, below["counts"][below["branch"].find(keys & mask)])
                others = below["distinct"][under] - distinct
                left = below["total"][under] - taken + others
                level["all_below"] = _log(left)
                level["escape_below"] = np.where(left > 0, _log(others / np.maximum(left, 1)), 0)
            self.levels.append(level)
        self.unseen = -np.log10(max(256 - len(self.levels[0]["counts"]), 1))

    def score(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of every byte after its context."""
        result = np.zeros(len(codes))
        place, above = np.arange(len(codes)), np.full(len(codes), -1, np.int32)
        for order in range(len(self.levels) - 1, -1, -1):
            level = self.levels[order]
            keys = codes[place] & np.uint64((1 << (8 * (order + 1))) - 1)
            row = level["branch"].find(keys)
            seen, fresh = row >= 0, above < 0
            if len(level["direct"]):
                result[place] += np.where(seen & fresh, level["direct"][row], 0)
            if not fresh.all():
                longer = self.levels[order + 1]
                late = ~fresh
                result[place[late]] += np.where(seen[late], level["count"][row[late]] - longer["all_below"][above[late]],
                                                longer["escape_below"][above[late]])
            lost = ~seen
            node = level["node"].find(keys[lost] >> U8)
            begin = fresh[lost] & (node >= 0)
            result[place[lost][begin]] += level["escape"][node[begin]]
            place, above = place[lost], node
        result[place] += self.unseen
        return result


def build_trie(counts: DataFrame, most: int = ORDER) -> ByteTrie:
    """Trie of all contexts of up to ``most`` bytes, in memory."""
    last_bytes = F.col("key").bitwiseAND(F.lit((1 << (8 * (most + 1))) - 1))
    found = counts.where("kind = 1").groupBy(last_bytes.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    return ByteTrie(found["key"].to_numpy().view(np.uint64), found["n"].to_numpy().astype(float), most)


def frequent_grams(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Bytes with their whole context that occur more than ``least`` times, and their log10 probabilities."""
    grams_ = counts.where("kind = 1").select("key", "n", F.shiftright("key", 8).alias("context"))
    frequent = grams_.where(F.col("n") > least)
    totals = (grams_.join(F.broadcast(frequent.select("context").distinct()), "context", "left_semi")
              .groupBy("context").agg((F.sum("n") + F.count("*")).alias("all")))
    found = frequent.join(totals, "context").select("key", "n", "all").toArrow()
    return found["key"].to_numpy().view(np.uint64), np.log10(found["n"].to_numpy() / found["all"].to_numpy())


PARCEL = "part bigint, asked boolean, keys binary, numbers binary"


def _parcels(parts: int, asked: bool, keys: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    """One row for each part of the trie with all that goes there: bytes with their context, and their counts or rows."""
    ending = (keys >> U8) & np.uint64((1 << (8 * (SHARED_ORDER + 1))) - 1)
    part = (mix(ending) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    present, firsts = np.unique(part[order], return_index=True)
    cuts = [*firsts.tolist(), len(part)]
    packed = ([one[order[first:last]].tobytes() for first, last in zip(cuts[:-1], cuts[1:])] for one in (keys, numbers))
    return pa.RecordBatch.from_arrays([pa.array(present, pa.int64()), pa.array([asked] * len(present), pa.bool_()),
                                       *(pa.array(one, pa.binary()) for one in packed)],
                                      names=[field.split()[0] for field in PARCEL.split(", ")])


def answers(batches: Iterator[pa.RecordBatch], shorter: ByteTrie) -> Iterator[pa.RecordBatch]:
    """Summed log10 probabilities by row, from parcels ordered by part, counts before questions.

    Only one part of the trie and ``ASKED_AT_ONCE`` questions are held, however
    often the bytes of a part are asked for.
    """
    part, counts, trie = None, [], None
    for batch in batches:
        parts, asked = (np.asarray(batch.column(name).to_numpy(zero_copy_only=False)) for name in ("part", "asked"))
        cuts = np.flatnonzero((parts[1:] != parts[:-1]) | (asked[1:] != asked[:-1])) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(parts)]):
            if parts[first] != part:
                part, counts, trie = parts[first], [], None
            keys, numbers = (b"".join(batch.column(name).slice(first, last - first).to_pylist()) for name in ("keys", "numbers"))
            keys, numbers = np.frombuffer(keys, np.uint64), np.frombuffer(numbers, np.int64)
            if not asked[first]:
                counts.append((keys, numbers))
                continue
            if trie is None:
                known = [np.concatenate(one) for one in zip(*counts)] or [np.empty(0, np.uint64), np.empty(0)]
                trie, counts = ByteTrie(known[0], known[1].astype(float), shorter=shorter), []
            for begin in range(0, len(keys), ASKED_AT_ONCE):
                rows, place = np.unique(numbers[begin:begin + ASKED_AT_ONCE], return_inverse=True)
                scores = np.bincount(place, trie.score(keys[begin:begin + ASKED_AT_ONCE]))
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(scores)], names=["row", "score"])


def score_in_parts(asked: DataFrame, counts: DataFrame, shorter: ByteTrie) -> DataFrame:
    """``row`` and ``rest_score``: summed log10 probabilities of the bytes in ``asked(row, grams)``, seen in training or not.

    ``shorter`` is the trie of contexts up to ``SHARED_ORDER``.
    """
    known = counts.where("kind = 1").select("key", "n")
    parts = 1 + known.count() // PART_GRAMS
    shared = asked.sparkSession.sparkContext.broadcast([shorter])

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = (np.asarray(batch.column(name)) for name in ("key", "n"))
            yield _parcels(parts, False, keys.view(np.uint64), n)

    def send_questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams_ = batch.column("grams")
            keys = np.asarray(grams_.flatten()).view(np.uint64)
            rows = np.repeat(np.asarray(batch.column("row")), np.asarray(grams_.value_lengths()))
            yield _parcels(parts, True, keys, rows)

    return (known.mapInArrow(send_counts, PARCEL).union(asked.mapInArrow(send_questions, PARCEL))
            .repartition("part").sortWithinPartitions("part", "asked")
            .mapInArrow(lambda batches: answers(batches, shared.value[0]), "row bigint, score double")
            .groupBy("row").agg(F.sum("score").alias("rest_score")))


def is_held_out(doc_id: Column) -> Column:
    """One document in ten, by the checksum of its id; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def score_documents(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Score every row of ``documents(doc_id, text)`` by the counts of ``count_corpus``.

    ``score`` is the byte model's log10 probability of the text, ``base_score``
    the word model's of its words and one end; A-Z are lower-cased for both.
    ``n_known`` counts the tokens that training has.  A null text is an empty
    one; repeated rows are scored each.
    """
    words = counts.where("kind = 0").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.where(F.col("n") > total * WORD_SHARE).toArrow()
    known = frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    spark = documents.sparkSession
    shorter = build_trie(counts, SHARED_ORDER)
    keys, byte_logs = frequent_grams(counts, shorter.levels[0]["total"].sum() * GRAM_SHARE)
    shared = spark.sparkContext.broadcast((Table(known[0]), np.log10(known[1] + 0.1), Table(keys), byte_logs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, logs, gram_table, gram_logs = shared.value
        row = TaskContext.get().partitionId() << 40
        logs, gram_logs = np.append(logs, 0.0), np.append(gram_logs, 0.0)  # for what is not in the tables
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = rows.column("text")
                hashes, firsts = word_hashes(texts)
                # every text ends with the end token
                hashes = np.insert(hashes, firsts[1:], END)
                firsts = firsts + np.arange(len(firsts))
                places = table.find(hashes)
                missing = places < 0
                codes, bounds = grams(texts)
                gram_places = gram_table.find(codes)
                rare = gram_places < 0
                sums = lambda values, cuts: np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=float)))[cuts])
                left, rest = (np.concatenate(([0], np.cumsum(x)))[cuts] for x, cuts in ((missing, firsts), (rare, bounds)))
                lists = lambda values, cuts: pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(len(texts))), rows.column("doc_id"), pa.array(np.diff(firsts)),
                    pa.array(np.diff(firsts) - np.diff(left)), pa.array(sums(logs[places], firsts)),
                    pa.array(sums(gram_logs[gram_places], bounds)), lists(hashes[missing], left), lists(codes[rare], rest)],
                    names=["row", "doc_id", "n_tokens", "frequent", "frequent_logs", "frequent_score", "others", "grams"])
                row += len(texts)

    scored = materialise(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "row bigint, doc_id bigint, n_tokens bigint, frequent bigint, frequent_logs double, "
             "frequent_score double, others array<bigint>, grams array<bigint>"), compression="zstd")
    # stored one after the other, so that their shuffle files never lie side by side
    rare = materialise(
        scored.select("row", F.explode("others").alias("key")).join(words, "key", "left").groupBy("row")
        .agg(F.count("n").alias("rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare_logs")))
    rest = materialise(score_in_parts(scored.select("row", "grams"), counts, shorter))
    each = float(np.log10(total + 0.1 * (distinct + 1)))
    return scored.join(rare, "row", "left").join(rest, "row", "left").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("frequent") + F.coalesce("rare", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(each)).alias("base_score"),
        (F.col("frequent_score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"))


def scored_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents by a model of nine in ten of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(documents, count_corpus(documents.where(~is_held_out(F.col("doc_id")))))
