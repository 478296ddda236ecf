"""Groups of nearly equal documents, found through shared MinHash coordinates.

1. Each document's set of word shingles gives a signature of MinHash values.
   Documents with equal sets form one class at once.
2. Classes are posted under each (coordinate, value).  Two sets of the wanted
   similarity agree on at least ``MATCHES`` of ``COORDINATES`` values, so a
   class leaves out its ``MATCHES - 1`` longest lists and still meets every
   partner in one of the rest.  A class with fewer shared values has no partner.
3. Agreeing values are counted on the signatures; what passes is confirmed on
   the full sets.

Large groups need no pairs among all members: each member is first tried
against the leader of its longest list, which connects most of them.  Then the
members of each list that are still in different components are compared, so
no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.llm.graph import connected_components, small_or_not
from benchscope.llm.words import mix, shingle_set, slices, word_hashes
from benchscope.session import materialise

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

# Two sets with similarity 0.8 agree on 38 of 48 values on average; fewer than
# 25 agree about once in 300,000 such pairs.
COORDINATES = 48
MATCHES = 25

# Turns in which documents only try leaders; then the members of a list that are
# compared at once, and the shingles on either side of a tile.
LEADER_TURNS = 2
BLOCK_ROWS = 1024
TILE_SHINGLES = 1 << 19

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _SEEDS[:COORDINATES, None], _SEEDS[COORDINATES:, None] | np.uint64(1)
_PLACES = mix(np.arange(COORDINATES, dtype=np.uint64) + np.uint64(1000))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One number per coordinate; equal numbers mean the same smallest shingle there."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for first in range(0, len(shingles), 4096):
        least = np.minimum(least, ((shingles[None, first:first + 4096] ^ _FLIPS) * _FACTORS).min(axis=1))
    return mix(least ^ _PLACES)


def _sets(rows: pa.RecordBatch, words_each: int) -> list[np.ndarray]:
    words, firsts = word_hashes(rows.column("text"))
    return [shingle_set(words[a:b], words_each) for a, b in zip(firsts[:-1], firsts[1:])]


def _longs(values: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.view(np.int64)))


def sign(documents: DataFrame, words_each: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, two checksums of the shingle set, and its ``signature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = _sets(rows, words_each)
                sums = [np.array([int(mix(one ^ salt).sum()) for one in sets], np.uint64).view(np.int64)
                        for salt in _SEEDS[:2]]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(np.array([len(one) for one in sets], np.int64)),
                    *map(pa.array, sums), _longs([signature(one) if len(one) else one for one in sets])],
                    names=["doc_id", "n_shingles", "sum_a", "sum_b", "signature"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, signature array<bigint>")


def full_sets(documents: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """Signature and shingle set of the documents whose ids are in ``wanted(doc_id)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = _sets(rows, words_each)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), _longs([signature(one) for one in sets]), _longs(sets)],
                    names=["doc_id", "signature", "shingles"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .join(small_or_not(wanted), "doc_id", "left_semi")
            .mapInArrow(run, "doc_id bigint, signature array<bigint>, shingles array<bigint>"))


def rare_postings(signed: DataFrame) -> DataFrame:
    """Postings ``(key, doc_id, kept)`` in which every pair with enough equal values meets.

    ``kept`` has a bit for each coordinate under which the document is posted.
    """
    postings = signed.select("doc_id", F.posexplode("signature").alias("place", "key"))
    shared = postings.groupBy("key").count().where("count > 1")
    lists = F.sort_array(F.collect_list(F.struct("count", "key", "place")))
    return (postings.join(shared, "key").groupBy("doc_id").agg(lists.alias("lists"))
            .where(F.size("lists") >= MATCHES)
            .select("doc_id", F.expr(f"slice(lists, 1, size(lists) - {MATCHES - 1})").alias("lists"))
            .withColumn("kept", F.expr("aggregate(lists.place, 0L, (bits, place) -> bits | shiftleft(1L, place))"))
            .select("doc_id", "kept", F.explode("lists.key").alias("key")))


def _side(sets: DataFrame, name: str, column: str) -> DataFrame:
    return sets.select(F.col("doc_id").alias(name), F.col(column).alias(f"{column}_{name}"))


def often_equal(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose signatures agree on enough coordinates."""
    return (pairs.join(_side(sets, "a", "signature"), "a").join(_side(sets, "b", "signature"), "b")
            .where(F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES).select("a", "b"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets are similar enough."""
    return (pairs.join(_side(sets, "a", "shingles"), "a").join(_side(sets, "b", "shingles"), "b")
            .withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
            .where(100 * F.col("common") >= percent * (F.size("shingles_a") + F.size("shingles_b") - F.col("common")))
            .select("a", "b"))


def _column(rows: pa.StructArray, name: str) -> np.ndarray:
    return np.asarray(rows.field(name))


def _pairs_of_blocks(left: pa.StructArray, right: pa.StructArray, key: np.uint64, same: bool, percent: int,
                     ) -> tuple[np.ndarray, ...]:
    """Tile, two ids for each pair that collides often enough and first meets under ``key``."""
    facts = [[_column(rows, name) for name in ("doc_id", "component", "n_shingles", "kept")] for rows in (left, right)]
    (ids_a, parts_a, sizes_a, kept_a), (ids_b, parts_b, sizes_b, kept_b) = facts
    values_a, values_b = (np.ascontiguousarray(np.asarray(rows.field("signature").flatten()).view(np.uint64)
                                               .reshape(len(rows), COORDINATES).T) for rows in (left, right))
    equal = np.zeros((len(ids_a), len(ids_b)), np.uint8)
    for one, other in zip(values_a, values_b):
        equal += one[:, None] == other
    a, b = np.nonzero(equal >= MATCHES)
    near = 100 * np.minimum(sizes_a[a], sizes_b[b]) >= percent * np.maximum(sizes_a[a], sizes_b[b])
    near &= parts_a[a] < parts_b[b] if same else parts_a[a] != parts_b[b]
    a, b = a[near], b[near]
    first, found = np.full(len(a), COORDINATES), kept_a[a] & kept_b[b]
    for place in reversed(range(COORDINATES)):
        first[(found >> place & 1).astype(bool) & (values_a[place, a] == values_b[place, b])] = place
    here = (first < COORDINATES) & (values_a[np.minimum(first, COORDINATES - 1), a] == key)
    a, b = a[here], b[here]
    tiles = (np.cumsum(sizes_a) // TILE_SHINGLES)[a] << 32 | (np.cumsum(sizes_b) // TILE_SHINGLES)[b]
    return tiles, ids_a[a], ids_b[b]


def collisions(members: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components in one list that agree on enough coordinates, in tiles.

    ``members`` holds ``key, doc_id, component, n_shingles, kept, signature``;
    ``lists`` gives the length ``n``, the largest component ``main`` and its
    size ``n_main`` for each key.  A list is cut into blocks of bounded size, and
    blocks are compared inside a task, but those of the largest component not
    with each other.  A pair comes from the first list that both are posted in.

    A tile (``key, i, j, tile``) has a row for each of its documents, with the
    ``partners`` to compare it with; its shingle sets fit in a task.
    """
    part = lambda rows: F.pmod(F.xxhash64("doc_id"), F.ceil(rows / F.lit(BLOCK_ROWS)))
    blocks = materialise(
        members.join(lists, "key")
        .withColumn("block", F.when(F.col("component") == F.col("main"), part(F.col("n_main")))
                    .otherwise(-1 - part(F.col("n") - F.col("n_main"))))
        .groupBy("key", "block")
        .agg(F.collect_list(F.struct("doc_id", "component", "n_shingles", "kept", "signature")).alias("members")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.asarray(batch.column(name)) for name in ("key", "i", "j")]
            for row, (key, i, j) in enumerate(zip(*places)):
                tiles, a, b = _pairs_of_blocks(batch.column("left")[row].values, batch.column("right")[row].values,
                                               key.view(np.uint64), i == j, percent)
                if not len(a):
                    continue
                order = np.lexsort((a, tiles))
                tiles, a, b = tiles[order], a[order], b[order]
                starts = np.flatnonzero(np.append(True, (np.diff(tiles) != 0) | (np.diff(a) != 0)))
                others = np.unique(np.stack([tiles, b]), axis=1)
                bounds = np.concatenate([starts, np.full(others.shape[1] + 1, len(b))]).astype(np.int32)
                docs = np.concatenate([np.stack([tiles, a])[:, starts], others], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(docs.shape[1], place)) for place in (key, i, j)), pa.array(docs[0]),
                     pa.array(docs[1]), pa.ListArray.from_arrays(pa.array(bounds), pa.array(b))],
                    names=["key", "i", "j", "tile", "doc_id", "partners"])

    left = blocks.where("block < 0").select("key", F.col("block").alias("i"), F.col("members").alias("left"))
    right = blocks.select("key", F.col("block").alias("j"), F.col("members").alias("right"))
    return left.join(right, "key").where("i <= j").select("key", "i", "j", "left", "right").mapInArrow(
        compare, "key bigint, i bigint, j bigint, tile bigint, doc_id bigint, partners array<bigint>")


def linked_components(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of components with a link between their documents in ``tiles``, by the full ``sets``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("members"):
                docs = row.values
                ids, parts = _column(docs, "doc_id"), _column(docs, "component")
                shingles, partners = docs.field("shingles"), docs.field("partners")
                sizes = np.asarray(shingles.value_lengths())
                ends = np.cumsum(sizes)
                _, codes = np.unique(np.asarray(shingles.flatten()), return_inverse=True)
                marked, order, found = np.zeros(len(codes), bool), np.argsort(ids), set()
                for one in np.flatnonzero(np.asarray(partners.value_lengths())):
                    own = codes[ends[one] - sizes[one]:ends[one]]
                    marked[own] = True
                    common = np.add.reduceat(marked[codes], ends - sizes, dtype=np.int64)
                    marked[own] = False
                    other = order[np.searchsorted(ids, np.asarray(partners[one].values), sorter=order)]
                    union = sizes[one] + sizes[other] - common[other]
                    found.update((parts[one], part) for part in parts[other[100 * common[other] >= percent * union]])
                links = np.array([*found], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return (tiles.join(sets, "doc_id").groupBy("key", "i", "j", "tile")
            .agg(F.collect_list(F.struct("doc_id", "component", "partners", "shingles")).alias("members"))
            .select("members").mapInArrow(run, "a bigint, b bigint"))


def link_lists(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``component`` of all documents in ``postings``, by their confirmed links."""
    labels = materialise(postings.select("doc_id").distinct().withColumn("component", F.col("doc_id")))
    for turn in range(LEADER_TURNS + 1):
        tagged = postings.join(labels, "doc_id")
        lists = materialise(
            tagged.groupBy("key", "component").count().groupBy("key")
            .agg(F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("most"))
            .where("n > most.count")
            .select("key", "n", F.col("most.component").alias("main"), F.col("most.count").alias("n_main")))
        if turn < LEADER_TURNS:
            pairs = often_equal(_leader_pairs(tagged.join(lists.select("key", "n"), "key"), turn), sets)
            ends = [labels.select(F.col("doc_id").alias(x), F.col("component").alias(f"c{x}")) for x in "ab"]
            links = confirmed(pairs, sets, percent).join(ends[0], "a").join(ends[1], "b").select(
                F.col("ca").alias("a"), F.col("cb").alias("b"))
        else:
            facts = sets.select("doc_id", "signature", F.size("shingles").cast("bigint").alias("n_shingles"))
            tiles = materialise(collisions(tagged.join(facts, "doc_id"), lists, percent))
            links = linked_components(tiles, sets.select("doc_id", "shingles").join(labels, "doc_id"), percent)
        merged = connected_components(links)
        labels = materialise(_relabelled(labels, merged))
    return labels


def _leader_pairs(tagged: DataFrame, turn: int) -> DataFrame:
    """Each document with the leader of its longest list, if that is in another component."""
    order = F.col("doc_id") if not turn else F.xxhash64("doc_id", F.lit(turn))
    leaders = tagged.groupBy("key").agg(F.min(F.struct(order.alias("o"), "doc_id", "component")).alias("leader"))
    longest = tagged.groupBy("doc_id", "component").agg(F.max(F.struct("n", "key")).alias("longest")).select(
        F.col("doc_id").alias("a"), "component", F.col("longest.key").alias("key"))
    return longest.join(leaders, "key").where("component != leader.component").select(
        "a", F.col("leader.doc_id").alias("b"))


def _relabelled(labels: DataFrame, merged: DataFrame) -> DataFrame:
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return labels.join(merged, "component", "left").select(
        "doc_id", F.coalesce("joined", "component").alias("component"))


def near_duplicates(documents: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: its group of near duplicates.

    ``component_id`` is the smallest id that can be reached over links between
    documents whose shingle sets have an intersection of at least ``percent``
    of their union; ``kept`` marks the document that bears it.  Null and
    wordless texts link with nothing.  Rows that share an id count as one
    document.  Rows without an id are never linked and always kept.
    """
    signed = materialise(sign(documents, words_each))
    key = ["sum_a", "sum_b", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    members = materialise(signed.drop("signature").join(classes, key, "left"))
    heads = members.where("doc_id = class_id").select("doc_id").distinct()
    postings = materialise(rare_postings(signed.join(heads, "doc_id", "left_semi").dropDuplicates([*key, "doc_id"])))
    sets = materialise(full_sets(documents, materialise(postings.select("doc_id").distinct()), words_each))
    labels = link_lists(postings, sets, percent).withColumnRenamed("doc_id", "class_id")
    component = F.coalesce("component", "class_id", "doc_id")
    return members.join(labels, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, and one of each id that repeats."""
    groups = materialise(near_duplicates(documents, words_each, percent).select("doc_id", "kept"))
    dropped = materialise(groups.where(~F.col("kept")).select("doc_id").distinct())
    repeated = materialise(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = documents.join(small_or_not(dropped), "doc_id", "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(small_or_not(repeated), "doc_id", "left_anti").union(
            kept.join(small_or_not(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(*documents.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all documents by distinct runs of four words, at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words_each=4, percent=80)
