"""Test-set passages in training documents, found with a positional inverted index.

The index stores (term, document, position) for every word of the corpus that
some test item uses; no other word can be part of a match.  It also marks the
end of each document, which gives its number of words.

A passage is searched from its rarest terms.  Their postings, moved back by the
term's offset in the passage, say where the passage would have to begin.  Where
two rare terms agree, the postings of all its terms are intersected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchscope.llm.graph import small_or_not
from benchscope.session import materialise

WINDOW_WORDS = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and all signs outside ASCII, with A-Z lower-cased; null has none."""
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _BETWEEN_WORDS), "")


def phrases_of(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct word sequences ``(phrase, words)`` of the items, and ``(item_id, phrase)``."""
    split = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    sequences = materialise(split.select("words").distinct().withColumn("phrase", F.monotonically_increasing_id()))
    return sequences, materialise(split.join(sequences, "words").select("item_id", "phrase").distinct())


def build_index(documents: DataFrame, phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings ``(term, row, doc_id, position)`` of the words that ``phrases`` use, and ``(word, term)``.

    The term of the empty word stands after the last word of every document.
    ``row`` tells documents with the same id apart.
    """
    used = phrases.select(F.explode("words").alias("word")).union(phrases.sparkSession.createDataFrame([("",)], "word string"))
    terms = materialise(used.distinct().withColumn("term", F.monotonically_increasing_id()))
    numbered = documents.select(  # before the words are spread: each row gets one number
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    spread = numbered.select(
        "row", "doc_id", F.posexplode(F.concat(words(F.col("text")), F.array(F.lit("")))).alias("position", "word"))
    return materialise(spread.join(small_or_not(terms), "word").select("term", "row", "doc_id", "position")), terms


def placed_terms(phrases: DataFrame, index: DataFrame, terms: DataFrame) -> DataFrame:
    """``(phrase, offset, term, n, found)``: the terms of each phrase and how often the corpus has them."""
    found = index.groupBy("term").agg(F.count("*").alias("found"))
    return materialise(
        phrases.select("phrase", F.size("words").alias("n"), F.posexplode("words").alias("offset", "word"))
        .join(terms, "word").join(found, "term", "left")
        .select("phrase", "offset", "term", "n", F.coalesce("found", F.lit(0)).alias("found")))


def exact_matches(index: DataFrame, placed: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where ``window`` words in a row of a phrase (all words of a shorter one) occur.

    Returns ``(phrase, row, doc_id, first, last)``, positions in the document.
    """
    # The two rarest terms of every window; neighbouring windows mostly share them.
    starts = placed.withColumn("start", F.explode(F.expr(
        f"sequence(greatest(0, offset - {window - 1}), greatest(0, least(offset, n - {window})))")))
    rarity = Window.partitionBy("phrase", "start").orderBy("found", "offset")
    possible = F.min("found").over(Window.partitionBy("phrase", "start")) > 0
    anchors = materialise(starts.withColumn("possible", possible).withColumn("rarity", F.row_number().over(rarity))
                          .where("possible and rarity <= 2").select("phrase", "offset", "term", "n").distinct())
    begins = (index.join(small_or_not(anchors), "term")
              .groupBy("phrase", "n", "row", (F.col("position") - F.col("offset")).alias("begin")).count()
              .where("count >= least(2, n)"))
    begins = materialise(begins.select("phrase", "row", "begin"))
    expected = begins.join(placed, "phrase").select(
        "phrase", "n", "offset", "row", "begin", "term", (F.col("begin") + F.col("offset")).alias("position"))
    rows = materialise(begins.select("row").distinct())
    agreed = (index.join(small_or_not(rows), "row", "left_semi")
              .join(expected, ["row", "position", "term"]))
    # Offsets in a row that agree form one run: they keep their distance to their rank.
    along = Window.partitionBy("phrase", "row", "begin").orderBy("offset")
    return (agreed.withColumn("run", F.col("offset") - F.row_number().over(along))
            .groupBy("phrase", "n", "row", "doc_id", "begin", "run")
            .agg(F.min("position").alias("first"), F.max("position").alias("last"))
            .where(f"last - first + 1 >= least({window}, n)")
            .select("phrase", "row", "doc_id", "first", "last"))


def near_matches(index: DataFrame, placed: DataFrame, reach: int) -> DataFrame:
    """Where every term of a phrase occurs at most ``reach`` words from its rarest one, in any order.

    Returns ``(phrase, row, doc_id, position)``, the position of the rarest term.
    """
    terms = placed.groupBy("phrase", "term").agg(F.min("found").alias("found"))
    rarest = terms.groupBy("phrase").agg(F.min(F.struct("found", "term")).alias("rarest"), F.count("*").alias("n_terms"))
    anchors = rarest.where("rarest.found > 0").select("phrase", "n_terms", F.col("rarest.term").alias("term"))
    centres = index.join(anchors, "term").drop("term").withColumn("block", F.explode(F.expr(
        f"sequence((position - {reach}) div {reach + 1} - 1, (position + {reach}) div {reach + 1})")))
    around = index.select("term", "row", F.col("position").alias("other"), F.expr(f"position div {reach + 1}").alias("block"))
    return (centres.join(terms.select("phrase", "term"), "phrase").join(around, ["row", "term", "block"])
            .where(F.abs(F.col("other") - F.col("position")) <= reach)
            .groupBy("phrase", "n_terms", "row", "doc_id", "position").agg(F.count_distinct("term").alias("near"))
            .where("near = n_terms").select("phrase", "row", "doc_id", "position"))


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``documents``: its words, those inside passages of ``items``, and the items found.

    A passage is ``window`` words in a row of an item, or a shorter item as a
    whole.  ``items_sha256`` digests the ids of the items found, sorted as
    strings and joined by commas.  Null or wordless texts and items match
    nothing; repeated rows are judged each.
    """
    phrases, members = phrases_of(items)
    index, terms = build_index(documents, phrases)
    matches = materialise(exact_matches(index, placed_terms(phrases, index, terms), window))
    hit = (matches.select("row", F.explode(F.sequence("first", "last")).alias("position")).distinct()
           .groupBy("row").agg(F.count("*").alias("n_hit")))
    found = (matches.select("row", "phrase").distinct().join(members, "phrase").groupBy("row")
             .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    ends = index.join(F.broadcast(terms.where("word = ''").select("term")), "term").select(
        "row", "doc_id", F.col("position").cast("bigint").alias("n_words"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return ends.join(hit, "row", "left").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(items_found).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items_found).cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that hold a passage of ``items``."""
    found = materialise(contamination(documents, items, window).where("contaminated").select("doc_id").distinct())
    return documents.join(small_or_not(found), "doc_id", "left_anti").select(*documents.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of the benchmark in all documents."""
    return contamination(*(spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark")))
