"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  A number beside them, or an odd sign, can hide one: the pattern takes
both, its check fails, and nothing is found.  The random field scores whole
candidate spans of a few words (their shape, digits, checksums and the word
before) and chooses boundaries and kinds together, by dynamic programming over
spans of bounded length.  It learns from what the patterns find in a sample.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),  # the name before it is found backwards
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NAME_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HINT = re.compile("[0-9@]")
_SPACE = re.compile(r"\s|$")
_REPEATED = re.compile(r"(.)\1+")
_SHAPES = {**{ord(c): "9" for c in "0123456789"}, **{ord(c): "a" for c in map(chr, range(128)) if c.isalpha()}}

# Documents that the random field is fitted on, at most about so many
SAMPLE_ROWS = 10_000
# The longest number has 19 digits, which may stand one by one
MOST_WORDS = 19
BUCKETS = 1 << 12
# Words of a run whose candidate spans are held at once
BLOCK_WORDS = 4096

SPANS = "array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>"


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def holds(kind: str, found: str) -> bool:
    """Whether a match of the kind's pattern passes its check."""
    digits = "".join(c for c in found if "0" <= c <= "9") if kind != "email" else ""
    return {"email": lambda: True,
            "ip": lambda: all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches without overlap, in linear time even where a text is one endless word."""
    past = 0
    for match in PATTERNS[kind].finditer(text):
        start = match.start()
        while kind == "email" and start > past and text[start - 1] in _NAME_SIGNS:
            start -= 1
        if kind != "email" or start < match.start():
            yield start, match.end()
            past = match.end()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all matches that pass, in order."""
    if not _HINT.search(text):
        return []
    found = []
    for number, kind in enumerate(KINDS):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        found += [(start, number, stop) for start, stop in matches(kind, text) if holds(kind, text[start:stop])]
    return sorted(found)


def runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an @, as spans without closing punctuation."""
    run: list[tuple[int, int]] = []
    past = -2
    hint = _HINT.search(text)
    while hint:
        start = hint.start()
        while start > past + 1 and start > 0 and not text[start - 1].isspace():
            start -= 1
        stop = _SPACE.search(text, hint.end()).start()
        if run and start > past + 1:
            yield run
            run = []
        run.append((start, max(start + len(text[start:stop].rstrip(".,;:!?")), start + 1)))
        past = stop
        hint = _HINT.search(text, stop)
    if run:
        yield run


def span_features(text: str, start: int, stop: int, words: int) -> list[int]:
    span = text[start:min(stop, start + 80)]
    digits = "".join(c for c in span if "0" <= c <= "9")
    before = text[max(0, start - 20):start].lower().split()[-1:]
    shape = _REPEATED.sub(r"\1", span.translate(_SHAPES))
    facts = (f"shape {shape}", f"digits {len(digits)}", f"words {words} {'@' in span} {span[:1] == '+'}",
             f"luhn {14 <= len(digits) <= 19 and passes_luhn(digits)} {shape}",
             f"bytes {shape == '9.9.9.9' and holds('ip', span)}", f"before {before}")
    return [zlib.crc32(fact.encode("utf-8", "surrogatepass")) % BUCKETS for fact in facts]


class SpanField:
    """Weights of span features by kind and of kinds in a row; kind 0 is a single word of no interest."""

    def __init__(self) -> None:
        self.weights = np.zeros((BUCKETS, len(KINDS) + 1))
        self.moves = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def features(self, text: str, run: list[tuple[int, int]], done: int = 0,
                 upto: int | None = None) -> dict[tuple[int, int], list[int]]:
        """Features of the spans that end after word ``done`` and by word ``upto``."""
        return {(a, b): span_features(text, run[a][0], run[b - 1][1], b - a)
                for b in range(done + 1, min(len(run), upto or len(run)) + 1) for a in range(max(0, b - MOST_WORDS), b)}

    def span_scores(self, features: dict) -> dict[tuple[int, int], np.ndarray]:
        found = dict(zip(features, self.weights[np.array(list(features.values()))].sum(axis=1)))
        for (a, b), score in found.items():
            if b - a > 1:
                score[0] = -np.inf
        return found

    def best(self, text: str, run: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The likeliest cut of a run into spans ``(first word, last word + 1, kind)`` of some kind."""
        n = len(run)
        value = np.full((n + 1, len(KINDS) + 1), -np.inf)
        value[0, 0] = 0
        back = np.zeros((*value.shape, 2), np.int64)
        for b in range(1, n + 1):
            if b % BLOCK_WORDS == 1:
                scores = self.span_scores(self.features(text, run, b - 1, b - 1 + BLOCK_WORDS))
            for a in range(max(0, b - MOST_WORDS), b):
                path = value[a][:, None] + self.moves
                total = path.max(axis=0) + scores[a, b]
                for kind in np.flatnonzero(total > value[b]):
                    value[b, kind], back[b, kind] = total[kind], (a, path[:, kind].argmax())
        found, b, kind = [], n, int(value[n].argmax())
        while b:
            a, earlier = map(int, back[b, kind])
            if kind:
                found.append((a, b, kind))
            b, kind = a, earlier
        return found[::-1]

    def learn(self, features: dict, n: int, truth: list[tuple[int, int, int]], rate: float) -> None:
        """One step up the likelihood of a run whose spans are known."""
        scores, k = self.span_scores(features), len(KINDS) + 1
        log_sum = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        ahead, behind = np.full((n + 1, k), -np.inf), np.full((n + 1, k), -np.inf)
        ahead[0, 0], behind[n] = 0, 0
        for b in range(1, n + 1):
            ahead[b] = log_sum([log_sum(ahead[a][:, None] + self.moves, 0) + scores[a, b]
                                for a in range(max(0, b - MOST_WORDS), b)], 0)
        for a in range(n - 1, -1, -1):
            behind[a] = log_sum([log_sum(self.moves + scores[a, b] + behind[b], 1)
                                 for b in range(a + 1, min(a + MOST_WORDS, n) + 1)], 0)
        total, earlier, moves = log_sum(ahead[n], 0), 0, np.zeros_like(self.moves)
        known = {(a, b): kind for a, b, kind in truth}
        for (a, b), places in features.items():
            chance = np.exp(ahead[a][:, None] + self.moves + scores[a, b] + behind[b] - total)
            step = -chance.sum(axis=0)
            moves -= chance
            if (a, b) in known:
                step[known[a, b]] += 1
            np.add.at(self.weights, places, rate * step)
        for _, _, kind in truth:
            moves[earlier, kind] += 1
            earlier = kind
        self.moves += rate * moves


def known_spans(run: list[tuple[int, int]], spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]] | None:
    """Cut of a run by pattern matches, or None where one begins or ends inside a word or two overlap."""
    starts, stops = {a: i for i, (a, _) in enumerate(run)}, {b: i + 1 for i, (_, b) in enumerate(run)}
    truth, at = [], 0
    for start, kind, stop in spans:
        if stop <= run[0][0] or start >= run[-1][1]:
            continue
        a, b = starts.get(start), stops.get(stop)
        if a is None or b is None or a < at or b - a > MOST_WORDS:
            return None
        truth += [(i, i + 1, 0) for i in range(at, a)] + [(a, b, kind + 1)]
        at = b
    return truth + [(i, i + 1, 0) for i in range(at, len(run))]


def fit_field(documents: DataFrame, most_rows: int = SAMPLE_ROWS, turns: int = 12) -> SpanField:
    """Fit on the words around pattern matches in about ``most_rows`` rows, chosen by a hash of the id."""
    share = max(1, documents.count() // most_rows)
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).where(F.col("text").rlike("[0-9@]"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [text[max(0, run[0][0] - 20):run[-1][1] + 2] for text in batch.column("text").to_pylist()
                   for run in runs(text) if run[-1][1] - run[0][0] <= 200]
            yield pa.RecordBatch.from_arrays([pa.array(cut, pa.string())], names=["context"])

    found = sample.select("text").mapInArrow(contexts, "context string").distinct().orderBy(
        F.xxhash64("context"), "context").limit(most_rows // 4).collect()
    field, lessons = SpanField(), []
    for row in found:
        for run in runs(row.context):
            if (truth := known_spans(run, pattern_spans(row.context))) is not None:
                lessons.append((field.features(row.context, run), len(run), truth))
    for turn in range(turns):
        for features, n, truth in lessons:
            field.learn(features, n, truth, rate=0.5 / (1 + turn))
    return field


def all_spans(text: str, field: SpanField) -> list[tuple[int, int, int, bool]]:
    """Pattern matches, and the random field's spans that touch none of them: ``(start, kind, end, by pattern)``."""
    base = pattern_spans(text)
    found = [(*span, True) for span in base]
    starts, ends = [start for start, _, _ in base], [0, *accumulate((stop for _, _, stop in base), max)]
    for run in runs(text):
        for a, b, kind in field.best(text, run):
            start, stop = run[a][0], run[b - 1][1]
            if ends[bisect_left(starts, stop)] <= start:
                found.append((start, kind - 1, stop, False))
    return sorted(found)


def find_personal_data(documents: DataFrame, field: SpanField) -> DataFrame:
    """Add ``spans`` to every row: kind, start and end in code points, in order.

    Null and empty texts have none; repeated rows are searched each.
    """
    columns = [name for name in documents.columns if name != "spans"]
    kind_of = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                spans = [[{"kind": KINDS[kind], "start": start, "end": stop, "by_pattern": base}
                          for start, kind, stop, base in all_spans(text or "", field)]
                         for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in columns),
                                                  pa.array(spans, pa.list_(kind_of))], names=[*columns, "spans"])

    kept = documents.select(*columns)
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema)
    return kept.mapInArrow(run, f"{fields}, spans {SPANS}")


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    pieces, at = [], 0
    for start, kind, stop, _ in spans:
        if start >= at:
            pieces += [text[at:start], f"<{KINDS[kind]}>"]
            at = stop
    return "".join([*pieces, text[at:]])


def mask_documents(documents: DataFrame, field: SpanField) -> DataFrame:
    """``documents`` with all personal data replaced by its kind; ``n_chars`` follows a changed text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                columns = dict(zip(rows.schema.names, rows.columns))
                old = columns["text"].to_pylist()
                new = [text and masked(text, all_spans(text, field)) for text in old]
                columns["text"] = pa.array(new, columns["text"].type)
                if "n_chars" in columns:
                    columns["n_chars"] = pa.array([n if a == b else len(b) for a, b, n in zip(
                        old, new, columns["n_chars"].to_pylist())], columns["n_chars"].type)
                yield pa.RecordBatch.from_pydict(columns)

    return documents.mapInArrow(run, documents.schema)


def personal_data_in_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern matches, and all spans."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, fit_field(documents)).withColumn("base", F.filter("spans", lambda s: s["by_pattern"]))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
