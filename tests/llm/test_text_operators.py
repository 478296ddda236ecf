"""Text operators against plain Python on small tables, with null, empty, repeated and very long rows."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from benchscope.llm import (
    byte_model, near_duplicates, packing, personal_data, phrase_index, quality_grades, shard_balance, token_files,
)
from benchscope.llm.encoding import Encoder, word_vocabulary
from benchscope.session import new_work_dir

SCHEMA = "doc_id bigint, text string, spans string, row int, n bigint"  # the last three clash with inner names
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, count: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "né", "Su", "ka."], 3)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 60)
    return {1: base, 2: base, 3: base.replace(" ", "\n", 5), 4: base + " more", 5: "", 6: None, 7: " \t\n",
            8: prose(2, 20_000), 9: "one", 10: "ONE", 11: prose(3, 60), 12: "ÉÉ x<|endoftext|>y, z...", 13: prose(3, 55)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return word_vocabulary()


def plain_ids(tokenizer, text, end):
    from tokenizers import Tokenizer
    return [*Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64).astype(np.uint32)
    assert len(token_files.pack(ids, bits)) == 1024 * bits // 8
    assert (token_files.unpack(token_files.pack(ids, bits), bits)[:1000] == ids).all()


@pytest.mark.parametrize("slot_bits,most_ids", [(20, 1 << 22), (2, 1 << 22), (20, 1)])
def test_remembered_words_give_the_tokenizers_ids(tokenizer, texts, slot_bits, most_ids):
    model = Encoder(tokenizer, slot_bits, most_ids)
    odd = [*texts.values(), "It's THE end,. á e ́  x y ΟΔΟΣ, İx 12,5 a,b. ,", "ΟΔΟΣ. ΟΔΟΣ.a aΣ. A.Σ dogs' 'tis it'S. (so), ...",
           "<|ENDOFTEXT|> <|endoftext|>. a<|endoftext|>, <|startoftext|>", "\u00a0wide\u2003space.\x1cx", "x" * 3000 + "! " + "y" * 65,
           "Same8byt Same8byte same8byte. trailing*** *** a***b***", "emoji 🎉🎉. e\u0301t\u00e9. ß. ẞ!", " ", "end "]
    for _ in range(2):
        ids, starts = model.encode(pa.array(odd), 7)
        assert starts[0] == 0 and starts[-1] == len(ids)
        for text, first, last in zip(odd, starts[:-1], starts[1:]):
            assert ids[first:last].tolist() == plain_ids(tokenizer, text, 7)
    assert [part.tolist() for part in model.encode(pa.array([], pa.string()), 7)] == [[], [0]]


def test_token_files_keep_order_and_ids(spark, documents, texts, tokenizer):
    folder = new_work_dir(spark, "test-token-files")
    token_files.write_token_files(documents, folder, tokenizer, end_id=2)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = plain_ids(tokenizer, texts[doc_id], 2)
        assert (rows[doc_id].start, rows[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_nothing(spark, nothing, tokenizer):
    folder = new_work_dir(spark, "test-token-files")
    token_files.write_token_files(nothing, folder, tokenizer, end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_packed_sequences_hold_every_id_once(documents, texts, tokenizer, nothing):
    pieces = packing.pack_sequences(documents, tokenizer, end_id=1, length=64).collect()
    found, places = defaultdict(list), defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(found[piece.doc_id])
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        places[piece.sequence_id] += range(piece.offset, piece.offset + piece.length)
    assert found == {i: plain_ids(tokenizer, t, 1) for i, t in texts.items()}
    last = max(places)
    assert sorted(places) == list(range(last + 1))
    assert all(sorted(p) == list(range(64 if k < last else len(p))) for k, p in places.items())
    assert packing.pack_sequences(nothing, tokenizer, end_id=1).count() == 0


def test_packing_cuts_stored_ids_without_python(documents, tokenizer, capsys):
    packing.pack_sequences(documents, tokenizer, end_id=1, length=64).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan or "FileScan parquet" in plan
    assert "Arrow" not in plan and "Python" not in plan


def test_near_duplicates_match_all_pairs(spark, nothing):
    rng = np.random.default_rng(5)
    texts = {0: None, 1: "", 2: "a b", 3: "A b"}
    for family in range(4):  # one large family of near copies, with some at the edge of similarity
        words = prose(10 + family, 80).split()
        for copy in range(60 if family == 0 else 5):
            changed = list(words)
            for place in rng.integers(0, 80, rng.integers(0, 5)):
                changed[place] = f"w{rng.integers(1000)}"
            texts[len(texts)] = " ".join(changed)
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    table = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts.items()], SCHEMA)
    rows = near_duplicates.near_duplicates(table, 4, 80).collect()
    assert {r.doc_id: r.component_id for r in rows} == group
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(table.union(table), 4, 80)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_benchmark_passages_match_a_plain_search(spark, documents, texts, nothing):
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = {i: pattern.findall((t or "").translate(ASCII_LOWER)) for i, t in texts.items()}
    items = {70: " ".join(words[8][100:125]), 8: "one", 9: None, 71: " ".join(words[1][3:14]), 72: "never in there"}
    expected = {}
    for i, found in words.items():
        hit, names = set(), set()
        for item, text in items.items():
            item_words = pattern.findall((text or "").translate(ASCII_LOWER))
            size = min(10, len(item_words))
            for a in range(len(item_words) - size + 1 if size else 0):
                for b in range(len(found) - size + 1):
                    if found[b:b + size] == item_words[a:a + size]:
                        hit |= set(range(b, b + size))
                        names.add(str(item))
        expected[i] = (len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    assert {r[0]: tuple(r)[1:] for r in phrase_index.contamination(documents, table).collect()} == expected
    assert phrase_index.contamination(documents, table.limit(0)).where("contaminated").count() == 0
    assert phrase_index.contamination(nothing, table).count() == 0


def test_terms_near_each_other_are_found_in_any_order(spark):
    table = spark.createDataFrame([(1, "red x x blue"), (2, "blue red"), (3, "red x x x x blue")], "doc_id bigint, text string")
    phrases, _ = phrase_index.phrases_of(spark.createDataFrame([(1, "red blue")], "item_id bigint, text string"))
    index, terms = phrase_index.build_index(table, phrases)
    near = phrase_index.near_matches(index, phrase_index.placed_terms(phrases, index, terms), reach=3)
    assert {r.doc_id for r in near.collect()} == {1, 2}


def test_byte_probabilities_sum_to_one_and_words_match_counts(documents, texts, nothing):
    counts = byte_model.count_corpus(documents)
    trie = byte_model.build_trie(counts)
    for context in (b"\0" * 6, b" tarim", b"qqqqqq", "né né".encode()[-6:]):
        codes = np.array([int.from_bytes(context, "big") << 8 | byte for byte in range(256)], np.uint64)
        assert (10 ** trie.score(codes)).sum() == pytest.approx(1)
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(ASCII_LOWER)), None] for i, t in texts.items()}
    total = sum(map(len, tokens.values()))
    for row in byte_model.score_documents(documents, counts).collect():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens[row.doc_id]),) * 2 + (total,)
    unknown = byte_model.score_documents(documents, byte_model.count_corpus(nothing)).where("doc_id = 9").first()
    assert unknown.score == pytest.approx(-3 * np.log10(256)) and unknown.n_known == 0


def test_rare_contexts_count_in_byte_scores(spark, monkeypatch):
    # A rare text among so many others that its bytes are a tiny share of all
    rare = "zq xv wj"
    table = spark.range(40_000).selectExpr("id as doc_id", f"if(id = 7, '{rare}', repeat('ta ri mo ', 8)) as text")
    counts = byte_model.count_corpus(table)
    whole = byte_model.build_trie(counts)
    asked = spark.createDataFrame([(1, rare), (2, "ta ri mo zq xv"), (3, "unseen ta")], "doc_id bigint, text string")
    expected = {r.doc_id: whole.score(byte_model.grams(pa.array([r.text]))[0]).sum() for r in asked.collect()}
    # every byte after the second is certain but for the escape: one of two
    assert expected[1] > 8 * np.log10(0.5) - 7
    for share in (byte_model.GRAM_SHARE, 0.05, 2.0):
        monkeypatch.setattr(byte_model, "GRAM_SHARE", share)
        monkeypatch.setattr(byte_model, "PART_GRAMS", 10)
        found = {r.doc_id: r.score for r in byte_model.score_documents(asked, counts).collect()}
        assert found == pytest.approx(expected)


def test_often_asked_bytes_are_scored_a_few_at_a_time(monkeypatch):
    # Made-up texts whose bytes all meet in one part of the trie
    codes = byte_model.grams(pa.array(["ta ri mo " * 50]))[0]
    known, n = np.unique(codes, return_counts=True)
    shorter = byte_model.ByteTrie(known, n.astype(float), byte_model.SHARED_ORDER)
    whole, held, score = byte_model.ByteTrie(known, n.astype(float)), [], byte_model.ByteTrie.score
    expected = whole.score(codes).sum()
    monkeypatch.setattr(byte_model, "ASKED_AT_ONCE", 100)
    monkeypatch.setattr(byte_model.ByteTrie, "score", lambda trie, asked: held.append(len(asked)) or score(trie, asked))
    parcels = [byte_model._parcels(1, False, known[::2], n[::2]), byte_model._parcels(1, False, known[1::2], n[1::2]),
               *(byte_model._parcels(1, True, codes, np.full(len(codes), row)) for row in (7, 8))]
    found = {7: 0.0, 8: 0.0}
    for batch in byte_model.answers(iter(parcels), shorter):
        for row in batch.to_pylist():
            found[row["row"]] += row["score"]
    assert found == pytest.approx({7: expected, 8: expected}) and max(held) == 100


def test_patterns_and_random_field_find_personal_data(spark, nothing, monkeypatch):
    # Made-up contacts and numbers
    card, lines = "4337166598464399", []
    for i in range(60):
        lines.append((i, f"ta ri a{i}@mail.example.com mo, +1 (988) 555-{1000 + i} né {card} ka 10.0.{i}.1.", "x", 1, 2))
    table = spark.createDataFrame(lines, SCHEMA)
    field = personal_data.fit_field(table)
    text = f"é 12 {card} or b@example.org; 300.1.1.1"
    spans = personal_data.all_spans(text, field)
    assert (text.index(card), 2, text.index(card) + 16, False) in spans
    assert [s for s in spans if s[3]] == [(text.index("b@"), 0, text.index(";"), True)]
    masked = personal_data.mask_documents(table.withColumnRenamed("n", "n_chars"), field).orderBy("doc_id").first()
    assert masked.text == "ta ri <email> mo, <phone> né <card> ka <ip>." and masked.n_chars == len(masked.text)
    assert masked.spans == "x"
    assert personal_data.find_personal_data(nothing, personal_data.fit_field(nothing)).count() == 0
    assert personal_data.mask_documents(nothing, field).count() == 0
    # A text may be one endless word, or hold nothing but numbers
    assert personal_data.pattern_spans("a" * 10**6 + "@b " + "7" * 10**6) == []
    numbers = f"{card} 12 10.0.0.1 " * 3000
    found = personal_data.all_spans(numbers, field)
    monkeypatch.setattr(personal_data, "BLOCK_WORDS", 10**6)
    assert found == personal_data.all_spans(numbers, field) and len(found) >= 3000


def test_random_field_finds_numbers_in_many_groups(spark):
    # Made-up phone and card numbers
    pairs = lambda i: " ".join(f"{(i * k) % 90 + 10}" for k in (7, 11, 13, 17))
    rows = [(i, f"ta ri +33 6 {pairs(i)} mo né {i} ka", "x", 1, 2) for i in range(60)]
    cards = [card for card in map(str, range(4337166598464399, 4337166598464399 + 60_000, 97)) if personal_data.passes_luhn(card)]
    rows += [(100 + i, f"ri {' '.join(re.findall('..', card))} mo", "x", 1, 2) for i, card in enumerate(cards)]
    field = personal_data.fit_field(spark.createDataFrame(rows, SCHEMA))
    for number, kind, after in (("+33 6 12 34 56 78", "phone", " 75011 Paris"), ("43 37 16 65 98 46 43 99", "card", " 20301 mo")):
        text = f"ta {number}{after}"
        assert personal_data.pattern_spans(text) == []
        assert personal_data.masked(text, personal_data.all_spans(text, field)) == f"ta <{kind}>{after}"


def test_patterns_match_leftmost_without_overlap():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = np.random.default_rng(5)
    for kind, signs in (("email", list("ab@@.._- é")), ("ip", list("12...0 a"))):
        for _ in range(3000):
            text = "".join(rng.choice(signs, 30))
            assert list(personal_data.matches(kind, text)) == [m.span() for m in re.finditer(plain[kind], text)]


def test_grades_of_held_out_texts(spark, nothing):
    # Made-up insult and junk
    rows = [(i, {0: "$$ %% " * 30, 1: f"{prose(i, 40)} oaf {prose(i + 1, 9)}", 2: prose(i, 50)}[i % 3], "x", 1, 2) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, None, "x", 1, 2)], SCHEMA)
    ratings = table.where("doc_id < 200").selectExpr("doc_id", "doc_id % 3 as grade")
    graded = quality_grades.grade_documents(table, quality_grades.fit_grades(table, ratings, 3))
    held = [r for r in graded.where("doc_id >= 200").collect()]
    assert sum((r.top_grade >= 0.5) == (r.doc_id % 3 == 2 and r.doc_id < 900) for r in held) >= 0.95 * len(held)
    unrated = quality_grades.grade_documents(table, quality_grades.fit_grades(table, ratings.limit(0), 3))
    assert unrated.where("top_grade = 1").count() >= 200
    assert quality_grades.grade_documents(nothing, quality_grades.fit_grades(nothing, ratings, 3)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(documents, texts, nothing):
    rows = shard_balance.balance_shards(documents.union(documents), 3).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        shards[texts[row.doc_id] or ""].add(row.shard)
        assert row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())
    assert shard_balance.balance_shards(nothing, 3).count() == 0
    sizes = np.random.default_rng(0).integers(1, 10_000, 500).tolist()
    totals = np.bincount([one[0] for one in shard_balance.difference([[s] for s in sizes], 8)], sizes)
    assert totals.max() - totals.min() <= 5
