"""Token ids of whole texts, with a memory of words for vocabularies that end words.

Such a tokenizer drops white space and encodes every word alone, so the ids of
a text are those of its words in a row.  Words are found and looked up by a
64-bit hash, all words of many texts at once in numpy arrays; new ones are
encoded together.  Where the tokenizer allows, case is ignored and the signs
after a word are a word of their own, so that there are fewer to learn.  Other tokenizers encode each text directly.  Either way the
ids are the tokenizer's own.
"""

from __future__ import annotations

import json
import os
import re
import string

import numpy as np
import pyarrow as pa

from benchscope.llm.words import LOWER, span_hashes, utf8, word_spans

WORD_VOCABULARY = "word_bpe_49k.json"

# Latin letters: lower-casing them needs no context, and the tokenizer doesn't part them.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_IS_LETTER = np.isin(np.arange(256), [*map(ord, string.ascii_letters)])
_IS_SIGN = np.isin(np.arange(256), [*map(ord, string.punctuation)])


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word vocabulary in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class Encoder:
    """Encodes texts with the tokenizer file at ``path``.

    Remembers a word in each of ``2 ** slot_bits`` places, the latest of those
    that fall into it, and forgets all when they fill ``most_ids`` ids.
    """

    def __init__(self, path: str, slot_bits: int = 20, most_ids: int = 1 << 22):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self._ends = np.zeros(self.vocabulary, dtype=bool)
        if suffix:
            for token, number in self.tokenizer.get_vocab().items():
                self._ends[number] = token.endswith(suffix)
        same = lambda text, *words: np.array_equal(self._direct([text])[0], np.concatenate(self._direct([*words])))
        self._by_word = bool(suffix) and same("a \t b\n\x0b\f\rb", "a", "b", "b")
        self._ignores_case = same(string.ascii_uppercase, string.ascii_lowercase)
        self._parts_signs = all(same("a" + signs, "a", signs) for signs in [*string.punctuation, string.punctuation])
        self._shift, self._most_ids = np.uint64(64 - slot_bits), most_ids
        if self._by_word:
            self._forget()

    def _forget(self) -> None:
        slots = 1 << 64 - int(self._shift)
        self._hashes = np.zeros(slots, np.uint64)
        self._places, self._sizes = np.zeros(slots, np.int32), np.zeros(slots, np.int32)
        # Ids of all remembered words in a row; the first one is free for the id that ends a text.
        self._ids, self._used = np.zeros(1 << 12, self.dtype), 1

    def _direct(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(one.ids, self.dtype) for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and where each begins (one more entry: the end).

        A null text is an empty one.
        """
        if not self._by_word:
            end = np.array([end_id], self.dtype)
            found = [part for ids in self._direct([text or "" for text in texts.to_pylist()]) for part in (ids, end)]
            sizes = np.array([len(part) for part in found], np.int64).reshape(-1, 2).sum(axis=1)
            return np.concatenate([np.empty(0, self.dtype), *found]), np.concatenate([[0], np.cumsum(sizes)])
        raw, bounds = utf8(texts)
        raw, starts, ends, firsts = self._words(raw, bounds)
        hashes = span_hashes(raw, starts, ends)
        slots = hashes >> self._shift
        places, sizes = self._places[slots], self._sizes[slots]
        new = np.flatnonzero((self._hashes[slots] != hashes) | (sizes == 0))
        if len(new):
            _, first, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            data = raw.tobytes()
            words = [data[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            learned = self._learn(words)
            places[new], sizes[new] = (one[inverse] for one in learned)
            self._hashes[slots[first]], self._places[slots[first]], self._sizes[slots[first]] = hashes[first], *learned
        places, sizes = np.insert(places, firsts[1:], 0), np.insert(sizes, firsts[1:], 1)
        stops = np.cumsum(sizes, dtype=np.int64)
        ids = self._ids[np.repeat(places - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)]
        last = stops[firsts[1:] + np.arange(len(texts))]
        ids[last - 1] = end_id
        if self._used > self._most_ids:
            self._forget()
        return ids, np.concatenate([[0], last])

    def _words(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bytes to look words up by, the words' spans, and each text's first word (one more entry: their number)."""
        starts, ends, firsts = word_spans(raw, bounds)
        # Words with special tokens, <|...|>, are left as they are.
        special = np.flatnonzero((raw[:-1] == ord("<")) & (raw[1:] == ord("|")))
        special = np.unique(np.searchsorted(starts, special, side="right") - 1)
        if self._ignores_case:
            folded = LOWER[raw]
            for word in special.tolist():
                folded[starts[word]:ends[word]] = raw[starts[word]:ends[word]]
            raw = folded
        if self._parts_signs and len(starts):
            last = np.maximum.accumulate(np.where(_IS_SIGN[raw], 0, np.arange(len(raw), dtype=np.int32)))[ends - 1]
            signed = (last >= starts) & (last < ends - 1) & _IS_LETTER[raw[last]]
            signed[special] = False
            signed = np.flatnonzero(signed)
            signs = last[signed] + 1
            starts, ends = np.insert(starts, signed + 1, signs), np.insert(ends, signed, signs)
            firsts = np.searchsorted(starts, bounds)
        return raw, starts, ends, firsts

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode different ``words``; where their ids lie among those remembered, and how many each has."""
        plain = np.array([_PLAIN_WORD.fullmatch(word) is not None for word in words])
        sizes, found = np.zeros(len(words), np.int64), []
        if plain.any():
            together = [word for word, is_plain in zip(words, plain) if is_plain]
            ids = self._direct([" ".join(together)])[0]
            sizes[plain] = np.diff(np.flatnonzero(self._ends[ids]), prepend=-1)
            found.append(ids)
        odd = self._direct([word for word, is_plain in zip(words, plain) if not is_plain])
        sizes[~plain] = [len(ids) for ids in odd]
        ids = np.concatenate(found + odd)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        places = np.empty(len(words), np.int64)
        places[order] = self._used + np.cumsum(sizes[order]) - sizes[order]
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:self._used + len(ids)] = ids
        self._used += len(ids)
        return places, sizes


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of this process for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
