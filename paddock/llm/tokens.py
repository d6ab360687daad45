"""Exact byte-level BPE over whole texts with a bounded cache of words.

A byte-level tokenizer first cuts a text into pieces and never joins characters
across them.  White space after a visible character always starts a new piece,
so a text can be cut there and its words encoded one by one with the same ids
as the whole text.  Real corpora repeat their words, so most lookups hit.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Sequence

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
TEXTS_AT_ONCE = 250  # bounds the words held in memory

# Unicode white space as tokenizers see it, then the text up to the next white space.
_SPACE = "\t-\r \x85\xa0  -     　"
# Byte-level vocabularies write the bytes that have no visible Latin-1 character as code points from 256 on, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_NAMES = {b: 256 + i for i, b in enumerate(_HIDDEN) if b != 10}
SPACE = chr(BYTE_NAMES[32])
LETTERS_END = "\u0250"  # end of the Latin letters, on which all Unicode versions agree
_RUNS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer definition, read once by the caller and sent to the tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts to little-endian 32-bit values: ids, or (start, end) character spans."""

    def __init__(self, definition: str, spans: bool = False, capacity: int = 400_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.spans = spans
        self.width = 8 if spans else 4
        self.capacity = capacity
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        # Letters after a space are one piece, which the model takes as it is once its bytes are spelled out.
        self.pieces = Tokenizer.from_str(definition)
        self.pieces.pre_tokenizer = None
        names = self.pieces.get_vocab()
        self.opens = np.zeros(max(names.values()) + 1, dtype=bool)
        self.opens[[i for name, i in names.items() if name.startswith(SPACE)]] = True
        self.sizes = np.zeros(len(self.opens), dtype=np.int64)
        self.sizes[list(names.values())] = [len(name) for name in names]

    def _values(self, encoding) -> bytes:
        return np.array(encoding.offsets if self.spans else encoding.ids, dtype="<i4").tobytes()

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """Values of new words of letters only, each after one space; for spans the letters must be ASCII."""
        spelled = "\n".join(words).encode().decode("latin-1").translate(BYTE_NAMES)
        ids = np.array(self.pieces.encode_batch_fast([[SPACE + w for w in spelled.split("\n")]], is_pretokenized=True, add_special_tokens=False)[0].ids, dtype="<i4")
        starts = np.flatnonzero(self.opens[ids])
        if self.spans:
            ends = np.cumsum(self.sizes[ids])
            ends -= np.repeat((ends - self.sizes[ids])[starts], np.diff(np.append(starts, len(ids))))
            ids = np.column_stack([ends - self.sizes[ids], ends]).astype("<i4")
        starts *= self.width
        values = ids.tobytes()
        return {w: values[a:b] for w, a, b in zip(words, starts.tolist(), [*starts[1:].tolist(), len(values)], strict=True)}

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words in one call; each stands on a line of its own."""
        lines = [w if w[0] == "\n" else "\n " + w for w in words]
        encode = self.tokenizer.encode_batch if self.spans else self.tokenizer.encode_batch_fast
        encoding = encode(["".join(lines)], add_special_tokens=False)[0]
        values = self._values(encoding)
        ids = np.array(encoding.ids, dtype=np.int64)
        starts = np.flatnonzero(ids == self.newline).tolist()
        ends = [*starts[1:], len(ids)]
        at, found = 0, {}
        for word, line, a, b in zip(words, lines, starts, ends, strict=True):
            first = a if word[0] == "\n" else a + 1
            piece = values[first * self.width:b * self.width]
            if self.spans:
                # Relative to the white space that the word follows.
                piece = (np.frombuffer(piece, dtype="<i4") - at - (word[0] != "\n")).astype("<i4").tobytes()
            found[word] = piece
            at += len(line)
        return found

    def _by_runs(self, text: str) -> bytes:
        """Any white space: cut before each run of it."""
        out, at = [], 0
        for run in _RUNS.findall(text):
            piece = self.runs.get(run)
            if piece is None:
                if len(self.runs) >= self.capacity // 4:
                    self.runs.clear()
                piece = self.runs[run] = self._values(self.tokenizer.encode(run, add_special_tokens=False))
            if self.spans:
                piece = (np.frombuffer(piece, dtype="<i4") + at).astype("<i4").tobytes()
                at += len(run)
            out.append(piece)
        return b"".join(out)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """One value string for each text; null counts as empty."""
        return [x for at in range(0, len(texts), TEXTS_AT_ONCE) for x in self._encode_some(texts[at:at + TEXTS_AT_ONCE])]

    def _encode_some(self, texts: Sequence[str | None]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        plain, new = [], set()
        for k, text in enumerate(texts):
            if text:
                # A line's first word keeps its newline; every other word had one space before it.
                words = ("\n" + text).replace("\n", " \n").split(" ")[1:]
                found = list(map(self.words.get, words))
                missing = [i for i, x in enumerate(found) if x is None]
                new.update([words[i] for i in missing])
                plain.append((k, words, found, missing))
        odd = {w for w in new if not w or w[-1].isspace() or w[w[0] == "\n"].isspace()}
        new_values = self._learn(new - odd)
        for k, words, found, missing in plain:
            if odd and not odd.isdisjoint([words[i] for i in missing]):
                out[k] = self._by_runs(texts[k])
                continue
            for i in missing:
                found[i] = new_values[words[i]]
            out[k] = self._placed(words, found) if self.spans else b"".join(found)[4:]
        return out

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """Values of new words, kept for later texts while there is room.

        Punctuation after a letter or digit is a piece of its own, so ``word,``
        needs no encoding beside ``word``.
        """
        cut = {}
        if not self.spans:
            for word in new:
                core = word.rstrip(string.punctuation)
                if len(core) < len(word) and core and core[-1].isalnum():
                    cut[word] = core
        wanted = (new - cut.keys()) | {c for c in cut.values() if c not in self.words}
        letters = [w for w in wanted if w.isalpha() and (w.isascii() or not self.spans and max(w) < LETTERS_END)]
        found = self._encode_letters(letters) if letters else {}
        if others := list(wanted.difference(letters)):
            found |= self._encode(others)
        for word, core in cut.items():
            tail = word[len(core):]
            if tail not in self.tails:
                self.tails[tail] = self._values(self.tokenizer.encode(tail, add_special_tokens=False))
            found[word] = (found[core] if core in found else self.words[core]) + self.tails[tail]
        # Frequent words come early; once the cache is full, later ones are not kept.
        if len(self.words) < self.capacity:
            self.words.update(found)
        return found

    def _placed(self, words: list[str], found: list[bytes]) -> bytes:
        """Spans of a text from the spans of its words; the newline put before it is taken off."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + np.array([w[0] != "\n" for w in words])
        starts = np.cumsum(lengths) - lengths - 1
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 8
        spans = np.frombuffer(b"".join(found), dtype="<i4").reshape(-1, 2) + np.repeat(starts, counts)[:, None]
        return spans[1:].astype("<i4").tobytes()


_ENCODERS: dict[tuple[int, bool], WordEncoder] = {}


def encoder(definition: str, spans: bool = False) -> WordEncoder:
    """The encoder of this Python worker; later tasks of the worker reuse its cache."""
    key = (zlib.crc32(definition.encode()), spans)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition, spans)
    return _ENCODERS[key]
