"""Toxicity scores from a lexicon, tolerant of misspellings and aware of quotation.

The lexicon starts from common insults and learns more from labelled documents:
words that are frequent in toxic texts and all but absent from clean ones.
Whole words count, with their plural or possessive ending, so ``path`` is not
``pathetic``.  Terms stand in a trie.  A word is run through it with an automaton that allows one edit, so
``idoit`` or ``stup1d`` are still found.  A hit counts as quotation if it stands
inside one pair of quotation marks, or is what a naming word such as ``called``
names.  A logistic model turns the weighted hits of the whole text into a score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import logistic

# Common English insults without an everyday sense.
BASE_TERMS = ("disgusting", "dumbass", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "scumbag", "stupid", "worthless")
# Words that name an insult rather than use it.
NAMING = frozenset(("called", "word", "words", "term", "terms", "insult", "slur"))
ADDRESS = frozenset(("you", "you're", "you’re", "your"))
# Things that are thrown away, not people: "trash can", "garbage truck".
WASTE = frozenset(("bag", "bags", "bin", "bins", "can", "cans", "collection", "collector", "collectors", "day", "disposal", "truck", "trucks"))
ENDINGS = ("'s", "’s", "es", "s")
QUOTES = "\"'“”„‘’«»"
EDGES = " \t\r\n.,;:!?()[]{}<>|#%&$*_-+=/\\~^`…" + QUOTES
SAMPLE_PER_CLASS = 2500
FEWEST_LETTERS = 4
FUZZY_LETTERS = 5
WINDOW = 5
NAMED = 3  # words between a naming word and what it names, at most
THRESHOLD = 0.7


@dataclass
class Lexicon:
    """Terms with weights; ``spelled`` may be met with one edit, ``exact`` may not."""

    spelled: dict[str, float]
    exact: dict[str, float] = field(default_factory=dict)
    trie: dict = field(default_factory=dict)
    seen: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term, weight in self.spelled.items():
            node = self.trie
            for c in term:
                node = node.setdefault(c, {})
            node[""] = term, weight
        long = [t for t in self.spelled if len(t) > FUZZY_LETTERS]
        self.heads, self.tails = {t[:len(t) // 2] for t in long}, {t[-(len(t) // 2):] for t in long}
        self.halves = sorted({len(t) // 2 for t in long})
        least = self.halves[0] if long else 1
        self.starts, self.ends = {t[:least] for t in self.heads}, {t[-least:] for t in self.tails}
        self.least = least
        self.letters = {"".join(sorted(t)) for t in self.spelled if len(t) <= FUZZY_LETTERS}

    def _may_be_edited(self, word: str) -> bool:
        """A quick test that no misspelled term fails.

        One edit leaves one half of a long term as it was, unless it swaps the
        two letters in the middle.  A short one keeps its letters or holds a sign.
        """
        half = len(word) // 2
        swapped = len(word) % 2 == 0 and word[:half - 1] + word[half:half + 1] in self.heads
        short = len(word) <= FUZZY_LETTERS and (not word.isalpha() or "".join(sorted(word)) in self.letters)
        if swapped or short:
            return True
        likely = word[:self.least] in self.starts or word[-self.least:] in self.ends
        return likely and any(word[:n] in self.heads or word[-n:] in self.tails for n in self.halves)

    def _edited(self, word: str, i: int, node: dict, edits: int) -> float:
        """Weight of a term that ends where the word does, within the edits left.

        A short term has ordinary neighbours (idiom, crown), so letters may only
        be swapped in it or replaced by another sign.
        """
        term, weight = node.get("", ("", 0.0)) if i == len(word) else ("", 0.0)
        best = weight if len(term) > FUZZY_LETTERS or sorted(word) == sorted(term) or len(word) == len(term) and not word.isalpha() else 0.0
        if i < len(word) and word[i] in node:
            best = max(best, self._edited(word, i + 1, node[word[i]], edits))
        if edits:
            if i < len(word):
                best = max(best, self._edited(word, i + 1, node, 0))
            for c, child in node.items():
                if c:
                    best = max(best, self._edited(word, i, child, 0))
                    if i < len(word) and c != word[i]:
                        best = max(best, self._edited(word, i + 1, child, 0))
                        if i + 1 < len(word) and word[i + 1] == c and word[i] in child:
                            best = max(best, self._edited(word, i + 2, child[word[i]], 0))
        return best

    def weigh(self, raw: str) -> float:
        """Positive weight of a term, negative of a misspelled one, 0 for any other word."""
        word = raw.strip(EDGES)
        for form in [word] if word[-1:] != "s" else [word, *(word.removesuffix(x) for x in ENDINGS if word.endswith(x))]:
            if form in self.spelled or form in self.exact:
                return self.spelled.get(form) or self.exact[form]
        if len(word) >= FUZZY_LETTERS - 1 and self._may_be_edited(word):
            return -self._edited(word, 0, self.trie, 1)
        return 0.0

    def weights(self, words: list[str]) -> list[float]:
        found = list(map(self.seen.get, words))
        for i in [i for i, x in enumerate(found) if x is None]:
            if len(self.seen) > 300_000:
                self.seen.clear()
            found[i] = self.seen[words[i]] = self.weigh(words[i])
        return found


def is_quoted(words: list[str], i: int) -> bool:
    """Whether word ``i`` stands inside one pair of quotation marks, or is named by the words before it."""
    opened = next((k for k in range(i, max(-1, i - WINDOW - 1), -1) if words[k][0] in QUOTES), None)
    if opened is not None:
        closed = next((k for k in range(opened, min(len(words), i + WINDOW + 1)) if len(words[k]) > 1 and words[k].rstrip(".,;:!?)")[-1:] in tuple(QUOTES)), None)
        if closed is not None and closed >= i:
            return True
    before = [w.strip(EDGES) for w in words[max(0, i - NAMED - 1):i]]
    named = max((k for k, w in enumerate(before) if w in NAMING), default=None)
    return named is not None and ADDRESS.isdisjoint(before[named:])


def evidence(text: str | None, lexicon: Lexicon) -> tuple[float, float, float, float]:
    """Log sums of the weights of plain, misspelled and quoted hits, and of their share of the words."""
    words = (text or "").lower().split()
    weights = lexicon.weights(words)
    plain = fuzzy = quoted = 0.0
    for i in [i for i, w in enumerate(weights) if w]:
        if i + 1 < len(words) and words[i + 1].strip(EDGES) in WASTE and words[i].isalpha():
            continue
        if is_quoted(words, i):
            quoted += abs(weights[i])
        elif weights[i] > 0:
            plain += weights[i]
        else:
            fuzzy -= weights[i]
    return float(np.log1p(plain)), float(np.log1p(fuzzy)), float(np.log1p(quoted)), float(np.log1p(100 * (plain + fuzzy) / (len(words) + 20)))


def different(texts: Iterable[str]) -> Iterator[str]:
    """Texts without near copies: those that share half of their eight smallest stretches of five words with one before."""
    holders: dict[int, list[int]] = {}
    for k, text in enumerate(texts):
        words = text.split()
        least = sorted({zlib.crc32(" ".join(words[i:i + 5]).encode()) for i in range(max(1, len(words) - 4))})[:8]
        shared = Counter(h for x in least for h in holders.get(x, ()))
        if not shared or 2 * max(shared.values()) < len(least):
            for x in least:
                holders.setdefault(x, []).append(k)
            yield text


def learn_lexicon(toxic: Iterable[str], clean: Iterable[str]) -> Lexicon:
    """Words in several toxic texts and next to no clean one, beside the common insults."""
    # Copies of a text must not make its rare words look frequent.
    bad, good = ([{w.strip(EDGES) for w in text.lower().split()} for text in rows] for rows in (different(toxic), clean))
    words, usual = Counter(w for ws in bad for w in ws), Counter(w for ws in good for w in ws)
    spelled = dict.fromkeys(BASE_TERMS, 4.0)
    for word, n in words.items():
        odds = np.log((n + 0.5) / (len(bad) + 1)) - np.log((usual[word] + 0.5) / (len(good) + 1))
        if len(word) >= FEWEST_LETTERS and n >= max(3, 0.01 * len(bad)) and odds > 2.5 and usual[word] <= 0.02 * n:
            spelled[word] = min(float(odds), 6.0)
    # A term whose neighbours are ordinary words would accuse clean texts.
    trial = Lexicon({t: 1.0 for t in spelled if len(t) >= FUZZY_LETTERS})
    blamed = {w for w in usual if trial.weigh(w)}
    exact = {t: w for t, w in spelled.items() if len(t) < FUZZY_LETTERS or _has_neighbour(t, blamed)}
    return Lexicon({t: w for t, w in spelled.items() if t not in exact}, exact)


def _has_neighbour(term: str, words: set[str]) -> bool:
    one = Lexicon({term: 1.0})
    return any(abs(len(w) - len(term)) <= 1 and one.weigh(w) for w in words)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    beta: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        return logistic.probability(np.array([evidence(t, self.lexicon) for t in texts]).reshape(-1, 4), self.beta)


def fit_model(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many clean documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are
    ignored, and a document labelled both ways counts as toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    rows = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    by = [[r.text for r in rows if r.toxic == c] for c in (0, 1)]
    # The model is fitted on texts that its lexicon has not seen.
    half = learn_lexicon(by[1][::2], by[0][::2])
    clean, toxic = by[0][1::2], by[1][1::2]
    x = np.array([evidence(t, half) for t in clean + toxic] + [(0.0,) * 4, (3.0, 0.0, 0.0, 3.0)])
    y = np.array([0] * len(clean) + [1] * len(toxic) + [0, 1])
    share = (counts.get(0, 0) / max(1, len(by[0])), counts.get(1, 0) / max(1, len(by[1])))
    weights = np.array([share[int(c)] for c in y[:-2]] + [1.0, 1.0])
    return ToxicityModel(learn_lexicon(by[1], by[0]), logistic.fit(x, y, weights / max(weights.mean(), 1e-9), ridge=0.3))


def _score_task(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1).to_pylist()))], ["doc_id", "score"])


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) of every whole text.

    Only the text enters the score.  A null text scores like an empty one,
    repeated rows are returned each, and an empty table gives no rows.
    """
    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: _score_task(b, model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _clean_task(batches: Iterator[pa.RecordBatch], model: ToxicityModel, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(model.score(batch.column(text).to_pylist()) < THRESHOLD))


def keep_clean(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose whole text is not rejected."""
    at = documents.columns.index("text")
    return documents.mapInArrow(lambda b: _clean_task(b, model, at), documents.schema)
