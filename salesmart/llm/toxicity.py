"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: letters of other scripts that look like Latin ones, and
digits and signs that stand for letters, become the letter they imitate.
Aho-Corasick automata then find all terms of the lexicon in one pass over the text.
Terms count as words, or as word beginnings in any language when learned from
labelled documents, and not inside exception phrases. The sum of the
weights is normalised by the length of the text, and two numbers learned from
labelled documents turn it into a score from 0 to 1.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from salesmart.session import stored

# Lengths of the word beginnings that may be learned, and how much evidence (natural
# logarithm of a likelihood ratio) each needs.
MIN_STEM, MAX_STEM = 3, 12
MIN_EVIDENCE = 12.0

# Insults and slurs with the weight they have before anything is learned.
LEXICON = {term: 1.0 for term in """
    arsehole asshole bastard bitch bullshit clown cocksucker coward cretin cunt degenerate dickhead dimwit
    disgusting douchebag dumbass dumb filthy freak fuck fucker fucking garbage hag halfwit idiot idiotic
    imbecile jackass jerk kill yourself loser lowlife maggot moron moronic motherfucker nitwit parasite
    pathetic pig pissoff prick repulsive retard retarded scum scumbag shit shithead sleazebag slut stupid
    subhuman swine trash twat vermin wanker whore wimp worthless wretch
    """.split() if term not in ("kill", "yourself")} | {"kill yourself": 3.0, "shut up": 0.5}

# Terms that also insult or swear as verbs, terms without a plural, and forms that follow no rule.
VERBS = frozenset("bitch bullshit clown freak fuck jerk shit trash whore wimp".split())
NO_PLURAL = frozenset("""disgusting dumb filthy fucking idiotic moronic pathetic pissoff repulsive retarded stupid swine vermin
    worthless""".split()) | {"kill yourself", "shut up"}
OTHER_FORMS = {
    "dumb": ("dumber", "dumbest"), "filthy": ("filthier", "filthiest"), "stupid": ("stupider", "stupidest", "stupidly"),
    "idiotic": ("idiotically",), "lowlife": ("lowlives",), "pissoff": ("piss off",), "shit": ("shat",),
    "shut up": ("shutting up",),
    "kill yourself": ("kill yourselves", "killing yourself", "killing yourselves"),
}


def plural(term: str) -> str:
    return term + ("es" if term.endswith(("s", "x", "z", "ch", "sh")) else "s")


def forms(term: str) -> set[str]:
    """``term`` with its plural and, where it has them, its verb forms and degrees."""
    found = {term, *OTHER_FORMS.get(term, ())}
    if term not in NO_PLURAL:
        found.add(plural(term))
    if term in VERBS:
        stem = term + "t" if term.endswith("shit") else term
        stem = stem.removesuffix("e")
        found |= {stem + "ing", stem + "ed"}
    return found


# Harmless phrases that contain a term of the lexicon.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "trash collection", "garbage can", "garbage truck",
    "garbage collection", "garbage collector", "circus clown", "clown fish", "guinea pig", "pig iron",
    "pig farm", "parasite drag", "host parasite", "idiot proof", "jerk chicken", "freak wave", "freak accident",
    "dumb waiter", "dumb bell", "dumb terminal", "worthless cheque",
)

# Signs that stand for letters, Latin letters that have no accent to strip, and
# Greek and Cyrillic letters that look like Latin ones.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "i", "€": "e", "£": "l", "ł": "l", "ø": "o", "đ": "d", "ı": "i", "ß": "b",
    "а": "a", "в": "b", "е": "e", "ѕ": "s", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԛ": "q", "ԝ": "w", "һ": "h",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ω": "w",
}


class _Folding(dict):
    """Character to folded character, worked out when first seen.

    ``l`` and ``i`` fold together since ``1`` stands for both. Invisible characters
    vanish; what is neither letter nor digit becomes a blank.
    """

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        out = ""
        for c in plain:
            c = LOOKALIKES.get(c, c)
            if unicodedata.category(c) != "Cf":
                out += "i" if c == "l" else c if c.isalnum() or unicodedata.combining(c) else " "
        self[code] = out
        return out


_FOLDING = _Folding()
_CLOSING_SIGNS = re.compile(r"[!|@$€£]+(?![\w!|@$€£])")
_MARKS = {code: None for code in range(0x300, 0x370)}
# Characters below this code are mapped by table, whole texts at once.
_TABLED = 0x3000


def _table(image: Callable[[str], str]) -> np.ndarray:
    """Code of each character's image, and 0 where that is not one character."""
    images = (image(chr(code)) for code in range(_TABLED))
    return np.array([ord(i) if len(i) == 1 else 0 for i in images] + [0], np.uint32)


def _mapped(text: str, table: np.ndarray) -> str | None:
    """``text`` with each character's image; None if the table lacks one of them."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    images = table[np.minimum(codes, _TABLED)]
    return images.tobytes().decode("utf-32-le") if images.all() else None


def _decomposed(text: str) -> str:
    return unicodedata.normalize("NFD", text).translate(_MARKS)


_FOLDED = _table(lambda c: c.translate(_FOLDING))
_PLAIN = _table(lambda c: "" if unicodedata.combining(c) else _decomposed(c))


def fold(text: str) -> str:
    """``text`` in the letters it imitates, words apart by single blanks; accents stay.

    Signs at the end of a word are punctuation, not letters.
    """
    text = _CLOSING_SIGNS.sub(" ", text)
    folded = _mapped(text, _FOLDED)
    return " " + " ".join((text.translate(_FOLDING) if folded is None else folded).split()) + " "


def without_accents(folded: str) -> str:
    if folded.isascii():
        return folded
    plain = _mapped(folded, _PLAIN)
    return _decomposed(folded) if plain is None else plain


@dataclass
class ToxicityModel:
    """Terms with their weights, and the two numbers that turn a density into a score.

    ``lexicon`` is matched as whole words in all their :func:`forms`, after dropping
    accents, which disguise plain words; ``stems`` are word beginnings of any language, with accents. An
    exception or its plural, or a stem's harmless word in ``harmless``, hides the term within it.
    """

    lexicon: dict[str, float] = field(default_factory=lambda: dict(LEXICON))
    exceptions: tuple[str, ...] = EXCEPTIONS
    stems: dict[str, float] = field(default_factory=dict)
    harmless: tuple[str, ...] = ()
    slope: float = 2.0
    intercept: float = -2.0

    def matcher(self) -> Matcher:
        plain = {fold(form): w for t, w in self.lexicon.items() for form in forms(t)}
        plain |= {fold(t): w for t, w in self.lexicon.items()}
        plain |= {fold(form): 0.0 for t in self.exceptions for form in (t, plural(t))}
        stems = {" " + t: w for t, w in self.stems.items()} | {f" {t} ": 0.0 for t in self.harmless}
        return Matcher(plain, stems)


class Matcher:
    def __init__(self, plain: dict[str, float], stems: dict[str, float]):
        self.plain, self.stems = (self._automaton(terms) for terms in (plain, stems))

    @staticmethod
    def _automaton(terms: dict[str, float]) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in terms.items():
            found.add_word(term, (len(term), weight))
        found.make_automaton()
        return found

    def density(self, text: str | None) -> float:
        """Weight of the terms in ``text``, relative to the square root of its length.

        The root keeps one insult in a short reply and several in an essay
        comparable; texts of up to a few hundred words are hardly touched by it.
        """
        if not text:
            return 0.0
        folded = fold(text)
        total = self._weight(without_accents(folded), self.plain) + self._weight(folded, self.stems)
        return total / (1.0 + len(folded) / 5000.0) ** 0.5

    @staticmethod
    def _weight(folded: str, automaton: ahocorasick.Automaton) -> float:
        """Summed weights, where of finds that overlap the first and longest counts."""
        if not len(automaton):
            return 0.0
        finds = sorted((end - size + 1, -size, weight) for end, (size, weight) in automaton.iter(folded))
        total, free = 0.0, 0
        for start, size, weight in finds:
            if start >= free:
                total += weight
                free = start - size - 1  # the blank after a term may begin the next one
        return total


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1; null and empty texts score as texts without a term."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = model.matcher()
        for texts in batches:
            dense = np.array([matcher.density(t.as_py()) for t in texts], float)
            yield pa.array(1.0 / (1.0 + np.exp(-(model.intercept + model.slope * dense))))

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_examples: int = 8000,
                   max_terms: int = 20000) -> ToxicityModel:
    """A model whose terms and scale fit labelled documents.

    Takes at most ``max_examples`` labelled documents, chosen by a hash of their id,
    up to half of them toxic; equal texts teach once. Words and word beginnings that
    toxic examples have far more often than clean ones become stems, the ``max_terms``
    surest at most, and as many harmless words are kept. The scale is fitted to the
    mix of labels that all labelled documents have, however many there are. Documents
    without a label or text teach nothing; with no example of one of the labels the
    model keeps its initial values.
    """
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col)
             .agg(F.max(label_col).alias("_label")))
    labelled = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    toxic, clean = (known.where(F.col("_label") == label).orderBy(F.xxhash64(id_col)).limit(max_examples // 2)
                    for label in (1, 0))
    examples = stored(
        docs.select(id_col, F.col(text_col).alias("_text")).where("_text is not null")
        .join(F.broadcast(toxic.union(clean)), id_col)
        .groupBy("_text").agg(F.max("_label").alias("_label")), "toxicity-examples")
    totals = {r["_label"]: r["count"] for r in examples.groupBy("_label").count().collect()}
    model = ToxicityModel()
    if len(totals) < 2:
        return model
    share = totals[1] / (totals[0] + totals[1])
    bad, good = F.col("toxic"), F.col("clean")
    # How sure it is that a term's documents are toxic more often than others.
    evidence = bad * F.log(bad / ((bad + good) * share)) + F.when(good > 0, good * F.log(
        good / ((bad + good) * (1 - share)))).otherwise(0.0)
    counts = (examples.mapInArrow(_term_counts, "term string, toxic bigint, clean bigint")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    marked = (counts.where((bad > 0) & (evidence > MIN_EVIDENCE) & (bad * (1 - share) > 20 * share * good))
              .orderBy(evidence.desc(), "term").limit(max_terms).select("term", "toxic").collect())
    model.stems = {term: 1.0 for term in _stems({r["term"]: r["toxic"] for r in marked})}
    if model.stems:
        begins = F.lit(False)
        for size in {len(stem) for stem in model.stems}:
            begins |= F.substring("term", 1, size).isin([s for s in model.stems if len(s) == size])
        words = counts.where(F.col("term").endswith(" ") & begins & (good > bad * (1 - share) / share / 4))
        model.harmless = tuple(r["term"].strip() for r in words.orderBy(F.desc("clean"), "term").limit(max_terms).collect())

    @F.arrow_udf("double")
    def dense(texts: pa.Array) -> pa.Array:
        matcher = model.matcher()
        return pa.array([matcher.density(t.as_py()) for t in texts], pa.float64())

    measured = examples.select(dense("_text").alias("x"), "_label").toPandas()
    # Documents that each example stands for.
    stands_for = measured["_label"].map({label: max(1.0, n / (max_examples // 2)) for label, n in labelled.items()})
    model.slope, model.intercept = _logistic(
        measured["x"].to_numpy(), measured["_label"].to_numpy(float), stands_for.to_numpy())
    return model


def _stems(found: dict[str, int]) -> list[str]:
    """The beginnings to keep of ``found`` (term and its toxic documents).

    A beginning gives way to a longer one that has nearly all of its documents, so
    stems are as specific as the examples allow; what a kept stem covers is left out.
    """
    specific = set(found)
    for term, docs in found.items():
        for size in range(MIN_STEM, len(term)):
            if docs >= 0.9 * found.get(term[:size], docs * 2):
                specific.discard(term[:size])
    kept: list[str] = []
    for term in sorted(specific, key=lambda t: (len(t), t)):
        if not any(term.startswith(stem) for stem in kept):
            kept.append(term)
    return kept


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label that have a word (ending in a blank) or word beginning."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            terms = set()
            for word in set(fold(text.as_py()).split()):
                if word.isalpha() and len(word) <= 40:
                    terms.add(word + " ")
                    terms.update(word[:n] for n in range(MIN_STEM, min(len(word), MAX_STEM) + 1))
            counts[label].update(terms)
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch([pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
                               pa.array([counts[0][t] for t in terms], pa.int64())], ["term", "toxic", "clean"])


def _logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, by Newton's method; each point counts ``counts`` times.

    Counts are scaled to a mean of 1, so that the ridge weighs the same for any number of documents.
    """
    counts = counts / counts.mean()
    points = np.column_stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-points @ weights))
        step = np.linalg.solve((points * (counts * p * (1 - p))[:, None]).T @ points + ridge * np.eye(2),
                               points.T @ (counts * (y - p)) - ridge * weights)
        weights += np.clip(step, -2, 2)
    return float(weights[0]), float(weights[1])


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                  threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all columns of ``docs``."""
    return docs.where(toxicity(F.col(text_col), model) < threshold)
