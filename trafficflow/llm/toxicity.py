"""Scores documents for abuse by the terms they use, misspelled ones included.

Labelled documents teach which words and word beginnings occur in abusive texts
and next to nowhere else. These terms form a trie. Its intersection with a
Levenshtein automaton of distance one recognises each term and every spelling
one edit away from it in a single pass over a word. A term counts less where the
words around it show that it is quoted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import held_out, labelled_sample, staged, table
from trafficflow.llm.decontamination import tokens

#: Shortest and longest word beginning that can become a term.
STEM = range(4, 10)
#: Marks that open or close a quotation.
QUOTES = "\"“”„«»"
#: Share of a term's weight that remains in a quotation.
QUOTED = 0.3
#: Weight of a misspelling before labelled texts confirm or refute it, and how many texts that belief is worth.
MISSPELLED, BELIEF = 0.6, 2.0
END = "\0"


def _words(lower: str) -> set[bytes]:
    """The different words of a text in lower case; quotation marks separate words."""
    for mark in QUOTES:
        lower = lower.replace(mark, " ")
    return set(tokens(lower))


def _terms(text: str | None) -> set[str]:
    """Words, marked by an end sign, and word beginnings of a text."""
    found = {w.decode("utf-8", "replace") for w in _words((text or "").lower())}
    return {w + END for w in found if len(w) >= STEM.start} | {w[:k] for w in found for k in STEM if len(w) >= k}


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Terms of abusive texts with the share of their documents that are abusive.

    ``sample`` has ``text`` and ``label``. A term must occur in so many abusive
    documents that chance would explain less than one such term in all. Of terms
    that begin alike, the longest of those in equally many documents stays; longer
    beginnings in fewer documents are covered by it. Whole words stay beside their
    beginning, as only they tell what a misspelling is. There are no terms if one of the
    labels is missing or no word is frequent enough. The sample bounds their number.
    """
    def count(only: dict | None):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = Counter()
                for text in batch["text"]:
                    found.update(_terms(text) if only is None else only.keys() & _terms(text))
                yield pd.DataFrame(list(found.items()), columns=["term", "n"])
        return run

    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return {}
    # Expected by chance: base rate to the power of the number of documents, times a million terms.
    least = max(3, math.ceil(math.log(1e6) / math.log((bad + good) / bad) * 0.9))
    in_bad = sample.where("label = 1").select("text").distinct().mapInPandas(count(None), "term string, n long")
    often = in_bad.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    counts = {r["term"]: r["n"] for r in often.collect()}
    in_good = sample.where("label = 0").select("text").mapInPandas(count(counts), "term string, n long")
    other = {r["term"]: r["n"] for r in in_good.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    sure = {t: n / (n + other.get(t, 0) + 0.5) for t, n in counts.items() if other.get(t, 0) * 2 <= n}
    kept: dict[str, float] = {}
    longer: set[tuple[str, int]] = set()  # every beginning of a kept term, with the term's count
    for term in sorted(sure, key=lambda t: (-counts[t], -len(t), t)):
        beginnings = [term[:k] for k in range(1, len(term) + 1)]
        if (term.rstrip(END), counts[term]) not in longer and not any(b in kept for b in beginnings):
            kept[term] = sure[term]
            longer.update((b, counts[term]) for b in beginnings)
    words = {t: w for t, w in sure.items() if t.endswith(END) and any(t[:k] in kept for k in STEM)}
    return kept | words


class FuzzyTrie:
    """A term trie intersected with the Levenshtein automaton of distance one.

    A state is the set of trie nodes that the letters so far can have led to, each
    with the edits that took. States and their successors are made when a word
    first needs them.
    """

    def __init__(self, terms: dict[str, float]):
        self.nodes: list[dict[str, int]] = [{}]
        #: Weights of whole words and of word beginnings, by node; a node may be both.
        self.words: dict[int, float] = {}
        self.beginnings: dict[int, float] = {}
        self.initials: dict[int, str] = {}
        #: The node that a term shares with its inflections.
        self.family: dict[int, int] = {}
        for term, weight in terms.items():
            path = [0]
            for letter in term.rstrip(END):
                path.append(self.nodes[path[-1]].setdefault(letter, len(self.nodes)))
                if path[-1] == len(self.nodes):
                    self.nodes.append({})
            at = path[-1]
            (self.words if term.endswith(END) else self.beginnings)[at] = weight
            self.initials[at], self.family[at] = term[0], path[:STEM.start + 1][-1]
        self.next: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self._with_skips({(0, 0)})

    def _with_skips(self, state: set[tuple[int, int]]) -> frozenset:
        skipped = {(child, 1) for node, edits in state if edits == 0 for child in self.nodes[node].values()}
        return frozenset(s for s in state | skipped if s[1] == 0 or (s[0], 0) not in state)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits in state:
            if (child := self.nodes[node].get(letter)) is not None:
                out.add((child, edits))
            if edits == 0:
                out.add((node, 1))
                out.update((child, 1) for child in self.nodes[node].values())
        return self._with_skips(out)

    def match(self, word: str) -> tuple[int, int] | None:
        """The end node of the term that ``word`` is, begins with or misspells, and how; None if none.

        The second number is 0 for the term itself, 1 for a misspelling and 2 for one
        that begins with another letter, which ordinary words do more often.
        """
        state = self.start
        for letter in word:
            after = self.next.setdefault(state, {})
            if letter not in after:
                after[letter] = self._step(state, letter)
            state = after[letter]
            if not state:
                return None
            for node, edits in state:
                if edits == 0 and node in self.beginnings:
                    return node, 0
        found = ((n, e + (e and self.initials[n] != word[0])) for n, e in state if n in self.words)
        return min(found, key=lambda s: (s[1], s[0]), default=None)

    def weight(self, word: str, misspelled: dict[tuple[int, int], float]) -> float:
        """How surely ``word`` marks an abusive text; ``misspelled`` has what is known of misspellings."""
        found = self.match(word)
        if found is None:
            return 0.0
        node, how = found
        if how:
            return misspelled.get((self.family[node], how), MISSPELLED) * self.words[node]
        return self.beginnings.get(node) or self.words[node]


def learn_misspellings(sample: DataFrame, terms: dict[str, float]) -> dict[tuple[int, int], float]:
    """Per family of terms, by its trie node: how surely words one edit away mark abusive texts.

    Misspellings that begin with another letter are judged apart from the others. As
    many abusive texts as chance would bring beside the harmless ones don't count.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = FuzzyTrie(terms)
        for batch in batches:
            seen = Counter()
            for text, label in zip(batch["text"], batch["label"]):
                words = {w.decode("utf-8", "replace") for w in _words((text or "").lower())}
                near = {(trie.family[m[0]], m[1]) for m in map(trie.match, words) if m and m[1]}
                seen.update((*m, int(label)) for m in near)
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["node", "how", "label", "n"])

    counts = {((r["node"], r["how"]), r["label"]): r["n"]
              for r in sample.mapInPandas(count, "node int, how int, label int, n long")
              .groupBy("node", "how", "label").agg(F.sum("n").alias("n")).collect()}
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chance = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    out = {}
    for family in {k[0] for k in counts}:
        good = counts.get((family, 0), 0)
        bad = max(0.0, counts.get((family, 1), 0) - chance * good)
        out[family] = (MISSPELLED * BELIEF + bad) / (BELIEF + bad + good)
    return out


def _continues(letter: str) -> bool:
    """Whether a character, or none, belongs to the word beside it."""
    return letter.isalnum() if letter.isascii() else letter not in QUOTES


def _quoted(text: str, word: str, window: int = 60) -> bool:
    """Whether quotation marks stand just before and just after every use of ``word`` as a whole word."""
    at = text.find(word)
    while at >= 0:
        end = at + len(word)
        if not _continues(text[max(0, at - 1):at]) and not _continues(text[end:end + 1]):
            before, after = text[max(0, at - window):at], text[end:end + window]
            if not (any(q in before for q in QUOTES) and any(q in after for q in QUOTES)):
                return False
        at = text.find(word, end)
    return True


def score_toxicity(docs: DataFrame, terms: dict[str, float], misspelled: dict[int, float],
                   floor: float = 0.02, remember: int = 300_000) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``: the chance that one of its terms is meant.

    Terms speak for themselves: each lowers the chance that the text is harmless.
    Null and empty texts, and texts without terms, get ``floor``. Repeated rows and
    extra columns do no harm.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, bad, harmless = FuzzyTrie(terms), {}, set()
        for batch in batches:
            scores = []
            for text in batch["text"]:
                lower = (text or "").lower()
                found = _words(lower)
                for word in found - harmless - bad.keys():
                    if weight := trie.weight(word.decode("utf-8", "replace"), misspelled):
                        bad[word] = weight
                    else:
                        harmless.add(word)
                if len(harmless) > remember:
                    harmless.clear()
                clean = 1.0 - floor
                for word in sorted(found & bad.keys()):
                    quoted = _quoted(lower, word.decode("utf-8", "replace"))
                    clean *= 1.0 - bad[word] * (QUOTED if quoted else 1.0)
                scores.append(1.0 - clean)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    ids = docs.select("doc_id", "text")
    return ids.mapInPandas(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned outside the held-out quarter of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    sample = staged(labelled_sample(docs, labels, "toxic", 4, 2, most=16_000), "toxic-sample")
    terms = learn_terms(sample)
    return score_toxicity(docs, terms, learn_misspellings(sample, terms)).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
