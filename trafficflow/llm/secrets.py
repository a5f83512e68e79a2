"""Finds credentials in texts by fixed patterns and by a learned grammar.

Patterns find credentials that a keyword or a known prefix gives away. Those
found teach a grammar: their prefix tree, of character classes, is merged state
by state wherever two states continue in statistically compatible ways, which
leaves a small probabilistic automaton for every kind of credential. All other
long tokens are then scored, and those that one of the automata explains far
better than ordinary text does are credentials too.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import staged, table

#: Keyword and value, access keys, and long hexadecimal strings, with the shortest length that counts.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Characters of tokens, and tokens long enough to be scored.
_SCORED = re.compile(r"[A-Za-z0-9+/_=-]")
_LONG = re.compile(_SCORED.pattern + "{16,}")
LEARNED = "learned"
STOP = "$"
#: Character classes of the grammar: digits, hexadecimal and other letters by case; other characters stand for themselves.
_CLASSES = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0" * 10 + "a" * 6 + "g" * 20 + "A" * 6 + "G" * 20,
)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the pattern, and end of every credential the patterns find, by start."""
    spans = []
    for number, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and ":" not in text and "=" not in text:
            continue  # no value is assigned anywhere
        spans += [(m.start(), number, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(spans)


class Grammar:
    """A probabilistic automaton merged from the prefix tree of sample strings."""

    def __init__(self, strings: list[str], confidence: float = 0.05):
        self.counts: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for string in strings:
            at = 0
            for letter in string.translate(_CLASSES):
                self.counts[at][letter] += 1
                if letter not in self.next[at]:
                    self.next[at][letter] = len(self.next)
                    self.next.append({})
                    self.counts.append(Counter())
                at = self.next[at][letter]
            self.counts[at][STOP] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge()
        scores = [self.score(s) for s in strings]
        self.usual = median(scores)
        #: The standard deviation for 40 characters, from the median deviation so that outliers don't widen it.
        self.spread = 1.4826 * median(abs(x - self.usual) * math.sqrt(len(s) / 40) for x, s in zip(scores, strings))

    def _differ(self, a: int, b: int) -> bool:
        """Whether two states, or any states they lead to alike, continue in different ways."""
        pairs = deque([(a, b)])
        while pairs:
            a, b = pairs.popleft()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            slack = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.counts[a][x] / n - self.counts[b][x] / m) > slack for x in self.counts[a] | self.counts[b]):
                return True
            pairs.extend((self.next[a][x], self.next[b][x]) for x in self.next[a].keys() & self.next[b].keys()
                         if self.next[a][x] != self.next[b][x])
        return False

    def _fold(self, into: int, tree: int) -> None:
        pairs = deque([(into, tree)])
        while pairs:
            a, b = pairs.popleft()
            self.counts[a].update(self.counts[b])
            for letter, child in self.next[b].items():
                if letter in self.next[a]:
                    pairs.append((self.next[a][letter], child))
                else:
                    self.next[a][letter] = child

    def _merge(self) -> None:
        """Go through the tree from the root; fold each state into the first settled one like it."""
        settled, edge = [0], deque((0, x) for x in sorted(self.next[0]))
        while edge:
            parent, letter = edge.popleft()
            state = self.next[parent][letter]
            if state in settled:
                continue
            like = next((s for s in settled if not self._differ(s, state)), None)
            if like is None:
                settled.append(state)
                edge.extend((state, x) for x in sorted(self.next[state]))
            else:
                known = set(self.next[like])
                self.next[parent][letter] = like
                self._fold(like, state)
                edge.extend((like, x) for x in sorted(self.next[like].keys() - known))
        self.states = settled

    def score(self, string: str) -> float:
        """Mean log-likelihood of a character's class."""
        at, total = 0, 0.0
        for letter in string.translate(_CLASSES):
            n = self.counts[at].total()
            total += math.log((self.counts[at][letter] + 0.01) / (n + 1))
            at = self.next[at].get(letter, 0)
        return total / max(1, len(string))

    def explains(self, string: str, plain: float) -> bool:
        """Whether the string is usual for this grammar and far less so for ordinary text."""
        score = self.score(string)
        tolerance = 0.01 + 2.5 * self.spread * math.sqrt(40 / len(string))
        return abs(score - self.usual) <= tolerance and (score - plain) * len(string) > math.log(1000)


def _plain_score(string: str, rates: dict[str, float]) -> float:
    classes = string.translate(_CLASSES)
    return sum(math.log(rates.get(x, 1e-4)) for x in classes) / max(1, len(classes))


def learn_grammars(docs: DataFrame, most_strings: int = 1000, longest: int = 80) -> dict:
    """A grammar for each kind of credential, and the class rates of plain text, from all documents.

    The patterns search every text once. Up to ``most_strings`` different credentials
    of a kind, chosen by hash and cut at ``longest`` characters, are learned from; fewer
    than 20 in all documents are too few for a grammar.
    """
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, letters = set(), Counter()
            for text in batch["text"]:
                text = text or ""
                letters.update(text)
                for start, kind, end in base_spans(text):
                    pattern, group = PATTERNS[kind][1:3]
                    found.add((PATTERNS[kind][0], pattern.match(text, start, end)[group][:longest], 1))
            plain = Counter()
            for letter, n in letters.items():
                plain[letter.translate(_CLASSES) if _SCORED.match(letter) else ""] += n
            rows = [*found, *(("", letter, n) for letter, n in plain.items())]
            yield pd.DataFrame(rows, columns=["kind", "string", "n"])

    rows = staged(docs.select("text").mapInPandas(collect, "kind string, string string, n long").groupBy(
        "kind", "string").agg(F.sum("n").alias("n")), "secrets-learned")
    total = {r["string"]: r["n"] for r in rows.where("kind = ''").collect()}
    rates = {k: n / sum(total.values()) for k, n in total.items() if n}
    grammars = []
    for kind, *_ in PATTERNS:
        chosen = rows.where(F.col("kind") == kind).orderBy(F.xxhash64("string"), "string").limit(most_strings)
        strings = [r["string"] for r in chosen.collect()]
        if len(strings) >= 20:
            grammars.append(Grammar(strings))
    return {"grammars": grammars, "rates": rates}


def find_secrets(docs: DataFrame, learned: dict) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind, start, end`` in code points) for every row of ``docs``.

    Pattern spans come with all their kinds; a learned span never overlaps one.
    Null and empty texts have no spans. Repeated rows and extra columns do no harm.
    """
    names = [p[0] for p in PATTERNS] + [LEARNED]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                text = text or ""
                spans = base_spans(text)
                taken = [(s, e) for s, _, e in spans]
                for m in _LONG.finditer(text):
                    token = m[0]
                    if any(s < m.end() and m.start() < e for s, e in taken):
                        continue
                    plain = _plain_score(token, learned["rates"])
                    if any(g.explains(token, plain) for g in learned["grammars"]):
                        spans.append((m.start(), len(PATTERNS), m.end()))
                out.append([{"kind": names[k], "start": s, "end": e} for s, k, e in sorted(spans)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": out})

    ids = docs.select("doc_id", "text")
    kind = ids.schema["doc_id"].dataType.simpleString()
    return ids.mapInPandas(run, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts by pattern, a digest of pattern spans, and all spans."""
    docs = table(spark, folder, "documents")
    found = find_secrets(docs, learn_grammars(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != LEARNED)
    return found.select("doc_id", *[count(p[0]) for p in PATTERNS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
