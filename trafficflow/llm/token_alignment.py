"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizations of a text are ascending lists of byte offsets at which tokens
end. Merging the two lists shows where tokens of both end together: these offsets
cut the tokens into groups, and the two tokens that end there are linked. The merge
is divided by merge paths: binary searches along evenly spaced diagonals give
pieces of equal work that need nothing from each other, and an offset whose two
ends fall on either side of a boundary is stitched afterwards.

Of two linked tokens, the bytes of one end with the bytes of the other. So a pair
of ids is named by the longer token and the length of the shorter one, and there
are no more pairs than bytes in both vocabularies, however large the corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import staged, table

#: How the first tokenizer parts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A stretch of text up to the next space after a visible character, where no token of either kind crosses.
STRETCH = re.compile(r" \s*+(?:\S++(?:[^\S ]\s*+)?+)*+")
ALIGNED = "n_a long, n_b long, groups_sha256 string, links binary"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_ends(a: np.ndarray, b: np.ndarray, work: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both strictly ascending arrays of the values that they share, in order."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    diagonal = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        first = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)]
        low, high = np.where((low < high) & first, middle + 1, low), np.where((low < high) & ~first, middle, high)
    cuts_a, cuts_b = low, diagonal - low
    found_a, found_b = [], []
    for k in range(len(diagonal) - 1):
        (i, i_end), (j, j_end) = cuts_a[k:k + 2], cuts_b[k:k + 2]
        if i < i_end and j < j_end:
            at = np.minimum(np.searchsorted(b[j:j_end], a[i:i_end]), j_end - j - 1)
            same = np.flatnonzero(b[j + at] == a[i:i_end])
            found_a.append(i + same)
            found_b.append(j + at[same])
        if i < i_end and j_end < len(b) and a[i_end - 1] == b[j_end]:  # the two ends lie in neighbouring pieces
            found_a.append([i_end - 1])
            found_b.append([j_end])
    return tuple(np.concatenate([*x, []]).astype(np.int64) for x in (found_a, found_b))


class TokenPair:
    """A byte-level BPE vocabulary (JSON) and a SentencePiece BPE model, from the contents of their files."""

    def __init__(self, first: bytes, second: bytes):
        import sentencepiece
        import tiktoken

        model, letters = json.loads(first)["model"], _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        if [model["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the ids of the first vocabulary don't follow the order of its merges")
        ranks = {token: i for token, i in ranks.items() if i < 256 + len(merged)}
        self.encode_a = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.encode_b = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.bytes_a = [b""] * (256 + len(merged))
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = [self.encode_b.id_to_piece(i) for i in range(self.encode_b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.encode_b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        self.start_a = np.cumsum(self.length_a) - self.length_a
        self.start_b = np.cumsum(self.length_b) - self.length_b + self.length_a.sum()
        self.pairs = int(self.length_a.sum() + self.length_b.sum())
        self.last_space = self.encode_b.encode("x ")[len(self.encode_b.encode("x")):]

    def number(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each linked pair of ids, below ``pairs``."""
        long_a, long_b = self.length_a[a], self.length_b[b]
        return np.where(long_b <= long_a, self.start_a[a] + long_b, self.start_b[b] + long_a) - 1

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Both ids by number; -1 where no pair has that number.

        A byte token never occurs where a piece of the same bytes exists, so bytes name an id.
        """
        of_a = {t: i for i, t in enumerate(self.bytes_a)}
        of_b = {t: i for i, t in reversed([*enumerate(self.bytes_b)]) if self.encode_b.is_byte(i)}
        of_b |= {t: i for i, t in enumerate(self.bytes_b) if not (
            self.encode_b.is_byte(i) or self.encode_b.is_control(i) or self.encode_b.is_unknown(i))}
        a = [(i, of_b.get(t[-k:], -1)) for i, t in enumerate(self.bytes_a) for k in range(1, len(t) + 1)]
        b = [(of_a.get(t[-k:], -1), i) for i, t in enumerate(self.bytes_b) for k in range(1, len(t) + 1)]
        return tuple(np.array([*a, *b], dtype=np.int64).T)


class Aligner:
    """Aligns texts stretch by stretch and remembers the stretches it has seen, up to ``remember`` letters."""

    def __init__(self, pair: TokenPair, remember: int = 25_000_000):
        self.pair, self.remember, self.held = pair, remember, 0
        #: By stretch: its groups, the numbers of its links and its tokens of both kinds; None if a tokenizer alters it.
        self.known: dict[str, tuple[str, bytes, int, int] | None] = {}
        a, b = (list(map(str, range(len(x)))) for x in (pair.bytes_a, pair.bytes_b))
        #: Ids as text with what follows them: inside a group, then at the end of its tokens of one kind.
        self.names = [x + end for ids, ends in ((a, ",|"), (b, ",;")) for end in ends for x in ids]

    def learn(self, stretches: list[str]) -> None:
        """Align stretches as one text; all but the last have to end with a visible character."""
        pair, text = self.pair, "".join(stretches)
        a = np.array(pair.encode_a(text), dtype=np.int64)
        b = np.array(pair.encode_b.encode(text[1:]) if text != " " else pair.last_space, dtype=np.int64)
        if b"".join([pair.bytes_b[i] for i in b]) != text.encode("utf-8", "replace"):
            if len(stretches) == 1:
                self.known[text] = None
            else:
                self.learn(stretches[:len(stretches) // 2])
                self.learn(stretches[len(stretches) // 2:])
            return
        ends_a, ends_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
        at_a, at_b = merge_ends(ends_a, ends_b)
        numbers = pair.number(a[at_a], b[at_b]).astype("<i4").tobytes()
        size_a, size_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)  # tokens of each group
        merged = np.empty(len(a) + len(b), dtype=np.int64)
        last_a, last_b = (np.zeros(len(x), dtype=np.int64) for x in (a, b))
        last_a[at_a], last_b[at_b] = len(pair.bytes_a), len(pair.bytes_b)
        merged[np.arange(len(a)) + np.repeat(at_b + 1 - size_b, size_a)] = a + last_a
        merged[np.arange(len(b)) + np.repeat(at_a + 1, size_b)] = b + last_b + 2 * len(pair.bytes_a)
        names = [self.names[i] for i in merged.tolist()]
        ends = np.cumsum([len(s.encode()) for s in stretches])
        stops = zip(stretches, *(np.searchsorted(x, ends).tolist() for x in (ends_a, ends_b, ends_a[at_a])))
        i = j = k = 0
        for stretch, i_end, j_end, k_end in stops:
            i_end, j_end, k_end = i_end + 1, j_end + 1, k_end + 1
            self.known[stretch] = ("".join(names[i + j:i_end + j_end]), numbers[4 * k:4 * k_end], i_end - i, j_end - j)
            i, j, k = i_end, j_end, k_end

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, bytes, int, int]]:
        """The groups of each text, the numbers of its links and its numbers of tokens; nothing if a tokenizer alters it."""
        parted = [STRETCH.findall(f" {text}") if text else [] for text in texts]
        new = {s for stretches in parted for s in stretches if s not in self.known}
        self.held += sum(map(len, new)) + 40 * len(new)
        if self.held > self.remember:
            self.known.clear()
            new = {s for stretches in parted for s in stretches}
            self.held = sum(map(len, new)) + 40 * len(new)
        if whole := [s for s in new if not s[-1].isspace()]:
            self.learn(whole)
        for stretch in new - set(whole):
            self.learn([stretch])
        for stretches in parted:
            found = [self.known[s] for s in stretches]
            if not found or None in found:
                yield "", b"", 0, 0
            else:
                groups, links, n_a, n_b = zip(*found)
                yield "".join(groups)[:-1], b"".join(links), sum(n_a), sum(n_b)


def align_tokens(docs: DataFrame, first: bytes, second: bytes, with_groups: bool = False) -> DataFrame:
    """``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``groups_sha256`` and ``links`` of every row.

    ``first`` and ``second`` are the contents of the vocabulary files. ``links`` holds the
    number of each linked pair as a 32-bit integer; ``with_groups`` adds ``groups`` as text,
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts whose bytes a tokenizer alters,
    have no tokens, an empty digest and no links. Repeated rows and extra columns do no harm.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(TokenPair(first, second))
        for batch in batches:
            letters = batch["text"].str.len().fillna(0).cumsum() // 1_000_000
            for _, part in batch.groupby(letters):
                rows = []
                for groups, links, n_a, n_b in aligner.align(part["text"].tolist()):
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    rows.append((n_a, n_b, digest, links, *[groups] * with_groups))
                names = ["n_a", "n_b", "groups_sha256", "links", *["groups"] * with_groups]
                out = pd.DataFrame(rows, columns=names)
                out.insert(0, "doc_id", part["doc_id"].array)
                yield out

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"doc_id {kind}, {ALIGNED}" + ", groups string" * with_groups)


def count_links(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How often each pair is linked in all rows of ``align_tokens``, by the pair's number."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(pairs, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["links"]), "<i4"), minlength=pairs)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"pair": used, "n": total[used]})

    counts = np.zeros(pairs, dtype=np.int64)
    found = aligned.select("links").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts


def linked_ids(spark: SparkSession, counts: np.ndarray, pair: TokenPair) -> DataFrame:
    """``a``, ``b`` and ``n``: every pair of ids that occurs linked, and how often."""
    a, b = pair.ids()
    used = np.flatnonzero(counts)
    return spark.createDataFrame(pd.DataFrame({"a": a[used], "b": b[used], "n": counts[used]}), "a long, b long, n long")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts, groups and links of every document, and how usual its links are in the corpus.

    ``tokenizers`` is the folder of the vocabulary files, by default what ``TOKENIZER_DIR`` names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    first, second = (open(os.path.join(tokenizers, f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = staged(align_tokens(table(spark, folder, "documents"), first, second), "aligned", compression="zstd")
    pair = TokenPair(first, second)
    counts, (_, b) = count_links(aligned, pair.pairs), pair.ids()
    highest = np.zeros(len(pair.bytes_b) + 1, dtype=np.int64)
    np.maximum.at(highest, b, counts)
    best = (counts == highest[b]).astype(np.int64)

    def usual(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [np.frombuffer(x, "<i4") for x in batch.pop("links")]
            yield batch.assign(n_groups=[len(x) for x in links], n_links=[len(x) for x in links],
                               n_best=[int(best[x].sum()) for x in links], count_sum=[int(counts[x].sum()) for x in links])

    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kinds = {c: "string" if c == "groups_sha256" else "long" for c in columns}
    kinds["doc_id"] = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.mapInPandas(usual, ", ".join(f"{c} {k}" for c, k in kinds.items()))
