"""Token alignment against whole texts encoded by both libraries and merged in plain loops."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from trafficflow.llm import token_alignment as ta

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    letters = "aeinorst  \n\t.,'\"0123ßéñ漢字🙂  \x1c\r-_<>/s"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(300)]
    texts += [None, "", " ", "  ", "a ", " a", "a  b", "a\n b", "a \n", "▁", "a▁b", "<|endoftext|>", "<s> </s>",
              "it's we'll", "x" * 3000, "word " * 2000, "é ﬁ ²", "a \x1c b"]
    return texts + texts[:20]


def brute_force(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{folder}/{FIRST}")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{SECOND}")
    letters, rows, counts = ta._byte_letters(), [], collections.Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        groups, links, i, j, at_a, at_b, ga, gb = [], [], 0, 0, 0, 0, [], []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            while i < len(a) or j < len(b):
                if at_a <= at_b:
                    at_a, ga, i = at_a + len(bytes_a[i]), [*ga, a[i]], i + 1
                else:
                    at_b, gb, j = at_b + len(bytes_b[j]), [*gb, b[j]], j + 1
                if at_a == at_b:
                    groups.append(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)))
                    links.append((ga[-1], gb[-1]))
                    ga, gb = [], []
        else:
            a = b = []
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, len(g), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for n_a, n_b, g, links in rows], counts


def test_alignment_equals_plain_loops(spark, folder, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in ta.aligned_documents(spark, str(tmp_path), folder).collect()}
    expected, _ = brute_force(texts, folder)
    assert {i: (texts[i], got[i], e) for i, e in enumerate(expected) if got[i] != e} == {}


def test_linked_ids_and_groups(spark, folder):
    first, second = (open(f"{folder}/{f}", "rb").read() for f in (FIRST, SECOND))
    texts = ["some words, some more", "some words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    aligned, pair = ta.align_tokens(docs, first, second, with_groups=True), ta.TokenPair(first, second)
    _, counts = brute_force(texts, folder)
    got = ta.linked_ids(spark, ta.count_links(aligned, pair.pairs), pair).collect()
    assert {(r["a"], r["b"]): r["n"] for r in got} == counts
    assert all(hashlib.sha256(r["groups"].encode()).hexdigest() == r["groups_sha256"] for r in aligned.collect())


def test_no_documents(spark, folder, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert ta.aligned_documents(spark, str(tmp_path), folder).collect() == []


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1000])
def test_pieces_of_any_size_find_the_same_ends(work):
    rng = np.random.default_rng(1)
    for _ in range(40):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        i, j = ta.merge_ends(a, b, work)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
