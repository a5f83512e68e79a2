"""The corpus operators against plain brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from trafficflow.llm import (
    decontamination, mixing, near_duplicates, quality_classifier, quality_rules, repeated_text, secrets, sharding,
    toxicity, warc,
)
from trafficflow.llm.components import components

#: Columns of the caller that share names with those the operators form inside.
CLASHING = "size int, cell int, node long, hits string, items string, registers int, spans string, _m int, number int"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, repeats, nothing at all, and one very long text."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeilnorstuüñ", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n)).capitalize() + "."

    base, passage = prose(120), prose(60)
    near = [re.sub(r"(\w+)", lambda m: rng.choice(words) if rng.random() < 0.02 else m[0], base) for _ in range(12)]
    texts = [base, base, base, *near, None, "", " \n\t", "one", "ONE", "one two", "x" * 900, "ab " * 300]
    texts += [f"{prose(40)}\n{passage}\n{prose(30)}" for _ in range(6)]
    return texts + [prose(rng.randint(1, 150)) for _ in range(25)] + [prose(9000)]


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["b", "a", None, "ü", "a", "a"]
    rows = [(i, t, sources[i % 6], "en", *[None] * 9) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, lang string, {CLASHING}").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture(scope="module")
def labels(spark, docs):
    return docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").union(
        spark.createDataFrame([(None, None, None)], "doc_id long, quality int, toxic int"))


def test_shards_hold_equal_numbers_of_rows_without_gaps(docs, texts):
    rows = sharding.assign_shards(docs, shards=7, virtual_nodes=16).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    slots = collections.defaultdict(list)
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_a_hot_text_spreads_over_shards_and_few_rows_move_when_one_is_added(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "if(id < 1000, 'same', concat('text ', id)) AS text")
    few, more = (sharding.assign_shards(rows, shards=n) for n in (10, 11))
    assert [r["count"] for r in few.groupBy("shard").count().collect()] == [300] * 10
    unique = few.where("doc_id >= 1000").alias("a").join(more.alias("b"), "doc_id")
    assert unique.where("a.shard <> b.shard").count() < 1000  # dealing anew would move about 1800 of 2000


def test_mix_reaches_targets_and_never_takes_more_than_twice(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert rows == mixing.mix_sources(docs).collect() or sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == words
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken = collections.Counter()
    for r in rows:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - target) <= 1 + 0.01 * target for (_, target), n in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(words.values()))


def test_sources_smaller_than_a_block_reach_their_targets(spark):
    rows = [(i, "word " * 100, "large") for i in range(100)] + [(1000 + i, "word " * 10, f"small {i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, shards=2, blocks_per_shard=4).collect()
    small = [r for r in mixed if r["doc_id"] >= 1000]
    assert all(r["taken"] == round(r["target"]) > 0 for r in small)


def test_every_shard_holds_its_quota_of_a_source(spark):
    docs = spark.range(800).selectExpr("id AS doc_id", "repeat('word ', 10) AS text", "concat('s', id % 2) AS source")
    mixed = mixing.mix_sources(docs, shards=4, blocks_per_shard=50).collect()
    assert all(bool(r["shards"]) == (r["taken"] > 0) for r in mixed)
    for source in (0, 1):
        of = [r for r in mixed if r["doc_id"] % 2 == source]
        share = sum(r["taken"] for r in of) / 4
        for shard in range(4):
            inside = sum(r["taken"] for r in of if r["shards"] == [shard])
            touching = sum(r["taken"] for r in of if shard in r["shards"])
            assert inside - 50 <= share <= touching + 50


def test_the_quotas_decide_what_a_source_gives(spark):
    docs = spark.range(900).selectExpr("id AS doc_id", "repeat('word ', 10) AS text", "concat('s', id % 3) AS source")
    for per_shard in (1, 2, 40):
        mixed = mixing.mix_sources(docs, shards=5, blocks_per_shard=per_shard).collect()
        targets = {r["doc_id"] % 3: r["target"] for r in mixed}
        quotients = sorted((-t / (2 * k + 1), i) for i, t in targets.items() for k in range(5 * per_shard))
        seats = collections.Counter(i for _, i in quotients[: 5 * per_shard])
        taken = collections.Counter()
        for r in mixed:
            taken[r["doc_id"] % 3] += r["taken"]
        block = 13_500 / (5 * per_shard)
        assert taken == {i: min(6000, round(n * block)) for i, n in seats.items()}


def test_quotas_of_every_shard_equal_runs_of_awards(spark):
    rng = random.Random(8)
    rows = [(i, float(rng.choice([1, 5, 5, 80, 3000]))) for i in range(60)]
    total = sum(t for _, t in rows)
    targets = spark.createDataFrame([(*r, total) for r in rows], "number int, target double, wanted double")
    awards = sorted((-t / (2 * k + 1), i, k) for i, t in rows for k in range(80))[:77]
    expected = collections.Counter((i, n // 11) for n, (_, i, _) in enumerate(awards))
    got = {(r["number"], r["shard"]): r["blocks"] for r in mixing.block_quotas(targets, 7, 11).collect()}
    assert got == expected


def test_targets_stop_at_twice_the_size_and_pass_on_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    target = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert target == {"a": 20.0, "b": pytest.approx(295 / 3), "c": pytest.approx(590 / 3), None: 0.0}


def test_quotas_follow_highest_quotients(spark):
    rows = [(1, 530.0, 1000.0), (2, 240.0, 1000.0), (3, 230.0, 1000.0)]
    targets = spark.createDataFrame(rows, "number int, target double, wanted double")
    quotas = mixing.block_quotas(targets, shards=2, blocks_per_shard=5).groupBy("number").sum("blocks").collect()
    seats = collections.Counter(i for _, i in sorted(
        ((-t / (2 * k + 1), i) for i, t, _ in rows for k in range(10)))[:10])
    assert {r[0]: r[1] for r in quotas} == seats


def test_archives_give_every_page_back(spark, tmp_path):
    texts = ["<p>ü</p>", "<p>ü</p>", None, "", "b" * 200_000, "<p>ü</p>", "\r\n\r\nWARC/1.1"]
    rows = [(i, f"http://x/{i}\n" if i % 2 else None, t, 0) for i, t in enumerate(texts)] + [(1, "http://x/1", texts[1], 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    warc.write_warc(pages, f"{tmp_path}/a")
    found = warc.read_warc(spark, f"{tmp_path}/a", piece=100).collect()
    assert len(found) == len(rows)
    for r in found:
        page = int(re.search(r"\d+", r["record_id"])[0])
        raw = (texts[page] or "").encode()
        first = [(t or "").encode() for t in texts].index(raw)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert r["payload_bytes"] == len(raw)
        if first == page:
            assert (r["record_type"], r["verified"], bytes(r["payload"])) == ("response", True, raw)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", f"<urn:page:{first}>", None)


def test_damaged_archives_raise_errors():
    record = warc.make_record(1, None, b"abc", None, "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(iter([record[:50], record[50:] + warc.BLANK + record])))) == 2
    with pytest.raises(ValueError):
        list(warc.read_records(iter([record[:-9]])))


def _covered_bytes(raws: list[bytes], length: int = 200) -> list[set[int]]:
    seen = collections.Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    return [{j for i in range(len(r) - length + 1) if seen[r[i:i + length]] > 1 for j in range(i, i + length)}
            for r in raws]


def test_repeated_text_is_removed_to_the_byte(docs, texts):
    ids = [i for i, t in texts.items()]
    raws = [(texts[i] or "").encode() for i in ids]
    got = {r["doc_id"]: r for r in repeated_text.remove_repeated_text(docs).collect()}
    for i, raw, gone in zip(ids, raws, _covered_bytes(raws)):
        kept = bytes(b for j, b in enumerate(raw) if j not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(raw), len(gone))
        assert len(got[i]["spans"]) == sum(j - 1 not in gone for j in gone)
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_windows_are_found(spark, docs, texts, block_bytes):
    passages = [texts[30], texts[40], "one two", "ONE", None, "", "...", texts[40]]
    items = spark.createDataFrame([(i if i < 7 else None, t) for i, t in enumerate(passages)], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_contamination(docs, items, block_bytes=block_bytes).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in texts.items():
        w, hit, named = words(text), set(), set()
        for k, passage in enumerate(passages):
            item = words(passage)
            size = min(10, len(item))
            windows = {tuple(item[a:a + size]) for a in range(len(item) - size + 1)} if item else set()
            at = [a for a in range(len(w) - size + 1) if tuple(w[a:a + size]) in windows]
            hit.update(b for a in at for b in range(a, a + size))
            named |= {str(k)} if at and k < 7 else set()
        runs = got[i]["hits"]
        assert {b for x, y in zip(runs[::2], runs[1::2]) for b in range(x, y)} == hit
        assert (got[i]["n_words"], got[i]["items"]) == (len(w), sorted(named))


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, width):
    sets = {}
    for i, text in texts.items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets[i] = {tuple(w[a:a + width]) for a in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, width).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (group[i] == i) for i, r in got.items())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1050)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["component"] for r in found if r["node"] < 200 and r["node"] != 7} == {100}
    assert {r["component"] for r in found if r["node"] >= 1000} == {7}


def test_rule_counts_match_plain_loops(docs, texts):
    for r in quality_rules.measure(docs.select("doc_id", "text")).select("doc_id", "_m.*").collect():
        text = texts[r["doc_id"]] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.split()]
        windows = collections.Counter(tuple(w[a:a + 8]) for a in range(len(w) - 7))
        again = {b for a in range(len(w) - 7) if windows[tuple(w[a:a + 8])] > 1 for b in range(a, a + 8)}
        assert (r["n_words"], r["word_chars"]) == (len(w), sum(map(len, w)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(again))


def test_cutoffs_reject_few_good_documents(spark):
    good = spark.range(4000).selectExpr(
        "'en' AS lang", "concat(repeat('word ', 50), repeat('# ', cast(rand(5) * 10 AS int))) AS text")
    measured = quality_rules.measure(good)
    cutoffs = quality_rules.risk_controlled_cutoffs(measured).first()["cutoffs"]
    shares = [x["_m"]["n_symbols"] / x["_m"]["n_words"] for x in measured.collect()]
    assert cutoffs["symbols"] < 0.3 and sum(s > cutoffs["symbols"] for s in shares) <= 0.01 * len(shares)
    assert quality_rules.risk_controlled_cutoffs(measured.limit(50)).count() == 0  # too few to prove anything


@pytest.mark.parametrize("symbols, cutoff", [(1, 0.02), (2, 0.02), (3, 0.04), (14, 0.14), (15, 0.16)])
def test_cutoffs_are_the_strictest_that_good_documents_keep(spark, symbols, cutoff):
    # A share of symbols in 100 words: the strictest cutoff it does not exceed.
    assert cutoff == min(c for c in quality_rules.CUTOFFS if symbols / 100 <= c)
    text = "word " * (100 - symbols) + "# " * symbols
    good = spark.range(2000).select(F.lit("en").alias("lang"), F.lit(text).alias("text"))
    assert quality_rules.risk_controlled_cutoffs(quality_rules.measure(good)).first()["cutoffs"]["symbols"] == cutoff


def test_pattern_spans_match_the_rules_and_the_grammar_finds_unannounced_keys(spark):
    # Made-up credentials: random characters in the usual formats.
    rng = random.Random(5)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(200)]
    rows = [(i, f'Some ordinary words ü token = "{k}" and more of them') for i, k in enumerate(keys)]
    rows += [(900, "id 0f3a9c71b2e84d65a0 here"), (901, "card 4916338506082832 here"), (902, None), (903, ""),
             (904, "password: abc PASSWORD=abcdef AKIA" + "Q" * 16 + " AKIAQQ"), (905, "extraordinarilylongword here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(
        docs, secrets.learn_grammars(docs)).collect()}
    assert got[0] == [("assign", 22, 71), ("hex", 31, 71)]
    assert got[900] == [("learned", 3, 21)]
    assert got[904] == [("assign", 14, 29), ("access", 30, 50)]
    assert got[901] == got[902] == got[903] == got[905] == []


def test_grammars_learn_from_rare_credentials_of_all_documents(spark):
    # Made-up credentials: random characters in a usual format.
    rare = F.when(F.col("id") % 1000 == 0, F.concat(F.lit(" "), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 40)))
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some ordinary words"), F.coalesce(rare, F.lit(""))).alias("text"))
    learned = secrets.learn_grammars(docs)
    assert len(learned["grammars"]) == 1
    # Of "some ordinary words", 13 letters are not a to f.
    assert learned["rates"]["g"] == pytest.approx(40_000 * 13 / (40_000 * 19 + 40 * 41))


def test_keys_without_digits_are_found(spark):
    # Made-up credentials: random characters in a usual format.
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    rows = [(i, "some ordinary words " * 20 + "token = " + "".join(rng.choices(letters + "0123456789", k=20))) for i in range(300)]
    rows += [(900, "id " + "".join(rng.choices(letters, k=20)) + " here"), (901, "an extraordinarilylongword here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(
        docs, secrets.learn_grammars(docs)).collect()}
    assert got[900] == [("learned", 3, 23)] and got[901] == []


def test_toxicity_knows_terms_misspellings_and_quotations(spark):
    # Made-up insults stand for real ones.
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=30) + (["grumblewart", "zonkhead"] if i % 5 == 0 else [])), int(i % 5 == 0))
            for i in range(400)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    terms = toxicity.learn_terms(sample)
    tests = ["you zonkhead", "you zonkhaed and zonkheed", "plain words", None, "", 'they wrote "zonkhead" there']
    docs = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    found = toxicity.score_toxicity(docs, terms, toxicity.learn_misspellings(sample, terms)).collect()
    score = [r["score"] for r in sorted(found)]
    assert score[0] > 0.9 > score[1] > 0.3 > score[2] and score[2] == score[3] == score[4] < score[5] < score[0]


def test_misspellings_count_for_words_with_inflections(spark):
    # Made-up insults stand for real ones.
    rows = [(f"some harmless words {i}", 0) for i in range(400)]
    rows += [(f"harmless zonkhead {i}", 1) for i in range(60)] + [(f"harmless zonkheads {i}", 1) for i in range(40)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    trie = toxicity.FuzzyTrie(terms)
    weights = [trie.weight(w, {}) for w in ("zonkhead", "zonkheadish", "zonkh3ad", "zonkhh3ad")]
    assert weights[0] > 0.9 and weights[1] > 0.9 > weights[2] > 0.5 and weights[3] == 0


def test_misspellings_may_change_the_first_letter(spark):
    # Made-up insults stand for real ones; "umbler" is an ordinary word here.
    rows = [(f"harmless umbler {i}", 0) for i in range(100)]
    rows += [(f"harmless zonkhead and bumbler {i}", 1) for i in range(60)]
    sample = spark.createDataFrame(rows, "text string, label int")
    terms = toxicity.learn_terms(sample)
    trie, misspelled = toxicity.FuzzyTrie(terms), toxicity.learn_misspellings(sample, terms)
    weights = [trie.weight(w, misspelled) for w in ("2onkhead", "xzonkhead", "onkhead", "bumb1er", "umbler", "xxonkhead")]
    assert min(weights[:4]) > 0.5 and weights[4] < 0.05 and weights[5] == 0


def test_a_term_is_quoted_only_if_every_use_is(spark):
    # Made-up insults stand for real ones.
    far = " and so on" * 10
    tests = ['they wrote "zonkhead" there', f'they wrote "zonkhead" there{far} you zonkhead', "they wrote “zonkhead” there",
             f'a zonkheadless word{far} they wrote "zonkhead" there', "you zonkhead"]
    docs = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    score = [r["score"] for r in sorted(toxicity.score_toxicity(docs, {"zonkhead\0": 0.9}, {}).collect())]
    assert score[0] == score[2] == score[3] < 0.3 and score[1] == score[4] > 0.9


@pytest.mark.parametrize("query, label, folds, fold, least", [
    (toxicity.toxic_documents, "toxic", 4, 2, 0.9), (quality_classifier.document_quality, "quality", 3, 1, 0.95)])
def test_held_out_accuracy(spark, data_root, query, label, folds, fold, least):
    folder = f"{data_root}/sf0.01"
    known = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in query(spark, folder).collect() if r["held_out"] and r["doc_id"] in known]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % folds == fold for r in rows)
    assert sum(r["predicted"] == known[r["doc_id"]] for r in rows) >= least * len(rows)


def test_empty_tables_give_empty_results(spark, docs, labels, tmp_path):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    results = [
        sharding.assign_shards(none), mixing.mix_sources(none), repeated_text.remove_repeated_text(none),
        near_duplicates.near_duplicates(none), decontamination.find_contamination(none, items),
        quality_rules.good_documents(none, labels.limit(0)), warc.read_warc(spark, f"{tmp_path}/none"),
        secrets.find_secrets(none, secrets.learn_grammars(none)),
        toxicity.score_toxicity(none, toxicity.learn_terms(none.selectExpr("text", "1 AS label")), {}),
        quality_classifier.score_quality(none, quality_classifier.train(none, none)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_null_ids_and_repeated_rows_do_no_harm(spark, docs, labels):
    odd = docs.union(docs.limit(20)).union(docs.limit(9).withColumn("doc_id", F.lit(None).cast("long")))
    n = odd.count()
    results = [
        sharding.assign_shards(odd), mixing.mix_sources(odd), repeated_text.remove_repeated_text(odd),
        near_duplicates.near_duplicates(odd), quality_classifier.score_quality(odd, quality_classifier.train(odd, docs)),
        secrets.find_secrets(odd, secrets.learn_grammars(odd)), toxicity.score_toxicity(odd, {}, {}),
    ]
    assert [r.count() for r in results] == [n] * len(results)
    assert quality_rules.good_documents(odd, labels).columns == docs.columns


def test_toxicity_needs_no_frequent_terms(spark):
    few = spark.createDataFrame([("some words", 0), ("other words", 1), (None, 1), ("", 1)], "text string, label int")
    rare = spark.createDataFrame([(None, 0)] * 30 + [(None, 1)] * 20, "text string, label int")
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for sample in (few, rare, few.limit(0)):
        terms = toxicity.learn_terms(sample)
        assert terms == {}
        scores = toxicity.score_toxicity(docs, terms, toxicity.learn_misspellings(sample, terms)).collect()
        assert [r["score"] for r in scores] == pytest.approx([0.02] * 2)
