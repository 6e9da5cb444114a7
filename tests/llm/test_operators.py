"""The text operators against brute-force versions on small rows, odd ones included."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import contexttree, decontamination, jaccard, linededup, packing, sharding, topk, toxicity, urls
from strata.llm.text import join_wanted, likely_wanted

WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(WORDS[100:160]) + "."


def text(start, length=60):
    return " ".join(WORDS[(start * 7 + i) % 400] for i in range(length))


@pytest.fixture(scope="module")
def documents(spark):
    base = text(1, 100)
    rows = [(1, base, "a"), (2, base, "b"), (3, base.replace("w20 ", "edited "), "c"), (4, None, None), (5, "", "e"),
            (6, "short", "f"), (7, text(9) + ". " + PASSAGE, "g"), (8, text(30) + ". " + PASSAGE + "\n" + text(40), "h"),
            (8, text(30) + ". " + PASSAGE + "\n" + text(40), "h"), (9, "one line.\n" * 80, "i")]
    return spark.createDataFrame(rows, "doc_id long, text string, _set string")


def word_sets(rows, n):
    sets = {}
    for r in rows:
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    return sets


def test_similarity_classes_equal_brute_force(documents):
    sets = word_sets(documents.collect(), 4)
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if union and 100 * common >= 85 * union:
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similarity_classes(documents).collect()}
    assert got == {d: (len(s), label[d]) for d, s in sets.items()}
    assert {r.doc_id for r in jaccard.keep_one_of_each(documents).collect()} == {1, 4, 5, 6, 7, 8, 9}


@pytest.mark.parametrize("paired", [True, False])
def test_large_group_of_edited_copies_equals_brute_force(spark, monkeypatch, paired):
    """The same links come from pairs and from blocks of sets."""
    grouped = jaccard.connected_groups
    monkeypatch.setattr(jaccard, "connected_groups", lambda rows, files: grouped(rows, files).withColumn("_paired", F.lit(paired)))
    monkeypatch.setattr(jaccard, "PAIRED_SETS", 4)
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 900)
    chance = random.Random(5)
    rows = []
    for d in range(90):
        copy = text(1, 120).split()
        for _ in range(chance.choice([1, 2, 3, 4])):
            copy[chance.randrange(120)] = f"edit{chance.randrange(9)}"
        rows.append((d, " ".join(copy)))
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    sets = word_sets(copies.collect(), 4)
    label = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert 3 < len(set(label.values())) < 80
    assert {r.doc_id: r.component_id for r in jaccard.similarity_classes(copies).collect()} == label


def test_classes_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 90), (90, 95)]
    links = spark.createDataFrame(chain, "_a long, _b long")
    assert {r._set: r._class for r in jaccard.classes_of(links, 2).collect()} == dict.fromkeys(range(41), 0) | dict.fromkeys(
        (90, 95, 100), 90)


def test_long_lists_of_wanted_rows_pass_few_others(spark):
    rows, wanted = spark.range(40000).withColumnRenamed("id", "key"), spark.range(0, 40000, 20).selectExpr("id AS key", "-id AS more")
    passed = {r.key for r in likely_wanted(rows, wanted, "key", 2000).collect()}
    assert passed >= set(range(0, 40000, 20)) and len(passed) < 6000
    assert {tuple(r) for r in join_wanted(rows, wanted, "key", 10).collect()} == {(i, -i) for i in range(0, 40000, 20)}


def test_classes_are_the_same_with_more_sets_than_may_be_broadcast(documents, monkeypatch):
    expected = set(jaccard.similarity_classes(documents).collect())
    monkeypatch.setattr(jaccard, "join_wanted", lambda rows, wanted, key: join_wanted(rows, wanted, key, 0))
    assert set(jaccard.similarity_classes(documents).collect()) == expected


def test_sets_without_enough_common_shingles_are_closed(spark):
    """Sets 1 and 2 share the two shingles they ask for, 3 asks for two and shares one, 4 asks for one and shares it with 5."""
    rows = [(1, 50, 2, [10, 11]), (2, 50, 2, [10, 11, 12]), (3, 50, 2, [12]), (4, 9, 1, [13]), (5, 50, 3, [13])]
    shared = spark.createDataFrame(rows, "_set long, _size int, _matches int, _tokens array<long>")
    assert {r._set for r in jaccard.open_sets(shared, None).collect()} == {1, 2, 4, 5}
    classes = spark.createDataFrame([(1, 1), (2, 1)], "_set long, _class long")
    assert {r._set for r in jaccard.open_sets(shared, classes).collect()} == {4, 5}


def test_repeated_passages_go_and_first_copies_stay(documents):
    got = {r.doc_id: r for r in linededup.remove_repeats(documents).collect()}
    assert got[1].text == text(1, 100) and got[2].text == ""
    assert PASSAGE in got[7].text
    assert got[8].text == text(30) + ". " + text(40)
    assert got[4].text is None and got[5].text == "" and got[6].text == "short"
    assert got[9].text == "one line.\n"


def test_passage_inside_sentences_goes(spark):
    passage = " ".join(WORDS[100:160])
    rows = [(1, f"{text(1, 30)} {passage} {text(30, 20)}."), (2, f"{text(40, 30)} {passage} {text(50, 20)}.")]
    got = {r.doc_id: r for r in linededup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[1].removed_words == 0
    assert got[2].text == f"{text(40, 30)} {text(50, 20)}." and got[2].removed_words == 60


@pytest.mark.parametrize("length", [50, 7])
def test_repeated_passages_equal_brute_force(spark, length):
    chance = random.Random(length)
    rows = []
    for d in range(60):
        words = [chance.choice(WORDS[:30]) + chance.choice(["", "", "."]) for _ in range(chance.randrange(250))]
        for _ in range(chance.randrange(3)):
            source = chance.choice(rows)[1].split() if rows else []
            at, start = chance.randrange(len(words) + 1), chance.randrange(max(1, len(source) - length))
            words[at:at] = source[start:start + chance.choice([length - 1, length, length + 1, 2 * length, 150])]
        rows.append((d, "".join(w + chance.choice([" ", "  ", "\t", "\n"]) for w in words)))
    rows += [(60, "  again and " * 90), (61, rows[5][1])]
    seen, left = set(), {}
    for d, content in rows:
        words, gone = content.split(), set()
        for i in range(len(words) - length + 1):
            passage = tuple(words[i:i + length])
            if passage in seen:
                gone.update(range(i, i + length))
            seen.add(passage)
        left[d] = [w for i, w in enumerate(words) if i not in gone]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = linededup.remove_repeats(documents, passage_words=length).collect()
    assert {r.doc_id: r.text.split() for r in got} == left
    assert {r.doc_id: r.removed_words for r in got} == {d: len(c.split()) - len(left[d]) for d, c in rows}
    assert 10 < sum(r.removed_words > 0 for r in got) < 60


def test_passages_with_the_same_smallest_word_form_one_run(spark):
    chance = random.Random(3)
    rows = [(d, " ".join(chance.choices(WORDS[:60], k=size))) for d, size in enumerate([49, 50, 51, 300])]
    texts = spark.createDataFrame(rows, "_doc long, text string").withColumn("_text", F.lit(0))
    expected = set()
    for d, words in texts.select("_doc", linededup.hash_words(F.col("text"))).collect():
        anchors = [min(range(i, i + 26), key=words.__getitem__) for i in range(len(words) - 49)]
        expected |= {(d, anchors.index(a), count) for a, count in Counter(anchors).items()}
    got = linededup.find_segments(texts, 50).select("_doc", "_start", "_count").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("limit", [10, 1000])
def test_content_that_occurs_once_is_left_out_before_places_are_compared(spark, monkeypatch, limit):
    """By a list of the repeated content as well as by a bitmap, when the list is long."""
    monkeypatch.setattr(linededup, "BROADCAST_ROWS", limit)
    rows = spark.range(3000).withColumn("_anchor", F.when(F.col("id") < 200, F.col("id") % 100).otherwise(F.col("id")))
    got = {r.id for r in linededup.likely_repeated(rows, "_anchor").collect()}
    assert got >= set(range(200)) and len(got) < 600


def test_long_lists_of_repeats_cut_the_same_words(spark, documents, monkeypatch):
    expected = Counter(linededup.remove_repeats(documents).collect())
    monkeypatch.setattr(linededup, "BROADCAST_ROWS", 1)
    assert Counter(linededup.remove_repeats(documents).collect()) == expected


def test_words_part_at_tabs_and_not_at_every_blank(spark):
    rows = [(1, "\t".join(WORDS[:60])), (2, "\t".join(WORDS[:60])), (3, "  ".join(WORDS[100:149])), (4, "  ".join(WORDS[100:149]))]
    got = linededup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows) | {2: ""}


def test_rows_without_an_own_id_are_judged_too(spark):
    # Invented words and labels, made up for this test.
    bad, leak = "you are a wretched grumbler " + text(3), text(20) + " " + PASSAGE
    labelled = [(i, f"{'wretched grumbler' if i % 2 else 'kind'} {text(i * 5, 20)}") for i in range(100, 200)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in labelled], "doc_id long, toxic int")
    rows = [(None, bad), (None, leak), (None, text(1)), (1, text(1)), (2, text(30)), (2, text(30)), (2, text(45)), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")

    def left(result):
        return Counter(tuple(r) for r in result.select("doc_id", "text").collect())

    clean = toxicity.remove_toxic(documents.union(spark.createDataFrame(labelled, documents.schema)), labels)
    assert left(clean.filter("doc_id is null or doc_id < 100")) == Counter(rows) - Counter([(None, bad)])
    assert left(jaccard.keep_one_of_each(documents)) == Counter(rows) - Counter([(None, text(1)), (2, text(30))])
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert left(decontamination.remove_leaked(documents, items)) == Counter(rows) - Counter([(None, leak)])


def test_leaks_equal_brute_force(spark, documents):
    items = spark.createDataFrame([(1, PASSAGE), (2, PASSAGE.replace("w120", "other")), (3, text(3, 30) + " nowhere"),
                                   (4, None), (5, "short")], "item_id long, text string")
    sets, found = word_sets(documents.collect(), 5), set()
    for r in items.collect():
        wanted = word_sets([type("Row", (), {"doc_id": 0, "text": r.text})], 5)[0]
        if len((r.text or "").split()) >= 5:
            found |= {(d, r.item_id) for d, s in sets.items() if len(wanted & s) >= 0.8 * len(wanted)}
    assert found and {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, items).collect()} == found


def test_shards_are_balanced_and_keep_equal_texts_together(documents):
    rows = sharding.shard_documents(documents, 3).collect()
    assert len(rows) == 10
    assert len({r.shard for r in rows if r.doc_id in (1, 2)}) == 1
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_packing_places_every_token_once(documents):
    rows = packing.pack(documents.dropDuplicates(), F.size(F.split("text", " ")), lengths=(16, 64)).collect()
    bins = {}
    for r in rows:
        if r.sequence_id is not None:
            bins.setdefault((r.sequence_id, r.sequence_length), []).append((r.sequence_start, r.n_tokens))
    for (_, length), parts in bins.items():
        at = 0
        for start, n in sorted(parts):
            assert start == at
            at += n
        assert at <= length and (length == 16 or at > 16)
    whole = Counter()
    for r in rows:
        whole[r.doc_id] += r.n_tokens
    assert whole[1] == 100 and whole[4] == 0


def test_top_k_equals_sorting_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (300, 8))
    vectors[40] = vectors[41]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("inf")] * 8), (903, [float("nan")] * 8)]
    got = topk.search_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), 5).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        want = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_context_tree_equals_recursion():
    data, depth = b"abracadabra abracadabra", 2
    seen = Counter((data[i - depth:i], data[i]) for i in range(depth, len(data)))
    keys = np.array(sorted(int.from_bytes(c + bytes([x]), "big") for c, x in seen), dtype=np.uint64)
    counts = np.array([seen[int(k).to_bytes(3, "big")[:2], int(k) & 255] for k in keys])
    levels, _, _ = contexttree.weigh_contexts(keys, counts, depth, 0)
    got = contexttree.mix_levels(keys, levels, depth)

    def bits(context, k, node):
        n = [0, 0]
        for (c, x), m in seen.items():
            if c.endswith(context) and x >> (8 - k) == node:
                n[(x >> (7 - k)) & 1] += m
        return n

    def own(n):
        return math.exp(math.lgamma(n[0] + .5) + math.lgamma(n[1] + .5) - math.lgamma(sum(n) + 1)) / math.pi

    def whole(context, k, node):
        p = own(bits(context, k, node))
        if len(context) == depth:
            return p
        longer = {c[-len(context) - 1:] for c, _ in seen if c.endswith(context)}
        return (p + math.prod(whole(c, k, node) for c in longer)) / 2

    for key, value in zip(keys, got):
        context, x = int(key).to_bytes(3, "big")[:2], int(key) & 255
        total = 0.0
        for k in range(8):
            node, bit, mixed = x >> (8 - k), (x >> (7 - k)) & 1, None
            for d in range(depth, -1, -1):
                c = context[depth - d:]
                n = bits(c, k, node)
                here = (n[bit] + .5) / (sum(n) + 1)
                stop = 1.0 if d == depth else own(n) / 2 / whole(c, k, node)
                mixed = here if mixed is None else stop * here + (1 - stop) * mixed
            total += math.log10(mixed)
        assert value == pytest.approx(total, rel=1e-6)


def test_urls():
    rules = {"com": [("/", "allow")], "example.com": [("/en/", "block")], "www.example.com": [("/en/", "allow")]}
    assert urls.split_url("HTTP://WWW.Example.com/En/x?y#z") == ("www.example.com", "/En/x")
    assert urls.split_url(None) == urls.split_url("no scheme") == ("", "")
    assert urls.match_rule(rules, "a.www.example.com", "/en/1") == ("www.example.com/en/", "allow")
    assert urls.match_rule(rules, "m.example.com", "/en/1") == ("example.com/en/", "block")
    assert urls.match_rule(rules, "notexample.com", "/en/1") == ("com/", "allow")
    terms = urls.build_automaton(["casino"], ["free", "ads"])
    assert urls.count_terms(terms, "http://casino-win.org/free") == (1, 1)
    assert urls.count_terms(terms, "http://casinos.org/freedom?loads") == (0, 0)


def test_lexicon_folds_disguises_and_honours_exceptions():
    # Invented words and weights, made up for this test.
    terms = toxicity.build_automaton(toxicity.Lexicon({"idiot": 5.0, "trash ": 5.0}, ("trash can",)))
    assert toxicity.weigh(terms, "you 1d10t") == toxicity.weigh(terms, "you іdiоts") == 5.0
    assert toxicity.weigh(terms, "the trash can") == toxicity.weigh(terms, "trashy") == toxicity.weigh(terms, None) == 0
    assert toxicity.weigh(terms, "trash") > toxicity.weigh(terms, "trash " + "clean " * 200) > 0


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (jaccard.similarity_classes(none), linededup.remove_repeats(none), sharding.shard_documents(none),
                   packing.pack_documents(none), decontamination.find_leaks(none, items), contexttree.score_documents(none)):
        assert result.count() == 0
