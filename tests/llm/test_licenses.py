"""License spans against a plain search, with edited notices and odd rows."""

import re

import pytest

from strata.llm import licenses

NOTICE = dict(licenses.NOTICES)["mit"]


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def mention_places(text):
    words = words_of(text)
    return [(i, label) for phrase, label in licenses.MENTIONS.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]


@pytest.fixture(scope="module")
def rows():
    edited = NOTICE.replace("free of charge", "at no charge").replace("without restriction", "restriction")
    return [
        (1, "Released under the MIT License. mit-license, MIT  license!", "x"), (2, None, "x"), (3, "", "x"), (4, "mit", "x"),
        (5, "Apache License\nand the GNU General Public\tLicense", "x"), (6, f"intro words {NOTICE} and more", "x"),
        (7, f"intro {edited} more", "x"), (8, NOTICE[:120], "x"), (9, "word " * 200_000 + "MIT license", "x"),
        (5, "Apache License\nand the GNU General Public\tLicense", "x"), (None, "the mit license", "x"),
        (10, "général public license, Mit Licenseé MITLICENSE", "x"), (11, f"{NOTICE}\n{NOTICE}", "x")]


def test_mentions_equal_a_plain_search(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string").withColumnRenamed("label", "text_hash")
    got = licenses.label_licenses(documents).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        places = mention_places(texts[r.doc_id])
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words_of(texts[r.doc_id])), len(places)), r
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None)), r
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_notices_are_found_whole_and_edited_but_not_from_a_fragment(spark, rows):
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = {r.doc_id: (r.labels, r.score) for r in licenses.label_licenses(documents).collect()}
    assert labels[6] == ("mit", 1.0)
    assert labels[7][0] == "mit" and 0.8 <= labels[7][1] < 1
    assert labels[8] == ("", 0.0)
    spans = [(r.first_word, r.last_word) for r in licenses.license_spans(documents).filter("doc_id in (6, 11)").orderBy("doc_id", "first_word").collect()]
    n = len(words_of(NOTICE))
    assert spans == [(2, n + 1), (0, n - 1), (n, 2 * n - 1)]


def test_empty_table(spark):
    assert licenses.label_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
