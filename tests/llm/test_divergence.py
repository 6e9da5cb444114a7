"""The source audit against exact counts in plain Python."""

import random
import re
from collections import Counter

from strata.llm import divergence


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(rows, least, shown):
    rows = [tuple(x or "" for x in r) for r in rows]
    out = set()
    for lang in {r[1] for r in rows}:
        held, counts = Counter(), {r[2]: Counter() for r in rows if r[1] == lang}
        for text, of, source in rows:
            if of == lang:
                held.update(set(terms_of(text)))
                counts[source].update(terms_of(text))
        kept = [t for t, n in held.items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        for source, count in counts.items():
            own = shares(count)
            far = [(-sum(abs(own[t] - shares(counts[o])[t]) for t in kept), o.encode()) for o in counts if o != source]
            more = [(whole[t] - own[t], t.encode()) for t in kept if count[t] and own[t] > whole[t]]
            for part, ranked in (("pair", sorted(far)), ("term", sorted(more)[:shown])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_audit_equals_brute_force(spark):
    chance = random.Random(3)
    vocabulary = ["a", "Abcdefgh", "abcdefghi", "abcdefghijklmnopqrstuvwx", "abcdefghijklmnopqrstuvwy", "éclair", "日本", "x"]
    rows = [(" ".join(chance.choices(vocabulary, weights=range(1, 9), k=chance.randrange(12))), chance.choice(["en", "fr", None]),
             chance.choice(["s1", "s2", "S3", None])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("", "de", "one"), ("9,1 ..", "de", "two"), ("x-x\nx" * 60_000, "en", "s1"), rows[0], rows[0]]
    documents = spark.createDataFrame([(*r, 1, "z") for r in rows], "text string, lang string, source string, n int, term string")
    got = [tuple(r) for r in divergence.audit_sources(documents, least=20, shown=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, 20, 4)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
