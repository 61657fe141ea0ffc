"""Phrases against a plain count of every phrase in every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerwatch.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, part string"


def plain_collocations(rows, least, inside_percent, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        often = {phrase: count for phrase, count in f.items() if len(phrase) > 1 and count >= least}
        scored = []
        for phrase, a in often.items():
            longer = [count for other, count in often.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:])]
            if any(100 * count >= inside_percent * a for count in longer):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank, phrase.decode(), -a, l, r, n, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_texts():
    rng = random.Random(2)
    words = ["New", "york", "city", "the", "THE", "Übung", "übung", "a\x01b", "x", "of", "東京"] + [f"w{i}" for i in range(30)]
    rows = [(i, "".join(rng.choices(words, k=1)[0] + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randint(0, 200))),
             rng.choice([None, "und", "en", "de"]), "p", "q") for i in range(150)]
    return rows + [(900, None, "en", "p", "q"), (901, "", None, "p", "q"), (902, " , . ", "fr", "p", "q"), (903, "new york " * 4000, "en", "p", "q")] + rows[:3]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least, inside, top in ((10, 50, 2000), (3, 30, 7)):
        got = phrases.collocations(docs, least, inside, top).collect()
        assert sorted(tuple(r) for r in got) == plain_collocations(rows, least, inside, top)
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_spilled_runs_merge_to_the_same_counts(monkeypatch):
    texts = [row[1] for row in made_up_texts() if row[1]]

    def merged(partitions):
        counter = phrases.PhraseCounter(partitions)
        runs = [run for text in texts for run in counter.add([text])] + list(counter.runs())
        found = {}
        for part in {run[0] for run in runs}:
            names, totals = phrases.merge_runs([run[1:] for run in runs if run[0] == part], 1)
            assert names == sorted(names) and not found.keys() & set(names)
            found.update(zip(names, totals.tolist(), strict=True))
        return found, len(runs)

    whole, few = merged(1)
    for name, small in (("FULL", 300), ("BURST", 8), ("_CHUNK", 50)):
        monkeypatch.setattr(phrases, name, small)
    spilled, many = merged(7)
    assert spilled == whole and many > few * 20
