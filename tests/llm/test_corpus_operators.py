"""Every corpus operator against a plain Python version, on small tables with odd rows: missing
values, empty and long texts, repeated rows, ties, and columns named like the operators' own."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm import (
    bpe, exact_dedup, jobs, language_id, license_scan, merkle, mixing, secret_scan, simhash, suffix_array, suffix_dedup, token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, key string, kept string, size long"
SPACE = re.compile("[\x20\x09-\x0d]")

# Texts and the secret in one of them are made up for the tests.
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards brew strong coffee near the old mill; " * 3
TEXTS = [
    None, "", "  \n", "one", "Two words", "two  WORDS", f"start {PASSAGE} end", f"{PASSAGE} another end", PASSAGE + "x", PASSAGE + "x",
    "line one\nline two\n\nline four", "ünï çødé 東京 \U0001f600 text", "a" * 3000, "word " * 900, "tab\tand\x0bfeed\x1codd",
    "<|endoftext|> in <|startoftext|>text", 'api_key = "0123456789abcdef0123456789abcdef" and more', "it's we'll 12,5 3.4 ... !?",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", [None, "b", "a"][i % 3], "k", "q", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[7]], SCHEMA)  # one row comes twice


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("weak_hash", [False, True])
def test_exact_groups(docs, empty, weak_hash):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    key = F.octet_length("text").cast("long") % 4 if weak_hash else None  # different texts collide
    got = exact_dedup.exact_groups(docs, key, bucket_bytes=500).collect()
    assert len(got) == len(rows)
    for r in got:
        text = SPACE.sub("", TEXTS[r.doc_id] or "")
        group = [(-len(t), i) for i, t in rows if SPACE.sub("", t) == text]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), r.doc_id == min(group)[1])
    assert exact_dedup.exact_groups(empty).count() == 0


def test_directory_splits_overfull_buckets():
    sizes = np.array([9, 1, 1, 1, 9, 1, 1, 1])
    assert exact_dedup.grow_directory(sizes, 100).tolist() == [0]
    buckets = exact_dedup.grow_directory(sizes, 10)
    assert len(buckets) == 8 and buckets[0] != buckets[4] and buckets[1] == buckets[5]


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(1)
    for symbols in (1, 2, 4, 250) * 40:
        text = rng.integers(0, symbols, rng.integers(1, 70)).astype("u1")
        data, order = text.tobytes(), suffix_array.suffix_array(text)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        before, common = suffix_array.common_prefixes(text, order)
        for a, b in zip(order[1:], order[:-1]):
            assert before[a] == b and common[a] == len(os.path.commonprefix([data[a:], data[b:]]))


@pytest.mark.parametrize("width,shard_contexts", [(100, 5000), (200, 5000), (100, 1), (200, 2), (65, 1)])
def test_repeated_strings_are_removed(docs, empty, width, shard_contexts):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = Counter(t[p:p + width] for _, t in texts for p in range(len(t) - width + 1))
    got = by_id(suffix_dedup.remove_repeats(docs, width, shard_contexts))
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - width + 1):
            if starts[text[p:p + width]] > 1:
                gone[p:p + width] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert tuple(got[doc_id])[1:] == (len(text), int(gone.sum()), spans, kept), doc_id
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_licenses_match_in_any_form(spark, docs, empty):
    known = spark.createDataFrame([("L1", "Sample Licence\nCopyright (c) 1999 A\nYou may use, copy & share this.")], "license_id string, text string")
    forms = ["SAMPLE LICENSE\n\n  Copyright 2024 Some One Else\nYou may use copy and share this", "Sample License. You may use, copy & share this. Or not.", None]
    found = license_scan.match_licenses(spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string"), known)
    assert [r.license_id for r in found.sort("doc_id").collect()] == ["L1", None, None]
    assert license_scan.match_licenses(docs, known).filter("license_id is not null").count() == 0
    assert license_scan.match_licenses(empty, known).count() == 0


def test_common_licenses_are_known(spark, tmp_path):
    # Every known text in capitals with a made-up owner, among the other documents of a table.
    known = license_scan.known_licenses(spark).collect()
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "ISC", "Zlib"} <= {r.license_id for r in known}
    rows = [(i, f"Copyright (c) 2020 Some One\n\n{r.text.upper()}") for i, r in enumerate(known)]
    others = [(1000 + i, f"text number {i}") for i in range(50)]
    spark.createDataFrame(rows + others, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(jobs.license_matches(spark, str(tmp_path)))
    assert [got[i].license_id for i, _ in rows] == [r.license_id for r in known]
    plain = {i: hashlib.sha256(text.encode()).hexdigest() for i, text in others}
    assert {i: (r.license_id, r.digest) for i, r in got.items() if i >= 1000} == {i: (None, d) for i, d in plain.items()}


def test_spellings_do_not_matter(spark):
    pairs = [*license_scan.SPELLINGS.items(), ("organise", "organize"), ("fulfil", "fulfill"), ("fulfilment", "fulfillment"),
             ("favour", "favor"), ("favourite", "favorite"), ("offence", "offense"), ("modelled", "modeled"), ("labelling", "labeling"),
             ("optimise", "optimize"), ("realise", "realize"), ("non-commercial", "noncommercial"), ("sub-license", "sublicense")]
    pairs = spark.createDataFrame([(f"You {a} it", f"You {b} it") for a, b in pairs], "a string, b string")
    assert pairs.filter(license_scan.canonical(F.col("a")) != license_scan.canonical(F.col("b"))).collect() == []


def test_bpe_equals_the_library(docs, empty):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for r in bpe.encode_documents(docs, vocabulary("word_bpe_49k.json")).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, vocabulary("word_bpe_49k.json")).count() == 0


def test_secrets(docs, empty):
    model = secret_scan.fit([f'see {n} = "{n * 2:032x}" or call 555-{n:04d} in {n} days' .replace("see", "token") for n in range(1, 300)])
    got = by_id(secret_scan.scan_documents(docs, model))
    assert [(s.kind, s.start, s.end) for s in got[16].spans if s.kind != "model"] == [("assign", 0, 43), ("hex", 11, 43)]
    assert not got[0].spans and not got[6].spans
    assert secret_scan.scan_documents(empty, secret_scan.learn_model(empty)).count() == 0
    text = 'door code = "9f86d081884c7d659a2feaa0c55ad015" for 12 guests'
    assert secret_scan.pattern_spans('token: ab1') == []
    assert [text[a:b] for a, b in model.spans(text)] in ([], ["9f86d081884c7d659a2feaa0c55ad015"])


def test_learned_secrets_need_no_digit():
    # Made-up secrets: letters alone, under names that the patterns know, among plain words.
    rng = np.random.default_rng(4)

    def letters(n):
        return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), n))

    plain = "the report was sent to all members and nobody asked why title = \"Summary\" was left out"
    texts = [f'{plain}\n{["token", "secret", "password"][i % 3]} = "{letters(12 + i % 12)}"\n{plain}' for i in range(200)]
    model = secret_scan.fit(texts)
    text = f'{plain}\npassphrase = "kJhGfDsAqWeRtYuIoP"\n{plain}'
    assert secret_scan.pattern_spans(text) == []
    assert [text[a:b] for a, b in model.spans(text)] == ["kJhGfDsAqWeRtYuIoP"]
    assert model.spans(plain) == []
    assert {"word before title", "word after was"} <= set(model.weights)


def test_secrets_of_other_forms_are_found(spark):
    # Made-up secrets. All that the model learns from are hexadecimal; other forms, names and
    # signs are held out, and so are the texts around them.
    rng = random.Random(6)
    letters, digits = string.ascii_letters, string.digits
    vocabulary_words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(400)]

    def plain():
        return " ".join(rng.choices(vocabulary_words, k=60))

    learned = [f'{plain()} token = "{rng.getrandbits(160):040x}" {plain()}' for _ in range(120)] + [plain() for _ in range(600)]
    model = secret_scan.learn_model(spark.createDataFrame([(t,) for t in learned], "text string"))
    forms = [("", letters, 20), ("", letters + digits, 20), ("ghp_", letters + digits, 36), ("sk-", letters + digits, 40), ("", letters + digits + "+/", 40)]
    found = wrong = 0
    for i in range(200):
        prefix, alphabet, size = forms[i % 5]
        value = prefix + "".join(rng.choices(alphabet, k=size)) + "=" * ("+" in alphabet)
        text = f'{plain()} {["passphrase = ", "credential: ", "login ", "auth="][i // 5 % 4]}"{value}" {plain()}'
        spans = [text[a:b] for a, b in model.spans(text)]
        found += value in spans
        wrong += sum(span not in value for span in spans)
    assert found >= 180 and wrong <= 4
    assert sum(len(model.spans(plain())) for _ in range(300)) <= 3
    assert not model.spans(f"{plain()} see getUserAccountDetails and my-long-package-name {plain()}")


def test_pattern_spans_equal_the_plain_rules(spark, tmp_path):
    # Made-up pieces of secrets and of what nearly is one.
    pieces = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", ":", "=", " = ", ":  ", "abc", "x-1/2+3.=", "AKIA",
              "AKIA" + "Q7" * 8, "AKIA" + "Z" * 15, "0123456789ab", "cafe" * 6, "\n", "é", "😀", "Kſ"]
    rng = random.Random(3)
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(600))]
    spark.createDataFrame([(i, t, "en", "a", "k", "q", 1) for i, t in enumerate(texts)], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(jobs.document_secrets(spark, str(tmp_path)))
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    assign = re.compile(f"""({name})["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m.group(2)) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m.group()) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m.group()) >= 24]
        base = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        r = got[i]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for _, k, _ in spans) for kind in range(3)], text
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), text
        assert [x for x in r.spans.split(",") if x and not x.startswith("model")] == base


def test_copies_do_not_swell_the_sample(spark):
    # Made-up secrets; one text fills most of the table.
    texts = [f'token = "{n:032x}" on day {n}' for n in range(30)]
    once = spark.createDataFrame([(t,) for t in texts], "text string")
    hot = once.unionByName(spark.range(500).select(F.lit(texts[3]).alias("text")))
    assert secret_scan.learn_model(hot, sample=10**6) == secret_scan.learn_model(once, sample=10**6)


def test_rare_secrets_are_learned_from(spark):
    # Made-up secrets in 3 of 6,000 texts, far fewer than one in each sample of 20.
    texts = spark.range(6000).select(F.when(F.col("id") % 2000 == 7, F.format_string('token = "%032x"', "id"))
                                     .otherwise(F.format_string("plain text number %d", "id")).alias("text"))
    assert secret_scan.learn_model(texts, sample=20).weights


def test_best_tags_equal_the_best_of_all(docs):
    rng = np.random.default_rng(5)
    steps = rng.normal(size=(3, 3)).round(2)
    steps[0, 2] = -1e3
    model = secret_scan.SecretModel({f"f{i}": rng.normal(size=3).round(2).tolist() for i in range(6)}, steps.tolist())
    for length in range(1, 6):
        chain = [[f"f{i}" for i in rng.choice(6, 2, replace=False)] for _ in range(length)]

        def score(tags):
            own = sum(model.weights[f][t] for names, t in zip(chain, tags) for f in names)
            return own + sum(steps[a, b] for a, b in zip(tags, tags[1:])) - 1e9 * (tags[0] == 2)

        every = [tuple(int(d) for d in np.base_repr(n, 3).zfill(length)) for n in range(3**length)]
        assert score(tuple(model.tag(chain))) == pytest.approx(max(map(score, every)))
    for _ in range(300):  # most tokens are clearly outside
        scores = rng.normal(size=(6, 3)) * 4 + [4, 0, 0]
        every_score = {t: sum(scores[i, k] for i, k in enumerate(t)) + sum(steps[a, b] for a, b in zip(t, t[1:])) - 1e9 * (t[0] == 2)
                       for t in product(range(3), repeat=6)}
        assert every_score[tuple(model.best_tags(scores))] == pytest.approx(max(every_score.values()))


def test_simhash_components(spark, empty):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "A b", "a B", "x"]
    for _ in range(25):
        base = rng.choice(words, 60).tolist()
        texts += [" ".join(base), " ".join(base[:-1]), " ".join([*base, "more"]), " ".join(base).upper()]
    got = by_id(simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    prints = []
    for text in texts:
        found = (text or "").lower().split()
        grams = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)}
    assert sum(r.leads for r in got.values()) == len(set(label))
    assert simhash.near_duplicates(empty).count() == 0


def test_close_pairs_link_across_tiles(spark):
    rng = np.random.default_rng(3)
    base = int(rng.integers(1 << 62))
    near = {base ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)}  # all within two bits of the base
    prints = np.array([base, *near], "u8").view("i8").tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2).collect()
    assert len(links) < 40 * len(prints)  # spanning links, not all pairs
    spread = spark.createDataFrame([((1 << n) - 1,) for n in range(63)] * 40, "fingerprint long").distinct()
    chain = simhash.link_fingerprints(spread, 1).collect()  # bit counts rise by one from each to the next
    assert len({x for r in chain for x in r}) == 63
    reach, edges = {prints[0]}, [(r.src, r.dst) for r in links]
    for _ in range(6):
        reach |= {x for e in edges if reach & set(e) for x in e}
    assert reach == set(prints)


def test_languages_on_held_out_texts(spark, empty, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).withColumn("out", language_id.held_out())
    profiles = language_id.learn_profiles(docs.filter("NOT out"))
    rows = docs.filter("out AND lang IS NOT NULL AND length(text) > 100").select("lang", profiles.column(F.col("text")).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in rows]) > 0.95
    assert profiles.predict([None, "", "12 + 3"]) [0] == ["und"] * 3
    assert language_id.learn_profiles(empty).predict(["text"])[0] == ["und"]


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = [(i, "w " * (1 + i * 7 % 23), [None, "a", "b", "c"][i % 4 if i % 7 else 1]) for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("source", "_mix.*").collect()
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 23 / 2  # half the largest document
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1  # full epochs come first
    assert mixing.share_out(60, [10, 20, 30], [3, 2, 1]) == [30, 20, 10]
    assert mixing.share_out(60, [5, 20, 35], [3, 2, 1]) == [15, 30, 15]
    first, second = (mixing.mix(docs).select("doc_id", "_mix.copies").sort("doc_id", "copies").collect() for _ in range(2))
    assert first == second and len(first) == len(TEXTS) + 1
    assert mixing.mix(empty).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_long_documents_do_not_end_the_mix(spark, seed):
    sizes = {"a": [10_000] + [5] * 1000, "b": [3] * 3000, "c": [4000, 900, 70, 8] * 20}
    rows = [(i, "w " * n, source) for source, own in sizes.items() for i, n in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, lambda sources: [4000.0, 9000.0, 101_560.0 - 0.5], seed=seed).select("source", "_mix.*").collect()
    for source in sizes:
        own = [r for r in mixed if r.source == source]
        missing = own[0].target - sum(r.size * r.copies for r in own)
        epochs = own[0].target // own[0].source_size
        assert missing < min(r.size for r in own if r.copies == epochs)  # no document left out would fit
        assert -missing <= max(sizes[source]) / 2


def test_merkle_trees(spark, docs, empty):
    trees = merkle.with_next(merkle.fingerprint_documents(docs), ["doc_id"], ranges=4).collect()
    assert len(trees) == len(TEXTS) + 1
    for a in trees:
        for b in trees:
            assert (a.fingerprint == b.fingerprint) == (a.text == b.text)
    ids = sorted(r.doc_id for r in trees)
    assert sorted((r.doc_id, r.next.doc_id) for r in trees) == sorted(zip(ids, [*ids[1:], ids[0]]))
    lines = [f"paragraph {i}" for i in range(40)]
    pair = spark.createDataFrame([("\n".join(lines), "\n".join([*lines[:20], "changed", *lines[21:]]))], "a string, b string")
    a, b = merkle.leaves(F.col("a")), merkle.leaves(F.col("b"))
    found = pair.select(merkle.edited_leaves(a, b).alias("places"), merkle.likeness(a, b).alias("near")).first()
    assert found.places == [20] and found.near == pytest.approx(39 / 40)
    assert merkle.with_next(merkle.fingerprint_documents(empty), ["text"]).count() == 0


def test_an_insertion_touches_few_sections(spark):
    lines = [f"paragraph {i}" for i in range(300)]
    pair = spark.createDataFrame([("\n".join([*lines[:3], "inserted", *lines[3:]]), "\n".join(lines), "")], "a string, b string, c string")
    a, b, c = (merkle.leaves(F.col(name)) for name in "abc")
    found = pair.select(merkle.edited_leaves(a, b).alias("new"), merkle.edited_leaves(b, a).alias("gone"),
                        merkle.edited_leaves(c, a).alias("none"), F.size(merkle.edited_leaves(b, c)).alias("all"),
                        F.size(merkle.branches(b)).alias("sections"),
                        F.size(F.array_except(merkle.branches(a), merkle.branches(b))).alias("touched")).first()
    assert (found.new, found.gone, found.none, found.all) == ([3], [], [], 300)
    assert found.touched <= 2 < found.sections


def test_edit_fingerprints_equal_brute_force(spark, tmp_path):
    texts = [*TEXTS, "\n".join(f"line {i % 70}" for i in range(200))]
    rows = [(3 * i, t, "en", "a", "k", "q", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(jobs.edit_fingerprints(spark, str(tmp_path)))

    def pieces(text):
        return set(re.findall(r"[^\n]{1,64}\n*|\n+", text))

    def near(a, b):
        a, b = pieces(a), pieces(b)
        return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0

    prints = {}
    for i, text in enumerate(texts):
        text, following, r = text or "", texts[(i + 1) % len(texts)] or "", got[3 * i]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_edited, r.near_next) == (pytest.approx(near(text, edited)), pytest.approx(near(text, following)))
        for value, of in ((r.fingerprint, text), (r.edited_fingerprint, edited)):
            assert prints.setdefault(value, of) == of
    assert len(got) == len(texts) and len(prints) == len(set(prints.values()))


def test_token_files_round_trip(docs, empty):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(docs, path, end_id=2)
    start = 0
    for r in sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start):
        ids = [*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(manifest, [3, 12, 99]).sort("doc_id").collect()] == [3, 12]
    assert token_files.read_token_files(token_files.write_token_files(empty, path, end_id=2)).count() == 0


def random_texts(count):
    """Made-up texts of words, marks, special tokens and all kinds of white space."""
    pieces = ["a", "two", "Words", "it's", "we'll", "12", "3.5", ".", ",", "...", "!?", "'", "ünï", "東京", "<|endoftext|>", "\U0001f600", "-",
              " ", " ", " ", " ", "  ", "\n", "\n", "\n\n", " \n", "\n ", "\t", "\r\n", "\x0b", "\x1c", "\xa0", "\u3000", "\u2009"]
    rng = np.random.default_rng(7)
    return ["one two\n", "a b \n \n", "First one.\n\nSecond one.\n"] + [
        "".join(rng.choice(pieces, rng.integers(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("name,encode", [
    ("byte_bpe_50k.json", lambda path, texts: token_files.WordCache(path).encode(texts)),
    ("word_bpe_49k.json", lambda path, texts: [np.frombuffer(bpe.vocabulary(path).encode(t), "<u4") for t in texts]),
])
def test_ids_of_random_texts_equal_the_library(name, encode):
    texts = random_texts(20_000)
    library = Tokenizer.from_file(vocabulary(name))
    library.no_truncation()
    library.no_padding()
    for text, ids in zip(texts, encode(vocabulary(name), texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
