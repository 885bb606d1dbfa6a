"""Operators against brute-force versions and hand-written cases, odd rows included."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cartflow.llm import decontamination, language, mixing, modeling, neighbours, quality, repeats, secrets, simhash, warc
from cartflow.llm.components import connected
from tests.llm.conftest import ODD, SCHEMA, words


def texts(rows):
    return sorted(((r["doc_id"], r["text"]) for r in rows.collect()), key=str)


def test_mix_reaches_its_targets(make):
    docs = make(*((i, words(i, 5 + i % 40), "abc"[min(2, i % 5)]) for i in range(600)))
    sized = mixing.sizes(docs)
    rates = {r["source"]: r for r in mixing.rates(sized, mixing.cycled(3, 1, 2)).collect()}
    total = sum(r["source_size"] for r in rates.values())
    assert sum(r["target"] for r in rates.values()) == pytest.approx(1.5 * total)
    assert all(r["target"] <= 2 * r["source_size"] + 1e-6 for r in rates.values())
    mixed = mixing.mix(docs, mixing.cycled(3, 1, 2))
    assert mixed.columns == docs.columns
    taken = {r["source"]: r["n"] for r in mixing.sizes(mixed).groupBy("source").agg(F.sum("size").alias("n")).collect()}
    for source, rate in rates.items():
        assert taken[source] == pytest.approx(rate["target"], rel=0.02)
    assert max(Counter(r["doc_id"] for r in mixed.collect()).values()) <= 2
    assert texts(mixed) == texts(mixing.mix(docs, mixing.cycled(3, 1, 2)))


def test_excess_goes_to_the_others_by_weight(make):
    # Words 10, 100, 100; weights 3, 1, 2; 315 to share: a stops at 20, c at 200, b gets the rest.
    docs = make((1, words(1, 10), "a"), (2, words(2, 100), "b"), (3, words(3, 100), "c"))
    rates = mixing.rates(mixing.sizes(docs), mixing.cycled(3, 1, 2)).orderBy("source").collect()
    assert [round(r["target"], 6) for r in rates] == [20, 98.333333, 196.666667]


def test_fingerprints_follow_their_definition():
    text = "The quick Brown fox\njumps over é"
    found = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 5)
    assert simhash.fingerprint(text.encode()) % 2**64 == want
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("block", [4, 1024])
def test_links_are_those_of_all_pairs(spark, block):
    draw = np.random.default_rng(3)
    fps = {int(x) for x in draw.integers(-2**63, 2**63 - 1, 60)} | {0, -1}
    for fp in list(fps):
        for _ in range(6):
            fp ^= sum({1 << int(b) for b in draw.integers(0, 63, draw.integers(1, 6))})
            fps.add(fp)
    fps = sorted(fps)
    table = spark.createDataFrame([(f,) for f in fps], "fp bigint")
    roots = {r["node"]: r["root"] for r in connected(simhash.links(table, 3, block)).collect()}
    group = {f: f for f in fps}

    def top(f):
        while group[f] != f:
            f = group[f]
        return f
    for i, a in enumerate(fps):
        for b in fps[i + 1:]:
            if ((a ^ b) % 2**64).bit_count() <= 3:
                group[top(a)] = top(b)
    same = lambda f: {frozenset(x for x in fps if f(x) == f(y)) for y in fps}
    assert same(top) == same(lambda f: roots.get(f, f))


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1200)] + [(5000, 5000)]
    found = connected(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert len(found) == 401 and len({r["root"] for r in found}) == 2
    assert connected(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_one_of_each_near_duplicate_group_stays(make):
    docs = make(*ODD)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # 1 to 3 have no words; 6, the last row and the second row of 5 repeat the text of 5.
    assert [i for i, _ in texts(kept) if i is not None] == [1, 4, 5, 8, 9]
    assert words(7, 30) in [t for i, t in texts(kept) if i is None]


def test_near_duplicates_are_judged_by_row(make):
    copy, shared, own = (words(i, 60) for i in (600, 601, 602))
    docs = make((None, copy, "a"), (None, copy, "a"), (None, copy, "b"), (40, shared, "a"), (50, shared, "a"), (50, own, "a"))
    kept = simhash.drop_near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(None, copy), (40, shared), (50, own)])


def plain_secrets(text: str) -> list[tuple[int, int, str]]:
    """The three base kinds by ordinary regular expressions."""
    found = [(m.start(), m.end(), "assign") for m in re.finditer(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 8]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def test_secrets_match_regular_expressions():
    # These credentials are made up for the test.
    pieces = ["password", "PassWd", "secret", "token", "api_key", '"', "'", " ", ":", "=", "AKIA", "ABCD1234EFGH", "abcdef012345",
              "é", "\n", "x", "longvalue123", "0" * 31, "a", "ghp_", "AKIAAKIAAKIA"]
    draw, scanner = np.random.default_rng(1), secrets.Scanner()
    for _ in range(5000):
        text = "".join(draw.choice(pieces, draw.integers(1, 14)))
        found = [(a, b, secrets.RULES[k].kind) for a, b, k in scanner.spans(text.encode()) if k < 3]
        assert sorted(found) == sorted(plain_secrets(text)), text


def test_redact_replaces_whole_secrets_only(make):
    # These credentials are made up for the test.
    text = "é password = 'hunter2hunter2', key ghp_" + "a1B2" * 9 + " end"
    docs = make((1, text, "a"), *ODD)
    clean = secrets.redact(docs)
    assert clean.columns == docs.columns
    row = clean.where("doc_id = 1 and text is not null").first()
    assert row["text"] == "é <redacted>', key <redacted> end" and row["n_chars"] == len(row["text"])
    assert texts(clean.where("text not like '%<redacted>%' or text is null")) == texts(make(*ODD))


def test_windows_of_benchmark_items_are_found(make, spark):
    item = words(100, 30)
    changed = item.split()
    changed[29] = "other"
    half = " ".join(item.split()[:15])
    docs = make((1, f"{words(1, 50)} {item.upper()} {words(2, 50)}", "a"), (2, " ".join(changed), "a"), (3, half + " " + words(3, 80), "a"),
                (4, words(4, 200), "a"), (5, "short text", "a"), (6, "a short text here now", "a"), *((i, t, s) for i, t, s in ODD if i is None))
    bench = spark.createDataFrame([(7, item), (8, "short text"), (9, None), (10, ""), (None, item), (11, item)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"], r["start"]) for r in decontamination.leaks(docs, bench).collect()}
    assert found == {(1, 7, 50), (2, 7, 0), (5, 8, 0)}
    kept = decontamination.drop_leaks(docs, bench)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 6, None}


def test_benchmark_items_in_another_order_match_brute_force(make, spark):
    def similarity(a: list[str], b: list[str]) -> float:
        a, b = (Counter(zip(*(t[i:] for i in range(5)))) for t in (a, b))
        return (a & b).total() / (a | b).total()

    bench = {i: words(200 + i, n).split() for i, n in enumerate((59, 80, 101, 200))}
    rows = []
    for i, w in bench.items():
        half, third = len(w) // 2, len(w) // 3
        for parts in ((w[half:], w[:half]), (w[2 * third:], w[third:2 * third], w[:third]), (w[half:], ["new"] * 3, w[:half]), (w[third:], w[:third - 4]), (w[1:],)):
            for before, after in ((70, 300), (0, 40), (90, 0)):
                text = [*words(len(rows), before).split(), *sum(parts, []), *words(len(rows) + 500, after).split()]
                rows.append((len(rows), " ".join(text), "a"))
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.leaks(
        make(*rows), spark.createDataFrame([(i, " ".join(w)) for i, w in bench.items()], "item_id bigint, text string")).collect()}
    best = {(d, i): max(similarity(t.split()[s:s + len(w)], w) for s in range(max(1, len(t.split()) - len(w) + 1)))
            for d, t, _ in rows for i, w in bench.items()}
    assert found == pytest.approx({k: v for k, v in best.items() if v >= 0.8})
    assert len(found) > 40


def test_repeated_passages_match_brute_force(make):
    passage = words(50, 45)
    rows = [(1, f"{words(1, 30)} {passage}", "a"), (2, f"{passage} {words(2, 40)} {passage}", "a"), (3, "la " * 70, "a"), (4, "la " * 19, "a"),
            (7, words(50, 19), "a"), (10, f"{words(3, 10)}\n{passage}", "b"), *((i + 20, t, s) for i, t, s in ODD if i not in (None, 5))]
    found = {r["key"]: r for r in repeats.drop_repeats(make(*rows)).collect()}
    seen = set()
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        split = (text or "").split()
        gone = [False] * len(split)
        for at in range(len(split) - 19):
            window = tuple(split[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(split), sum(gone)), i
        assert found[i]["kept"] == " ".join(w for w, g in zip(split, gone) if not g)


def test_text_scores_count_exactly_and_beat_plain_counts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b"\n"] for r in docs.collect()}
    out = {i for i in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    model, counts = modeling.train(docs.where(~F.col("doc_id").isin(*out)))
    found = modeling.score(docs, model, counts).collect()
    count = Counter(w for i, ws in rows.items() if i not in out for w in ws)
    n, v = sum(count.values()), len(count)
    for r in found:
        own = rows[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in count for w in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in own))
    held = [r for r in found if r["doc_id"] in out]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_classes_of_words():
    classes = modeling.classes(modeling.tokens(b"One two\n\xc3\xa9 a"))
    assert len(classes) == 5 and classes[-1] == 0 and (classes[:-1] > 0).all()


@pytest.fixture(scope="module")
def phrases(spark):
    """Made-up texts in which some words always follow each other, and a model of them."""
    pairs = [(a, b) for a, b in zip(words(40, 40).split(), words(41, 40).split())]
    draw = random.Random(3)
    rows = [(i, " ".join(w for _ in range(60) for w in draw.choice(pairs))) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return pairs, docs, *modeling.train(docs.where("doc_id < 400"))


def test_chances_of_all_next_words_sum_to_one(phrases):
    pairs, _, model, counts = phrases
    known = {np.uint64(r["token"] % 2**64): r["n"] for r in counts.collect()}
    before = modeling.tokens(" ".join(pairs[0]).encode())[:-1]
    chance = lambda token: 10 ** model.context_scores(np.append(before, np.uint64(token)))[-1]
    total = sum((n + 1) * chance(token) for token, n in known.items())
    total += sum(chance(g << 40 | c) for c in range(1, modeling.WAYS) for g in range(modeling.WAYS))  # unknown words
    # The end's group keeps room for one unknown end, which can't occur.
    assert total == pytest.approx(1, abs=0.01)


def test_texts_scored_together_score_as_alone(phrases):
    _, _, model, _ = phrases
    texts = [modeling.tokens(t) for t in (b"", b"One", words(1, 9000).encode(), b"a b c", b"")]
    assert np.concatenate([model.context_scores(t) for t in texts]) == pytest.approx(model.context_scores(np.concatenate(texts)), abs=1e-4)


def test_scores_depend_on_which_words_follow_each_other(phrases, spark):
    pairs, docs, model, counts = phrases
    by_class = {}
    for first, second in pairs:
        by_class.setdefault(int(modeling.classes(modeling.tokens(second.encode()))[0]), []).append((first, second))
    (a, b), (c, d) = next(v for v in by_class.values() if len(v) > 1)[:2]
    rows = [(1, f"{a} {b} {c} {d}"), (2, f"{a} {d} {c} {b}")]
    score = {r["doc_id"]: r for r in modeling.score(spark.createDataFrame(rows, "doc_id bigint, text string"), model, counts).collect()}
    assert score[1]["base_score"] == pytest.approx(score[2]["base_score"])
    assert score[1]["score"] > score[2]["score"] + 0.5


def test_more_training_text_improves_held_out_scores(phrases):
    _, docs, model, counts = phrases
    total = lambda m, c: modeling.score(docs.where("doc_id >= 400"), m, c).agg(F.sum("score")).first()[0]
    assert total(model, counts) > total(*modeling.train(docs.where("doc_id < 20"))) + 100


@pytest.mark.parametrize("part", range(4))
def test_weights_are_learned_from_every_text(phrases, part):
    _, docs, *_ = phrases
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(32)) % 4 == part).where(F.pmod(F.xxhash64("text"), F.lit(32)) != 0).limit(1)
    learned, start = (modeling.train(some, rounds=n)[0].table for n in (modeling.ROUNDS, 0))
    assert np.abs(learned - start).max() > 0.01


def test_weights_end_where_the_slope_over_all_texts_is_flat(phrases):
    """More updates over the same texts hardly move weights that all texts have shaped."""
    _, docs, *_ = phrases
    held = docs.where("doc_id >= 400")
    total = lambda rounds: modeling.score(held, *modeling.train(docs.where("doc_id < 400"), rounds=rounds)).agg(F.sum("score")).first()[0]
    start, few, many = total(0), total(3), total(12)
    assert few > start and few == pytest.approx(many, rel=0.01)


def test_quality_depends_on_the_words():
    vocabulary = words(700, 120).split()
    shifted = str.maketrans("abcdefghijklmnopqrstuvwxyz", "bcdefghijklmnopqrstuvwxyza")
    draw = random.Random(7)
    labels = np.arange(300) % 2
    # Made-up texts: both labels have the same spelling habits and word lengths.
    made = [" ".join(draw.choices(vocabulary, k=150)) for _ in labels]
    terms = np.stack([quality.describe((t if label else t.translate(shifted)).encode()) for t, label in zip(made, labels)])
    model = quality.Neighbours.fit(terms[:200], labels[:200])
    assert ((model.score(terms[200:]) >= quality.ACCEPT) == labels[200:]).mean() > 0.95


def test_quality_and_language_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit(docs, labels)
    judged = quality.score(docs, model).join(labels, "doc_id").where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2")
    assert judged.agg(F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    named = language.identify(docs, language.fit(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    assert named.where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_models_without_labels(make, spark):
    docs = make(*ODD)
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert texts(quality.accepted(docs, quality.fit(docs, none))) == texts(docs)
    named = language.identify(docs, language.fit(docs.withColumn("lang", F.lit(None).cast("string")))).collect()
    assert {(r["lang_pred"], r["score"]) for r in named} == {("und", 0.0)}


def test_odd_texts_have_a_language_or_none(make):
    docs = make(*ODD, (30, "123 !!", "a"))
    named = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, language.fit(docs)).collect()}
    assert [named[i] for i in (1, 2, 3, 30, 4, 9)] == ["und"] * 4 + ["en"] * 2


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 16)).astype(np.float32)
    x[50:80] = x[50]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (905, [float("inf")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 20).collect()
    products = x.astype(float) @ x.astype(float).T
    hits = 0
    for q in range(0, 400, 20):
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert mine == sorted(mine, key=lambda r: (-r["score"], r["vec_id"]))
        assert all(r["score"] == pytest.approx(products[q, r["vec_id"]], abs=1e-12) for r in mine)
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-products[q, i], i))[:20]
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert hits >= 0.9 * 400
    assert neighbours.nearest(table.limit(0), table, 20).collect() == []
    assert len(neighbours.nearest(table.where("vec_id in (1, 2, 900)"), table.where("vec_id in (1, 2, 900)"), 20).collect()) == 2


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", None if i % 50 == 0 else "<p>é" + "y" * (i * 37 % 3000)) for i in range(400)] + [(None, None, "z")],
                                  "page_id bigint, url string, html string")
    good = warc.archive(pages, file_bytes=200_000)
    rows = sorted(good.collect(), key=lambda r: (r["file"], r["offset"]))
    for before, after in zip(rows, rows[1:]):
        assert after["offset"] == (before["offset"] + len(before["record"]) if before["file"] == after["file"] else 0)
    head, body = bytes(next(r for r in rows if r["page_id"] == 7)["record"]).split(b"\r\n\r\n", 1)
    assert f"Content-Length: {len(body) - 4}".encode() in head and head.startswith(b"WARC/1.1\r\n")
    # The second replica is damaged on purpose.
    bad = good.where("page_id != 3 or page_id is null").withColumn("record", F.when(F.col("page_id") == 9, F.lit(b"?")).when(F.col("page_id") == 11, None).otherwise(F.col("record")))
    place = {(r["file"], r["offset"]): r["page_id"] for r in rows}
    assert {(place[r["file"], r["offset"]], r["damage"]) for r in warc.audit(good, bad).collect()} == {(3, "missing"), (9, "changed"), (11, "changed")}
    assert [r["damage"] for r in warc.audit(bad, good).collect()].count("added") == 1
    assert warc.audit(good, good).collect() == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels, bench = spark.createDataFrame([], "doc_id bigint, quality int"), spark.createDataFrame([], "item_id bigint, text string")
    model, counts = modeling.train(docs)
    for result in (mixing.mix(docs, mixing.cycled(1)), simhash.drop_near_duplicates(docs), decontamination.drop_leaks(docs, bench), secrets.redact(docs),
                   quality.accepted(docs, quality.fit(docs, labels)), language.identify(docs, language.fit(docs)), repeats.drop_repeats(docs),
                   modeling.score(docs, model, counts), warc.archive(spark.createDataFrame([], "page_id bigint, url string, html string"))):
        assert result.collect() == []


def test_odd_rows_pass_through_scoring_and_mixing(make):
    docs = make(*ODD)
    model, counts = modeling.train(docs)
    assert modeling.score(docs, model, counts).count() == len(ODD)
    assert repeats.drop_repeats(docs).count() == len(ODD)
    assert {r["doc_id"] for r in mixing.mix(docs, mixing.cycled(3, 1, 2)).collect()} <= {i for i, _, _ in ODD}
