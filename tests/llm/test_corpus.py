"""Corpus operators against plain versions of themselves, on small invented texts with odd rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (components, decontamination, exact_dedup, language_id, language_model, mixing, near_dedup, quality,
                           repeated_text, suffix_array, token_counts, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string"


def made_up(rng, n):
    return " ".join("".join(rng.choice(("ka", "lo", "mi", "ru", "te", "é")) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [made_up(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += texts[:8] + [texts[3].replace(" ", "\t\n"), texts[9] + " " + texts[9], texts[10] + " end", "x " + texts[10]]
    texts += ["", None, " ", "a", "a b", "ab" * 200, made_up(rng, 4000)]
    out = [(i, t, rng.choice(("xx", "yy", None)), rng.choice(("s", "t", None)), "clash") for i, t in enumerate(texts)]
    return out + [out[2], (None, texts[4], "xx", "s", None), (None, None, None, None, None)]


@pytest.fixture()
def docs(spark, rows, scratch):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents")
    return spark.read.parquet(f"{scratch}/documents")


@pytest.fixture()
def empty(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/empty")
    return spark.read.parquet(f"{scratch}/empty")


@pytest.mark.parametrize("block_bytes, checksum_bits", [(16, 3), (8192, 64)])
def test_exact_groups(docs, rows, block_bytes, checksum_bits):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    members = collections.defaultdict(list)
    for r in rows:
        members[plain(r[1])].append(r[0])
    got = exact_dedup.exact_groups(docs, block_bytes, checksum_bits).collect()
    expected = collections.Counter((i, min((k for k in ids if k is not None), default=None), len(ids),
                                    hashlib.sha256(t.encode()).hexdigest()) for t, ids in members.items() for i in ids)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(members)


def near_by_pairs(rows, words, percent):
    """doc_id, size of the set and smallest doc_id of the group of each row, by comparing all pairs."""
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall(text or "")
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    groups = collections.defaultdict(list)
    for i, r in enumerate(rows):
        groups[root(i)].append(r[0])
    return collections.Counter((rows[i][0], len(sets[i]), min((k for k in groups[root(i)] if k is not None), default=None))
                               for i in range(len(rows)))


def test_near_groups(docs, rows):
    got = near_dedup.near_groups(docs).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == near_by_pairs(rows, 5, 80)


@pytest.mark.parametrize("words, percent", [(5, 80), (4, 85)])
def test_near_groups_of_copies_with_edits_around_the_threshold(spark, scratch, words, percent):
    rng = random.Random(7)
    rows = []
    for base in range(4):
        text = made_up(rng, 160).split()
        for copy in range(60):
            edited = list(text)
            for k in range(rng.randint(0, 9)):
                at = rng.randrange(len(edited))
                edited[at:at + rng.randint(0, 1)] = [f"new{base}x{copy % 40}x{k}"] * rng.randint(0, 2)
            rows.append((len(rows), " ".join(edited[:rng.choice((160, 160, 140, 125))])))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/edited")
    got = near_dedup.near_groups(spark.read.parquet(f"{scratch}/edited"), words, percent).collect()
    expected = near_by_pairs(rows, words, percent)
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected
    assert 10 < len({c for _, _, c in expected}) < 200


def test_near_groups_link_a_much_copied_text_to_a_longer_version(spark, scratch):
    copied = " ".join(f"w{k}" for k in range(104))
    longer = copied + " " + " ".join(f"x{k}" for k in range(22))
    texts = [copied] * 7 + [longer]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/d")
    got = near_dedup.near_groups(spark.read.parquet(f"{scratch}/d")).collect()
    assert [r.component_id for r in got] == [0] * 8


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 300), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.components(edges).collect()}
    assert got == {**{i: 0 for i in range(101)}, 200: 200, 300: 200}


@pytest.mark.parametrize("most_segments", [10_000, 1])
def test_remove_repeats(docs, rows, most_segments):
    window = 64
    bodies = [(r[1] or "").encode() for r in rows]
    seen = collections.Counter(b[k:k + window] for b in bodies for k in range(len(b) - window + 1))
    expected = collections.Counter()
    for b in bodies:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - window + 1):
            if seen[b[k:k + window]] > 1:
                gone[k:k + window] = True
        expected[len(b), bytes(np.frombuffer(b, np.uint8)[~gone])] += 1
    got = repeated_text.remove_repeats(docs, window, most_segments).collect()
    assert collections.Counter((r.n_bytes, bytes(r.kept)) for r in got) == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept) for r in got)


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    for turn in range(300):
        half = [rng.randint(1, rng.randint(1, 4)) for _ in range(rng.randint(0, 30))]
        text = half * (1 + turn % 3) + [0]
        order = sorted(range(len(text)), key=lambda i: text[i:])
        array = suffix_array.suffix_array(np.array(text))
        assert array.tolist() == order
        shared = suffix_array.permuted_common_prefixes(np.array(text), array, np.array([0]), 1000)
        for a, b in zip(order, order[1:]):
            assert text[a:a + shared[b]] == text[b:b + shared[b]] and text[a + shared[b]] != text[b + shared[b]]


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    speak = lambda sounds: " ".join("".join(rng.choice(sounds) for _ in range(3)) for _ in range(40))
    sounds = {"xx": ("ka", "lo", "mir", "dun"), "yy": ("ses", "tri", "vo", "pel")}
    known = spark.createDataFrame([(speak(s), lang) for lang, s in sounds.items() for _ in range(80)], "text string, lang string")
    texts = [(speak(s), lang) for lang, s in sounds.items() for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    asked = spark.createDataFrame(texts, "text string, truth string")
    got = language_id.identify_language(asked, language_id.learn_dictionaries(known)).collect()
    assert all(r.truth == r.lang_pred and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language_id.identify_language(asked, {}).collect()} == {"und"}


def test_texts_in_a_language_not_learned_are_not_accepted(spark):
    rng = random.Random(8)
    speak = lambda sounds, n: " ".join("".join(rng.choice(sounds) for _ in range(3)) for _ in range(n))
    sounds = {"xx": ("ka", "lo", "mir", "dun"), "yy": ("ses", "tri", "vo", "pel")}
    known = spark.createDataFrame([(speak(s, 40), lang) for lang, s in sounds.items() for _ in range(80)], "text string, lang string")
    texts = [(speak(s, n), True) for s in sounds.values() for n in (6, 40, 400) for _ in range(10)]
    texts += [(speak(("gub", "hy", "wac", "fiz", "jo", "qen", "ka", "tri"), 400), False) for _ in range(20)]
    asked = spark.createDataFrame(texts, "text string, learned boolean")
    got = language_id.identify_language(asked, language_id.learn_dictionaries(known)).collect()
    assert all(r.accepted == r.learned for r in got)


def test_longest_match_counts():
    rng = random.Random(3)
    for _ in range(200):
        pieces = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 6))).encode() for _ in range(8)}
        match = token_counts.LongestMatch(list(pieces))
        word, count, at = "".join(rng.choice("abc") for _ in range(30)).encode(), 0, 0
        while at < len(word):
            at += max([len(p) for p in pieces if word.startswith(p, at)], default=1)
            count += 1
        assert match.count(word) == count


def test_count_tokens(docs, rows):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANK_FILE))
    got = token_counts.count_tokens(docs, vocabulary).collect()
    assert sorted(r.n_words for r in got) == sorted(len(WORD.findall(r[1] or "")) for r in rows)
    assert all(r.n_tokens >= r.n_words for r in got)


def test_contaminated_finds_changed_figures(spark, scratch):
    asked = "a train leaves the old station with 40 passengers and after 3 stops it holds 40 more than before the start"
    changed = asked.replace("40", "75").replace("3 stops", "6 stops")
    inconsistent = asked.replace("40", "75", 1).replace("3 stops", "6 stops")
    rng = random.Random(4)
    texts = [asked, f"{made_up(rng, 50)} {changed} {made_up(rng, 50)}", made_up(rng, 200), None, "", inconsistent]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/d")
    benchmark = spark.createDataFrame([(7, asked), (8, None)], "item_id long, text string")
    benchmark.write.parquet(f"{scratch}/b")
    benchmark = spark.read.parquet(f"{scratch}/b")
    got = decontamination.contaminated(spark.read.parquet(f"{scratch}/d"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {(0, 7, False), (1, 7, True)}


def leaks(spark, scratch, texts, items):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/d")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/b")
    found = decontamination.contaminated(*[spark.read.parquet(f"{scratch}/{t}") for t in "db"])
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_contaminated_finds_each_of_several_versions(spark, scratch):
    version = "a shop sells {} red pens and {} blue pens for {} coins each and gives {} coins back to every buyer".format
    sheet = " ".join(version(*(10 * k + j for j in order)) for k, order in enumerate([(1, 2, 3, 4), (4, 1, 2, 3), (3, 4, 1, 2)], 1))
    assert leaks(spark, scratch, [sheet], [version(5, 6, 7, 8)]) == {(0, 0)}


def test_contaminated_finds_changed_names_and_words(spark, scratch):
    asked = "Anna has 12 apples. Anna gives 5 to Tom. How many apples does Anna have left?"
    longer = "a farmer drives two carts of hay to the market and sells one of them before noon to an old friend"
    texts = [asked.replace("Anna", "Maria"), longer.replace("market", "village")]
    assert leaks(spark, scratch, texts, [asked, longer]) == {(0, 0), (1, 1)}


def test_contaminated_finds_short_items_in_longer_texts(spark, scratch):
    rng = random.Random(9)
    around = lambda text: f"{made_up(rng, 30)} {text} {made_up(rng, 30)}"
    texts = [around("how deep is the blue lake?"), around("it has 42 rooms"), around("it has 17 rooms"), "how deep is the lake?"]
    assert leaks(spark, scratch, texts, ["how deep is the blue lake?", "42"]) == {(0, 0), (1, 1)}


def test_mix_sources(docs, rows):
    got = mixing.mix_sources(docs).collect()
    sizes = [len(WORD.findall(r[1] or "")) for r in rows]
    assert sum({r.target for r in got}) == pytest.approx(1.5 * sum(sizes))
    assert sorted(r["size"] for r in got) == sorted(sizes)
    for target in {r.target for r in got}:
        own = [r for r in got if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)
        assert all(r.taken <= 2 * r["size"] for r in own)
    key = lambda rs: sorted((r.row, r.taken) for r in rs)
    assert key(mixing.mix_sources(docs).collect()) == key(got)


def test_url_rules(spark):
    urls = ["https://a.example.com/en/1?x=1", "http://WWW.example.com/en/2", "http://b.net/es/3#t", "http://c.org/en/4", "http://d.com/5",
            "http://badexample.com/en/", "http://e.net?/es/", "nothing", "", None, "http://c.org/en/4"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.HOST_RULES).collect()}
    assert [got[i].rule for i in range(len(urls))] == ["example.com/en/", "www.example.com/en/", "net/es/", None, "com/", "com/",
                                                       None, None, None, None, None]
    assert (got[1].host, got[1].path, got[1].verdict) == ("www.example.com", "/en/2", "allow")
    assert (got[6].host, got[6].path, got[9].host) == ("e.net", "", "")
    assert all(r.verdict in ("allow", "block") for r in got.values())


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    texts = [(i, made_up(rng, 60).replace(" ", " %%% " if i % 2 else " "), 1 - i % 2) for i in range(400)]
    data = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    network = quality.learn_quality(data.where("doc_id < 300"), data.where("doc_id < 300"))
    got = quality.score_quality(data.where("doc_id >= 300"), network).collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, network).collect())


def test_quality_learns_from_whole_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "train", lambda texts, *_, **__: seen.extend(texts))
    texts = [(i, made_up(random.Random(i), 800), i % 2) for i in range(6)]
    data = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    quality.learn_quality(data, data)
    assert sorted(seen) == sorted(t.encode() for _, t, _ in texts)


def test_language_model(docs, rows):
    model = language_model.learn_model(docs)
    counts = collections.Counter(w for r in rows for w in [*WORD.findall(r[1] or ""), None])
    total = sum(counts.values())
    assert (model.train_tokens, model.vocabulary) == (total, len(counts))
    got = language_model.score_texts(docs.select("doc_id", "text"), model).collect()
    base = {r[0]: sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*WORD.findall(r[1] or ""), None]) for r in rows}
    assert all(r.base_score == pytest.approx(base[r.doc_id]) for r in got if r.doc_id is not None)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def plain_kneser_ney(texts):
    """Chance of a word after up to two others, interpolated over all run lengths, from plain dictionaries."""
    runs = [["<s>", *WORD.findall(t or ""), "</s>"] for t in texts]
    grams = {n: collections.Counter(tuple(r[i:i + n]) for r in runs for i in range(len(r) - n + 1)) for n in (1, 2, 3)}
    value = {3: grams[3]}
    for n in (2, 1):
        value[n] = collections.Counter(g[1:] for g in grams[n + 1])
        if n == 2:
            value[n].update({g: c for g, c in grams[2].items() if g[0] == "<s>"})
    words = {w for w, in grams[1]} - {"<s>"}
    off = {n: language_model.discounts([sum(v == k for v in value[n].values()) for k in (1, 2, 3, 4)]) for n in value}

    def chance(context, word):
        n = len(context) + 1
        after = {g: c for g, c in value[n].items() if g[:-1] == context}
        shorter = chance(context[1:], word) if context else 1 / (len(words) + 1)
        if not after:
            return shorter
        total, left = sum(after.values()), sum(off[n][min(c, 3)] for c in after.values())
        c = after.get((*context, word), 0)
        return max(c - off[n][min(c, 3)], 0) / total + left / total * shorter

    return chance, words


def test_language_model_equals_plain_version(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefg") for _ in range(rng.randint(0, 12))) for _ in range(300)] + [None, "", "a " * 700]
    chance, words = plain_kneser_ney(texts)
    for context in ((), ("a",), ("a", "b"), ("<s>",), ("<s>", "c"), ("a", "unknown")):
        assert sum(chance(context, w) for w in [*words, "unknown"]) == pytest.approx(1)
    asked = [*texts[:20], "a b unknown c", "unknown", "", "g g g g"]
    want = []
    for t in asked:
        run = ["<s>", *WORD.findall(t), "</s>"]
        want.append(sum(np.log10(chance(tuple(run[max(0, i - 2):i]), run[i])) for i in range(1, len(run))))
    rows = spark.createDataFrame(list(enumerate(asked)), "place int, text string")
    for part_bytes in (language_model.PART_BYTES, 100):
        monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
        model = language_model.learn_model(spark.createDataFrame([(t,) for t in texts], "text string"))
        got = language_model.score_texts(rows, model).orderBy("place").collect()
        assert [r.score for r in got] == pytest.approx(want)


def test_language_model_uses_two_words_of_context(spark):
    texts = spark.createDataFrame([("a x b",), ("c x d",)] * 50, "text string")
    asked = spark.createDataFrame([("a x b",), ("a x d",)], "text string").selectExpr("text", "text AS asked")
    score = {r.asked: r.score for r in language_model.score_texts(asked, language_model.learn_model(texts)).collect()}
    assert score["a x b"] > score["a x d"] + 0.5


def test_pipeline_steps_keep_columns_and_bear_empty_tables(docs, empty):
    for step in (language_id.accepted_languages, exact_dedup.drop_exact_copies, near_dedup.drop_near_copies):
        assert step(docs).columns == docs.columns
        assert step(empty).count() == 0
    assert exact_dedup.drop_exact_copies(docs).count() < docs.count()
    assert mixing.mixed_documents(empty).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
    assert decontamination.without_benchmark(docs, empty.selectExpr("doc_id AS item_id", "text")).count() == docs.count()
    assert language_model.score_texts(docs.select("text"), language_model.learn_model(empty)).count() == docs.count()


def test_stages_keep_documents_that_they_cannot_judge(spark, docs, scratch):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.accepted_languages(unlabelled).count() == docs.where(r"text rlike '\\p{L}'").count()
    spark.createDataFrame([(1, "one apple costs 42 coins"), (2, "the answer is 42 and nothing else")],
                          "doc_id long, text string").write.parquet(f"{scratch}/short")
    short = spark.read.parquet(f"{scratch}/short")
    items = spark.createDataFrame([("figure", "42")], "item_id string, text string")
    assert {r.item_id for r in decontamination.contaminated(short, items).collect()} == {"figure"}
    assert decontamination.without_benchmark(short, items).count() == 2
