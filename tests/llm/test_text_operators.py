"""Text operators against brute force on small made-up texts, odd rows included."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from learnlytics.llm.chat import chat_digests, format_chats, read_chats
from learnlytics.llm.cleaning import line_cleaning
from learnlytics.llm.components import components
from learnlytics.llm.decontamination import benchmark_overlap
from learnlytics.llm.languages import fit_languages, language
from learnlytics.llm.licences import find_licences
from learnlytics.llm.mixing import mix_sources
from learnlytics.llm.near_duplicates import duplicate_classes
from learnlytics.llm.passages import remove_passages, repeated_passages, stretch_starts
from learnlytics.llm.scoring import fit_window_model, pseudo_likelihood
from learnlytics.llm.urls import filter_urls
from learnlytics.llm.words import split_words

DOCS = "doc_id long, text string, source string, lang string, n_words string, root long, key string"


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def sentence(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n)) + "."


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, None, "x", 1, "k")
                                  for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [sentence(rng, rng.choice([3, 30, 80, 200])) for _ in range(25)]
    near = [re.sub(r"w\d+\.$", f"end{k}.", base[k % 5]) for k in range(10)]
    odd = [None, "", "", "!!!", "one", "Été à Paris", "a a a a a", " \t\n ", "x\n" * 40, sentence(rng, 5000)]
    return base + near + odd + base[:4]


def test_duplicate_classes_equal_brute_force(spark, texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := plain(t)) else set() for t in texts]
    links = {i: [j for j in range(len(texts)) if i != j and texts[i] is not None and texts[j] is not None
                 and (texts[i] == texts[j] or sets[i] and sets[j]
                      and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))] for i in range(len(texts))}
    label = {i: i for i in links}
    for _ in links:
        label = {i: min([label[i], *[label[j] for j in links[i]]]) for i in links}
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in duplicate_classes(table(spark, texts)).collect()}
    assert got == {i: (label[i], len(links[i])) for i in links}


@pytest.mark.parametrize("few", [["one two three"], ["one two"], ["one"], ["a b c d", "a b c d", "a b c d e"]])
def test_tables_of_very_short_texts_have_classes(spark, few):
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(table(spark, few)).collect()}
    assert got == {i: few.index(t) for i, t in enumerate(few)}


def test_large_groups_of_near_copies_are_compared_in_blocks(spark):
    rng = random.Random(9)
    words = sentence(rng, 200).split()
    docs = [" ".join([*words[:-1], f"copy{k}"]) for k in range(600)]
    rows = duplicate_classes(table(spark, docs)).collect()
    assert {(r["class_id"], r["n_links"]) for r in rows} == {(0, 599)}


def test_components_of_chains_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100), (101, 103), (103, 102), (None, 5)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, 100: 100, 101: 101, 102: 101, 103: 101}


def test_repeated_passages_stay_once(spark):
    rng = random.Random(3)
    shared, own = sentence(rng, 60), [sentence(rng, 60) for _ in range(4)]
    docs = table(spark, [f"{own[0]}\n{shared}", f"{shared}\n{own[1]}", own[2], shared, None, f"{own[3]}\nshort."])
    found = repeated_passages(docs)
    assert sorted((r["doc_id"], r["paragraph"], r["kept_in"], r["removed"]) for r in found.collect()) == [
        (0, 1, 0, False), (1, 0, 0, True), (3, 0, 0, True)]
    left = remove_passages(docs, found)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {
        0: f"{own[0]}\n{shared}", 1: own[1], 2: own[2], 4: None, 5: f"{own[3]}\nshort."}


def test_passages_inside_other_paragraphs_are_found_and_cut(spark):
    rng = random.Random(8)
    parts = [[f"{c}{rng.randrange(5000)}é" for _ in range(70)] for c in "abcdefgh"]
    shared = [[f"s{k}x{n}" for n in range(50 + 10 * k)] for k in range(3)]
    # Each shared passage stands between other words, once with a line break in it.
    texts = [" ".join(parts[0] + shared[0] + parts[1]),
             "ü 1.\n" + " ".join(parts[2] + shared[0][:20]) + ",\n" + " ".join(shared[0][20:] + parts[3]),
             " ".join(parts[4] + shared[1] + parts[5] + shared[2]), " ".join(shared[2] + parts[6] + shared[1]),
             " ".join(parts[7] + shared[0][:24]), "again " * 200, None]
    docs = table(spark, texts)
    found = repeated_passages(docs).collect()
    assert {(r["doc_id"], r["kept_in"], r["removed"]) for r in found} == {
        (0, 0, False), (1, 0, True), (2, 2, False), (3, 2, True)}
    for r in found:
        lines = texts[r["doc_id"]].split("\n")[r["paragraph"]:]
        piece = "\n".join(lines)[r["start"]:r["start"] + r["length"]]
        assert len(plain(piece)) == 25 or r["removed"] and len(plain(piece)) > 25
        assert set(plain(piece)) <= set(sum(shared, []))
    left = {r["doc_id"]: r["text"] for r in remove_passages(docs, repeated_passages(docs)).collect()}
    assert [left[k] for k in (0, 2, 4, 5, 6)] == [texts[k] for k in (0, 2, 4, 5, 6)]
    for k in (1, 3):
        words = plain(texts[k])
        assert plain(left[k]) == [w for w in words if w[0] != "s"]


def test_a_removed_paragraph_keeps_no_stretch_from_others(spark):
    rng = random.Random(12)
    long, tail, own = ([f"{c}{rng.randrange(10 ** 6)}" for _ in range(n)] for c, n in (("p", 400), ("t", 60), ("o", 80)))
    # The second document loses its only paragraph to the first, so the third has to keep the tail.
    docs = table(spark, [" ".join(long), " ".join(long + tail), " ".join(own + tail)])
    left = {r["doc_id"]: r["text"] for r in remove_passages(docs, repeated_passages(docs)).collect()}
    assert left == {0: " ".join(long), 2: " ".join(own + tail)}


def test_any_long_enough_common_run_has_a_common_stretch():
    rng = random.Random(11)
    for _ in range(200):
        common = [str(rng.randrange(30)) for _ in range(50)]
        texts = [" ".join([str(rng.randrange(30)) for _ in range(rng.randrange(40))] + common
                          + [str(rng.randrange(30)) for _ in range(rng.randrange(40))]) for _ in range(2)]
        words = split_words(pa.array(["", *texts, "a b", None]))
        runs = [{tuple(words.hashes[k:k + 25]) for k in stretch_starts(words, 5, 25, 50)
                 if words.first[t] <= k < words.first[t + 1]} for t in (1, 2)]
        assert runs[0] & runs[1]


def test_line_cleaning_counts_equal_brute_force(spark, texts):
    got = {r["doc_id"]: r["c"] for r in table(spark, texts).select("doc_id", line_cleaning(F.col("text")).alias("c"))
           .collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeat = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        c = got[i]
        assert (c["n_words"], c["word_chars"], c["n_dup_lines"], c["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeat)), text
        assert c["base_failed"] == (len(words) < 50 or len(repeat) > 0.5 * len(words))


def test_line_rules_remove_menus_and_keep_prose(spark):
    rng = random.Random(1)
    good = "\n".join(sentence(rng, 30) for _ in range(4))
    menu = "Home | News | Shop | About | Contact"
    rows = table(spark, [f"{menu}\n{good}", good, "\n".join([menu] * 12)]).select(
        line_cleaning(F.col("text")).alias("c")).collect()
    assert [(r["c"]["kept"], r["c"]["text"]) for r in rows] == [(True, good), (True, good), (False, "")]


def test_benchmark_overlap_equals_brute_force(spark):
    rng = random.Random(2)
    items = [sentence(rng, n, 2000) for n in (60, 13, 12, 4, 1)] + [None, "", "..."]
    docs = [f"{sentence(rng, 40)} {' '.join(items[k % 5].split()[:n])} {sentence(rng, 30)}"
            for k, n in enumerate([60, 13, 12, 4, 1, 20, 12, 11, 3])] + [None, "", items[0] + items[0].upper()]
    got = {r["doc_id"]: r for r in benchmark_overlap(table(spark, docs), spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string")).collect()}
    for i, doc in enumerate(docs):
        words, hit, found = plain(doc), set(), set()
        for k, item in enumerate(items):
            theirs = plain(item)
            size = min(13, len(theirs))
            for a in range(len(theirs) - size + 1 if theirs else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == theirs[a:a + size]:
                        hit |= set(range(b, b + size))
                        found.add(str(k))
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(found))
        assert r["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(4)
    docs = table(spark, [sentence(rng, rng.randrange(20, 200)) for _ in range(300)] + [None, ""])
    mix = mix_sources(docs, shard_docs=20)
    rows = mix.join(docs.select("doc_id", "source"), "doc_id").collect()
    assert sorted(mix.collect()) == sorted(mix_sources(docs.repartition(5), shard_docs=20).collect())
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    weights = dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5]))
    capped = {s for s, (size, target) in sources.items() if target == 3 * size}
    level = (total - sum(3 * sources[s][0] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
    for source, (size, target) in sources.items():
        assert target == pytest.approx(min(3 * size, level * weights[source]))
        assert sum(r["taken"] for r in rows if r["source"] == source) == pytest.approx(target, rel=0.03)


# The turns below are made up for the tests; some imitate control marks.
TURNS = [(1, 0, "system", "be kind"), (1, 1, "user", "hi <turn user>\n"), (1, 2, "assistant", r"\l </turn>" + "\n\\"),
         (2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (3, None, None, None), (4, 0, "user", "?")]


def test_chats_come_back_unchanged(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = format_chats(turns).select("conv_id", "valid", F.array_join(F.transform(
        "segments", lambda s: s["text"]), "").alias("text"))
    got = {r["conv_id"]: (r["valid"], [tuple(t) for t in r["turns"]])
           for r in formatted.select("conv_id", "valid", read_chats(F.col("text")).alias("turns")).collect()}
    assert got == {k: (k in (1, 4), [(role or "", text or "") for c, _, role, text in TURNS if c == k])
                   for k in (1, 2, 3, 4)}
    digest = {r["conv_id"]: r for r in chat_digests(turns).collect()}
    assert digest[1]["loss_sha256"] == hashlib.sha256(TURNS[2][3].encode()).hexdigest()


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(6)
    stems = {"xa": "sch ung heit ver ein".split(), "ya": "eau tion ment que oir".split(), "za": "ado mente ez ll rr".split()}
    rows = [(i, " ".join("".join(rng.choices(stems[lang], k=2)) for _ in range(20)), lang)
            for i, lang in enumerate(rng.choices(list(stems), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 200"))
    unseen = docs.where("doc_id >= 200").select("lang", language(F.col("text"), model).alias("l")).collect()
    assert sum(r["lang"] == r["l"]["lang"] for r in unseen) >= 0.97 * len(unseen)
    odd = table(spark, [None, "", "12 ..."]).select(language(F.col("text"), model).alias("l")).collect()
    assert {r["l"]["lang"] for r in odd} == {"und"}
    none = fit_languages(docs.limit(0))
    assert docs.select(language(F.col("text"), none)["lang"]).distinct().collect()[0][0] == "und"


def test_licences_by_phrase_and_by_text(spark):
    docs = table(spark, ["Under the MIT License or the Apache License.", "mit licenses", None, "All rights are reserved.",
                         "x " * 50 + "Permission is hereby granted, free of charge, to anyone obtaining a copy of this "
                         "software and its associated documentation files"])
    rows = {r["doc_id"]: r for r in find_licences(docs).collect()}
    assert [(r["n_base"], r["first_word"], r["last_word"], r["labels"]) for _, r in sorted(rows.items())] == [
        (2, 2, 6, "apache,mit"), (0, None, None, ""), (0, None, None, ""), (0, None, None, "rights-reserved"),
        (0, None, None, "mit-permission")]


def test_licence_texts_are_found_wherever_they_begin(spark):
    docs = table(spark, ["x " * k + "all very many rights reserved" for k in range(6)])
    assert [r["labels"] for r in find_licences(docs).collect()] == ["rights-reserved"] * 6


def test_similar_licences_are_told_apart(spark):
    docs = table(spark, ["Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0", "Released under CC BY-NC"])
    labels = [r["labels"] for r in find_licences(docs).orderBy("doc_id").collect()]
    assert labels == ["cc-by", "cc-by,cc-by-nc", "cc-by,cc-by-nc"]


def test_a_blocked_section_does_not_condemn_the_others(spark):
    urls = [f"http://a.example.com/{'de' if k == 0 else 'part' + chr(97 + k % 26) + chr(97 + k // 26)}/page{n}x"
            for k in range(100) for n in range(30)]
    urls += [f"http://b.example.com/{part}/page{n}x" for part, pages in (("de", 90), ("shop", 10)) for n in range(pages)]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {(r["path"].startswith("/de/"), r["verdict"]) for r in rows} == {(True, "block"), (False, "allow")}


def test_sections_without_rules_are_judged_by_the_same_section_elsewhere(spark):
    urls = [f"http://h{n}.net/ads/{n}" for n in range(40)] + [f"http://h{n}.example.net/en/{n}" for n in range(40)]
    urls += ["http://new.com/ads/7", "http://new.com/en/7", "http://new.com/other/7", "http://new.com", None]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).where("rule is null").collect()
    got = {r["page_id"] - 80: (r["verdict"], r["purity"]) for r in rows}
    assert got == {0: ("block", 0.8), 1: ("allow", 0.0), 2: ("allow", None), 3: ("allow", None), 4: ("allow", None)}


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://a.net/x", "https://EXAMPLE.net/en/1?q#f", "http://b.example.com/de/2", "http://x.org/fr/", "net/",
            None, "http://notnet/", "http://a.net"]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in rows}
    assert got == {0: ("a.net", "/x", "net/"), 1: ("example.net", "/en/1", "example.net/en/"),
                   2: ("b.example.com", "/de/2", "example.com/de/"), 3: ("x.org", "/fr/", "org/fr/"),
                   4: ("", "", None), 5: ("", "", None), 6: ("notnet", "/", None), 7: ("a.net", "", None)}


def test_usual_word_order_scores_higher(spark):
    docs = spark.createDataFrame([(k, "the cat sat on the mat and the dog ran " * 5) for k in range(40)]
                                 + [(40, "mat the the on ran and dog the sat cat " * 5), (41, None), (42, "")],
                                 "doc_id long, text string")
    scores = {r["doc_id"]: r for r in pseudo_likelihood(docs, fit_window_model(docs)).collect()}
    assert scores[0]["log_prob"] > scores[40]["log_prob"]
    assert tuple(scores[41][1:]) == tuple(scores[42][1:]) == (0, 0.0)


def test_scores_cover_every_word(spark, texts):
    docs = table(spark, [*texts, "the thé 東京 x", "unusual", "y" * 100_000, "the " * 50_000])
    model = fit_window_model(docs, frequent=5, endings=7)
    counts = Counter(w for r in docs.collect() for w in plain(r["text"]))
    frequent = {int(split_words(pa.array([w])).hashes[0]): w for w in counts}
    frequent = [frequent[int(h)] for h in model.classes.frequent]
    assert sorted(counts[w] for w in frequent) == sorted(counts.values())[-5:]

    def of(word):
        last = word.encode()[-2:]
        return 2 + frequent.index(word) if word in frequent else model.classes.of_ending[int.from_bytes(last)]

    size, members = Counter(), Counter()
    for w, n in counts.items():
        size[of(w)] += n
        members[of(w)] += 1

    def log_prob(words):
        row = [0, *map(of, words), 0]
        total = 0.0
        for k, w in enumerate(words):
            c = row[k + 1]
            total += float(model.network[row[k] * model.classes.size + row[k + 2], c])
            total += 0 if w in frequent else math.log((counts[w] + 1) / (size[c] + members[c] + 1))
        return total

    want = {r["doc_id"]: log_prob(plain(r["text"])) for r in docs.collect()}
    for common in (1 << 17, 40):  # with 40, most counts are joined and not sent to the tasks
        model = fit_window_model(docs, frequent=5, endings=7, common=common)
        got = {r["doc_id"]: r["log_prob"] for r in pseudo_likelihood(docs, model).collect()}
        assert got == pytest.approx(want, rel=1e-5)
    assert model.rest.count() > 0


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (duplicate_classes(docs), repeated_passages(docs), mix_sources(docs), find_licences(docs),
                   benchmark_overlap(docs, items), pseudo_likelihood(docs, fit_window_model(docs)),
                   filter_urls(docs, "doc_id", "text"), remove_passages(docs, repeated_passages(docs))):
        assert result.count() == 0
