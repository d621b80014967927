"""Corpus operators on small built tables, against brute-force versions, with odd rows.

All texts, credentials and URLs here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from feedhouse.llm import (common, decontamination, fingerprints, jobs, language_id, mixing, near_duplicates, quality,
                           repeated_spans, secret_scan, token_counts, url_filter)

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, `key` string"
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "st", "rk", "lm")]


def _sentences(rng, n):
    return " ".join(" ".join(rng.choice(WORDS) for _ in range(rng.randint(6, 14))).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    rows = [(i, _sentences(rng, rng.randint(1, 12)), "en", f"s{i % 4}") for i in range(60)]
    rows += [(100, None, None, None), (101, "", "en", "s0"), (102, "  \n ", None, "s1"), (None, "lonely words", "en", None),
             (103, "1234 !!", "en", "s2"), (5, rows[5][1], "en", "s1"), (104, rows[7][1], "en", "s1"),
             (105, "word " * 30_000, "en", "s3")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*r, 7, "x") for r in texts], SCHEMA).cache()


def test_mix_meets_targets_and_keeps_rows(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    taken, target, sizes = {}, {}, {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert r["taken"] in (0, r["size"], 2 * r["size"]) and r["key"] == "x"
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        sizes[r["source"]] = r["source_size"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-3
    for source, words in target.items():
        assert words <= 2 * sizes[source] + 1e-6
        if source != "s3":  # one document is nearly all of that source
            assert abs(taken[source] - words) <= 60
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [3, 4])
def test_one_large_document_does_not_spoil_the_target(spark, seed):
    texts = ["w " * 15_000] + ["w " * 100] * 150
    table = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(table, seed=seed)
    assert abs(sum(r["taken"] for r in mixed.collect()) - 45_000) <= 50
    assert mixing.write_order(mixed).count() == mixed.selectExpr("sum(size(shards))").first()[0]


def test_splitting_tree_deals_every_draw_once(spark):
    quotas = [40, 0, 7, 300]
    draws = mixing._splitting_tree(spark, quotas, 9, 1).collect()
    assert sorted((r["place"], r["draw"]) for r in draws) == [(i, d) for i, q in enumerate(quotas) for d in range(q)]
    per_shard = [sum(r["shard"] == s for r in draws) for s in range(9)]
    assert max(per_shard) - min(per_shard) <= 4


def test_url_rules_and_model(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12#a", "http://example.org/en/22", "http://x.com/de/",
            "http://forg/de/", "no scheme", None, "https://cheap-casino-pills.example.net/en/", "https://libraries.example.net/en/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i]["rule"] for i in range(9)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/"] + [None] * 5
    assert (got[0]["host"], got[0]["path"], got[5]["host"], got[6]["path"]) == ("a.example.org", "/es/1", "", "")
    assert (got[7]["verdict"], got[8]["verdict"]) == ("block", "allow")


def test_hosts_that_the_url_table_lacks(spark):
    unwanted = ["megapornclips.tv", "royalcasinoresort.biz", "genericviagrastore.co", "pokerroom88.example.com", "sexyvideos.xyz",
                "livebetting365.co.uk", "paydayloansnow.us", "cheapmedsrx.ru"]
    ordinary = ["librarycatalogue.gov", "essexcountyarchive.uk", "alphabetgames.example.org", "artmuseum.fr", "localnews.co.uk",
                "wikipedia.org", "python.org", "nationalrail.co.uk", "cashmeresweaters.example.com", "tiontion.example.net"]
    seen = {f.format(w) for w in url_filter.UNWANTED + url_filter.ORDINARY for f in url_filter.BESIDE}
    assert not seen & {h.split(".")[0] for h in unwanted + ordinary}
    pages = spark.createDataFrame([(f"https://www.{h}/en/1",) for h in unwanted + ordinary], "url string")
    got = {r["host"][4:]: r["verdict"] for r in url_filter.judge_urls(pages, []).collect()}
    assert [h for h in unwanted if got[h] != "block"] == [] and [h for h in ordinary if got[h] != "allow"] == []


def test_fingerprints_use_the_next_document(docs, texts):
    got = fingerprints.fingerprint_edits(docs).collect()
    assert len(got) == len(texts)
    ordered = sorted({(r[0], r[1] or "") for r in texts if r[0] is not None and r[0] != 5 and r[0] < 100})
    by_id = {r["doc_id"]: r for r in got}
    for (a, text), (b, following) in zip(ordered, ordered[1:]):
        if b == a + 1:
            half = len(text) // 2
            edited = text[:len(text) - half] + following[:half]
            assert by_id[a]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[7]["fingerprint"] == by_id[104]["fingerprint"]
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)


def test_fingerprints_of_long_texts(spark):
    rng = random.Random(17)
    words = lambda n: [f"{rng.choice(WORDS)}{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(n)]
    shared, first = words(60), words(6_000)
    changed = first[:3_000] + words(5) + first[3_005:]
    texts = [first, changed, words(5_000) + shared + words(900), shared + words(6_000), words(6_000)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(table).collect()}
    assert got[0]["fingerprint"] != got[1]["fingerprint"] and 0.99 < got[0]["near_next"] < 1
    assert 0 < got[2]["near_next"] < 0.01 and got[3]["near_next"] == 0


def test_fingerprints_of_text_without_spaces(spark):
    rng = random.Random(5)
    text = lambda n: "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n))
    half = text(200)
    table = spark.createDataFrame([(0, half + text(200)), (1, half + text(200)), (2, text(400))], "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(table).collect()}
    assert 0.2 < got[0]["near_next"] < 0.5 and got[1]["near_next"] == 0 and got[2]["near_edited"] > 0.2


def test_quality_separates_shouting(spark):
    rng = random.Random(1)
    rows = []
    for i in range(200):
        text = _sentences(rng, 8)
        rows.append((i, text.upper().replace(".", "!!") if i % 4 == 0 else text, int(i % 4 != 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    got = quality.score_quality(table.drop("quality"), table.drop("text"), F.col("doc_id") % 3 == 1).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 4 != 0) for r in got if r["held_out"])
    none = quality.score_quality(table.drop("quality"), table.drop("text").limit(0), F.lit(False)).collect()
    assert {r["score"] for r in none} == {0.5}


def test_leaks_with_other_numbers(spark):
    item = "A train leaves Springfield at 9 and travels 300 km before it meets the other train at 9 near the old bridge."
    other = item.replace("9", "7").replace("300", "450").replace("Springfield", "Shelbyville")
    mixed_up = item.replace("at 9 near", "at 8 near")
    rows = [(1, "Once more. " + item), (2, "We ask. " + other + " Answer now."), (3, "We ask. " + mixed_up),
            (4, "Nothing of this kind stands here at all, only a train."), (5, None), (6, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "too short")], "item_id int, text string")
    assert sorted(r["doc_id"] for r in decontamination.find_leaks(table, bench).collect()) == [1, 2]
    assert sorted(r["doc_id"] for r in decontamination.remove_leaks(table, bench).collect()) == [3, 4, 5, 6]


def _leaks(spark, items, texts):
    """(text, item) of every leak; both are named by their place in the lists."""
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(table, bench).collect())


def test_repeated_line_counts_once(spark):
    item = " ".join(f"w{chr(97 + i)}" for i in range(20))
    line = "something else " + " ".join(item.split()[5:13]) + " and more\n"
    assert _leaks(spark, [item], [line * 9, line + item]) == [(1, 0)]


def test_item_of_numbers_is_found_word_for_word(spark):
    item = "Add 12 34 56 78 90 11 22 33 44 55 together"
    assert _leaks(spark, [item], ["So: " + item, item.translate(str.maketrans("123456789", "234567891"))]) == [(0, 0)]


def test_renamed_sentence_openers(spark):
    item = ("Anna has 12 apples. Anna gives 5 apples to Ben. Anna buys 7 more apples. "
            "How many apples does Anna have now?")
    renamed = item.replace("Anna", "Clara")
    mixed_up = renamed.replace("Clara buys", "Ben buys")
    assert _leaks(spark, [item], [item, "Next. " + renamed, mixed_up]) == [(0, 0), (1, 0)]


def test_excerpt_of_a_long_item(spark):
    words = [f"w{a}{b}" for a in "abcdef" for b in "ghijklmnop"][:59]
    texts = ["before " + " ".join(words[9:9 + n]) + " after" for n in (31, 22, 13, 12)]
    assert _leaks(spark, [" ".join(words)], texts) == [(0, 0), (1, 0), (2, 0)]


def test_long_copy_with_one_changed_value(spark):
    rng = random.Random(31)
    words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(200)]
    words[20] = words[90] = words[150] = "17"
    changed = words[:90] + ["18"] + words[91:]
    short = "Tim has 3 red balls and 3 blue balls in a box and takes 2 of them out again"
    texts = [" ".join(words), " ".join(changed), short, short.replace("3 blue", "4 blue")]
    assert _leaks(spark, [" ".join(words), short], texts) == [(0, 0), (1, 0), (2, 1)]


def test_token_counts_equal_the_tokenizer(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["a  b", " a\n\n b ", "x\t\ty\r\nz", "<s> </s>", "a▁b", "\n", "日本語 です\n中"]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(0, t) for t in odd], "doc_id long, text string"))
    for r in token_counts.count_tokens(table, path).collect():
        assert r["n_tokens"] == len(tokenizer.encode(r["text"] or "")), r["text"]
        assert r["over_limit"] == (r["n_tokens"] > 4096)


def test_secrets_match_plain_scanning(spark):
    hexes = "0123456789abcdef" * 2
    rows = [f'é token = "{hexes}" and password: short', "API-KEY=1", f"apiKey='{'Ab1/' * 4}' api_key: zzzzzzzzzzzzzz",
            "AKIA" + "B7" * 8 + " AKIAB", "token: token: abcdefghijklmnop", None, "", "ghp_" + "a1B2" * 9]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    base = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                                  re.I | re.A), lambda m: len(m[2]) >= 12),
            ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
            ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16)]
    for r in secret_scan.secret_digest(table).collect():
        found = sorted((m.start(), i, m.end(), kind) for i, (kind, rule, keep) in enumerate(base)
                       for m in rule.finditer(rows[r["doc_id"]] or "") if keep(m))
        text = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in found)
        assert r["base_sha256"] == hashlib.sha256(text.encode()).hexdigest(), rows[r["doc_id"]]
        assert r["n_assign"] == sum(f[3] == "assign" for f in found)
    assert "<secret>" in secret_scan.redact_secrets(table).where("doc_id = 7").first()["text"]
    assert secret_scan.trigram_query("[0-9a-f]{16,}") is None
    assert secret_scan.trigram_query("gh[ps]_x") == [["ghp", "hp_", "p_x"], ["ghs", "hs_", "s_x"]]


def test_text_of_very_many_secrets(spark):
    """Time grows with the number of matches: 100,000 made-up hashes in one text are masked in seconds."""
    lines = [hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000)]
    table = spark.createDataFrame([(1, "é\n" + "\n".join(lines))], "doc_id int, text string")
    found = secret_scan.find_secrets(table).first()["secrets"]
    hexes = [(s["start"], s["end"]) for s in found if s["kind"] == 2]
    assert hexes == [(2 + 33 * i, 34 + 33 * i) for i in range(len(lines))]
    assert secret_scan.redact_secrets(table).first()["text"] == "é\n" + "\n".join(["<secret>"] * len(lines))


def test_cut_spans_matches_slicing(spark):
    rng = random.Random(6)
    rows = []
    for n in (0, 1, 40, 4096, 4097, 30_000):
        text = "".join(rng.choice("ab é\n𝒳") for _ in range(n))
        spans = sorted((a, min(n, a + rng.randint(0, 9_000 if rng.random() < 0.1 else 20))) for a in
                       (rng.randint(0, n) for _ in range(rng.randint(0, 30))))
        rows += [(text, spans), (text, [])]
    table = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int>>")
    got = table.select(common.cut_spans(F.col("text"), F.col("spans"), "#").alias("t")).collect()
    for (text, spans), r in zip(rows, got):
        want, done = "", 0
        for a, b in spans:
            want += text[done:a] + ("#" if a >= done and b > a else "")
            done = max(done, b)
        assert r["t"] == want + text[done:]


def test_repeated_passage_is_cut_once(spark):
    rng = random.Random(9)
    passage = _sentences(rng, 6)
    first, second = _sentences(rng, 3), _sentences(rng, 3)
    rows = [(1, f"{first} {passage}"), (2, f"{passage} {second}"), (3, second[:10]), (4, None), (5, ""), (1, f"{first} {passage}")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r["doc_id"], r["text"], r["first_docs"]) for r in repeated_spans.remove_repeats(table).collect()), key=str)
    assert [g for g in got if g[0] == 1] == [(1, rows[0][1], None)] * 2
    assert [g for g in got if g[0] == 2] == [(2, second, [1])]
    assert repeated_spans.remove_repeats(table, changed_only=True).count() == 1


def test_passage_that_starts_inside_a_sentence(spark):
    rng = random.Random(21)
    words = lambda n: " ".join(f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(n))
    whole, split, short = words(60), f"{words(25)}. {words(6)}. {words(25)}", words(50)
    texts = [f"{words(9)} {p} {words(9)}." for p in (whole, split, short)]
    ends = [(words(7), words(8)) for _ in texts]
    later = [f"{a} {p} {b}." for p, (a, b) in zip((whole, split, short), ends)]
    table = spark.createDataFrame(list(enumerate(texts + later + ["word " * 3_000])), "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in repeated_spans.remove_repeats(table).collect()}
    assert [got[i] for i in range(3)] == texts
    assert [got[3], got[4]] == [f"{a} {b}." for a, b in ends[:2]]
    assert got[5] == later[2]
    assert got[6] == "word " * 51


def test_documents_without_repeats_stay(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert jobs.repeated_passages(spark, scratch).count() == len(texts)


def test_languages_on_held_out_text(spark):
    rng = random.Random(4)
    endings = {"aa": ["tion", "ing", "the"], "bb": ["keit", "ung", "sch"], "cc": ["eaux", "ção", "ère"]}
    rows = [(i, " ".join(rng.choice(WORDS)[:2] + rng.choice(e) for _ in range(rng.randint(8, 60))), lang)
            for i, (lang, e) in enumerate(list(endings.items()) * 60)]
    rows += [(900, None, "aa"), (901, "12 34", "bb"), (902, "", None)]
    got = language_id.identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"),
                                         F.col("doc_id") % 5 == 0).collect()
    held = [r for r in got if r["doc_id"] % 5 == 0 and r["doc_id"] < 900]
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.95 * len(held)
    assert {r["lang_pred"] for r in got if r["doc_id"] >= 900} == {"und"}


def test_documents_without_labels_pass_the_language_filter(spark, docs, texts):
    assert language_id.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).count() == len(texts)


def test_near_duplicates_match_brute_force(spark, docs, texts):
    rng = random.Random(8)
    base = _sentences(rng, 20).split()
    edits = []
    for i in range(12):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = "changed"
        edits.append((200 + i, " ".join(words)))
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(edits, "doc_id bigint, text string"))
    rows = [(r[0], r[1] or "") for r in texts] + edits

    def runs(text):
        w = text.split()
        counted = {}
        for i in range(max(1, len(w) - 4)):
            counted[tuple(w[i:i + 5])] = counted.get(tuple(w[i:i + 5]), 0) + 1
        return {(k, c) for k, n in counted.items() for c in range(n)}

    sets, group = [runs(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted(sorted(str(rows[i][0]) for i in range(len(rows)) if group[i] == g) for g in set(group))
    got = {}
    for r in near_duplicates.near_duplicate_groups(table).collect():
        got.setdefault(r["group_key"], []).append(str(r["doc_id"]))
    assert sorted(map(sorted, got.values())) == want
    assert near_duplicates.keep_one_of_each(table).count() == len(want)


def test_every_link_among_many_variants_counts(spark):
    rng = random.Random(12)
    base = [f"w{i}" for i in range(300)]

    def variant(words, edits):
        words = list(words)
        for at in rng.sample(range(len(words)), edits):
            words[at] = f"x{rng.random()}"
        return words

    far = [variant(base, rng.randint(5, 9)) for _ in range(120)]  # most are too far from each other
    texts = far + [variant(words, 2) for words in far[:60]]       # and these have one close partner
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and want[a] != want[b]:
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert 10 < len(set(want)) < len(texts)


def test_every_repeated_stretch_is_cut(spark):
    """No stretch of 51 words stays in a document that an earlier one holds, wherever its sentences begin."""
    rng = random.Random(77)
    word = lambda: rng.choice(WORDS) + rng.choice(WORDS) + rng.choice(["", "", "", "", "", ".", "!", ".5"])
    passages = [[word() for _ in range(rng.randint(51, 140))] for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [[word() for _ in range(rng.randint(0, 60))]]
        for p in rng.sample(passages, len(texts) % 4):
            a = rng.randint(0, len(p) - 51)
            parts += [p[a:rng.randint(a + 51, len(p))], [word() for _ in range(rng.randint(0, 40))]]
        texts.append([w for part in parts for w in part])
    texts += [texts[3], texts[7] + [word()], texts[9][:70]]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"].split() for r in repeated_spans.remove_repeats(table).collect()}
    seen, stretches = set(), lambda t: {tuple(t[i:i + 51]) for i in range(len(t) - 50)}
    for i, text in enumerate(texts):
        assert not stretches(got[i]) & seen, i
        assert got[i] == text or i % 4 or i >= 60  # every fourth text holds no passage
        seen |= stretches(text)
    assert got[60] == []
