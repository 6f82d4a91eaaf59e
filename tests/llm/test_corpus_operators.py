"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts, and the personal data in them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import uuid
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from support import data_dir

from cinelake.llm import (
    archives,
    components,
    decontamination,
    mixture,
    pseudonyms,
    quality,
    repeats,
    simhash,
    token_counts,
    url_filter,
    weighted_samples,
)

WORDS = "the of and film series year cast crew score music light sound frame story actor scene camera".split()
DOCS = "doc_id long, text string, source string, fingerprint int, id string, key string, row int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, repeated, empty, null and long rows, with columns named like the operators' own."""
    copy = prose(1, 90)
    texts = [
        copy, copy, copy + " end", prose(2, 60), "", None, "one", " \n\t ", "a" * 600, prose(3, 4000),
        "Ünïcödé " * 40, "word " * 300,
    ]
    rows = [(i, text, [None, "a", "b"][i % 3], i, "x", "y", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, copy, "a", 0, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def simhash_of(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(docs, none):
    rows = simhash.near_duplicate_groups(docs).collect()
    texts = [(r.doc_id, simhash_of(r.text)) for r in docs.collect()]
    group = list(range(len(texts)))
    for _ in texts:
        for i, (_, a) in enumerate(texts):
            group[i] = min(group[j] for j, (_, b) in enumerate(texts) if (a ^ b).bit_count() <= 2)
    names = [min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group]
    want = Counter((i, p - (p >> 63 << 64), name) for (i, p), name in zip(texts, names))
    assert Counter(map(tuple, rows)) == want
    assert simhash.near_duplicate_groups(none).count() == 0


def test_vantage_point_tree_finds_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 100)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 600, np.uint64)
    near = base[:300] ^ (np.uint64(1) << rng.integers(0, 63, 300).astype(np.uint64))
    values = np.unique(np.concatenate([base, near]))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    roots = components.connected_components(simhash.near_pairs(frame, 2))
    got = {r.node: r.root for r in roots.collect()}
    apart = np.bitwise_count(values[:, None] ^ values) <= 2
    for i, row in enumerate(apart):
        for j in np.flatnonzero(row):
            a, b = int(values[i]), int(values[j])
            assert got.get(a, a) == got.get(b, b)
    assert len(got) == sum(1 for i, row in enumerate(apart) if row[:i].any())


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(70, 60), (60, 60), (70, 60)], "a long, b long")
    got = {r.node: r.root for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {70: 60}


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    rows = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held = rows.filter("held_out").collect()
    assert held and sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_quality_without_labels_of_both_kinds(docs, none, spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (3, None)], "doc_id long, quality int")
    good = docs.select(quality.score("text", quality.fit(docs, labels)).alias("s")).collect()
    assert all(r.s > 0.99 for r in good)
    unknown = docs.select(quality.score("text", quality.fit(none, labels)).alias("s")).collect()
    assert {round(r.s, 6) for r in unknown} == {0.5}


def test_benchmark_windows_equal_brute_force(docs, none, spark):
    item, other = prose(50, 60), prose(51, 30)
    edited = item.split()
    edited[2] = "changed"
    broken = [w if i % 6 else "other" for i, w in enumerate(item.split())]
    texts = [f"{prose(52, 200)} {item.upper()}! {prose(53, 50)}", " ".join(edited), " ".join(broken), other, None, "", prose(54, 500)]
    words = item.split()
    swapped, thirds = words[30:] + words[:30], words[40:] + words[20:40] + words[:20]
    inserted = [words[:at] + ["new"] * more + words[at:] for at, more in ((3, 1), (30, 1), (30, 3), (57, 2))]
    for number, copy in enumerate([swapped, thirds, *inserted, words[:20] + words[21:]]):
        texts.append(f"{prose(60 + number, 70 + 13 * number)} {' '.join(copy)} {prose(80 + number, 90)}")
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, other), (3, "too short"), (4, None)], "item_id long, text string")

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    want = {}
    for doc, text in enumerate(texts):
        for number, wanted in ((1, shingles(item)), (2, shingles(other))):
            found = shingles(text)
            for start in range(max(1, len(found) - len(wanted) + 1)):
                a, b = Counter(found[start : start + len(wanted)]), Counter(wanted)
                score = (a & b).total() / (a | b).total()
                if score >= 0.8:
                    want[doc, number] = max(score, want.get((doc, number), 0))
    got = decontamination.benchmark_matches(corpus, items).collect()
    assert {(r.doc_id, r.item_id): pytest.approx(r.similarity) for r in got} == want
    assert {(7, 1), (9, 1), (10, 1)} <= set(want)
    assert decontamination.benchmark_matches(none, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_benchmark_item_cut_off_by_the_end_of_a_document(spark):
    item = prose(50, 60)
    corpus = spark.createDataFrame([(1, f"{prose(55, 100)} {' '.join(item.split()[:52])}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    [found] = decontamination.benchmark_matches(corpus, items).collect()
    assert (found.start_word, found.similarity) == (100, pytest.approx(48 / 56))


def test_benchmark_items_with_a_common_phrase_in_repeated_documents(spark):
    phrase = "choose the best answer to the question that follows here"
    items = [(None if i == 3 else i, f"{phrase} {prose(900 + i, 30)}") for i in range(40)]
    texts = [f"{prose(950, 45)} {items[2][1]} {prose(951, 20)}", f"{phrase} {prose(952, 60)}", f"{prose(953, 7)} {items[3][1]}"]
    corpus = spark.createDataFrame([(0, texts[0]), (0, texts[0]), (1, texts[1]), (None, texts[2])], "doc_id long, text string")
    known = spark.createDataFrame([*items, items[2]], "item_id long, text string")
    for limit in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        try:
            got = decontamination.benchmark_matches(corpus, known).collect()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert Counter(map(tuple, got)) == {(0, 2, 45, 40, 1.0): 2, (None, None, 7, 40, 1.0): 1}


def luhn(digits: str) -> int:
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10


def test_pseudonyms_keep_formats_and_links(spark):
    texts = [
        "call +1 (212) 555-0147 or 212-555-0147, card 4111 1111 1111 1111 and 4111111111111111",
        "mail jane.doe9@mail.example.org from 192.0.2.17, born 29.02.2000 or 2000-02-29",
        "again 4111111111111111 jane.doe9@mail.example.org 123-45-6789",
        "no values: 4111111111111112, 2001-02-30, 1.2.3.400, 666-12-1234, 12345", "", None,
    ]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, replaced int")
    one, two, three, *rest = [r.text for r in pseudonyms.pseudonymise(frame, "secret").orderBy("doc_id").collect()]
    assert rest == texts[3:]
    phone = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4}) or (\d{3})-(\d{3})-(\d{4}),", one).groups()
    assert phone[:3] == phone[3:] != ("212", "555", "0147")
    cards = re.search(r"card ([\d ]{19}) and (\d{16})$", one).groups()
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111" and luhn(cards[1]) == 0
    name, dotted, iso = re.search(r"mail (\S+@mail.example.org) from [\d.]+, born ([\d.]+) or ([\d-]+)$", two).groups()
    assert "-".join(reversed(dotted.split("."))) == iso != "2000-02-29"
    assert re.fullmatch(r"[a-z]{4}\.[a-z]{3}\d@mail.example.org", name) and "jane" not in name
    assert cards[1] in three and name in three and "123-45-6789" not in three
    other = pseudonyms.pseudonymise(frame, "another").orderBy("doc_id").first().text
    assert other != one


def test_cards_and_phones_next_to_other_numbers(spark):
    # Made up for the test: the numbers are the usual examples and belong to nobody.
    card, grouped, phone = "4111111111111111", "4111 1111 1111 1111", "555-123-4567"
    texts = [
        card, phone, f"{card} 123", f"{grouped} 12/27", f"{grouped} 123", f"12 {grouped}", f"2024 {grouped}", f"{grouped} {card}",
        f"{phone} 123 Main St", f"{phone} {phone}", f"{card} {phone}", f"12 {phone} {card}", f"{card} 12 a@b.org", "411111 1111111111",
        "1 2 3 4 5 6 7 8 9 10 11 12 13 " * 2000,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pseudonyms.pseudonymise(frame, "secret").orderBy("doc_id").collect()
    new_card, new_phone = rows[0].text, rows[1].text
    new_grouped = " ".join(re.findall("....", new_card))
    assert new_card != card and new_phone != phone
    for old, row in list(zip(texts, rows))[:12]:
        assert row.text == old.replace(card, new_card).replace(grouped, new_grouped).replace(phone, new_phone)
        assert row.replaced == old.count(card) + old.count(grouped) + old.count(phone)
    assert rows[12].text.startswith(f"{new_card} 12 ") and rows[12].replaced == 2
    assert rows[13].text.replace(" ", "") == new_card
    assert rows[14].text == texts[14]


def test_mail_addresses_after_marks(spark):
    # Made up for the test.
    texts = ["jane@example.com", "_jane@example.com_", "-jane@example.com", "...jane@example.com", "+jane@example.com", "%jane@example.com"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pseudonyms.pseudonymise(frame, "secret").orderBy("doc_id").collect()]
    assert new[0] != texts[0] and new == [old.replace(texts[0], new[0]) for old in texts]


def test_pseudonyms_are_a_permutation(spark):
    rows = spark.range(360).select(F.concat(F.lit("1.1.1."), (F.col("id") % 180).cast("string")).alias("text"))
    assert pseudonyms.pseudonymise(rows, "k").select("text").distinct().count() == 180
    others = spark.range(256).select(F.concat("id", F.lit(".40.198.62")).alias("text"))
    new = pseudonyms.pseudonymise(others, "k").filter("replaced = 1").select("text").distinct()
    assert new.count() == 256


def test_different_dates_get_different_pseudonyms_in_every_form(spark):
    days = spark.range(73049).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    forms = ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy"]
    texts = days.repartition(8).select("day", F.explode(F.array(*(F.date_format("day", form) for form in forms))).alias("text"))
    new = pseudonyms.pseudonymise(texts.select("text").distinct().withColumn("old", F.col("text")), "k")
    iso, day_first, month_first = (F.try_to_date("text", form) for form in forms)
    found = new.select("old", "text", F.coalesce(iso, day_first, month_first).alias("day")).toPandas()
    assert found.text.nunique() == found.old.nunique() == len(found) and found.day.notna().all()
    assert (found.text.str.count("/") == found.old.str.count("/")).all()
    later = dict(zip(found.old, found.day))
    assert later["2000-03-25"] == later["25/03/2000"] == later["03/25/2000"]
    assert later["1999-04-05"] == later["05/04/1999"]


def test_plans_do_not_show_the_key(spark, capsys):
    frame = spark.createDataFrame([("born 2000-02-29",)], "text string")
    found = pseudonyms.pseudonymise(frame, "not-to-be-seen")
    found.collect()
    found.explain("extended")
    assert "sha2" in (plan := capsys.readouterr().out) and "not-to-be-seen" not in plan


def cut_by_hand(texts: list[str | None], keep_first: bool = False) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    places = [(n, i) for n, d in enumerate(data) for i in range(len(d) - 199)]
    seen = Counter(data[n][i : i + 200] for n, i in places)
    first = {data[n][i : i + 200]: (n, i) for n, i in reversed(places)}
    rows = []
    for n, d in enumerate(data):
        repeated = lambda i, s: first[s] != (n, i) if keep_first else seen[s] > 1
        gone = {j for i in range(len(d) - 199) if repeated(i, d[i : i + 200]) for j in range(i, i + 200)}
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        rows.append((len(d), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    return rows


def test_repeated_passages_equal_brute_force(docs, none):
    got = repeats.remove_repeats(docs).drop("kept").collect()
    rows = docs.collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, *cut) for r, cut in zip(rows, cut_by_hand([r.text for r in rows])))
    assert repeats.remove_repeats(none).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("most_sorted", [repeats.MAX_SORTED, 1, 3])
def test_passages_in_other_surroundings(spark, monkeypatch, keep_first, most_sorted):
    """Anchors that are sorted in one task and those compared by hashes give the same, also side by side."""
    monkeypatch.setattr(repeats, "MAX_SORTED", most_sorted)
    shared, line = prose(40, 80), prose(41, 45)
    texts = [f"{prose(i, 30)} {shared[i : 400 + 9 * i]} {prose(50 + i, 20)} {line if i % 3 else line[7:]}" for i in range(8)]
    texts += [texts[2], f"{shared} and {shared}", "ab" * 300, "ab" * 150]
    rows = remove_rows(spark, texts, keep_first)
    assert rows == dict(enumerate(cut_by_hand(texts, keep_first)))


def remove_rows(spark, texts: list[str], keep_first: bool) -> dict[int, tuple]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {r.doc_id: tuple(r)[2:] for r in repeats.remove_repeats(docs, keep_first).collect()}


def test_suffix_order_equals_sorted_strings():
    data = np.frombuffer((prose(60, 120) + "x" * 300 + prose(60, 120) + "x" * 250).encode(), np.uint8)
    text = data.tobytes()
    places = np.arange(len(data) - repeats.LENGTH + 1)
    order, equal = repeats.suffix_order(data, places)
    string = lambda place: text[place : place + repeats.LENGTH]
    assert order.tolist() == sorted(places.tolist(), key=lambda place: (string(place), place))
    assert equal.tolist() == [string(a) == string(b) for a, b in zip(order, order[1:])]


def test_weighted_samples_estimate_generalised_jaccard(docs, none, spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 60))) for _ in range(150)]
    rows = weighted_samples.compare_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    errors = []
    for r in rows.collect():
        text, following = texts[r.doc_id], texts[r.doc_id - 1]
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, r.near_edited), (following, r.near_next)):
            a, b = Counter(text.split()), Counter(other.split())
            errors.append(near - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.09
    got = weighted_samples.compare_edits(docs).collect()
    assert len(got) == docs.count() and all(0 <= r.near_next <= 1 for r in got)
    assert len({r.fingerprint for r in got if r.doc_id in (0, 1, None)}) == 1
    assert weighted_samples.compare_edits(none).count() == 0


def test_mixture_meets_targets(docs, none):
    rows = mixture.place_documents(docs)
    taken = {r.row: r.taken for r in mixture.mixed_pieces(rows, 16).groupBy("row").agg(F.sum("words").alias("taken")).collect()}
    by_source = {}
    for r in rows.collect():
        assert taken.get(r.row, 0) <= 3 * r.size
        by_source.setdefault(r.source, [r.source_size, r.target, 0])[2] += taken.get(r.row, 0)
    assert list(by_source) and all(abs(t - want) <= 1 and want <= 3 * size for size, want, t in by_source.values())
    assert sum(x[1] for x in by_source.values()) == pytest.approx(sum(x[0] for x in by_source.values()))
    blocks = mixture.mixed_blocks(docs, block_words=16).collect()
    assert all(len(b.text.split()) == b.words <= 16 for b in blocks)
    assert sum(b.words for b in blocks) == sum(taken.values())
    assert mixture.mixed_blocks(none).count() == 0


def test_targets_share_out_what_small_sources_cannot_give(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 100), ("c", 50), (None, 30)], "source string, source_size long")
    got = {r.source: r.target for r in mixture.source_targets(rows, (5, 2, 1), 3).collect()}
    # a stops at 3 words and the nameless source at 90; the others share the rest 2 to 1.
    assert got == pytest.approx({"a": 3, None: 90, "b": 88 * 2 / 3, "c": 88 / 3})


def test_url_rules_and_odd_urls(spark):
    urls = [
        "https://a.example.net/en/1?x=/de/", "https://EXAMPLE.net/fr/1", "http://example.com/de/2#a", "http://notexample.com/de/2",
        "http://x.org/fr/", "http://x.org/en/", "no scheme", "", None, "ftp://h", "http://h?q=a://b/c", "http://x.org/en/",
    ]
    frame = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge(frame, url_filter.PAGE_RULES).collect()}
    assert len(got) == len(urls) and {r.verdict for r in got.values()} <= {"allow", "block"}
    assert [got[i].rule for i in range(6)] == ["example.net/en/", "net/", "example.com/de/", None, "org/fr/", None]
    assert [got[i].verdict for i in (0, 1, 2, 4)] == ["allow", "block", "block", "allow"]
    assert [(got[i].host, got[i].path) for i in (1, 6, 8, 9, 10)] == [("example.net", "/fr/1"), ("", ""), ("", ""), ("h", ""), ("h", "")]
    assert url_filter.judge(frame.limit(0), url_filter.PAGE_RULES).count() == 0


def test_url_trees_learn_from_labels(spark):
    rows = [(f"http://{'cheap-' * (i % 2)}site{i}.example/{'9' * (12 * (i % 2))}", ["allow", "block"][i % 2]) for i in range(400)]
    frame = spark.createDataFrame(rows, "url string, verdict string")
    seen, new = frame.limit(300), frame.exceptAll(frame.limit(300))
    got = {r.url: r.verdict for r in url_filter.judge(new.select("url"), (), seen).collect()}
    assert got == {url: verdict for url, verdict in rows if url in got} and len(got) == 100


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "RUN_ROWS", 3)
    page = "<p>" + "page body " * 20 + "\r\n\r\n</p>"
    rows = [
        (3, "http://b.example/x", page), (1, "http://a.b.example/", page), (2, "http://b.example/x", "short"), (5, None, None),
        (4, "http://b.example/x", "short"), (7, "http://é.example/\r\nX: 1", "é\n" * 80), (8, "", "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 9), (3, "http://b.example/x", page),
    ]
    frame = spark.createDataFrame(rows, "page_id long, url string, payload string")
    archive = uuid.uuid4().hex
    archives.write_archives(frame.withColumn("captured_at", F.timestamp_seconds("page_id")), f"{scratch}/warc", archive)
    read = archives.read_archives(spark, f"{scratch}/warc", archive)
    assert {r.page_id: r.payload for r in read.collect() if r.record_type == "response"} == {
        i: payload or "" for i, _, payload in rows if i != 3
    }
    got = archives.merged_index(read).collect()
    size = lambda text: (len((text or "").encode()), hashlib.sha256((text or "").encode()).hexdigest())
    want = Counter((i, *size(p), *(("revisit", 1) if i == 3 else ("response", None))) for i, _, p in rows)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == want
    order = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert order == sorted(order)


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(4)
    for _ in range(200):
        runs = [sorted(rng.choices(range(9), k=rng.randint(0, 7))) for _ in range(rng.randint(1, 8))]
        assert [runs[a][b] for a, b in archives.merge_order(runs)] == sorted(sum(runs, []))


def test_token_counts_after_edits_equal_full_encoding(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counter, rng = token_counts._counter(path), random.Random(2)
    for text in ["", "a" * 2000, prose(9, 2000), " \n x's  y" * 200]:
        tree = token_counts.SegmentTree(text, counter)
        for _ in range(25):
            start, removed = rng.randint(0, len(text) + 3), rng.randint(0, 700)
            added = rng.choice(["", " ", "x", "'s", "\n\n  ", prose(10, 150)])
            tree.edit(start, removed, added)
            text = text[:start] + added + text[start + removed :]
            assert tree.text == text and tree.tokens == len(counter.encode_ordinary(text))
    edits = spark.createDataFrame([(3, 5, 4, "new"), (3, 90, None, None), (99, 0, 1, "x")], "doc_id long, start int, removed int, added string")
    got = token_counts.edited_token_counts(token_counts.with_edits(docs, edits), path).collect()
    assert len(got) == docs.count() and all(r.tokens == r.edited_tokens for r in got if r.doc_id != 3)
    assert token_counts.edited_token_counts(token_counts.with_edits(none, edits), path).count() == 0
