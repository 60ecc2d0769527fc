"""Operators that read, filter and encode texts, against brute force and round trips.

Personal data, benchmark items and pages in these tests are made up.
"""

import os
import re
import time
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tackroom.llm import bpe, decontaminate, line_dedup, packing, page_text, private_data, quality, queries, reshard
from tackroom.llm.labelled_pages import labelled_pages
from tackroom.llm.text import running


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_benchmark_windows_are_found_wherever_they_occur(spark):
    item = "the quick brown fox jumps over the lazy dog and then sleeps in the old barn"
    items = {1: item, 2: "Short item, here!", 3: None, 4: "...", 10: "the the the the the the the the the the the"}
    docs = {
        1: f"intro {item.upper()} outro",
        2: " ".join(item.split()[3:13]) + " the the",
        3: " ".join(item.split()[:9]),
        4: "a short-item here and SHORT item; here",
        5: None,
        6: "the " * 40,
        7: "Ünïcode " + item.replace(" ", "  ...  "),
    }
    found = defaultdict(set), defaultdict(set)
    for doc_id, text in docs.items():
        own = words(text)
        for item_id, t in items.items():
            w = words(t)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if w else 0):
                for j in range(len(own) - n + 1):
                    if own[j : j + n] == w[k : k + n]:
                        found[0][doc_id].update(range(j, j + n))
                        found[1][doc_id].add(str(item_id))
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, position int")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for r in decontaminate.contamination(rows, bench).collect():
        i = r["doc_id"]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words(docs[i])), len(found[0][i]), sorted(found[1][i]))
    kept = decontaminate.drop_contaminated(rows, bench)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5] and kept.columns == rows.columns
    assert decontaminate.drop_contaminated(rows, bench.limit(0)).count() == len(docs)


def test_benchmark_text_is_found_without_a_doc_id(spark):
    docs = spark.createDataFrame([(None, "see: a short item"), (None, "clean"), (None, None), (1, "a short item"), (2, "clean")], "doc_id long, text string")
    bench = spark.createDataFrame([(5, "short item")], "item_id long, text string")
    found = decontaminate.contamination(docs, bench).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], r["contaminated"]) for r in found) == Counter(
        [(None, 4, 2, True), (None, 1, 0, False), (None, 0, 0, False), (1, 3, 2, True), (2, 1, 0, False)]
    )
    kept = decontaminate.drop_contaminated(docs, bench).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, "clean"), (None, None), (2, "clean")])


def test_words_of_a_phrase_are_found_close_together(spark):
    docs = spark.createDataFrame([(1, "red saddle with a brass buckle"), (2, "buckle " + "x " * 30 + "brass"), (3, "brass big old buckle")], "doc_id long, text string")
    phrases = spark.createDataFrame([(7, "brass buckle")], "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.proximity_matches(docs, phrases, slack=3).collect()} == {1, 3}


def test_private_data_of_known_form(spark):
    text = "😀 a@b.c..d@e.f x@y 1.2.3.4.5.6.7.8 999.1.1.1 +1 (555) 123-4567, 4111-1111 1111 1111 card 4111111111111112 +12"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 40000), (5, "a@b" + ".c" * 20000), (6, "1." * 20000)], "doc_id long, text string")
    found = private_data.find_private_data(rows)
    got = {r["doc_id"]: r["spans"] for r in found.select("doc_id", private_data.listed(F.col("seeds")).alias("spans")).collect()}
    spans = [("email", "a@b.c"), ("email", "..d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    assert got[1] == ",".join(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in spans)
    assert got[2] == got[3] == got[4] == "" and got[5] == "email:0:40003" and got[6].startswith("ip:0:7,ip:8:15")


def test_contexts_of_known_entities_point_out_others(spark):
    known = [(k, f"order {k} done, please call us +1 555 123 {4000 + k} today") for k in range(12)]
    others = [(20, "sorry, please call us 0800-7712 or write"), (21, "the model number 0800-7713 is sold out"), (22, "see page 1234 there")]
    rows = spark.createDataFrame(known + others, "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in private_data.find_private_data(rows).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[20]] == [("phone", 22, 31)]
    assert not any(spans for doc_id, spans in found.items() if doc_id != 20)


def test_contexts_reach_numbers_in_groups_and_behind_numbers(spark):
    known = [f"order {k} done, please call us +1 555 123 {4000 + k} today" for k in range(12)]
    known += [f"room {20 + k} tel +1 555 124 {4000 + k}" for k in range(12)]
    known += [f"ring 0800-{7000 + k} or +1 555 125 {4000 + k}" for k in range(12)]
    others = {
        "please call us 030 1234567.": ["030 1234567"],
        "please call us (555) 123-4567 (24 hours)": ["(555) 123-4567"],
        "please call us 0171 5551234 3rd floor": ["0171 5551234"],
        "room 47 tel 0800-7711": ["0800-7711"],
        "please call us 0800-7712 or 0800-7713": ["0800-7712", "0800-7713"],
        "see page 12 3456 there": [],
    }
    rows = spark.createDataFrame(list(enumerate([*known, *others])), "doc_id long, text string")
    found = {r["text"]: [r["text"][s["start"] : s["end"]] for s in r["found"]] for r in private_data.find_private_data(rows).join(rows, "doc_id").collect()}
    assert found == dict.fromkeys(known, []) | others


def test_transfers_level_the_shards_and_move_the_smallest_rows():
    blocks = [reshard.Block(0, 6, 60), reshard.Block(0, 4, 4000), reshard.Block(1, 2, 50), reshard.Block(7, 1, 9)]
    transfers = reshard.plan_transfers(blocks, 3)
    filled = Counter()
    for t in transfers:
        filled[t.to] += t.end - t.begin
    assert sorted(filled.values()) == [4, 4, 5]
    assert all(t.end <= 6 for t in transfers if t.shard == 0 and t.to != 0)
    assert reshard.plan_transfers([], 3) == []


def test_rewritten_shards_hold_every_row_once(spark):
    docs = {k: "x" * (k * k % 700) if k % 9 else None for k in range(200)}
    rows = spark.createDataFrame([(k, t, 0 if k % 3 else k % 50) for k, t in docs.items()], "doc_id long, text string, old_shard int")
    texts, listed = reshard.rewrite_shards(rows, 8, rows_per_file=10)
    dealt = texts.join(listed, ["doc_id", "shard"]).collect()
    assert {r["doc_id"]: r["text"] for r in dealt} == docs
    slots = defaultdict(list)
    for r in dealt:
        slots[r["shard"]].append(r["slot"])
    assert {len(s) for s in slots.values()} == {25} and all(sorted(s) == list(range(25)) for s in slots.values())


def test_untouched_shards_stay_when_others_are_emptied(spark):
    old = [0] * 5 + [1] * 4 + [2]
    rows = spark.createDataFrame([(k, f"text {k}", s) for k, s in enumerate(old)], "doc_id long, text string, old_shard int")
    texts, listed = reshard.rewrite_shards(rows, 2)
    assert sorted((r["doc_id"], r["text"]) for r in texts.collect()) == [(k, f"text {k}") for k in range(10)]
    assert Counter(r["shard"] for r in texts.collect()) == Counter(r["shard"] for r in listed.collect()) == {0: 5, 1: 5}


def test_rows_with_missing_or_repeated_ids_keep_their_slots(spark, scratch):
    docs = [(None, "no id"), (None, None), (7, "twice"), (7, "other")] * 3 + [(7, "twice")] * 100 + [(k, "x" * k) for k in range(100, 130)]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    dealt = queries.balanced_shards(spark, scratch).collect()
    assert Counter((r["doc_id"], r["text_crc32"]) for r in dealt) == Counter((i, zlib.crc32((t or "").encode())) for i, t in docs)
    slots = defaultdict(list)
    for r in dealt:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) and len(s) in (3, 4) for s in slots.values())


def test_word_bpe_equals_the_tokenizers_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    ours, theirs = bpe.WordBpe(definition), Tokenizer.from_str(definition)
    texts = [
        "", "Hello, World!", "<|endoftext|>hi <|startoftext|>x", "</w> a</w>b !!</w>", "ÀÉ İstanbul ΣΑΣ ǅ ﬁ K é ́x 한국어 👍🏽 ½²٣",
        "don't I'LL we'd 'S", "a" * 50 + " " + "!" * 50, "x" * 5000, "\r\n\t\x0b\x85 z\x1cq", "thndwher onthsh erlyan entiorhe",
    ]
    texts += [" ".join(name.replace("</w>", " ") for name in ours.names[k : k + 40]) for k in range(0, 49000, 700)]
    for text, ids in zip(texts, ours.encode(texts)):
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert ours.decode(ids) == theirs.decode(expected, skip_special_tokens=False)


def test_packing_fills_the_tightest_gap():
    assert packing.pack([5, 3, 7, 2, 3], 10) == [[2, 1], [0, 4, 3]]
    assert packing.pack([], 10) == [] and packing.pack([10, 1], 10) == [[0], [1]]


def test_packed_sequences_give_every_text_back(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = {1: "Hello  world \n  and  more", 2: None, 3: "", 4: "longer text, with commas " * 90, 5: " x\n y \t", 6: "É" * 70, 7: "same", 8: "same"}
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, ids int")
    pieces = defaultdict(dict)
    for r in packing.pack_documents(rows, ranks, length=64, pool_tokens=200).collect():
        ids, positions, bounds = np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["positions"], "<u4"), r["cu_seqlens"]
        assert len(ids) == len(positions) == 64 and bounds[-1] == r["n_tokens"] <= 64
        for doc_id, offset, begin, end in zip(r["doc_ids"], r["doc_offsets"], bounds, bounds[1:]):
            assert positions[begin:end].tolist() == list(range(end - begin))
            pieces[doc_id][offset] = ids[begin:end].tolist()
    with open(ranks, "rb") as file:
        encoding = packing.Ranks(file).encoding
    for doc_id, text in texts.items():
        ids = [t for _, piece in sorted(pieces[doc_id].items()) for t in piece]
        assert ids == encoding.encode_ordinary(text or "")


def test_quality_is_learnt_from_labelled_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels)
    held = labels.where(quality.fold(F.col("doc_id")) == 0).join(quality.score_quality(docs, model), "doc_id")
    right = held.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.fit([], [], []).score([b"any"]) == [0.5]


def test_main_text_leaves_out_what_surrounds_it():
    model = page_text.train(labelled_pages())
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy!</div>"
        "<article><h1>Head &amp; line</h1><p>First <b>bold</b>\n word<p>Second<ul><li>One<li>Two</ul><section class='comments'><p>Nice!</p></section></article>"
        "<aside class='sidebar'><p>Other news</p></aside><footer>&copy; us</footer>"
    )
    assert page_text.main_text(page, model) == "Head & line\nFirst bold word\nSecond\nOne\nTwo"
    for odd in ["", "<", "<!-- open", "<div>" * 5000 + "deep", '<p class="x' * 2000]:
        assert isinstance(page_text.main_text(odd, model), str)


def test_tokens_apart_from_seeds(spark):
    """Against comparing every token with every seed, on spans made up at random."""
    random = Random(7)
    spans = lambda kind, n: [(kind, a, a + random.randint(1, 9), "v", None) for a in random.sample(range(300), n)]
    cases = [(k, spans("ip", random.choice([0, 1, 20])), spans("token", random.choice([0, 5, 40]))) for k in range(60)]
    span = "array<struct<kind: string, start: int, end: int, value: string, context: string>>"
    df = spark.createDataFrame(cases, f"k int, seeds {span}, tokens {span}")
    found = {r["k"]: {(t["start"], t["end"]) for t in r["free"]} for r in df.select("k", private_data.apart(F.col("tokens"), F.col("seeds")).alias("free")).collect()}
    assert found == {k: {t[1:3] for t in tokens if not any(s[1] < t[2] and t[1] < s[2] for s in seeds)} for k, seeds, tokens in cases}


def test_running_results_cross_blocks(spark):
    total = running(F.sequence(F.lit(1), F.col("n")), F.lit(0), "int", lambda acc, x: (acc + x, acc + x))
    rows = spark.createDataFrame([(1,), (5,), (11,)], "n int").select(total.alias("sums")).collect()
    assert [r["sums"] for r in rows] == [[k * (k + 1) // 2 for k in range(1, n + 1)] for n in (1, 5, 11)]
    small = running(F.sequence(F.lit(1), F.col("n")), F.lit(0), "int", lambda acc, x: (acc + x, acc + x), block=3)
    assert [r[0] for r in spark.createDataFrame([(1,), (5,), (11,)], "n int").select(small).collect()] == [r["sums"] for r in rows]


def test_emptied_shards_are_spread_evenly():
    blocks = [reshard.Block(s, 3 + s % 5, 100 * (s + 1)) for s in range(200)]
    transfers = reshard.plan_transfers(blocks, 7)
    got = [sum(t.end - t.begin for t in transfers if t.to == j) for j in range(7)]
    assert sum(got) == sum(b.rows for b in blocks) and max(got) - min(got) <= 1
    assert all(any(t.shard == t.to == j and t.end - t.begin == blocks[j].rows for t in transfers) for j in range(7))


def test_rows_that_share_an_id_keep_to_their_own_text(spark):
    """Made-up documents: different texts under id 2, exact copies under id 4 and two without an id."""
    shared, own = "a line that many documents hold", "a unique opening line"
    phrase = "one two three four five six seven eight nine ten"
    docs = [(1, shared), (2, f"{shared}\nmore"), (2, f"{own}\nmore"), (4, f"{own}\n{phrase}"), (4, f"{own}\n{phrase}"), (None, phrase), (None, own)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    kept = Counter(map(tuple, line_dedup.drop_repeated_lines(rows, counts=False).collect()))
    assert kept == Counter([(1, shared), (2, "more"), (2, f"{own}\nmore"), (4, phrase), (4, phrase), (None, phrase), (None, own)])
    bench = spark.createDataFrame([("b", phrase)], "item_id string, text string")
    assert Counter(map(tuple, decontaminate.drop_contaminated(rows, bench).collect())) == Counter([docs[0], docs[1], docs[2], docs[6]])
    hits = Counter((r["doc_id"], r["n_hit"]) for r in decontaminate.contamination(rows, bench).collect())
    assert hits == Counter([(1, 0), (2, 0), (2, 0), (4, 10), (4, 10), (None, 10), (None, 0)])

    known = [(k, f"order {k} done, please call us +1 555 123 {4000 + k} today") for k in range(12)]
    others = [(20, "please call us 0800-7712"), (20, "nothing to find here"), (None, "please call us 0800-7713"), (None, None)]
    found = private_data.find_private_data(spark.createDataFrame(known + others, "doc_id long, text string"))
    assert Counter((r["doc_id"], len(r["found"])) for r in found.collect() if r["doc_id"] in (20, None)) == Counter({(20, 1): 1, (20, 0): 1, (None, 1): 1, (None, 0): 1})


def test_no_pattern_vouches_for_itself(spark):
    """Six known numbers among eleven aren't enough in any number of rounds; what one pattern
    finds brings another to light."""
    mixed = [("see the", f"m{k}", "phone" if k < 6 else None) for k in range(11)]
    good = [("call us", f"g{k}", "phone" if k < 13 else None) for k in range(18)]
    induced = [("dial now", f"g{k}", None) for k in range(13, 18)] + [("dial now", "other", None)]
    graph = spark.createDataFrame(mixed + good + induced, "context string, value string, kind string")
    trusted = lambda rounds: {r["context"] for r in private_data.trusted_contexts(graph, rounds).collect()}
    assert trusted(1) == {"call us"} and trusted(2) == trusted(6) == {"call us", "dial now"}


@pytest.mark.parametrize("piece", ["<a", "<!", "</", '<a "', "<a b='", "<script"])
def test_cut_off_tags_take_linear_time(piece):
    start = time.process_time()
    model = page_text.train(labelled_pages())
    assert "<a" not in page_text.main_text("<article><p>A saddle that fits.</p></article>" + piece * 100_000, model)
    assert time.process_time() - start < 10


def test_main_text_in_markup_that_training_never_saw():
    first = "A saddle that fits spreads the weight of its rider over the long muscles beside the spine."
    second = "Horses change shape with age, food and work, so look at the saddle again every season."
    both = f"<p>{first}</p><p>{second}</p>"
    aside = "<a href=/1>Ten calm horses you must see</a><a href=/2>Best hay</a>"
    pages = {
        f"<html><body><div>{both}</div></body></html>": [first, second],
        f"<div class=zq><div class=top><a href=/>Home</a></div><div class=kkx><h1>Fit</h1>{both}<p>Short.</p><div class=recirc>{aside}</div></div></div>": ["Fit", first, second, "Short."],
        f"<body><div class=post><h2>Fit</h2>{both}</div><div class=comments>{both}</div></body>": ["Fit", first, second],
        f"<main><h1>Fit</h1><ul><li>One</li></ul><p>{first}</p></main><div class=sidebar><p>{second}</p></div>": ["Fit", "One", first],
        "<nav><a href=/>Home</a></nav><footer>All rights reserved.</footer>": [],
    }
    model = page_text.train(labelled_pages())
    assert {page: page_text.main_text(page, model) for page in pages} == {page: "\n".join(lines) for page, lines in pages.items()}


def test_main_texts_of_odd_rows(spark):
    model = page_text.train(labelled_pages())
    rows = spark.createDataFrame([(1, "u", None, 0), (None, None, "", 1), (2, "u", "<article><p>Some words.</p></article>", 2)], "page_id long, url string, html string, text int")
    assert sorted((tuple(r) for r in page_text.extract_text(rows, model).collect()), key=repr) == [(1, "u", ""), (2, "u", "Some words."), (None, None, "")]
    assert page_text.extract_text(rows.limit(0), model).count() == 0
