"""Line, SimHash and vector deduplication against brute force."""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash

from tackroom.llm import line_dedup, simhash, vectors
from tackroom.llm.components import connected_components
from tackroom.sources.lake import Scratch

DOCS = "doc_id long, text string, _lines string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def kept_lines(docs):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    first = {}
    for doc_id, text in sorted(docs.items()):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    keep = lambda line, doc_id: len(key(line)) < 10 or first[key(line)] == doc_id
    return {i: "\n".join(x for x in (t or "").split("\n") if keep(x, i)) for i, t in docs.items()}


def test_repeated_lines_go_except_in_the_first_document(spark):
    docs = {
        1: "All rights reserved.\nshort\nAll rights reserved.",
        2: "\tALL RIGHTS RESERVED. \nshort\nsomething of its own",
        3: "all rights reserved.\nÉTÉ en Provence\n",
        4: "été en Provence\nÉTÉ en provence",
        5: None,
        6: "",
        7: "\n\n" + "line of a long text\n" * 3000,
        8: "line of a long text",
    }
    rows = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], DOCS).drop("_lines")
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert {i: r["text"] for i, r in got.items()} == kept_lines(docs)
    assert got[5]["n_lines"] == got[6]["n_lines"] == 1 and got[7]["n_dropped"] == 0 and got[8]["n_dropped"] == 1
    assert line_dedup.drop_repeated_lines(rows.limit(0)).count() == 0


def test_runs_are_compacted_and_remember_every_batch(spark):
    runs = line_dedup.LineRuns(spark, fan_out=2, buckets=2)
    hashes = lambda *values: spark.createDataFrame([(v, v) for v in values], "h1 long, h2 long")
    for k in range(5):
        marked = {r["h1"]: r["seen"] for r in runs.mark(hashes(*range(k + 2))).collect()}
        assert marked == {v: k > 0 and v < k + 1 for v in range(k + 2)}
        runs.add(runs.mark(hashes(*range(k + 2))).where("not seen"))
    assert sum(map(len, runs.levels.values())) == 2
    runs.close()


def test_a_later_delivery_repeats_lines_of_every_earlier_batch(spark):
    runs = line_dedup.LineRuns(spark, buckets=2)
    delivery = lambda first: spark.createDataFrame([(first + k, f"the same line number {k}") for k in range(8)], "doc_id long, text string")
    assert line_dedup.repeated_lines(delivery(0), runs).count() == 0
    assert {r["doc_id"] for r in line_dedup.repeated_lines(delivery(100), runs).collect()} == set(range(100, 108))
    runs.close()


def test_fingerprint_follows_its_definition():
    for text in ["", None, "one", "one two", "One TWO\tthree\x0bfour  five É x", "a b c " * 50]:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_trie_join_links_the_same_as_all_pairs(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1, 1 << 63}
    for value in list(prints)[:60]:  # dense groups, up to six flipped bits
        for _ in range(12):
            prints.add(value ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))}))
    prints = sorted(prints)
    linked = [(a, b) for a, b in itertools.combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(range(len(prints)), linked)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = simhash.near_links(spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long"))
    got = {r["node"]: r["component"] for r in connected_components(links, Scratch(spark)).collect()}
    assert {n: got.get(n, n) for n in expected} == expected


def test_one_document_of_each_near_duplicate_group_stays(spark):
    long = " ".join(f"word{k}" for k in range(400))
    rows = [(3, long, "x"), (1, long + " more", "y"), (2, "quite another text altogether here", "z"), (4, None, None), (5, "", "e"), (None, long, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 4]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_of_links_become_one_component(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links, Scratch(spark)).collect()}
    assert {got.get(n, n) for n in order} == {0} and got[501] == 500


@pytest.mark.parametrize("tile_rows", [16, 4096])
def test_vector_links_equal_all_pairs_in_double_precision(spark, tile_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 24))
    near = base[rng.integers(0, 40, 80)] + rng.normal(size=(80, 24)) * rng.uniform(0.2, 0.6, (80, 1))
    table = [*base, *near, base[0], base[0], 5 * base[1]]
    values = {k: [float(np.float32(x)) for x in v] for k, v in enumerate(table)}
    odd = {900: None, 901: [0.0] * 24, 902: [float("nan")] * 24, 903: [None] + [1.0] * 23, 904: [1.0, 0.0], 905: [1.0, 0.1], 906: []}
    rows = spark.createDataFrame([(k, v, 1) for k, v in (values | odd).items()], "vec_id long, embedding array<float>, tile int")
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v in (values | {k: odd[k] for k in (904, 905)}).items()}
    linked = [(a, b) for a, b in itertools.combinations(unit, 2) if len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9]
    root = smallest_reachable([*values, *odd], linked)
    got = {r["vec_id"]: r for r in vectors.near_vectors(rows, tile_rows=tile_rows).collect()}
    assert {k: r["component_id"] for k, r in got.items()} == root
    assert {k: r["n_links"] for k, r in got.items()} == {k: sum(k in pair for pair in linked) for k in root}


def test_columns_of_any_name_survive_line_dedup(spark):
    docs = spark.createDataFrame(
        [(1, "one and the same line\nx", 7, 8, 9), (2, "One and the same line \ny", 4, 5, 6)], "doc_id long, text string, n_lines int, repeats int, doc int"
    )
    kept = line_dedup.drop_repeated_lines(docs, counts=False)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "one and the same line\nx", 7, 8, 9), (2, "y", 4, 5, 6)]


def test_memory_stays_bounded_when_all_vectors_are_near():
    draw = np.random.default_rng(0)
    rows = 1 + 0.01 * draw.standard_normal((2048, 256))
    tracemalloc.start()
    assert sum(len(i) for i, _ in vectors.near_pairs(rows, rows, 0.9)) == len(rows) ** 2
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20  # all pairs at once would take 16 GB
