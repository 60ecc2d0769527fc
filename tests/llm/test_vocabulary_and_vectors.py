"""Spelling variants, license wording and whitened vectors against plain versions."""

import random
import re

import numpy as np
import pytest

from tackroom.llm import licenses, spelling, whitening
from tackroom.llm.license_templates import TEMPLATES

LETTERS = "abcé"


def one_edit_away(word):
    """All words that differ from `word` by one inserted, deleted or replaced letter."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    shorter = {a + b[1:] for a, b in cuts if b}
    other = {a + c + b[1:] for a, b in cuts if b for c in LETTERS}
    return (shorter | other | {a + c + b for a, b in cuts for c in LETTERS}) - {word}


def expected_variants(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in one_edit_away(w) if v in counts] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("rare", [50, 3])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, rare):
    """With few uses per gram, most grams get their full length."""
    monkeypatch.setattr(spelling, "RARE_GRAM", rare)
    # Made-up words over few letters, so that many are one edit apart.
    draw = random.Random(rare)
    counts = {"".join(draw.choices(LETTERS, k=draw.randint(5, 8))): 5 ** draw.randint(0, 3) + draw.randint(0, 4) for _ in range(1500)}
    counts |= {"a" * 3000: 6, "a" * 3001: 40, "abcabc": 4, "ééééééé": 125, "éééééé": 25, "éééééa": 5}
    rows = [(w, n) for w, n in counts.items()] + [(None, 9)]
    occurrences = spark.createDataFrame(rows, "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS gram")
    assert {tuple(r) for r in spelling.spelling_variants(occurrences).collect()} == expected_variants(counts)


def test_no_table_of_grams_is_broadcast(spark, capsys):
    """The words look small enough to broadcast, but their grams are many times as many."""
    words = spelling.Scratch(spark).store(spark.createDataFrame([("spelling", 9), ("speling", 5)], "word string, n long"), "words")
    spelling.rarest_grams(words).explain()
    spelling.near_words(words, spelling.Scratch(spark)).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_words_of_texts_and_no_words(spark):
    texts = [(1, "Straße STRASSE, élèvesÉ abcde f-oo"), (2, None), (None, "foobar_foobar"), (3, "")]
    words = spelling.text_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(r.word for r in words.collect()) == ["foobar", "foobar", "strasse", "straße", "élèvesÉ"]
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def as_pattern(parts):
    """A template as a regular expression over words that each end in a space."""
    out = ""
    for part in parts:
        if isinstance(part, bytes):
            out += re.escape(part.decode()) + " "
        elif isinstance(part, tuple):
            out += rf"(?:\S+ ){{{part[0]},{part[1]}}}"
        else:
            out += "(?:" + "|".join(map(as_pattern, part)) + ")"
    return out


def places_by_pattern(templates, text):
    """Every (template, start, end): per end the earliest start, then per start the latest end."""
    words = [w.decode() for w in licenses.words(text)]
    found = {}
    for name, markup in templates.items():
        pattern = re.compile(as_pattern(licenses.parse(markup)))
        for end in range(1, len(words) + 1):
            starts = [k for k in range(end) if pattern.fullmatch("".join(w + " " for w in words[k:end]))]
            if starts:
                found[min(starts), name] = end
    return [(name, start, end) for (start, name), end in sorted(found.items())]


def test_templates_accept_what_equal_patterns_accept():
    templates = {
        "x/optional": "a [b [c]] d", "x/gap": "a {1-3} b", "x/choice": "{a|b c|} d {a|c}", "x/long": "[a b] c {0-2} [d] a", "x/word": "b",
    }
    scanner, draw = licenses.Scanner(templates), random.Random(5)
    for _ in range(300):
        text = " ".join(draw.choices("ABcde", k=draw.randint(0, 14)))
        assert scanner.find(licenses.words(text)) == places_by_pattern(templates, text), text


def test_forgotten_states_change_nothing(monkeypatch):
    templates = {"x/gap": "a {1-6} b", "x/choice": "a [{0-4}] c"}
    text = licenses.words(" ".join(random.Random(1).choices("abcd", k=2000)))
    expected = licenses.Scanner(templates).find(text)
    monkeypatch.setattr(licenses, "REMEMBERED_STATES", 5)
    assert licenses.Scanner(templates).find(text) == expected


def test_licenses_in_documents(spark):
    # Made-up documents; the first quotes a whole license with its own name and year.
    mit = re.sub(r"\{1-20\}", "the authors", re.sub(r"\[Copyright \{1-30\}\]", "Copyright (c) 2020 Some Body", TEMPLATES["mit/text"]))
    mit = mit.replace("[[The] MIT License [(MIT)]]", "MIT License").replace("[(including the next paragraph)]", "")
    docs = [
        (1, mit, 0), (1, mit.replace("free of charge", "for a fee"), 1), (2, None, 2), (None, "", 3),
        (3, "x " * 200_000 + "MIT\nLicense; GENERAL public license. mit license", 4), (4, "Licensed under CC BY-NC 4.0.", 5),
    ]
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string, licenses int"))
    assert found.columns == ["doc_id", "text", "licenses"]
    got = sorted((tuple(r.licenses) for r in found.select("licenses").collect()), key=repr)
    names = [[p.template for p in places] for _, _, places in got]
    assert sorted(names) == [[], [], ["cc-by-nc-4.0/notice"], ["mit/name"], ["mit/name", "gpl/name", "mit/name"], ["mit/name", "mit/text"]]
    whole = next(r for r in got if len(r[2]) == 2)
    assert whole[0] == whole[1] == whole[2][1].end and whole[2][1].start == 0
    assert licenses.find_licenses(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        licenses.Scanner({"x/nothing": "[a] {0-2}"})


@pytest.mark.parametrize("values", [[9, 9, 9, 4, 3, 2, 1, 1], [5, 1e-9, 0, 0, 0], [0, 0, 0], [3], list(range(1, 120))])
def test_largest_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = whitening.largest_eigenpairs(lambda t: matrix @ t, len(values), 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found) <= 1e-12 * max(values)


def test_whitened_vectors_equal_a_dense_solution(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 12)) * np.arange(1, 13)).tolist()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 5]
    rows = [(k, v, k) for k, v in enumerate(vectors + vectors[:50] + odd)] + [(None, vectors[0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, white long")
    model = whitening.fit(table, components=5)
    numbers = np.floor(64 * np.array(vectors)).astype(int)
    values, directions = np.linalg.eigh(np.cov(numbers.T, bias=True))
    expected = (numbers - numbers.mean(0)) @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert model.n == 300 and np.allclose(model.explained, values[:-6:-1] / values.sum()) and model.identity_error < 1e-10
    got = {r.vec_id: r.white for r in whitening.whiten(table, model).collect()}
    assert set(got) == {None, *range(350)}
    coordinates = np.array([got[k].coordinates for k in range(300)])
    assert np.allclose(coordinates * np.sign((coordinates * expected).sum(0)), expected, atol=1e-9)
    assert [got[k].deviation for k in range(300)] == [sum(int(x) ** 2 for x in 300 * v - numbers.sum(0)) for v in numbers]
    assert got[None] == got[0] == got[300]


def test_vectors_without_differences(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    model = whitening.fit(same)
    assert len(model.values) == 0 and [r.white.coordinates for r in whitening.whiten(same, model).collect()] == [[], []]
    assert whitening.fit(same.limit(0)) is None
