"""License wording in texts, found with templates that have optional and replaceable parts.

Each template is compiled into an automaton over words. All automata run together over a text,
once from its first word to its last, and accept where the mandatory wording of a template stands
exactly. Sets of positions that the texts lead to are remembered, so most words cost one look-up.
Another automaton then reads the template backwards from the end that was found, for its start.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tackroom.llm.license_templates import TEMPLATES

# Words of lower-cased UTF-8 text: digits, letters a-z and everything outside ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"\[|\]|\{[^}]*\}|[^][{}]+")
REMEMBERED_STATES = 20_000

# A template's parts in order: a word, (fewest, most) words of any kind, or a list of alternatives.
Part = bytes | tuple[int, int] | list[list]


def words(text: str | bytes | None) -> list[bytes]:
    """The words of a text as UTF-8, with only A-Z lower-cased; null has none."""
    raw = text.encode() if isinstance(text, str) else text or b""
    return WORD.findall(raw.lower())


def parse(markup: str) -> list[Part]:
    """The parts of a template; see `license_templates` for the markup."""
    open_parts: list[list[Part]] = [[]]
    for token in MARKUP.findall(markup):
        if token == "[":
            open_parts.append([])
        elif token == "]":
            optional = open_parts.pop()
            open_parts[-1].append([optional, []])
        elif token[0] == "{":
            count = re.fullmatch(r"\{(\d+)-(\d+)\}", token)
            open_parts[-1].append((int(count[1]), int(count[2])) if count else [words(w) for w in token[1:-1].split("|")])
        else:
            open_parts[-1].extend(words(token))
    (parts,) = open_parts
    return parts


def backwards(parts: list[Part]) -> list[Part]:
    return [[backwards(way) for way in p] if isinstance(p, list) else p for p in reversed(parts)]


class Automaton:
    """Templates as places joined by words, and the sets of places that texts have led to.

    With `anywhere`, a template may begin at every word, else only at the first.
    """

    def __init__(self, templates: Iterable[list[Part]], anywhere: bool):
        self.arcs: list[list[tuple[bytes | None, int]]] = []
        self.skips: list[list[int]] = []
        begins, self.ends = [], {}
        for number, parts in enumerate(templates):
            begins.append(self._place())
            self.ends[self._add(parts, begins[-1])] = number
        self.known = {w for arcs in self.arcs for w, _ in arcs if w is not None}
        self.begin = self._reach(begins)
        if self.begin & self.ends.keys():
            raise ValueError("a template needs at least one mandatory word")
        self.always = self.begin if anywhere else frozenset()
        # Sets of places by number, with their moves by word and the templates that end there.
        self.states: dict[frozenset[int], int] = {}
        self.places: list[frozenset[int]] = []
        self.moves: list[dict[bytes | None, int]] = []
        self.accepts: list[list[int]] = []
        self._state(self.begin)

    def _place(self) -> int:
        self.arcs.append([])
        self.skips.append([])
        return len(self.arcs) - 1

    def _add(self, parts: list[Part], at: int) -> int:
        for part in parts:
            if isinstance(part, bytes):
                after = self._place()
                self.arcs[at].append((part, after))
                at = after
                continue
            leave = []
            if isinstance(part, tuple):
                for k in range(part[1]):
                    if k >= part[0]:
                        leave.append(at)
                    after = self._place()
                    self.arcs[at].append((None, after))
                    at = after
                leave.append(at)
            else:
                leave = [self._add(way, at) for way in part]
            at = self._place()
            for place in leave:
                self.skips[place].append(at)
        return at

    def _reach(self, places: Iterable[int]) -> frozenset[int]:
        """The places and all that can be reached from them without a word."""
        reached, open_places = set(places), list(places)
        while open_places:
            new = [p for p in self.skips[open_places.pop()] if p not in reached]
            reached.update(new)
            open_places += new
        return frozenset(reached)

    def _state(self, places: frozenset[int]) -> int:
        number = self.states.setdefault(places, len(self.places))
        if number == len(self.places):
            self.places.append(places)
            self.moves.append({})
            self.accepts.append(sorted(self.ends[p] for p in places if p in self.ends))
        return number

    def _move(self, state: int, word: bytes | None) -> int:
        """Where a word leads that was not read in this state before."""
        met = [p for place in self.places[state] for w, p in self.arcs[place] if w is None or w == word]
        places = self._reach(met) | self.always
        if len(self.places) < REMEMBERED_STATES:
            self.moves[state][word] = self._state(places)
        else:
            for remembered in (self.states, self.places, self.moves, self.accepts):
                remembered.clear()
            self._state(self.begin)
        return self._state(places)

    def read(self, text: Iterable[bytes]) -> Iterable[tuple[int, list[int]]]:
        """(words read, templates that end there) wherever one does, until none can go on."""
        state, known, moves, accepts = 0, self.known, self.moves, self.accepts
        for count, word in enumerate(text, 1):
            if word not in known:
                word = None
            after = moves[state].get(word)
            if after is None:
                after = self._move(state, word)
            state = after
            if accepts[state]:
                yield count, accepts[state]
            elif not self.places[state]:
                return


class Scanner:
    """Finds every place of every template."""

    def __init__(self, templates: Mapping[str, str]):
        parsed = [parse(markup) for markup in templates.values()]
        self.names = list(templates)
        self.forwards = Automaton(parsed, anywhere=True)
        self.backwards = [Automaton([backwards(parts)], anywhere=False) for parts in parsed]

    def find(self, text: list[bytes]) -> list[tuple[str, int, int]]:
        """(template, first word, word after the last), by place; the longest from each start."""
        found: dict[tuple[int, str], int] = {}
        for end, numbers in self.forwards.read(text):
            for number in numbers:
                before = (text[k] for k in range(end - 1, -1, -1))
                length = max(count for count, _ in self.backwards[number].read(before))
                found[end - length, self.names[number]] = end
        return [(name, start, end) for (start, name), end in sorted(found.items())]


@lru_cache(maxsize=4)
def _scanner(templates: tuple[tuple[str, str], ...]) -> Scanner:
    """Compiled once per Python process."""
    return Scanner(dict(templates))


def covered(places: list[tuple[str, int, int]]) -> int:
    """How many words stand in any of the places, which are sorted by start."""
    total, reached = 0, 0
    for _, start, end in places:
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


FOUND = "struct<n_words: bigint, n_covered: bigint, places: array<struct<template: string, start: bigint, end: bigint>>>"
PLACES = pa.list_(pa.struct([("template", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def label(place: Column) -> Column:
    """The license that a place stands for: the part of its template's name before the slash."""
    return F.substring_index(place["template"], "/", 1)


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """`docs` with a column `licenses`: n_words, n_covered (words in license wording) and places
    (template, start, end), counted in words from 0, end exclusive.

    Of places of one template with the same start, the longest is given; places of different
    templates may overlap. A null or empty text has no words and no places. Rows are treated
    one by one, so repeated or missing ids and other columns, whatever their names, stay as
    they are; only a column `licenses` is replaced.
    """
    chosen = tuple(templates.items())
    _scanner(chosen)  # a faulty template is reported here and not by a task

    @arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _scanner(chosen)
        n_words, n_covered, places = [], [], []
        for text in texts:
            own = words(text.as_py())
            found = scanner.find(own)
            n_words.append(len(own))
            n_covered.append(covered(found))
            places.append([{"template": t, "start": a, "end": b} for t, a, b in found])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_covered, pa.int64()), pa.array(places, PLACES)], ["n_words", "n_covered", "places"]
        )

    return docs.withColumn("licenses", scan(F.col("text").cast("string").cast("binary")))
