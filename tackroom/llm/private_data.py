"""Finding personal data: by form, then by the contexts in which it stands.

Emails, IP addresses, card and phone numbers of a known form are found by pattern and
checked (parts of an address, the check digit of a card). They are the seeds of a
bootstrap: the words before a seed make a lexical pattern, and every number-like token
of the corpus is an instance that stands behind some pattern. Patterns and instances
form a graph. In each round a pattern is scored by how many of its instances are known, and
instances become known through the trusted patterns they stand behind. Patterns that end up
with a high score point out identifiers of no known form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tackroom.llm.text import row_key, running
from tackroom.sources.lake import Scratch

# Possessive quantifiers match the same as greedy ones here, in time linear in the text.
# A look-behind keeps a run of characters from being tried again from each of its places.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MARKS = {"email": "@", "ip": ".", "phone": "+"}
# Digit groups parted by single spaces, hyphens or brackets are one token, like (555) 123-4567.
APART = r"(?<![A-Za-z0-9._%+@-])"
DIGITS = r"[0-9]++(?:-[0-9]++)*+(?![._%+@-]*+[A-Za-z0-9])"
BRACKETED = r"\([0-9]++(?:[\x20-][0-9]++)*+\)[\x20-]?+(?=[0-9])"
NUMBER = rf"(?:{BRACKETED}|(?=[0-9]){APART}){DIGITS}(?:(?:\x20|[\x20-]?+{BRACKETED}){DIGITS})*+"
TOKEN = rf"{NUMBER}|{APART}(?=[A-Za-z._%+@-]*+[0-9])[A-Za-z0-9._%+@-]++"
CONTEXT_CHARS = 80
SPAN = "array<struct<kind: string, start: int, end: int>>"


def _matches(text: Column, pattern: str) -> Column:
    """array<struct<value, before, start>> of all matches, `before` being the last `CONTEXT_CHARS`
    characters before the match, earlier matches included, `start` counted in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(values, F.slice(between, 1, F.size(values)), lambda v, b: F.struct(v.alias("value"), b.alias("before")))

    def state(at: Column, tail: Column) -> Column:
        return F.struct(at.alias("at"), F.substring(tail, -CONTEXT_CHARS, CONTEXT_CHARS).alias("tail"))

    def placed(last: Column, pair: Column) -> tuple[Column, Column]:
        start, before = last["at"] + F.length(pair["before"]), F.concat(last["tail"], pair["before"])
        match = F.struct(pair["value"].alias("value"), state(start, before)["tail"].alias("before"), start.alias("start"))
        return state(start + F.length(pair["value"]), F.concat(before, pair["value"])), match

    return running(pairs, state(F.lit(0), F.lit("")), "struct<value: string, before: string, start: int>", placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double, 9 less if over 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    weighed = F.transform(each, lambda d, k: F.when(k % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        short = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(short, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255))
    if kind == "card":
        return F.length(digits).between(16, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _context(before: Column) -> Column:
    """The last two words before an entity on its line, lower-cased, digits as 0; null if there are fewer."""
    tail = F.regexp_replace(F.lower(before), "[0-9]", "0")
    found = F.regexp_extract(tail, r"(?:^|\s)(\S+[^\S\n]+\S+[^\S\n]*[^\s\w]?)$", 1)
    return F.when(found != "", F.trim(found))


def scan_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, key, seeds, tokens): entities of a known form, and all tokens with a digit that touch none, each as
    array<struct<kind, start, end, value, context>>."""
    text = F.col("text")

    def described(kind: str, found: Column) -> Column:
        return F.transform(
            found,
            lambda m: F.struct(
                F.lit(kind).alias("kind"), m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"),
                m["value"].alias("value"), _context(m["before"]).alias("context"),
            ),
        )

    none = F.array().cast("array<struct<kind: string, start: int, end: int, value: string, context: string>>")
    seeds = []
    for kind, pattern in PATTERNS.items():
        found = described(kind, F.filter(_matches(text, pattern), lambda m: _valid(kind, m["value"])))
        seeds.append(F.when(text.contains(MARKS[kind]), found).otherwise(none) if kind in MARKS else found)
    return docs.select("doc_id", row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "key", F.concat(*seeds).alias("seeds"), described("token", _matches(text, TOKEN)).alias("tokens")
    ).withColumn("tokens", apart(F.col("tokens"), F.col("seeds")))


def apart(tokens: Column, seeds: Column) -> Column:
    """The tokens that touch no seed.

    Both are walked together in order of start, once forward with the furthest end of the
    seeds so far, once backward with the start of the next seed.
    """
    token = "struct<kind: string, start: int, end: int, value: string, context: string>"
    mark = f"struct<start: int, rank: int, end: int, token: {token}>"
    marks = F.array_sort(
        F.concat(
            F.transform(seeds, lambda s: F.struct(s["start"].alias("start"), F.lit(0).alias("rank"), s["end"].alias("end"), F.lit(None).cast(token).alias("token"))),
            F.transform(tokens, lambda t: F.struct(t["start"].alias("start"), F.lit(1).alias("rank"), t["end"].alias("end"), t.alias("token"))),
        )
    )

    def forward(reached: Column, m: Column) -> tuple[Column, Column]:
        return F.when(m["rank"] == 0, F.greatest(reached, m["end"])).otherwise(reached), F.when((m["rank"] == 0) | (reached <= m["start"]), m)

    def backward(following: Column, m: Column) -> tuple[Column, Column]:
        return F.when(m["rank"] == 0, m["start"]).otherwise(following), F.when(m["end"] <= following, m["token"])

    behind = F.reverse(F.array_compact(running(marks, F.lit(0), mark, forward)))
    free = F.array_compact(running(behind, F.lit(2**31 - 1), token, backward))
    return F.when(F.size(seeds) == 0, tokens).otherwise(free)


def trusted_contexts(graph: DataFrame, rounds: int = 3, min_seeds: int = 5, min_score: float = 0.67) -> DataFrame:
    """(context, kind) of the lexical patterns behind which personal data is to be expected.

    `graph` has one row per pattern and instance: context, value and kind, the kind being
    null for tokens of no known form. A pattern's score for a kind is the share of its instances
    that are known to be of that kind: by their form, or because they also stand behind another
    trusted pattern. So no pattern vouches for itself, however many rounds there are, while what
    one pattern finds can bring others to light. A pattern needs `min_seeds` known instances and
    a score of `min_score`. It stays trusted once it is.
    """
    scratch = Scratch(graph.sparkSession)
    graph = scratch.store(graph, "pattern-graph")
    sizes = graph.groupBy("context").agg(F.count(F.lit(1)).alias("instances"))
    by_form = graph.where("kind IS NOT NULL").select("context", F.col("kind").alias("of"))
    others = graph.where("kind IS NULL").select("context", "value")
    known, trusted = by_form, None
    for number in range(rounds):
        counted = known.groupBy("context", "of").agg(F.count(F.lit(1)).alias("known")).where(F.col("known") >= min_seeds)
        trusted = counted.join(sizes, "context").where(F.col("known") >= min_score * F.col("instances")).select("context", "of")
        trusted = scratch.store(trusted, f"patterns-{number}")
        # With its first and last trusted pattern, it is plain whether a value has another one.
        vouched = others.join(trusted, "context").groupBy("value", "of").agg(F.min("context").alias("first"), F.max("context").alias("last"))
        elsewhere = (F.col("first") != F.col("context")) | (F.col("last") != F.col("context"))
        known = by_form.unionByName(others.join(vouched, "value").where(elsewhere).select("context", "of"))
    return trusted.select("context", F.col("of").alias("kind"))


def find_private_data(docs: DataFrame, rounds: int = 3, min_seeds: int = 5, min_score: float = 0.67, min_digits: int = 4) -> DataFrame:
    """(doc_id, seeds, found), both array<struct<kind, start, end>> in order of start.

    `seeds` are the entities of a known form: per kind, matches do not overlap, and one that
    fails its check is passed over. `found` are tokens with at least `min_digits` digits that
    stand behind a trusted pattern and touch no seed. Places count code points from 0, ends
    are exclusive. A null text is empty. Rows that share a doc_id or have none each keep to their
    own text.
    """
    scratch = Scratch(docs.sparkSession)
    scanned = scratch.store(scan_documents(docs), "scanned")
    seeds = scanned.select(F.inline("seeds"))
    tokens = scanned.select("key", F.inline("tokens")).where(F.col("context").isNotNull())
    graph = seeds.where(F.col("context").isNotNull()).select("context", "value", "kind").distinct().unionByName(
        tokens.select("context", "value", F.lit(None).cast("string").alias("kind")).distinct()
    )
    patterns = trusted_contexts(graph, rounds, min_seeds, min_score)
    likely = tokens.where(F.length(_digits(F.col("value"))) >= min_digits).drop("kind").join(patterns, "context")
    found = likely.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("found"))
    ordered = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return scanned.select("doc_id", "key", "seeds").join(found, "key", "left").select(
        "doc_id",
        ordered(F.array_sort(F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))).alias("seeds"),
        F.coalesce(ordered(F.col("found")), F.array().cast(SPAN)).alias("found"),
    )


def listed(spans: Column) -> Column:
    """kind:start:end of each span, by kind in the order of `PATTERNS`, then by start, joined by commas."""
    rank = F.create_map(*[F.lit(x) for k, kind in enumerate(PATTERNS) for x in (kind, k)])
    keyed = F.transform(spans, lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
