"""Text expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters outside ASCII that `lower` may change too; unassigned ones are newer letters.
OTHER_CAPITALS = r"[[\p{IsUppercase}\p{Lt}\p{Cn}]&&[^A-Z]]"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    `translate` does exactly that but looks up every character, so texts without
    capitals outside ASCII take the faster `lower`, which gives the same.
    """
    exact = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike(OTHER_CAPITALS), exact).otherwise(F.lower(text))


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def row_key() -> Column:
    """What tells the rows of a table of documents apart: doc_id and text. Rows that agree in both
    are copies, and whatever holds for one holds for the other. Compares equal for missing ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("text"), "text").alias("h2"))


def running(items: Column, first: Column, out: str, step: Callable[[Column, Column], tuple[Column, Column]], block: int = 256) -> Column:
    """An array with what `step` makes of each item in turn.

    `step` takes the state so far and an item and returns the next state and the result, of
    type `out`. Appending to an array copies it, so results are gathered in blocks; the time
    then hardly grows faster than the array.
    """
    none = F.array().cast(f"array<{out}>")

    def one(acc: Column, item: Column) -> Column:
        state, result = step(acc["state"], item)
        return F.struct(state.alias("state"), F.concat(acc["out"], F.array(result)).alias("out"))

    def all_blocks(own: Column) -> Column:
        def one_block(blocks: Column, begin: Column) -> Column:
            start = F.struct(F.element_at(blocks, -1)["state"].alias("state"), none.alias("out"))
            return F.concat(blocks, F.array(F.aggregate(F.slice(own, begin + 1, block), start, one)))

        begins = F.sequence(F.lit(0), F.greatest(F.size(own) - 1, F.lit(0)), F.lit(block))
        return F.aggregate(begins, F.array(F.struct(first.alias("state"), none.alias("out"))), one_block)

    # As the argument of a lambda, `items` is evaluated once and not again for every block.
    blocks = F.transform(F.array(items), all_blocks)[0]
    return F.flatten(F.transform(blocks, lambda b: b["out"]))
