"""Small corpora for the operator tests. All texts and personal data in them are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, part string, host string, spans string, one string"
ENGLISH = "the of and to in that is was for with this from are not have they which their would there been".split()
GERMAN = "der die und das ist nicht mit auf ein eine von werden auch nach bei einer haben sich dass wird".split()


def words(draw: random.Random, count: int, own=ENGLISH) -> str:
    return " ".join(draw.choice(own) + draw.choice(["", "", draw.choice(own)]) for _ in range(count))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts with nulls, blanks, ties, copies, repeated rows and one very long text."""
    draw = random.Random(5)
    plain = words(draw, 120)
    return [
        (1, None), (2, ""), (3, " \n\t \n"), (4, "one"), (5, plain), (6, plain), (7, plain.replace("that", "What", 1)), (7, plain.replace("that", "What", 1)),
        (8, words(draw, 60, GERMAN)), (None, "a text without an id, and " + words(draw, 30)), (None, None), (9, words(draw, 30_000)), (10, "x" * 50_000),
        (11, "Ünïcödé ΑΣ 日本語 👍🏽 É ½ <|endoftext|> 'sting we'll"), (12, "same line here\n" * 30), (13, "a b c d e f g h i"), (14, "ca*** fé### %%% " * 20)]


def frame(spark, rows=None):
    """Documents with columns whose names clash with those that operators use inside."""
    rows = odd_texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "en", "host", 1, "x", "y", "z", None, "w") for i, t in rows], SCHEMA)


def by_id(rows):
    """Rows by doc_id and in a fixed order, for comparison."""
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, *map(str, r[1:])))
