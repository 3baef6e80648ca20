"""Mixing documents of several sources to target weights, by repeating some and leaving out others.

Every source gets a share of all words by its weight, but at most so many times its own.  A document of a source that is
to be repeated 1.3 times is taken once, and once more with a chance of 0.3, which a hash of the document decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import stored, whole_text
from kiln.operators.ordering import with_position

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(name: str = "text") -> Column:
    """The number of words of a text; 0 for NULL."""
    return F.regexp_count(whole_text(name), F.lit(WORD)).cast("long")


def source_targets(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """``source, source_size, target``: the words that each source has and is to give to the mix.

    The sources, in the order of their names with NULL last, bear the ``weights`` in turn and share the words of all of
    them.  A target stops at ``max_repeats`` times the source's own words; what is too much goes to the others by
    weight, until none is above.
    """
    sizes = docs.groupBy("source").agg(F.sum(n_words()).alias("source_size"))
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_at") - 1) % len(weights)).cast("int"))
    ranked = with_position(sizes, [F.col("source").asc_nulls_last()], "_at")
    sources = stored(ranked.select("source", "source_size", turn.alias("_weight")), "sources")
    most = F.col("source_size") * float(max_repeats)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    # Words for a weight of 1. It only rises, as a source at its limit leaves more to the others.
    level, before = 0.0, None
    while before != level:
        before, full = level, F.lit(level) * F.col("_weight") >= most
        given, open_ = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("_weight")))).first()
        level = max(level, (total - (given or 0)) / open_) if open_ else level
    return sources.select("source", "source_size", F.least(most, F.lit(level) * F.col("_weight")).alias("target"))


def with_copies(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 1
) -> DataFrame:
    """``docs`` with size (words), source_size, target and copies: how often the mix takes each document.

    The same seed gives the same copies for the same rows.  NULL and empty texts have size 0.  Rows that repeat both
    text and doc_id share one draw.  Columns with the four names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    rate = F.coalesce(F.try_divide("s.target", "s.source_size"), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "d.doc_id", "d.text"), 11) * 2.0**-53
    targets = source_targets(docs, weights, max_repeats).alias("s")
    joined = docs.alias("d").join(targets, F.col("d.source").eqNullSafe(F.col("s.source")))
    return joined.select(
        *[F.col(f"d.`{c}`") for c in docs.columns if c not in added], n_words("d.text").alias("size"),
        "s.source_size", "s.target", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies"),
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3, seed: int = 1
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``with_copies`` says."""
    taken = with_copies(docs, weights, max_repeats, seed).filter("copies > 0")
    rows = taken.select(F.struct(*docs.columns).alias("_row"), F.explode(F.sequence(F.lit(1), "copies")))
    return rows.select("_row.*")
