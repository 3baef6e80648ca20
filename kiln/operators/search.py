"""Text search over a document table: postings, BM25 ranking, term, wildcard, fuzzy and dictionary terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.json import as_object_map
from kiln.functions.text import search_terms, wildcard_to_like


def field_texts(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(doc_id, field, text)`` for every listed field whose value is a JSON string."""
    m = as_object_map("source")
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.try_variant_get(F.try_element_at(m, F.lit(f)), "$", "string").alias("text"),
                 F.schema_of_variant(F.try_element_at(m, F.lit(f))).alias("_kind"))
        for f in fields
    ])
    exploded = docs.select("doc_id", F.explode(entries).alias("_e"))
    return exploded.filter(F.col("_e._kind") == "STRING").select("doc_id", "_e.field", "_e.text")


def term_postings(docs: DataFrame, fields: Sequence[str] = ("title", "content")) -> DataFrame:
    """``(field, term, doc_id, tf, doc_len)``: term counts per field of each document."""
    texts = field_texts(docs, fields).withColumn("_terms", search_terms("text"))
    terms = texts.select("field", "doc_id", F.size("_terms").cast("bigint").alias("doc_len"),
                         F.explode("_terms").alias("term"))
    return terms.groupBy("field", "term", "doc_id").agg(
        F.count(F.lit(1)).alias("tf"), F.first("doc_len").alias("doc_len")
    ).select("field", "term", "doc_id", "tf", "doc_len")


def build_index(docs: DataFrame, path: str, fields: Sequence[str] = ("title", "content")) -> DataFrame:
    """Write the postings of ``docs`` to ``path`` sorted by (field, term) and return the stored index.

    Tokenizing happens once here; searches read the stored postings.  Each output file is sorted by
    (field, term), so a term lookup skips row groups by their min/max statistics without a global sort.
    """
    term_postings(docs, fields).sortWithinPartitions("field", "term").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def with_total_hits(hits: DataFrame) -> DataFrame:
    """Add ``total_hits``, the number of hit rows, as a scalar subquery."""
    return hits.withColumn("total_hits", hits.select(F.count(F.lit(1))).scalar())


def search_all(docs: DataFrame) -> DataFrame:
    """Every document and the hit count."""
    return with_total_hits(docs.select("doc_id"))


def search_term(postings: DataFrame, field: str, term: str) -> DataFrame:
    """Documents whose ``field`` holds exactly ``term`` (used as given)."""
    hits = postings.filter((F.col("field") == field) & (F.col("term") == term)).select("doc_id").distinct()
    return with_total_hits(hits)


def search_wildcard(postings: DataFrame, field: str, pattern: str) -> DataFrame:
    """Documents with a whole term of ``field`` matching a ``*``/``?`` wildcard."""
    like = wildcard_to_like(pattern)
    hits = postings.filter((F.col("field") == field) & F.col("term").like(like)).select("doc_id").distinct()
    return with_total_hits(hits)


def fuzzy_edits(query: str) -> int:
    """Allowed edits by query length: 0 up to 2 characters, 1 up to 5, otherwise 2."""
    return 0 if len(query) <= 2 else 1 if len(query) <= 5 else 2


def search_fuzzy(postings: DataFrame, field: str, query: str) -> DataFrame:
    """Documents with a term of ``field`` within the allowed edit distance of ``query``.

    The distance is computed once per distinct term, then the matching terms are joined back.
    """
    in_field = postings.filter(F.col("field") == field)
    edits = fuzzy_edits(query)
    near = (
        in_field.select("term").distinct()
        .filter(F.levenshtein(F.col("term"), F.lit(query), edits) >= 0)
    )
    hits = in_field.join(near, "term", "left_semi").select("doc_id").distinct()
    return with_total_hits(hits)


def bm25(postings: DataFrame, docs: DataFrame, query: str, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Top ``k`` documents for a free-text query ranked by BM25 over all indexed fields as one field.

    ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``; N counts every document and ``avgdl`` averages over all
    of them (a document without text has length 0).  Ties go to the smaller doc_id.
    """
    q_terms = sorted(set(_terms_of(query)))
    per_doc_len = postings.groupBy("doc_id", "field").agg(F.first("doc_len").alias("_l")).groupBy("doc_id").agg(
        F.sum("_l").alias("dl")
    )
    lengths = docs.select("doc_id").join(per_doc_len, "doc_id", "left").select("doc_id", F.coalesce("dl", F.lit(0)).alias("dl"))
    stats = lengths.select(F.struct(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl")).alias("s")).scalar()
    n_docs, avgdl = stats.getField("n"), stats.getField("avgdl")
    matched = postings.filter(F.col("term").isin(*q_terms)).groupBy("term", "doc_id").agg(F.sum("tf").alias("tf"))
    df = matched.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    scored = matched.join(F.broadcast(df), "term").join(lengths, "doc_id")
    part = idf * F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * (1 - b + b * F.col("dl") / avgdl))
    scores = scored.groupBy("doc_id").agg(F.sum(part).alias("score"))
    # Every document with a matching term is a hit, so counting them needs no scores.
    ranked = scores.withColumn("total_hits", matched.select(F.count_distinct("doc_id")).scalar())
    best = ranked.orderBy(F.col("score").desc(), F.col("doc_id")).limit(k)
    from pyspark.sql import Window

    return best.select(
        F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("doc_id"))).cast("int").alias("rank"),
        "doc_id", "score", "total_hits",
    )


def _terms_of(text: str) -> list[str]:
    import regex

    return regex.findall(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{N}])+", text.lower())


def dictionary_postings(docs: DataFrame, words: Sequence[str], fields: Sequence[str] = ("title", "content")) -> DataFrame:
    """``(field, term, doc_id, tf)`` for user-dictionary words, counting every start position (overlaps too)."""
    texts = field_texts(docs, fields).withColumn("_lower", F.lower("text"))
    counts = F.array(*[
        F.struct(
            F.lit(w).alias("term"),
            F.size(F.regexp_extract_all(F.col("_lower"), F.lit("(?=(\\Q" + w + "\\E))"), 1)).cast("bigint").alias("tf"),
        )
        for w in words
    ])
    out = texts.select("field", "doc_id", F.explode(counts).alias("_c"))
    return out.filter(F.col("_c.tf") >= 1).select("field", F.col("_c.term").alias("term"), "doc_id", F.col("_c.tf").alias("tf"))
