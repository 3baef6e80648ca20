"""Article collection jobs: apply changes, report results, get, map, index and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.json import as_object_map
from kiln.operators import documents as D
from kiln.operators import search as S
from kiln.operators.related import related_documents
from kiln.session import load_table, scratch_path
from kiln.sources.versions import replace_output

# Declared field types of the article collection.
ARTICLE_MAPPING = {"id": "keyword", "title": "text", "content": "text", "user": "keyword", "createDate": "date"}

# Words of the user dictionary made searchable as terms.
USER_DICTIONARY = ["全文", "搜索", "全文搜索"]

INDEXED_FIELDS = ("title", "content")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.change_results(load_table(spark, data_dir, "doc_changes"))


def store_collection(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Store ``docs`` as the collection's state at ``path``, replacing the previous one; returns the stored table."""
    return spark.read.parquet(replace_output(spark, path, docs.write.parquet))


def final_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection after all changes, stored as a table and read back.

    The per-change results feed both the final state and the field merge, so they are checkpointed once.
    """
    docs = D.collection(_results(spark, data_dir).checkpoint())
    return store_collection(spark, docs, scratch_path(spark, "articles"))


def docs_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final documents after applying every change in seq order."""
    return final_collection(spark, data_dir).select("doc_id", "version", "source")


def docs_change_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result and produced version of every distinct change."""
    return _results(spark, data_dir).select("seq", "doc_id", "action", "result", "version")


def docs_apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents typed by the article mapping under strict mode; refused ones also go to their own output."""
    typed, rejected = D.apply_mapping(final_collection(spark, data_dir), ARTICLE_MAPPING, "strict")
    rejected.write.parquet(scratch_path(spark, "rejected"))
    return typed.select(
        "doc_id", "accepted", "unknown_fields", "id", "title", "content", "user",
        F.col("createDate").alias("create_date"),
    )


def docs_dynamic_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and searchable fields of every document under both lenient mapping modes; the mappings are stored too."""
    docs = final_collection(spark, data_dir)
    path = scratch_path(spark, "mappings")
    loaded = []
    for mode in ("true", "false"):
        D.resulting_mapping(docs, ARTICLE_MAPPING, mode).write.parquet(f"{path}/mode={mode}")
        part = D.searchable_part(docs, ARTICLE_MAPPING, mode)
        names = {c: F.array_sort(F.map_keys(as_object_map(c))) for c in ("source", "searchable")}
        loaded.append(part.select(
            F.lit(mode).alias("mode"), "doc_id", names["source"].alias("stored"), names["searchable"].alias("searchable")
        ))
    return loaded[0].unionAll(loaded[1])


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of title and content terms, stored as the search index."""
    return _index(spark, final_collection(spark, data_dir))


def _index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    return S.build_index(docs, scratch_path(spark, "postings"), INDEXED_FIELDS).select(
        "field", "term", "doc_id", "tf", "doc_len"
    )


def search_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match-all search."""
    return S.search_all(final_collection(spark, data_dir))


def search_text_bm25(spark: SparkSession, data_dir: str, query: str = "lucene 全文 RESTful", k: int = 10) -> DataFrame:
    """Free-text search over title and content, BM25-ranked top ``k``."""
    docs = final_collection(spark, data_dir)
    return S.bm25(_index(spark, docs), docs, query, k)


def search_wildcard(spark: SparkSession, data_dir: str, field: str = "title", pattern: str = "pra*") -> DataFrame:
    """Wildcard search on whole terms of one field."""
    return S.search_wildcard(_index(spark, final_collection(spark, data_dir)), field, pattern)


def search_term(spark: SparkSession, data_dir: str, field: str = "content", term: str = "全") -> DataFrame:
    """Exact term search in one field."""
    return S.search_term(_index(spark, final_collection(spark, data_dir)), field, term)


def search_fuzzy(spark: SparkSession, data_dir: str, field: str = "title", query: str = "halmur") -> DataFrame:
    """Near-spelling search in one field."""
    return S.search_fuzzy(_index(spark, final_collection(spark, data_dir)), field, query)


def dictionary_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-dictionary words as terms with every occurrence counted."""
    return S.dictionary_postings(final_collection(spark, data_dir), USER_DICTIONARY, INDEXED_FIELDS)


def docs_related(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every article the ``k`` others most similar in the wording of title and content."""
    docs = final_collection(spark, data_dir)
    terms = S.term_postings(docs, INDEXED_FIELDS).groupBy("doc_id", "term").agg(F.sum("tf").alias("tf"))
    return related_documents(terms, docs.count(), k)


def parse_create_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``createDate`` text of each change read as a date, and the change time as epoch milliseconds."""
    changes = load_table(spark, data_dir, "doc_changes")
    raw = F.try_element_at(as_object_map("source"), F.lit("createDate"))
    text = F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string"))
    date = F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d"))
    return changes.select("seq", date.alias("create_date"), F.unix_millis("ts").alias("ts_millis"))


PARSE_CREATE_DATES_SQL = r"""
SELECT seq,
  CASE WHEN json_valid(source) AND json_type(source) = 'OBJECT' AND json_type(source, '$.createDate') = 'VARCHAR'
            AND regexp_full_match(source ->> '$.createDate', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN CAST(try_strptime(source ->> '$.createDate', '%Y-%m-%d') AS DATE) END AS create_date,
  CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts_millis
FROM doc_changes
"""
