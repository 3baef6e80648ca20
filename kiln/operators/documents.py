"""A JSON document collection maintained from a change log, without per-document Python.

Changes ``(seq, doc_id, action, source, upsert_source)`` apply in ``seq`` order.  Whether a document exists
before a change is the last existence-setting change before it (a valid ``index`` or ``upsert`` sets it,
``delete`` clears it).  Versions count effective changes since the document's latest creation.  The final source is
the last full document (``index``, or an ``upsert`` that created it) overlaid field by field with the later patches,
last writer winning; that is a grouped ``max_by`` over exploded top-level fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.compute import with_computed_once
from kiln.functions.json import INTEGER_KINDS, as_object_map

CREATED, UPDATED, DELETED, NOT_FOUND, REJECTED = "created", "updated", "deleted", "not_found", "rejected"


def _replay(log: DataFrame, present: Column, mark: str = "") -> DataFrame:
    """Add ``result``, ``_n`` and ``_made`` (named with ``mark``): what each change does if its part of the log begins
    with the document ``present``, the effective changes in the part so far, and their number at the latest creation.
    """
    so_far = Window.partitionBy("doc_id", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    action = F.col("action")
    exists = F.coalesce(F.lag("_stays", 1).over(Window.partitionBy("doc_id", "_chunk").orderBy("seq")), present)
    result, n, made = f"result{mark}", f"_n{mark}", f"_made{mark}"
    log = log.withColumn("_exists", exists).withColumn(
        result,
        F.when(action == "delete", F.when(F.col("_exists"), DELETED).otherwise(NOT_FOUND))
        .when((action == "update") & ~F.col("_exists"), NOT_FOUND)
        .when((action == "upsert") & ~F.col("_exists"), F.when(F.col("_ups_ok"), CREATED).otherwise(REJECTED))
        .when(action.isin("index", "update", "upsert") & F.col("_src_ok"), F.when(F.col("_exists"), UPDATED).otherwise(CREATED))
        .otherwise(REJECTED),
    )
    log = log.withColumn(n, F.count(F.when(F.col(result).isin(CREATED, UPDATED, DELETED), 1)).over(so_far))
    created = F.when(F.col(result) == CREATED, F.col(n))
    return log.withColumn(made, F.last(created, ignorenulls=True).over(so_far)).drop("_exists")


def change_results(changes: DataFrame, chunk_width: int = 1 << 20) -> DataFrame:
    """Every distinct change with ``result``, ``version`` and parsed ``_src`` / ``_ups`` maps.

    The log is shuffled and sorted once, by document and chunk of ``chunk_width`` seqs, so that one document with very
    many changes is spread over tasks.  Each chunk is summed up for both cases, that the document exists when it begins
    and that it doesn't; the summaries in order tell which case holds and at what version, and the changes are replayed
    from there.  A version is the number of effective changes since the document's latest creation.
    Changes without a ``doc_id`` or ``seq`` are skipped.
    """
    log = changes.filter("doc_id IS NOT NULL AND seq IS NOT NULL")
    log = with_computed_once(log, {"_src": as_object_map("source"), "_ups": as_object_map("upsert_source")})
    flags = {"_src_ok": F.col("_src").isNotNull(), "_ups_ok": F.col("_ups").isNotNull()}
    log = log.withColumns(flags | {"_chunk": F.floor(F.col("seq") / chunk_width)}).repartition("doc_id", "_chunk")
    in_order = Window.partitionBy("doc_id", "_chunk").orderBy("seq")
    log = log.withColumn("_copy", F.row_number().over(Window.partitionBy("doc_id", "_chunk", "seq").orderBy("seq")))
    sets = (
        F.when((F.col("action") == "index") & F.col("_src_ok"), True)
        .when((F.col("action") == "upsert") & F.col("_ups_ok"), True)
        .when(F.col("action") == "delete", False)
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log = log.filter("_copy = 1").withColumn("_stays", F.last(sets, ignorenulls=True).over(so_far))

    both = _replay(_replay(log, F.lit(False), "_new"), F.lit(True), "_old")
    ends = both.groupBy("doc_id", "_chunk").agg(
        F.max_by(F.struct("_stays", "_n_new", "_made_new", "_n_old", "_made_old"), "seq").alias("_end")
    ).select("doc_id", "_chunk", "_end.*")
    earlier = Window.partitionBy("doc_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.withColumn("_present", F.coalesce(F.last("_stays", ignorenulls=True).over(earlier), F.lit(False)))
    n, made = (F.when(F.col("_present"), F.col(f"{c}_old")).otherwise(F.col(f"{c}_new")) for c in ("_n", "_made"))
    starts = starts.withColumn("_before", F.coalesce(F.sum(n).over(earlier), F.lit(0)))
    starts = starts.withColumn("_made_before", F.last(F.col("_before") + made, ignorenulls=True).over(earlier))

    log = log.join(starts.select("doc_id", "_chunk", "_present", "_before", "_made_before"), ["doc_id", "_chunk"], "left")
    log = _replay(log, F.col("_present"))
    version = F.col("_before") + F.col("_n") - F.coalesce(F.col("_before") + F.col("_made"), "_made_before") + 1
    effective = F.col("result").isin(CREATED, UPDATED, DELETED)
    return log.select(*changes.columns, "_src", "_ups", "result", F.when(effective, version).alias("version"))


def _replaces(col_result: Column, action: Column) -> Column:
    """Changes that store a whole document: a valid index, or an upsert that created the document."""
    return ((action == "index") & col_result.isin(CREATED, UPDATED)) | ((action == "upsert") & (col_result == CREATED))


def collection(results: DataFrame) -> DataFrame:
    """The documents present after all changes: ``doc_id, version, source`` (a JSON object)."""
    effective = results.filter(F.col("result").isin(CREATED, UPDATED, DELETED))
    final = effective.groupBy("doc_id").agg(
        F.max_by(F.struct("result", "version"), "seq").alias("_last"),
        F.max(F.when(_replaces(F.col("result"), F.col("action")), F.col("seq"))).alias("_base_seq"),
    ).filter(F.col("_last.result") != DELETED)
    base_doc = F.when(F.col("action") == "index", F.col("_src")).otherwise(F.col("_ups"))
    fields = (
        effective.join(final.select("doc_id", "_base_seq"), "doc_id")
        .filter(F.col("seq") >= F.col("_base_seq"))
        .select(
            "doc_id", "seq",
            F.explode(F.when(F.col("seq") == F.col("_base_seq"), base_doc).otherwise(F.col("_src"))).alias("key", "value"),
        )
    )
    merged = fields.groupBy("doc_id", "key").agg(F.max_by("value", "seq").alias("value"))
    docs = merged.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_doc"))
    empty = F.create_map().cast("map<string,variant>")
    return final.join(docs, "doc_id", "left").select(
        "doc_id", F.col("_last.version").alias("version"), F.to_json(F.coalesce("_doc", empty)).alias("source")
    )


def multi_get(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Documents for ``(position, doc_id)`` requests; a repeated id repeats, a missing id is skipped."""
    return requests.join(docs, "doc_id", "inner").select("position", "doc_id", "version", "source")


def apply_mapping(docs: DataFrame, mapping: dict[str, str], dynamic: str = "strict") -> tuple[DataFrame, DataFrame]:
    """Type documents by a field mapping (``keyword``, ``text``, ``long``, ``date``).

    Returns ``(typed, rejected)``: ``typed`` has one row per document with ``accepted`` and the sorted
    ``unknown_fields``.  ``dynamic`` says what becomes of these: ``strict`` refuses the document and leaves its typed
    columns NULL, ``true`` adds them to the typed row as the map ``added_fields`` (field to JSON text), ``false``
    leaves them in the source alone.  ``rejected`` lists refused documents with a reason.
    """
    if dynamic not in ("strict", "true", "false"):
        raise ValueError(f"unknown mapping mode: {dynamic}")
    m = as_object_map("source")
    known = F.array(*[F.lit(k) for k in mapping])
    unknown = F.array_sort(F.array_except(F.map_keys(m), known))
    typed = docs.withColumn("_m", m).withColumn("unknown_fields", unknown)
    accepted = F.size("unknown_fields") == 0 if dynamic == "strict" else F.lit(True)
    typed = typed.withColumn("accepted", accepted)
    cols = []
    for field, kind in mapping.items():
        raw = F.try_element_at(F.col("_m"), F.lit(field))
        text = F.try_variant_get(raw, "$", "string")
        if kind == "date":
            value = F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d"))
        elif kind == "long":
            value = F.try_variant_get(raw, "$", "bigint")
        else:
            value = text
        cols.append(F.when(F.col("accepted"), value).alias(field))
    if dynamic == "true":
        added = F.map_filter("_m", lambda name, _: F.array_contains("unknown_fields", name))
        cols.append(F.transform_values(added, lambda _, value: F.to_json(value)).alias("added_fields"))
    out = typed.select("doc_id", "accepted", "unknown_fields", *cols)
    rejected = typed.filter(~F.col("accepted")).select(
        "doc_id", F.concat(F.lit("unknown fields: "), F.array_join("unknown_fields", ", ")).alias("reason")
    )
    return out, rejected


def searchable_part(docs: DataFrame, mapping: dict[str, str], dynamic: str) -> DataFrame:
    """Documents with ``searchable``, the JSON object of the fields that a search may look at.

    Under the mode ``true`` that is every field, since undeclared ones are added to the mapping; under ``false`` only the
    declared ones.  ``source`` stays unchanged.  Build a search index from this part in place of the source.
    """
    if dynamic not in ("true", "false"):
        raise ValueError(f"not a lenient mapping mode: {dynamic}")
    if dynamic == "true":
        return docs.withColumn("searchable", F.col("source"))
    declared = F.map_filter(as_object_map("source"), lambda name, _: name.isin(*mapping))
    return docs.withColumn("searchable", F.to_json(declared))


def resulting_mapping(docs: DataFrame, mapping: dict[str, str], dynamic: str) -> DataFrame:
    """The mapping ``(field, type)`` after loading ``docs``: the declared fields, and under ``true`` the added ones.

    An added field is ``text`` or ``long`` if all its values are, else it has the JSON type that holds them all.
    """
    declared = docs.sparkSession.createDataFrame(list(mapping.items()), "field string, type string")
    if dynamic != "true":
        return declared
    fields = docs.select(F.explode(as_object_map("source")).alias("field", "value")).filter(~F.col("field").isin(*mapping))
    kind = F.schema_of_variant_agg("value")
    kind = F.when(kind == "STRING", "text").when(kind.isin(*INTEGER_KINDS), "long").otherwise(F.lower(kind))
    return declared.unionAll(fields.groupBy("field").agg(kind.alias("type")))


def docs_put(docs: DataFrame, new: DataFrame) -> DataFrame:
    """Insert or wholly replace documents by id; a replaced document's version goes up by one.

    ``docs`` is ``(doc_id, version, source)``; ``new`` is ``(doc_id, source)`` with one row per id.  Reports
    ``result`` (created or updated) for the new rows.
    """
    joined = docs.alias("d").join(new.alias("n"), "doc_id", "full")
    return joined.select(
        "doc_id",
        F.when(F.col("n.source").isNull(), F.col("d.version"))
        .otherwise(F.coalesce(F.col("d.version") + 1, F.lit(1))).cast("bigint").alias("version"),
        F.coalesce(F.col("n.source"), F.col("d.source")).alias("source"),
        F.when(F.col("n.source").isNull(), F.lit(None))
        .when(F.col("d.version").isNull(), F.lit(CREATED)).otherwise(F.lit(UPDATED)).alias("result"),
    )


def merge_fields(base: Column, patch: Column) -> Column:
    """Top-level merge of two JSON objects (text): patch fields replace or add, the rest are kept."""
    b = F.from_json(base, "map<string,variant>")
    p = F.from_json(patch, "map<string,variant>")
    merged = F.map_zip_with(b, p, lambda k, v1, v2: F.coalesce(v2, v1))
    return F.to_json(merged)


def docs_update(docs: DataFrame, patches: DataFrame) -> DataFrame:
    """Partial update by id (one patch per id): fields of ``patch`` replace or add; unknown ids are ``not_found``.

    Returns the whole collection with ``result`` set for the patched ids.
    """
    joined = docs.alias("d").join(patches.alias("p"), "doc_id", "full")
    found = F.col("d.version").isNotNull()
    has_patch = F.col("p.patch").isNotNull()
    return joined.filter(found | has_patch).select(
        "doc_id",
        F.when(found & has_patch, F.col("d.version") + 1).otherwise(F.col("d.version")).alias("version"),
        F.when(found & has_patch, merge_fields(F.col("d.source"), F.col("p.patch"))).otherwise(F.col("d.source")).alias("source"),
        F.when(has_patch & found, F.lit(UPDATED)).when(has_patch, F.lit(NOT_FOUND)).alias("result"),
    )


def docs_upsert(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert by id: an existing id gets ``patch`` merged in; a new id stores ``insert`` as is (without the patch)."""
    joined = docs.alias("d").join(changes.alias("c"), "doc_id", "full")
    found = F.col("d.version").isNotNull()
    has_change = F.col("c.patch").isNotNull() | F.col("c.insert").isNotNull()
    return joined.select(
        "doc_id",
        F.when(found & has_change, F.col("d.version") + 1).when(found, F.col("d.version")).otherwise(F.lit(1)).cast("bigint").alias("version"),
        F.when(found & has_change, F.coalesce(merge_fields(F.col("d.source"), F.col("c.patch")), F.col("d.source")))
        .when(found, F.col("d.source")).otherwise(F.col("c.insert")).alias("source"),
        F.when(found & has_change, F.lit(UPDATED)).when(~found, F.lit(CREATED)).alias("result"),
    )


def docs_delete(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove documents by id; also report each requested id as ``deleted`` or ``not_found``."""
    kept = docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti")
    report = ids.select("doc_id").distinct().join(docs.select("doc_id", F.lit(True).alias("_hit")), "doc_id", "left").select(
        "doc_id", F.when(F.col("_hit"), F.lit(DELETED)).otherwise(F.lit(NOT_FOUND)).alias("result")
    )
    return kept, report
