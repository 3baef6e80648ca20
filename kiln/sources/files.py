"""Text and file sources and sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.compute import with_computed_once
from kiln.functions.text import split_keep_inner, strict_long
from kiln.sources.versions import replace_output


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One ``line`` row per text line of every file in ``paths`` and their subfolders; small files may share a task."""
    return spark.read.option("recursiveFileLookup", "true").text(paths).withColumnRenamed("value", "line")


def read_whole_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One ``(path, modified, content)`` row per file in ``path`` and its subfolders, read whole; empty files too."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    # A scan skips files without bytes. The listing has them, with escaped names and two more slashes.
    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "name string")
    name = F.url_decode(F.regexp_replace(F.replace("name", F.lit("+"), F.lit("%2B")), "^([a-z]+):///", "$1:/"))
    empty = [r["path"] for r in listed.select(name.alias("path")).join(files.select("path"), "path", "left_anti").collect()]
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    times = [hadoop(p).getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop(p)).getModificationTime() for p in empty]
    none = spark.createDataFrame(list(zip(empty, times)), "path string, ms long").select(
        "path", F.timestamp_millis("ms").alias("modified"), F.lit(b"").alias("content")
    )
    return files.select("path", F.col("modificationTime").alias("modified"), "content").unionAll(none)


def parse_ragged(
    lines: DataFrame,
    col: str,
    sep: str,
    fields: dict[str, int],
    numeric: Sequence[str] = (),
    min_fields: int = 0,
) -> DataFrame:
    """Typed fields by position in ragged delimited lines; negative positions count from the end.

    Trailing empty fields are dropped first (a trailing separator adds nothing).  Adds ``_n_fields`` and
    ``_bad``: a line is bad when it has fewer than ``min_fields`` fields or a ``numeric`` field is not a plain
    signed 64-bit decimal.
    """
    out = with_computed_once(lines, {"_fields": split_keep_inner(col, sep)}).withColumn("_n_fields", F.size("_fields"))
    enough = F.col("_n_fields") >= min_fields
    for name, pos in fields.items():
        value = F.when(enough, F.try_element_at("_fields", F.lit(pos)))
        if name in numeric:
            out = out.withColumn(f"_{name}_text", value).withColumn(name, strict_long(F.col(f"_{name}_text")))
        else:
            out = out.withColumn(name, value)
    bad = ~enough
    for name in numeric:
        bad = bad | F.col(name).isNull()
    return out.withColumn("_bad", bad).drop("_fields", *[f"_{n}_text" for n in numeric])


def read_tagged(df: DataFrame, file_col: str, prefixes: dict[str, str], default: str) -> DataFrame:
    """Assign each row to a table by the prefix of the file it came from (first matching prefix wins)."""
    tag: Column = F.lit(default)
    for prefix, name in reversed(list(prefixes.items())):
        tag = F.when(F.col(file_col).startswith(prefix), F.lit(name)).otherwise(tag)
    return df.withColumn("table", tag)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", null_text: str = "null") -> str:
    """Write rows as separator-joined lines without a header, replacing the output at ``path``; returns its folder."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    return replace_output(df.sparkSession, path, df.select(F.concat_ws(sep, *cols).alias("value")).write.text)


def route_lines(df: DataFrame, col: str, needle: str, path: str) -> DataFrame:
    """Distinct lines, each routed to ``target`` (contains ``needle``) or ``other``; one folder per route."""
    routed = df.select(col).distinct().withColumn(
        "route", F.when(F.col(col).contains(needle), F.lit("target")).otherwise(F.lit("other"))
    )
    routed.write.mode("errorifexists").partitionBy("route").parquet(path)
    return routed.sparkSession.read.parquet(path).select(col, "route")


def write_compressed_text(df: DataFrame, col: str, path: str, codec: str = "gzip") -> str:
    """Write one column as compressed text lines, replacing the output at ``path``; returns its folder."""
    lines = df.select(F.col(col).alias("value"))
    return replace_output(df.sparkSession, path, lines.write.option("compression", codec).text)


def escape_export(col: Column, sep: str, null_token: str) -> Column:
    """Text of a value for a delimited export: backslash and separator escaped, NULL as ``null_token``."""
    text = F.regexp_replace(col.cast("string"), "([\\\\" + sep + "])", "\\\\$1")
    return F.coalesce(text, F.lit(null_token))


def export_lines(df: DataFrame, sep: str = "\u0001", null_token: str = "\\N") -> DataFrame:
    """One text line per row: escaped fields joined by ``sep``; nested values as JSON."""
    fields = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("array", "map", "struct"):
            c = F.to_json(c)
        fields.append(escape_export(c, sep, null_token))
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def export_directory(df: DataFrame, path: str, sep: str = "\u0001", null_token: str = "\\N") -> str:
    """Export rows as delimited text lines, replacing the output at ``path``; returns its folder."""
    return replace_output(df.sparkSession, path, export_lines(df, sep, null_token).write.text)


def multi_export(df: DataFrame, branches: dict[str, Column], path: str, fmt: str = "parquet") -> None:
    """Several filtered outputs from one scan: a row goes to every branch whose predicate holds.

    The branch names are attached as an array and exploded, so one job reads the input once and writes
    one folder per branch (``branch=<name>``).
    """
    names = F.filter(
        F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in branches.items()]),
        lambda x: x.isNotNull(),
    )
    tagged = df.withColumn("branch", F.explode(names))
    tagged.write.mode("errorifexists").partitionBy("branch").format(fmt).save(path)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines with a declared schema (or one inferred from the data when none is given)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_delimited(spark: SparkSession, path: str, fields: dict[str, int], sep: str = "\t",
                   numeric: Sequence[str] = (), on_error: str = "fail", min_fields: int = 0) -> DataFrame:
    """Typed fields by position (negative counts from the end) from ragged delimited text lines.

    ``on_error="fail"`` fails the job on the first bad line, naming its text; ``"drop"`` leaves bad lines
    out; ``"keep"`` returns them with the ``_bad`` flag for a quarantine.
    """
    parsed = parse_ragged(read_lines(spark, path), "line", sep, fields, numeric, min_fields)
    if on_error == "keep":
        return parsed
    if on_error == "drop":
        return parsed.filter(~F.col("_bad")).drop("_bad", "_n_fields")
    # A filter, not a dropped column, so the check cannot be pruned away.
    checked = parsed.filter(
        F.when(F.col("_bad"), F.raise_error(F.concat(F.lit("bad line: "), F.col("line")))).otherwise(F.lit(True))
    )
    return checked.drop("_bad", "_n_fields")


def write_compressed(df: DataFrame, path: str, fmt: str = "parquet", codec: str = "snappy") -> DataFrame:
    """Write a dataset with a compression codec, replacing the output at ``path``; returns it read back."""
    folder = replace_output(df.sparkSession, path, df.write.format(fmt).option("compression", codec).save)
    return df.sparkSession.read.format(fmt).load(folder)
