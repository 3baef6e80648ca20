"""Jobs over a folder of small text files: word count, character frequencies, needle groups, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import split_lines
from kiln.operators.aggregates import char_count, group_tokens, word_count
from kiln.session import load_table, scratch_path
from kiln.sources.files import read_lines, write_delimited
from kiln.sources.formats import pack_files


def file_lines(files: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` of whole-file rows: UTF-8 text split at CRLF, CR or LF."""
    lines = F.posexplode(split_lines(F.decode(F.col("content"), "UTF-8")))
    return files.select("path", lines.alias("_i", "line")).select(
        "path", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line"
    )


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The main batch job: count space-separated words of every file in ``input_dir``.

    Writes ``word<TAB>count`` lines, replacing the output of an earlier run at ``output_dir``, and returns them read back.
    """
    counts = word_count(read_lines(spark, input_dir), "line", " ")
    # Words never hold line ends, but may hold tabs: the count follows the last tab.
    back = spark.read.text(write_delimited(counts, output_dir))
    return back.select(
        F.regexp_extract("value", r"(?s)^(.*)\t([0-9]+)\z", 1).alias("word"),
        F.regexp_extract("value", r"(?s)^(.*)\t([0-9]+)\z", 2).cast("bigint").alias("count"),
    )


def char_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every character in the lines of all files (line ends not counted)."""
    return char_count(file_lines(load_table(spark, data_dir, "text_files")), "line")


def needle_token_groups(spark: SparkSession, data_dir: str, needle: str = "o") -> DataFrame:
    """Words of the lines containing ``needle``, each with a list holding one 1 per occurrence."""
    return group_tokens(file_lines(load_table(spark, data_dir, "text_files")), "line", needle)


def pack_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files packed into one path-ordered container of (path, bytes) records; empty files included."""
    packed = pack_files(load_table(spark, data_dir, "text_files"), scratch_path(spark, "packed"))
    return packed.select(
        "pos", "path", F.octet_length("content").cast("bigint").alias("length"), F.md5("content").alias("md5")
    )


FILE_LINES_CTE = r"""
f AS (SELECT path, string_split_regex(decode(content), '\r\n|\r|\n') AS parts FROM text_files),
fl AS (SELECT path, CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines FROM f),
lines AS (SELECT path, unnest(lines) AS line FROM fl)
"""

WORDS_CTE = FILE_LINES_CTE + r""",
tok AS (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                    ELSE string_split(rtrim(line, ' '), ' ') END AS words, line FROM lines)
"""

WORD_COUNT_SQL = "WITH " + WORDS_CTE + "SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM tok) GROUP BY word"

NEEDLE_TOKEN_GROUPS_SQL = "WITH " + WORDS_CTE + """
SELECT word, CAST(list_transform(range(count(*)), lambda i: 1) AS INTEGER[]) AS ones
FROM (SELECT unnest(words) AS word FROM tok WHERE contains(line, 'o')) GROUP BY word
"""

CHAR_FREQUENCIES_SQL = "WITH " + FILE_LINES_CTE + """
SELECT ch, count(*) AS n FROM (SELECT unnest(string_split(line, '')) AS ch FROM lines WHERE line <> '') GROUP BY ch
"""

PACK_SMALL_FILES_SQL = """
SELECT row_number() OVER (ORDER BY path) AS pos, path, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS md5
FROM text_files
"""
