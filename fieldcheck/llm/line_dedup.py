"""Remove lines that occur in many documents.

Only hashes of lines travel. They are range-partitioned and sorted by document
and position, so that each line's first occurrence in every document is seen in
one pass. What returns to a document is a bitmap of the lines it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.store import workspace, write_step

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with ASCII letters lower-cased."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def row_key(docs: DataFrame) -> Column:
    """128-bit key of a document's id and text; repeated rows share it."""
    return F.unhex(F.md5(F.concat_ws("\n", docs["doc_id"].cast("string"), docs["text"])))


def keep_bitmaps(
    docs: DataFrame, min_docs: int = 10, shortest: int = 1, keep_one: bool = False, salts: int = 64
) -> DataFrame:
    """Bitmaps of the lines that documents keep once those found in ``min_docs`` documents or more are dropped.

    Returns ``row_key`` and ``keep``, an array with one bit for each line, 64 to a
    number, set where the line stays. Documents that lose nothing have no row, and
    the array ends with the last line that is lost. Keys of fewer
    than ``shortest`` code points are never dropped. A line that many documents
    share is counted in ``salts`` groups of documents. With ``keep_one``, the
    document whose key has the smallest hash keeps the line.
    """
    spark = docs.sparkSession
    keyed = docs.select(row_key(docs).alias("row_key"), "text")  # before the split: one hash of a text, not one a line
    lines = keyed.select("row_key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keys = lines.select("row_key", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= shortest)
    hashed = keys.select(
        F.unhex(F.md5("key")).alias("line"), F.pmod(F.xxhash64("row_key"), F.lit(salts)).alias("salt"), "row_key", "position"
    )
    path = workspace(spark, "line-occurrences")
    # ranges are found by a pass of its own, which must not split the texts again
    hashes = write_step(hashed, f"{path}/hashes")
    stream = Window.partitionBy("line", "salt").orderBy("row_key", "position")
    first = ~F.lag("row_key").over(stream).eqNullSafe(F.col("row_key"))
    ranges = hashes.repartitionByRange("line", "salt").withColumn("first", first)
    occurrences = write_step(ranges, f"{path}/sorted")

    owner = F.min(F.xxhash64("row_key")) if keep_one else F.lit(None)
    counts = occurrences.groupBy("line", "salt").agg(F.count_if("first").alias("docs"), owner.alias("owner"))
    whole = Window.partitionBy("line")
    totals = counts.select("line", "salt", F.sum("docs").over(whole).alias("docs"), F.min("owner").over(whole).alias("owner"))
    dropped = occurrences.join(totals.where(F.col("docs") >= min_docs).drop("docs"), ["line", "salt"])
    if keep_one:
        dropped = dropped.where(F.xxhash64("row_key") != F.col("owner"))
    words = (
        dropped.groupBy("row_key", F.expr("position div 64").alias("word"))
        .agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, position % 64)"))).alias("bits"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
    )
    # stretches that lose nothing are filled in, so that a line's bit is found by its position alone
    filled = """flatten(transform(words, (w, k) -> concat(
        array_repeat(-1L, cast(w.word - if(k = 0, -1L, words[k - 1].word) - 1 as int)), array(w.bits))))"""
    return words.select("row_key", F.expr(filled).alias("keep"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, shortest: int = 1, keep_one: bool = False) -> DataFrame:
    """``docs`` with its common lines removed from ``text``, and the columns ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and case of ASCII
    letters. A null or empty text is one empty line, which stays. Rows with equal
    id and text count as one document. With ``keep_one``, one document keeps each
    common line, and one of a group of copies keeps all lines that only the group
    has. All columns are kept; ``docs`` must not have columns named ``n_lines``,
    ``n_dropped``, ``row_key`` or ``keep``.
    """
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    bitmaps = keep_bitmaps(texts, min_docs, shortest, keep_one)
    marked = texts.withColumn("row_key", row_key(texts)).join(bitmaps, "row_key", "left")
    split = marked.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
    kept = F.expr(
        "filter(split(text, '\\n'), (line, k) -> coalesce(getbit(get(keep, cast(k div 64 as int)), k % 64), 1) = 1)"
    )
    some = split.withColumn("keep", F.when(F.col("keep").isNotNull(), F.struct(kept.alias("lines"))))
    return some.withColumns(
        {
            "n_dropped": F.coalesce(F.col("n_lines") - F.size("keep.lines"), F.lit(0)).cast("long"),
            "text": F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join("keep.lines", "\n")),
        }
    ).select(*docs.columns, "n_lines", "n_dropped")


def deduplicated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Remove lines shared by ten or more documents and report what each document loses."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
