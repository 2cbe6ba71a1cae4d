"""Drop lines that many documents share, keeping each in the newest document that holds it.

Which lines are common is read from an index of line keys, kept as levelled
sorted runs: every batch of documents adds a run of its keys, and when a level
is full, its runs are merged into one run of the next level.  Batches go from
the newest documents to the oldest.  So once a key has been seen in enough
documents, nothing about it can change any more, and a merge anti-join with the
runs keeps it out of all later ones.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm.common import read_table, stored, text_or_empty

#: A line counts as common from this many documents on, if its key is this long.
LEAST_DOCS = 3
LEAST_CHARS = 20
#: Batches that a whole table is indexed in, and runs that fill a level.
BATCHES = 8
RUNS_OF_A_LEVEL = 4

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY = ["key1", "key2"]
#: Names a row among those of the same doc_id.
TEXT_NAME = ["text1", "text2"]


def _name(value: Column, names: list[str]) -> list[Column]:
    """128 bits that name a value, in two columns."""
    return [F.xxhash64(value).alias(names[0]), F.xxhash64(F.lit(1), value).alias(names[1])]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def line_key(line: Column) -> Column:
    """What lines must share to be the same: the text without outer white space, A-Z in lower case."""
    text = _trimmed(line)
    # For text of ASCII alone, lower() does the same and is faster.
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def keyed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """The lines long enough to count: doc_id, the names of text and key, and the line's place from 0."""
    text = text_or_empty()
    lines = docs.select("doc_id", *_name(text, TEXT_NAME), _lines(text).alias("lines"))
    long_enough = (lines.select("doc_id", *TEXT_NAME, F.posexplode("lines").alias("place", "line"))
                   .filter(F.length(_trimmed(F.col("line"))) >= least_chars))  # a key is as long as its trimmed line
    keys = long_enough.select("doc_id", *TEXT_NAME, "place", line_key(F.col("line")).alias("key"))
    return keys.select("doc_id", *TEXT_NAME, "place", *_name(F.col("key"), KEY))


class LineIndex:
    """Line keys seen so far: key1, key2, docs (documents holding it) and last_doc (the newest), in sorted runs."""

    def __init__(self, least_docs: int = LEAST_DOCS) -> None:
        self.least_docs = least_docs
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, keys: DataFrame) -> DataFrame:
        return stored(keys.sortWithinPartitions(*KEY), "line-run")

    def add(self, lines: DataFrame) -> None:
        """Index a batch of :func:`keyed_lines` whose documents are all older than those indexed."""
        keys = lines.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one")).groupBy(*KEY).agg(
            F.count("one").alias("docs"), F.max("doc_id").alias("last_doc"))
        for run in [run for level in self.levels for run in level]:
            settled = run.filter(F.col("docs") >= self.least_docs).select(*KEY)
            keys = keys.join(settled.hint("merge"), KEY, "left_anti")
        self.levels[0].append(self._write(keys))
        for number, level in enumerate(self.levels):
            if len(level) == RUNS_OF_A_LEVEL:
                if number + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[number + 1].append(self._write(self._merged(level)))
                level.clear()

    def common(self) -> DataFrame:
        """The keys found in enough documents, each with the newest of them."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).filter(F.col("docs") >= self.least_docs).select(*KEY, "last_doc")


def _batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """The lines of about equal numbers of documents, newest first; those without a doc_id come last."""
    shares = [i / batches for i in range(batches - 1, 0, -1)]
    bounds = lines.select(F.percentile_approx("doc_id", shares)).first()[0] or []
    parts, above = [], None
    for low in dict.fromkeys(bounds):
        part = F.col("doc_id") > low
        parts.append(part if above is None else part & (F.col("doc_id") <= above))
        above = low
    rest = F.lit(True) if above is None else F.col("doc_id").isNull() | (F.col("doc_id") <= above)
    return [lines.filter(part) for part in [*parts, rest]]


def drop_common_lines(docs: DataFrame, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS,
                      batches: int = BATCHES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_lines, n_dropped and text, without the common lines.

    Lines are what stands between ``\\n``; a null or empty text is one empty
    line.  A line whose :func:`line_key` has ``least_chars`` characters or more
    and occurs in ``least_docs`` documents or more goes from all of them but
    the one with the largest doc_id, where every such line stays.  Rows of one
    doc_id are one document; rows without a doc_id are one too, older than any
    other.  Other columns are ignored; no rows give no rows.
    """
    lines = stored(keyed_lines(docs, least_chars), "lines")
    index = LineIndex(least_docs)
    for batch in _batches(lines, batches):
        index.add(batch)
    common = stored(index.common(), "common-lines")
    drops = (lines.join(common, KEY).filter(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
             .groupBy("doc_id", *TEXT_NAME).agg(F.collect_set("place").alias("dropped"))
             .select(F.col("doc_id").alias("owner"), *[F.col(c).alias(f"owner_{c}") for c in TEXT_NAME], "dropped"))

    named = docs.select("doc_id", text_or_empty().alias("text"), *_name(text_or_empty(), TEXT_NAME))
    same = F.col("doc_id").eqNullSafe(F.col("owner"))
    for column in TEXT_NAME:
        same &= F.col(column) == F.col(f"owner_{column}")
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    # The array of one element binds the lines to a name, so that a text is split once.
    kept = F.transform(F.array(_lines(F.col("text"))), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")), lambda i: F.get(lines, i)), "\n"))[0]
    return named.join(drops, same, "left").select(
        "doc_id", n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what stays; see :func:`drop_common_lines`."""
    return drop_common_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
