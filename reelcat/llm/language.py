"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model of four-character strings.  A
text gets the language whose model has the lowest cross-entropy per character.
Texts that no model expects, by a limit calibrated on labelled documents the
models have not seen, are rejected.

Counts cover every labelled document and are made by Spark.  A string of up to
four characters is packed into one 64-bit number, 16 bits each, so a model is a
sorted array of numbers with a row of log-probabilities beside it.  Models too
large for memory stay in tables: tasks hold their common strings, and the other
strings of the texts are looked up by joins, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.llm.common import read_table, stored, text_or_empty
from reelcat.operators.median import ACCURACY, medians

ORDER = 4
#: Log-probabilities of strings of one length, one for each language, that a task holds in memory.
HELD_VALUES = 8_000_000
#: Labelled texts of a language that are too few to set a limit of rejection.
LEAST_CALIBRATED = 20
#: The share of a language's texts that sets its limit; the few beyond it may carry a wrong label.
USUAL = 0.9995
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"
SPACE = 32


@cache
def _letters() -> np.ndarray:
    """Code point -> its own 16-bit code if it is a letter, else that of a space."""
    codes = np.full(0x110000, SPACE, dtype=np.uint16)
    for c in range(0x110000):
        if chr(c).isalpha():
            codes[c] = c if c < 0x10000 else 0xFFFF  # letters beyond the first plane share a code
    return codes


def packed_strings(text: str) -> Iterator[np.ndarray]:
    """The four-character strings of a text, letters in lower case and all else as one space.

    They end at each letter and at each space after a letter, and are given in
    parts, so that the memory for a very long text stays bounded.
    """
    held = np.full(ORDER - 1, SPACE, dtype=np.uint16)
    for at in range(0, len(text), CHARS_AT_ONCE):
        raw = text[at:at + CHARS_AT_ONCE].lower().encode("utf-32-le", "surrogatepass")
        codes = _letters()[np.frombuffer(raw, dtype="<u4")]
        before = np.concatenate((held[-1:], codes[:-1]))
        codes = np.concatenate((held, codes[(codes != SPACE) | (before != SPACE)]))
        wide = codes.astype(np.uint64)
        packed = wide[ORDER - 1:].copy()
        for back in range(1, ORDER):
            packed |= wide[ORDER - 1 - back:len(wide) - back] << np.uint64(16 * back)
        yield packed.view(np.int64)
        held = codes[-(ORDER - 1):]


def _add_counts(counts: tuple[np.ndarray, np.ndarray], parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted strings and their counts, with the strings of ``parts`` added."""
    new, times = np.unique(np.concatenate(parts), return_counts=True)
    strings, at = np.unique(np.concatenate((counts[0], new)), return_inverse=True)
    return strings, np.bincount(at, np.concatenate((counts[1], times))).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each string; memory depends on neither the batches nor the length of texts."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = {}
    held = 0

    def settle() -> None:
        for lang, parts in waiting.items():
            totals[lang] = _add_counts(totals.get(lang, (np.array([], np.int64),) * 2), parts)
        waiting.clear()

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, (strings, n) in totals.items():
            yield pa.record_batch([pa.array([lang] * len(strings), pa.string()), strings, n], names=["lang", "string", "n"])
        totals.clear()

    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            for part in packed_strings(text.as_py()):
                waiting.setdefault(lang.as_py(), []).append(part)
                held += len(part)
                if held >= CHARS_AT_ONCE:
                    settle()
                    held = 0
                    if sum(len(strings) for strings, _ in totals.values()) > CHARS_AT_ONCE:
                        yield from rows()
    settle()
    yield from rows()


def _tail(string: str | Column, length: int) -> Column:
    return F.col(string).bitwiseAND(F.lit((1 << 16 * length) - 1)) if length < ORDER else F.col(string)


@dataclass
class LanguageModels:
    """Sorted string codes and natural log-probabilities of every language, by string length."""

    langs: list[str]
    strings: list[np.ndarray]
    logs: list[np.ndarray]
    backoff: list[tuple[np.ndarray, np.ndarray]]
    #: Models too large for memory: a table of shares and one of left mass for each length.
    tables: list[tuple[DataFrame, DataFrame]] | None = None
    #: Per language: highest cross-entropy of an accepted text of any length, and what a text of one character may add.
    limit: np.ndarray | None = None
    spread: np.ndarray | None = None
    sharpness: float = 1.0

    def log_probabilities(self, packed: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Row per string, column per language: ln P(last character | those before)."""
        if not length:
            return np.full((len(packed), len(self.langs)), -np.log(1 << 16))
        keys = self.strings[length]
        at = np.minimum(np.searchsorted(keys, packed), max(len(keys) - 1, 0))
        hit = keys[at] == packed if len(keys) else np.zeros(len(packed), bool)
        out = np.empty((len(packed), len(self.langs)), dtype=np.float32)
        out[hit] = self.logs[length][at[hit]]
        if not hit.all():
            missed = packed[~hit]
            lower = self.log_probabilities(missed & np.int64((1 << 16 * (length - 1)) - 1), length - 1)
            out[~hit] = lower + self._left(missed, length)
        return out

    def _left(self, packed: np.ndarray, length: int) -> np.ndarray:
        """ln of the mass that the context of each string leaves to shorter strings."""
        keys, logs = self.backoff[length]
        context = (packed >> np.int64(16)) & np.int64((1 << 16 * (length - 1)) - 1)
        at = np.minimum(np.searchsorted(keys, context), max(len(keys) - 1, 0))
        found = np.zeros((len(packed), len(self.langs)), dtype=np.float32)
        if len(keys):
            hit = keys[at] == context
            found[hit] = logs[at[hit]]
        return found

    def surprise(self, text: str, whole: bool) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
        """Nats under each language, number of characters, and strings to look up with their counts."""
        total, n, others = np.zeros(len(self.langs)), 0, [np.array([], np.int64)]
        for packed in packed_strings(text):
            n += len(packed)
            if not whole:
                held = np.isin(packed, self.strings[ORDER])
                others.append(packed[~held])
                packed = packed[held]
            total -= self.log_probabilities(packed).sum(axis=0, dtype=np.float64)
        return total, n, *np.unique(np.concatenate(others), return_counts=True)

    def look_up(self, strings: DataFrame) -> DataFrame:
        """``strings`` (string) with ``logs``, the log-probability under each language, from the tables."""
        found = strings.withColumn("logs", F.array_repeat(F.lit(1 / (1 << 16)), len(self.langs)))
        for length in range(1, ORDER + 1):
            share, left = self.tables[length]
            found = (found.withColumn("_tail", _tail("string", length))
                     .withColumn("_context", F.shiftrightunsigned("_tail", 16))
                     .join(share.toDF("_tail", "_share"), "_tail", "left").join(left.toDF("_context", "_left"), "_context", "left")
                     .select("string", F.transform("logs", lambda lower, i: F.coalesce(F.try_element_at("_share", i), F.lit(0.0))
                                                   + F.coalesce(F.try_element_at("_left", i), F.lit(1.0)) * lower).alias("logs")))
        return found.select("string", F.transform("logs", lambda p: F.log(p)).alias("logs"))

    def measure(self, texts: DataFrame) -> DataFrame:
        """``texts`` (key, text) as key, entropy (nats per character under each language) and n (characters)."""
        whole, key = self.tables is None, texts.schema[0]
        held = texts.sparkSession.sparkContext.broadcast(replace(self, tables=None))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [held.value.surprise(t.as_py() or "", whole) for t in batch.column(1)]
                columns = list(zip(*rows)) or [()] * 4
                types = [pa.list_(pa.float64()), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.record_batch([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                      names=[key.name, "total", "n", "others", "times"])

        sums = texts.mapInArrow(run, f"{key.name} {key.dataType.simpleString()}, total array<double>, n long, "
                                     "others array<long>, times array<long>")
        if not whole:
            sums = stored(sums.withColumn("_row", F.monotonically_increasing_id()), "language-sums")
            others = sums.select("_row", F.explode(F.arrays_zip("others", "times")).alias("_o")).select(
                "_row", F.col("_o.others").alias("string"), F.col("_o.times").alias("times"))
            logs = self.look_up(others.select("string").distinct())
            added = (others.join(logs, "string").select("_row", "times", F.posexplode("logs").alias("at", "log"))
                     .groupBy("_row", "at").agg(F.sum(F.col("times") * F.col("log")).alias("log"))
                     .groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("at", "log"))).alias("_added")))
            sums = sums.join(added, "_row", "left").withColumn("total", F.transform(
                "total", lambda t, i: t - F.coalesce(F.try_element_at("_added", i), F.lit(0.0))))
        return sums.select(key.name, F.transform("total", lambda t: t / F.greatest("n", F.lit(1))).alias("entropy"), "n")

    def judge(self, measured: DataFrame) -> DataFrame:
        """``measured`` with lang_pred, score (the probability that it is right) and accepted."""
        if not self.langs:
            return measured.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        least, root, silent = F.array_min("entropy"), F.sqrt("n"), F.col("n") == 0
        of_best = lambda values: F.element_at(F.array(*map(F.lit, values)), F.array_position("entropy", least).cast("int"))
        odds = F.aggregate("entropy", F.lit(0.0), lambda total, e: total + F.exp(-self.sharpness * root * (e - least)))
        accepted = F.lit(True) if self.limit is None else (
            least <= of_best(self.limit.tolist()) + of_best(self.spread.tolist()) / root)
        return measured.select("*", F.when(silent, UNKNOWN).otherwise(of_best(self.langs)).alias("lang_pred"),
                               F.when(silent, 0.0).otherwise(1 / odds).alias("score"),
                               F.when(silent, False).otherwise(accepted).alias("accepted"))


def _level(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Discounted shares of the strings of one length, and the mass their contexts leave to shorter ones.

    ``counts`` (lang, string, n) holds how often a string occurs, or for
    shorter strings after how many different characters.
    """
    of = counts.groupBy("lang").agg(F.sum("n").alias("all_n"), F.sum((F.col("n") == 1).cast("long")).alias("once"),
                                    F.sum((F.col("n") == 2).cast("long")).alias("twice"))
    discount = F.when(F.col("once") > 0, F.col("once") / (F.col("once") + 2 * F.col("twice"))).otherwise(0.5)
    discount = F.least(discount, F.lit(0.95))
    context = F.shiftrightunsigned("string", 16)
    contexts = stored(counts.groupBy("lang", context.alias("context")).agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds")).join(of, "lang"), "language-contexts")
    rows = counts.withColumn("context", context).join(contexts, ["lang", "context"])
    share = rows.select("lang", "string", ((F.col("n") - discount) / F.col("total")).alias("value"))
    left = contexts.select("lang", F.col("context").alias("string"), (discount * F.col("kinds") / F.col("total")).alias("value"))
    return share, left


def _by_string(values: DataFrame, langs: list[str]) -> DataFrame:
    """A stored table with a row for each string: its values by the place of their language."""
    place = (F.array_position(F.array(*map(F.lit, langs)), F.col("lang")) - 1).cast("int")
    return stored(values.groupBy("string").agg(F.map_from_entries(F.collect_list(F.struct(place, "value"))).alias("value")),
                  "language-values")


def _as_rows(table: pa.Table, langs: list[str], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct strings, and a row of one value per language for each."""
    strings, at = np.unique(table["string"].to_numpy(), return_inverse=True)
    column = np.searchsorted(np.array(langs, dtype=object), table["lang"].to_numpy(zero_copy_only=False)) if len(table) else []
    values = np.full((len(strings), len(langs)), missing, dtype=np.float64)
    values[at, column] = table["value"].to_numpy()
    return strings, values


def train(labelled: DataFrame) -> LanguageModels:
    """Models of the languages of ``labelled`` (text, lang, both non-null), from all of its text."""
    counts = stored(labelled.select("text", "lang").mapInArrow(_count, "lang string, string long, n long")
                    .groupBy("lang", "string").agg(F.sum("n").alias("n")), "language-counts")
    langs = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    models = LanguageModels(langs, [np.array([], np.int64)] * (ORDER + 1), [np.empty((0, len(langs)))] * (ORDER + 1),
                            [(np.array([], np.int64), np.empty((0, len(langs))))] * (ORDER + 1))
    levels = {ORDER: counts}
    for length in range(ORDER - 1, 0, -1):
        levels[length] = stored(levels[length + 1].groupBy("lang", _tail("string", length).alias("string")).agg(
            F.count("*").alias("n")), "language-counts")
    if counts.count() * len(langs) > HELD_VALUES:
        models.tables = [None] + [tuple(_by_string(t, langs) for t in _level(levels[k])) for k in range(1, ORDER + 1)]
        of = counts.groupBy("lang").agg(F.sum("n").alias("all_n"))
        common = counts.join(F.broadcast(of), "lang").filter(F.col("n") >= F.col("all_n") * (len(langs) ** 2 / HELD_VALUES))
        held = models.look_up(common.select("string").distinct()).orderBy("string").toArrow()
        models.strings[ORDER] = held["string"].to_numpy()
        models.logs[ORDER] = held["logs"].combine_chunks().flatten().to_numpy().reshape(-1, len(langs))
        return models
    for length in range(1, ORDER + 1):
        share, left = _level(levels[length])
        strings, own = _as_rows(share.toArrow(), langs, 0.0)
        contexts, mass = _as_rows(left.toArrow(), langs, 1.0)
        models.backoff[length] = contexts, np.log(mass)
        lower = models.log_probabilities(strings & np.int64((1 << 16 * (length - 1)) - 1), length - 1)
        models.logs[length] = np.log(own + np.exp(lower + models._left(strings, length)))
        models.strings[length] = strings
    return models


def calibrate(models: LanguageModels, labelled: DataFrame) -> LanguageModels:
    """Set the limits of rejection and the sharpness of scores on ``labelled``, which ``train`` must not have seen.

    Every different text counts once, and every language has limits of its own.
    One with too few texts for that has no limit: none of its texts is rejected.
    """
    grid, langs = 2.0 ** np.arange(-6, 7), models.langs
    if not langs:
        return models

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, entropy, n in zip(*(c.to_pylist() for c in batch.columns)):
                own = entropy[langs.index(lang)]
                surprise = np.logaddexp.reduce(-grid[:, None] * (np.array(entropy) - own) * np.sqrt(n), axis=1)
                rows.append((lang, own, n, surprise.tolist()))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.string(), pa.float64(), pa.int64(), pa.list_(pa.float64())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "own", "chars", "surprise"])

    texts = labelled.filter(F.col("lang").isin(langs)).select(
        F.struct("lang", F.xxhash64("text").alias("digest")).alias("known"), "text")
    different = models.measure(texts).filter("n > 0").dropDuplicates(["known"])
    rows = stored(different.select("known.lang", "entropy", "n").mapInArrow(
        measure, "lang string, own double, chars long, surprise array<double>"), "language-calibration")
    middle = medians(rows, "lang", "own").toDF("lang", "usual").join(medians(rows, "lang", "chars").toDF("lang", "usual_chars"), "lang")
    # Twice as far as texts lie above the usual: by their style, which the longer half
    # shows best and no length evens out, and by chance, for their length.
    above, farthest = F.col("own") - F.col("usual"), lambda values: F.percentile_approx(values, USUAL, ACCURACY)
    limits = rows.join(F.broadcast(middle), "lang").groupBy("lang", "usual").agg(
        F.count("*").alias("texts"), farthest(F.when(F.col("chars") >= F.col("usual_chars"), above)).alias("by_style"),
        farthest(above * F.sqrt("chars")).alias("by_chance")).collect()
    if not limits:
        return models
    models.limit, models.spread = np.full(len(langs), np.inf), np.zeros(len(langs))
    for r in limits:
        if r["texts"] >= LEAST_CALIBRATED:
            i = langs.index(r["lang"])
            models.limit[i] = r["usual"] + 2 * max(r["by_style"], 0.0)
            models.spread[i] = 2 * max(r["by_chance"], 10.0)
    surprise = rows.agg(*[F.sum(F.col("surprise")[i]) for i in range(len(grid))]).first()
    models.sharpness = float(grid[np.argmin(surprise)])
    return models


def fold(doc_id: str | Column = "doc_id") -> Column:
    """One of five parts of the documents, 0 to 4."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def fitted(docs: DataFrame) -> LanguageModels:
    """Models that learn from the labelled documents of folds 2 to 4 and are calibrated on fold 1."""
    labelled = docs.filter("text is not null and lang is not null")
    known = fold().between(2, 4)
    models = train(labelled.filter(known))
    if not models.langs:  # too few labelled documents for parts of their own
        models = train(labelled.filter(fold() > 0))
    return calibrate(models, labelled.filter(fold() == 1))


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, lang_pred, score, accepted.

    Fold 0 (held_out) takes no part in learning; see :func:`fitted`.  Only the
    text decides a prediction.  Texts that are null or have no letter get
    ``und`` with score 0 and are not accepted, as is every text if no document
    has a label.
    """
    models = fitted(docs)
    judged = models.judge(models.measure(docs.select("doc_id", "text")))
    return judged.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document; see :func:`identify_languages`."""
    return identify_languages(read_table(spark, tables_dir, "documents"))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts in which no known language is recognised.

    The text alone decides: rows with a null or repeated doc_id stay or go as
    their own text does.  Only digests of refused texts are joined, so while
    these are few, the texts themselves are not shuffled.
    """
    models, digest = fitted(docs), F.md5(text_or_empty())
    judged = models.judge(models.measure(docs.select(digest.alias("refused"), "text")))
    refused = stored(judged.filter("not accepted").select("refused").distinct(), "refused-texts")
    return docs.join(refused, digest == refused["refused"], "left_anti")
