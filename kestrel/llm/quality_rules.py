"""Rule-based quality filter whose thresholds follow each language and source.

Counts per logarithmic bin form a quantile sketch. Sketches of any parts of a corpus merge by adding
their counts, so each source's sketch gives its own thresholds and their sums give the language's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.words import word_hashes
from kestrel.session import materialize
from kestrel.sources.tables import read_table

FEWEST_WORDS = 50
SYMBOLS = b"#*$%&|<>"
#: A document fails where it lies further above the third quartile than this many interquartile ranges ...
FENCE = 3.0
#: ... and than this, so that a uniform source doesn't fail documents for trifles.
MARGINS = {"symbol_share": 0.05, "repeated_line_share": 0.3, "repeated_word_share": 0.3, "word_length": 4.0}
#: The language's share in a source's thresholds, whatever the source's size.
LANGUAGE_SHARE = 0.25
#: Of a source's fence and its language's, the higher one counts as at most this many times the lower one. So
#: neither a source full of junk nor a language of very mixed sources lifts the threshold far.
MOST_APART = 3.0
_GROWTH = 1.02  # a quantile is off by at most 1%
_LEAST = 1e-4

_SPACE = b" \t\n\x0b\x0c\r"
_NO_CHARACTER = _SPACE + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "_lines")


def text_counts(texts: list[bytes]) -> np.ndarray:
    """For each text: words, characters in words, symbols, repeated lines, words in repeated runs of three, lines."""
    hashes, bounds = word_hashes(texts)
    runs = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7) if len(hashes) > 2 else hashes[:0]
    out = np.zeros((len(texts), len(_COUNTS)), np.int64)
    for i, text in enumerate(texts):
        first, last = bounds[i], bounds[i + 1]
        repeated = 0
        if last - first > 3:
            own = runs[first:last - 2]
            _, which, times = np.unique(own, return_inverse=True, return_counts=True)
            if len(times) < len(own):
                twice = times[which] > 1
                inside = np.zeros(last - first, bool)
                for shift in range(3):
                    inside[shift:shift + len(own)] |= twice
                repeated = int(inside.sum())
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        out[i] = (last - first, len(text.translate(None, _NO_CHARACTER)), len(text) - len(text.translate(None, SYMBOLS)),
                  len(lines) - len(set(lines)), repeated, len(lines))
    return out


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text; null counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                few = batch.slice(at, 200)
                counts = text_counts(few["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([few["doc_id"], few["lang"], few["source"], *map(pa.array, counts.T)],
                                                 names=["doc_id", "lang", "source", *_COUNTS])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))


def _fences(sketch: DataFrame, by: list[str]) -> DataFrame:
    """The upper fence of each measure and group from its sketch.

    A second fence, from the median and the first quartile, bounds the usual one: bad documents can't lift it
    before they are half of a group.
    """
    below = Window.partitionBy(*by, "measure").orderBy("bin")
    whole = Window.partitionBy(*by, "measure")
    value = F.when(F.col("bin") < 0, 0.0).otherwise(_LEAST * F.pow(F.lit(_GROWTH), F.col("bin") + 0.5))
    ranked = sketch.withColumn("_below", F.sum("n").over(below)).withColumn("_all", F.sum("n").over(whole))
    quartile = [F.min(F.when(F.col("_below") >= q * F.col("_all"), value)) for q in (0.25, 0.5, 0.75)]
    margin = F.element_at(F.create_map(*[F.lit(x) for item in MARGINS.items() for x in item]), F.col("measure"))
    low, median, high = quartile
    fence = F.least(high + F.greatest(FENCE * (high - low), F.first(margin)),
                    median + F.greatest((2 * FENCE + 1) * (median - low), F.first(margin)))
    return ranked.groupBy(*by, "measure").agg(fence.alias("fence"))


def thresholds(counts: DataFrame) -> DataFrame:
    """One row per language and source with the highest value allowed for each measure."""
    shares = {"symbol_share": F.col("n_symbols") / F.col("word_chars"), "repeated_line_share": F.col("n_dup_lines") / F.col("_lines"),
              "repeated_word_share": F.col("n_repeat_words") / F.col("n_words"), "word_length": F.col("word_chars") / F.col("n_words")}
    measures = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in shares.items()]))
    binned = F.when(F.col("m.value") < _LEAST, -1).otherwise(F.floor(F.log(F.col("m.value") / _LEAST) / math.log(_GROWTH)))
    sketches = materialize(counts.where("n_words > 0").select("lang", "source", measures.alias("m")).select(
        "lang", "source", "m.measure", binned.cast("int").alias("bin"))
        .groupBy("lang", "source", "measure", "bin").agg(F.count(F.lit(1)).alias("n")))
    own = _fences(sketches, ["lang", "source"])
    language = _fences(sketches.groupBy("lang", "measure", "bin").agg(F.sum("n").alias("n")), ["lang"]).select(
        F.col("lang").alias("_lang"), F.col("measure").alias("_measure"), F.col("fence").alias("_fence"))
    both = own.join(language, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("measure") == F.col("_measure")))
    source_part = F.least(F.col("fence"), MOST_APART * F.col("_fence"))
    language_part = F.least(F.col("_fence"), MOST_APART * F.col("fence"))
    blended = (1 - LANGUAGE_SHARE) * source_part + LANGUAGE_SHARE * language_part
    return both.groupBy("lang", "source").agg(*[
        F.max(F.when(F.col("measure") == k, blended)).alias(f"most_{k}") for k in MARGINS])


def judged(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed and kept for every document.

    A document fails at once if it has too few words or if most of them stand in repeated runs of three.
    The others are kept unless a measure lies above the threshold of their language and source; null is
    a language or source of its own. Repeated rows count and are judged each; an empty table gives none.
    """
    counts = materialize(measured(docs))
    limits = thresholds(counts).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    known = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (2 * F.col("n_repeat_words") > F.col("n_words"))
    within = ((F.col("n_symbols") <= F.col("most_symbol_share") * F.col("word_chars"))
              & (F.col("n_dup_lines") <= F.col("most_repeated_line_share") * F.col("_lines"))
              & (F.col("n_repeat_words") <= F.col("most_repeated_word_share") * F.col("n_words"))
              & (F.col("word_chars") <= F.col("most_word_length") * F.col("n_words")))
    return counts.join(limits, known, "left").select(
        "doc_id", *_COUNTS[:5], failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(False))).alias("kept"))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the quality rules on all documents."""
    return judged(read_table(spark, sf_dir, "documents"))
