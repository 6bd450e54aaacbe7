"""Quality rules whose limits follow from the corpus itself.

Simple measures of every text are summarised in quantile sketches, one per language and source.
Sketches merge, so those of a language's sources also give the language's own quantiles, for
sources too small to speak for themselves. A document is dropped when a measure lies far outside
the middle half of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored
from pitchline.llm.words import SPACED, mix, ngrams, portions, utf8, words

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SPACE = " \t\n\v\f\r"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Each measure: the count it takes per word, and the least spread that its quartiles are taken to have.
MEASURES = {
    "chars_per_word": ("word_chars", 0.1),
    "symbols_per_word": ("n_symbols", 0.02),
    "repeated_words": ("n_repeat_words", 0.05),
    "repeated_lines": ("n_dup_lines", 0.01),
}


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, lambda b: b.column("text")):
        column, rows = batch.column("text"), batch.num_rows
        data, offsets = utf8(column)
        found = words(column, SPACED, lower=False)
        chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        symbols = np.r_[0, np.cumsum(_SYMBOL[data])]
        key, first = ngrams(found.key, found.row, 8)
        _, group, times = np.unique(key ^ mix(found.row[first].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
        again = first[times[group] > 1]
        edge = np.zeros(len(found.key) + 1, np.int64)
        edge[again] += 1
        edge -= np.bincount(again + 8, minlength=len(edge))
        repeated = np.cumsum(edge)[:-1] > 0
        counts = [
            np.bincount(found.row, minlength=rows),
            np.bincount(found.row, weights=chars[found.end] - chars[found.start], minlength=rows),
            symbols[offsets[1:]] - symbols[offsets[:-1]],
            np.array([_repeated_lines(t or "") for t in column.to_pylist()]),
            np.bincount(found.row[repeated], minlength=rows),
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *[pa.array(c.astype(np.int64)) for c in counts]], names=["id", "lang", "source", *_COUNTS])


def _per_word(count: str) -> Column:
    return F.col(count) / F.greatest("n_words", F.lit(1))


def _limits(measured: DataFrame, min_documents: int) -> DataFrame:
    """The quartiles of each measure per language and source."""
    sketches = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(_per_word(of)).alias(name) for name, (of, _) in MEASURES.items()])
    sketches = stored(sketches, "quality_sketches")
    merged = [F.kll_merge_agg_double(name).alias(f"{name}_lang") for name in MEASURES]
    by_lang = sketches.groupBy(F.col("lang").alias("l")).agg(*merged)
    chosen = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("l")))
    quartiles = [
        F.kll_sketch_get_quantile_double(F.when(F.col("n") >= min_documents, F.col(name)).otherwise(F.col(f"{name}_lang")), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(name)
        for name in MEASURES
    ]
    return chosen.select(F.col("lang").alias("l"), F.col("source").alias("s"), *quartiles)


def apply_quality_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    min_documents: int = 200,
    reach: float = 6.0,
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    runs of eight that occur again), ``base_failed`` (fewer than 20 words, or over 30% of them
    repeated) and ``kept``. Documents that pass the base rules set the limits: a measure may leave
    the middle half of its language and source by ``reach`` times that half's width, and by more
    in short texts, whose averages vary. Groups of fewer than ``min_documents`` use the quantiles
    of their language. Null texts have no words and fail; null languages and sources are groups of
    their own.
    """
    columns = {"id": id_column, "lang": lang_column, "source": source_column, "text": text_column}
    rows = docs.select(*[F.col(f"`{c}`").alias(name) for name, c in columns.items()])
    rows = rows.withColumns({name: F.col(name).cast("string") for name in ("lang", "source", "text")})
    schema = rows.drop("text").withColumns({name: F.lit(None).cast("long") for name in _COUNTS}).schema
    measured = stored(rows.mapInArrow(_measure, schema), "quality_measures")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    limits = _limits(measured.where(~failed), min_documents)

    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    inside = F.lit(True)
    for name, (of, least) in MEASURES.items():
        low, middle, high = (F.col(name)[i] for i in range(3))
        room = reach * F.greatest(high - low, F.lit(least)) + 2 * middle / F.sqrt(F.greatest("n_words", F.lit(1)))
        inside = inside & _per_word(of).between(low - room, high + room)
    return judged.select(F.col("id").alias("doc_id"), *_COUNTS, failed.alias("base_failed"), F.when(failed, False).otherwise(inside).alias("kept"))
