"""Counts over whole texts that quality rules and quality models are built from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molarwatch.llm.common import small_batches, texts_of

SYMBOLS = b"#*$%&|<>"
WINDOW = 8  # words; a window seen twice marks its words as repeated

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
          "n_digits", "n_marks", "n_same_next", "n_distinct"]

# Ratios a rule or model may look at; each is readable on its own and independent of a text's source.
RATIOS = {
    "words": "log10(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "log10(1 + n_words / greatest(n_lines, 1))",
    "upper_share": "n_upper / greatest(n_upper + n_lower, 1)",
    "digits_per_word": "n_digits / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "same_next_share": "n_same_next / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
}


def _between(low: int, high: int) -> np.ndarray:
    return np.arange(low, high + 1)


_SPACE, _SYMBOL = np.array([9, 10, 11, 12, 13, 32]), np.frombuffer(SYMBOLS, np.uint8)
_UPPER, _LOWER, _DIGIT, _MARK = _between(65, 90), _between(97, 122), _between(48, 57), np.frombuffer(b"!?.,;:", np.uint8)
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], np.uint64)


def repeated_words(words: np.ndarray) -> int:
    """Words inside windows of ``WINDOW`` words that occur twice or more; ``words`` are 64-bit hashes."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for k, m in enumerate(_MULTIPLIERS):
        windows += words[k:k + n] * m
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    steps = np.diff(at, append=at[-1] + WINDOW)
    return int(np.minimum(steps, WINDOW).sum())


def count_text(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one text.  Words are runs without ASCII white space; lines end at newlines."""
    data = text.encode()
    words = data.split()
    if not words:
        return (0, 0, sum(map(data.count, [bytes([s]) for s in SYMBOLS]))) + (0,) * (len(COUNTS) - 3)
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - int(bytes_of[_SPACE].sum()), int(bytes_of[_SYMBOL].sum()),
            len(lines) - len(set(lines)), repeated_words(hashes), len(lines), int(bytes_of[_UPPER].sum()),
            int(bytes_of[_LOWER].sum()), int(bytes_of[_DIGIT].sum()), int(bytes_of[_MARK].sum()),
            int((hashes[1:] == hashes[:-1]).sum()), len(set(words)))


def _columns(texts: pa.Array) -> list[pa.Array]:
    rows = np.array([count_text(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(COUNTS))
    return [pa.array(c) for c in rows.T.copy()]


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COUNTS`` of every whole text; a null text counts as empty."""
    def counted(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *_columns(batch["text"])], ["doc_id", *COUNTS])
    return texts_of(docs).mapInArrow(counted, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def counted_rows(docs: DataFrame) -> DataFrame:
    """``COUNTS`` beside each row of ``docs``, which is kept whole in ``row`` so that names cannot clash."""
    def counted(batches):
        for batch in small_batches(batches):
            texts = batch["row"].field(batch["row"].type.get_field_index("text"))
            yield pa.RecordBatch.from_arrays([batch["row"], *_columns(texts)], ["row", *COUNTS])
    schema = T.StructType([T.StructField("row", docs.schema), *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return docs.select(F.struct("*").alias("row")).mapInArrow(counted, schema)


def with_ratios(counts: DataFrame) -> DataFrame:
    return counts.withColumns({name: F.expr(rule).cast("double") for name, rule in RATIOS.items()})
