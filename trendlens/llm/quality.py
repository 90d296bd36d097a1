"""Quality rules for documents: how much of a text repeats itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import map_batches, packed, read_documents, unpacked
from trendlens.llm.words import covered, mix, phrase_hashes, slices, whole_phrases

MIN_WORDS = 50
MAX_REPEAT_WORDS_PERCENT = 50

# Largest share of a text's word characters that phrases of so many words found
# more than once may cover.  Longer phrases repeat less by chance.
MAX_PHRASE_COVER = {5: 0.30, 7: 0.27, 10: 0.25}
# The same for whole lines that repeat an earlier one, and for symbols per word.
MAX_LINE_COVER = 0.30
MAX_SYMBOLS_PER_WORD = 0.10

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "dup_line_cover double, phrase_cover array<double>")


def _repeated(hashes: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """Flags the words inside phrases of ``n`` words that their own text holds twice or more."""
    at = whole_phrases(owner, n)
    keys = mix(phrase_hashes(hashes, n)[at] ^ mix(owner[at].astype(np.uint64), 7))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return covered(at[twice], n, size)


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    row, text = batch.column(0), batch.column(0).field("text")
    columns: list[list] = [[] for _ in range(7)]
    for part in slices(text):
        owner, hashes, n = part.text_of_word(), part.hashes(), part.n_texts
        # characters up to each byte: every byte but the continuations of one begins a character
        chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
        sizes = chars[part.ends] - chars[part.starts]
        total = np.bincount(owner, sizes, n)
        symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[part.data])])[part.offsets]
        repeats = np.bincount(owner, _repeated(hashes, owner, 3, len(owner)), n)
        cover = np.stack([np.bincount(owner, sizes * _repeated(hashes, owner, k, len(owner)), n)
                          for k in MAX_PHRASE_COVER], axis=1) / np.maximum(total, 1)[:, None]
        dup_lines, dup_chars = _repeated_lines(part)
        for column, values in zip(columns, (np.bincount(owner, minlength=n), total, np.diff(symbols), dup_lines, repeats,
                                            dup_chars / np.maximum(total, 1), cover), strict=True):
            column.append(values)
    whole = [np.concatenate(c) for c in columns]
    measures = [pa.array(c.astype(np.int64)) for c in whole[:5]] + [pa.array(whole[5]), pa.array(list(whole[6]))]
    return pa.RecordBatch.from_arrays([row, *measures], ["row", *(m.split()[0] for m in _MEASURES.split(", "))])


def _repeated_lines(part) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its lines with a word that equal an earlier line, and their word characters."""
    lines, chars = np.zeros(part.n_texts), np.zeros(part.n_texts)
    raw = part.data.tobytes()
    for i in range(part.n_texts):
        text = raw[part.offsets[i]:part.offsets[i + 1]]
        seen: set[bytes] = set()
        for line in text.split(b"\n"):
            if line in seen:
                words = b"".join(line.split())
                if words:
                    lines[i] += 1
                    chars[i] += len(words.decode())
            seen.add(line)
    return lines, chars


def judge_quality(docs: DataFrame) -> DataFrame:
    """Add repetition measures and a verdict to every document.

    New columns, which replace any of the same name: ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in
    three-word phrases found twice or more), ``base_failed`` (under 50 words or
    over half of them repeated) and ``kept``.  A document is kept if it passes
    the base rules, its repeated phrases and lines cover no more than the shares
    set above, and it has few symbols.  A null or empty text has no words and fails.
    """
    measured = map_batches(packed(docs), _measure, f"row {packed(docs).schema[0].dataType.simpleString()}, {_MEASURES}")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_WORDS_PERCENT)
    good = (F.col("dup_line_cover") <= MAX_LINE_COVER) & (F.col("n_symbols") <= F.col("n_words") * MAX_SYMBOLS_PER_WORD)
    for i, most in enumerate(MAX_PHRASE_COVER.values()):
        good &= F.col("phrase_cover")[i] <= most
    counts = {c: F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    return unpacked(measured, docs.columns, **counts, base_failed=failed, kept=~failed & good)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict for every row of ``documents``."""
    return judge_quality(read_documents(spark, tables_dir).select("doc_id", "text")).drop("text")
