"""Language identification: first the language family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.frames import map_batches, packed, read_documents, saved, unpacked
from trendlens.llm.words import LOWER_ASCII, slices

UNKNOWN = "und"
MAX_TRAINING_ROWS = 2_000

# How far a text may be from its language's profile beyond the farthest labelled one, in mean
# log probability of a gram.  Texts of few grams vary more: at this number, their distance
# counts 1/sqrt(2).
PROFILE_SLACK = 0.5
SHORT_TEXT_GRAMS = 400

# Close relatives by ISO 639-1 code.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_GRAM_SIZES = (1, 2, 3, 4)
_BITS = 13
_FEATURES = 1 << _BITS
_PIECE_BYTES = 1 << 19
# Lower-cases A-Z and turns all other ASCII characters but a-z into spaces.
_LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in LOWER_ASCII)


def _grams(part) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """The grams that begin at each byte of a slice, in pieces of bounded size: the text of
    every byte, and for each gram size the feature numbers and the bytes at which the text ends too soon."""
    data = np.frombuffer(part.data.tobytes().translate(_LETTERS), dtype=np.uint8)
    for low in range(0, len(data), _PIECE_BYTES):
        piece = data[low:low + _PIECE_BYTES + max(_GRAM_SIZES) - 1]
        size = min(_PIECE_BYTES, len(data) - low)
        at = part.offsets - low
        owner = np.repeat(np.arange(part.n_texts), np.diff(np.clip(at, 0, size)))
        codes, sizes = np.zeros(len(piece), dtype=np.uint32), []
        for shift, n in enumerate(_GRAM_SIZES):
            codes[:len(piece) - shift] |= piece[shift:].astype(np.uint32) << np.uint32(8 * shift)
            ends = at[1:, None] - np.arange(1, n)
            cut = ends[(ends >= at[:-1, None]) & (ends >= 0) & (ends < size)]
            sizes.append((((codes[:size] + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS), cut))
        yield owner, sizes


def _profile(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Number of grams in every text, and the share of each feature as half-precision bytes."""
    rows, sizes = [], []
    for part in slices(batch.column("text")):
        counts = np.zeros((part.n_texts, _FEATURES), dtype=np.float32)
        for owner, grams in _grams(part):
            for features, cut in grams:
                np.add.at(counts, (np.delete(owner, cut), np.delete(features, cut)), 1)
        sizes += counts.sum(axis=1).astype(np.int64).tolist()
        counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
        rows += [(r * 1024).astype(np.float16).tobytes() for r in counts]
    return pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(sizes, pa.int64()), pa.array(rows, pa.binary())], ["lang", "grams", "profile"])


def _distance(usual: np.ndarray, fit: np.ndarray, grams: np.ndarray) -> np.ndarray:
    return (usual - fit) / np.sqrt(1 + SHORT_TEXT_GRAMS / np.maximum(grams, 1))


def _fit_profiles(x: np.ndarray, lang: np.ndarray, grams: np.ndarray, codes: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per language: log share of each feature, the usual fit of a text, and how far below it a text may be.

    Each text is measured without its own part in the profile, and those that fit
    another language better, such as wrongly labelled ones, do not count.  A language
    with a single text has no limit.
    """
    profiles = np.stack([np.log(x[lang == code].mean(axis=0) + 0.01) for code in codes], axis=1)
    total = np.maximum(x.sum(axis=1), 1e-6)
    fits = x @ profiles / total[:, None]
    usual, limits = np.zeros(len(codes)), np.full(len(codes), np.inf)
    for i, code in enumerate(codes):
        rows = np.flatnonzero((lang == code) & (fits.argmax(axis=1) == i))
        others = (lang == code).sum() - 1
        if others and len(rows):
            whole = x[lang == code].sum(axis=0)
            own = np.array([x[k] @ np.log(np.maximum(whole - x[k], 0) / others + 0.01) / total[k] for k in rows])
            usual[i] = np.median(own)
            limits[i] = max(_distance(usual[i], own, grams[rows]).max(), 0) + PROFILE_SLACK
    return profiles, usual, limits


def _separate(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """A linear support vector machine by dual coordinate descent; y is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    norms, alpha, w = (x * x).sum(axis=1), np.zeros(len(x)), np.zeros(x.shape[1], dtype=np.float32)
    weights = cost * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))
    rng = np.random.default_rng(1)
    for _ in range(rounds):
        for i in rng.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * float(x[i] @ w) - 1) / norms[i], 0.0), weights[i])
            if new != alpha[i]:
                w += np.float32((new - alpha[i]) * y[i]) * x[i]
                alpha[i] = new
    return w[:-1], float(w[-1])


@dataclass
class LanguageModel:
    """One machine for each pair of families and each pair of languages within a family, and a
    profile of each language that tells whether a text is in it at all.

    ``weights`` has a column per pair, then one per language in the order of ``codes``.
    """

    families: dict[str, list[str]] = field(default_factory=dict)
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((_FEATURES, 0), dtype=np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))
    codes: list[str] = field(default_factory=list)
    usual: np.ndarray = field(default_factory=lambda: np.zeros(0))
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def margins(self, part) -> tuple[np.ndarray, np.ndarray]:
        """Per text: for each pair a number above 0 for its first name, then the fit to each
        language; and the number of grams."""
        total = np.zeros((part.n_texts, self.weights.shape[1]))
        count = np.zeros(part.n_texts, dtype=np.int64)
        for owner, grams in _grams(part):
            sums = np.zeros((len(owner), self.weights.shape[1]), dtype=np.float32)
            for features, cut in grams:
                found = self.weights[features]
                found[cut] = 0
                sums += found
                count -= np.bincount(owner[cut], minlength=part.n_texts)
            count += len(grams) * np.bincount(owner, minlength=part.n_texts)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[first]] += np.add.reduceat(sums, first, axis=0, dtype=np.float64)
        return total / np.maximum(count, 1)[:, None] + self.bias, count

    def _winner(self, margins: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The name that wins most of its pairs, by total margin if tied, and its least margin."""
        votes, sums = np.zeros((2, len(margins), len(names)))
        least = np.full((len(margins), len(names)), np.inf)
        for a, b in combinations(range(len(names)), 2):
            m = margins[:, self.pairs.index((names[a], names[b]))]
            for name, own in ((a, m), (b, -m)):
                votes[:, name] += own > 0
                sums[:, name] += np.tanh(own)
                least[:, name] = np.minimum(least[:, name], own)
        best = np.argmax(votes + sums / (2 * len(names)), axis=1)
        return best, least[np.arange(len(margins)), best]

    def predict(self, part) -> tuple[list[str], np.ndarray]:
        (margins, count), families = self.margins(part), list(self.families)
        family, sure = self._winner(margins, families)
        languages = np.empty(part.n_texts, dtype=object)
        for i, name in enumerate(families):
            rows = np.flatnonzero(family == i)
            best, least = self._winner(margins[rows], self.families[name])
            languages[rows] = np.array(self.families[name], dtype=object)[best]
            sure[rows] = np.minimum(sure[rows], least)
        score = 1 / (1 + np.exp(-2 * np.clip(sure, -300, 300)))
        own = np.array([self.codes.index(code) for code in languages], dtype=np.int64)
        fit = margins[np.arange(part.n_texts), len(self.pairs) + own]
        excess = _distance(self.usual[own], fit, count) / self.limits[own]
        return languages.tolist(), np.where(excess > 1, np.minimum(score, 0.5) / np.maximum(excess, 1), score)


def training_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` different texts with their languages, the same number from each
    language where it has them, chosen by a hash of the text."""
    hashed = labelled.filter(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()).select(
        "lang", "text", F.xxhash64("text").alias("h"))
    # copies must not use up the places of their language
    different = hashed.select("lang", "h").distinct()
    n = max(1, different.select("lang").distinct().count())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = saved(different.withColumn("rank", rank).filter(F.col("rank") <= max(1, max_rows // n)).select("lang", "h"))
    return hashed.join(F.broadcast(chosen), ["lang", "h"]).dropDuplicates(["lang", "h"]).select("lang", "text")


def fit_languages(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn to tell the languages of ``labelled`` (``text``, ``lang``) apart.

    The model is fitted on a sample of at most ``max_rows`` different texts, the same
    number from each language where it has them.  Rows without
    a text or a language are left out.  Without rows the model knows no language.
    """
    sample = map_batches(training_sample(labelled, max_rows), _profile, "lang string, grams long, profile binary").collect()
    if not sample:
        return LanguageModel()
    x = np.stack([np.frombuffer(r["profile"], dtype=np.float16) for r in sample]).astype(np.float32)
    lang, grams = np.array([r["lang"] for r in sample]), np.array([r["grams"] for r in sample])
    order = np.lexsort((x @ np.arange(_FEATURES, dtype=np.float32), lang))
    x, lang, grams = x[order], lang[order], grams[order]

    home = {code: name for name, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = {}
    for code in sorted(set(lang)):
        families.setdefault(home.get(code, code), []).append(str(code))
    family = np.array([home.get(code, code) for code in lang])
    # rare features count as much as common ones; texts get about unit length
    scale = 1 / np.sqrt(x.mean(axis=0) + 0.01)
    scale /= np.sqrt(((x * scale) ** 2).sum(axis=1).mean())
    pairs, weights, bias = [], [], []
    for labels, names in ((family, list(families)), *((lang, codes) for codes in families.values())):
        for a, b in combinations(names, 2):
            rows = (labels == a) | (labels == b)
            w, b0 = _separate(x[rows] * scale, np.where(labels[rows] == a, 1.0, -1.0), cost=10.0)
            pairs.append((a, b))
            weights.append(w * scale * 1024)
            bias.append(b0)
    codes = [str(code) for code in sorted(set(lang))]
    profiles, usual, limits = _fit_profiles(x, lang, grams, codes)
    columns = np.column_stack([*weights, profiles]).astype(np.float32)
    return LanguageModel(families, pairs, columns, np.array([*bias, *np.zeros(len(codes))]), codes, usual, limits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every text from the whole text alone.

    New columns, which replace any of the same name: ``lang_pred``, one of the
    model's languages, and ``score`` from 0 to 1, over 0.5 if the language and its
    family win against every other.  It is below 0.5 if the text is farther from the
    language's profile than labelled texts are, as in a language not learned.  A text that is null or has no letter gets
    ``und`` and 0, and so does every text if the model knows no language.
    """

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages: list[str] = []
        scores: list[float] = []
        for part in slices(batch.column(0).field("text")):
            if model.families and len(part.data):
                found, sure = model.predict(part)
            else:
                found, sure = [UNKNOWN] * part.n_texts, np.zeros(part.n_texts)
            languages += found
            scores += sure.tolist()
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                          ["row", "guess", "sure"])

    rows = packed(docs)
    judged = map_batches(rows, predict, f"row {rows.schema[0].dataType.simpleString()}, guess string, sure double")
    known = F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False))
    return unpacked(judged, docs.columns, lang_pred=F.when(known, F.col("guess")).otherwise(F.lit(UNKNOWN)),
                    score=F.when(known, F.col("sure")).otherwise(F.lit(0.0)))


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the third that is kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language for every row of ``documents``, learned from two thirds of them."""
    docs = read_documents(spark, tables_dir)
    model = fit_languages(docs.filter(~held_out("doc_id")).select("text", "lang"))
    judged = identify_languages(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
