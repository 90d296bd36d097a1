"""Spelling variants: words that differ by one letter, and the usual form of each.

A word's letter multiset is a binary vector with one place for each letter and how
often it occurs.  One replaced letter changes two places, one inserted or deleted
letter changes one.  The alphabet is cut into three parts, so some part stays as it is
under a replacement, and some two parts under an insertion; every such choice of parts is a
signature, and near words share at least one.  An edit also leaves one half of a
word as it is, which goes into the signature as well.  Words that share a signature meet in an
equi-join and are compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import read_documents, saved, saved_with

MIN_LETTERS = 7
MIN_OCCURRENCES = 2
FORM_FACTOR = 10      # how many times as frequent as a word its usual form is
_SLIPS = 31           # one of so many runs loses a letter

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The alphabet in three parts of about equal weight in European texts; a letter
# outside a-z belongs to the last.
_PARTS = ["eidmwbj", "tnrcfyxq"]


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """Words of ``min_letters`` or more and their occurrences ``n`` over all texts, if ``min_occurrences`` or more.

    ``docs`` has ``doc_id`` and ``text``.  Words are runs of Latin letters up to U+00FF,
    A-Z in lower case.  A run whose CRC-32 with its document's id is a multiple of 31 loses
    one letter, a repeatable stand-in for slips of the pen.  A null text has no words,
    and a null ``doc_id`` counts as empty.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(
        F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{min_letters},}})"), F.lit(1))).alias("run"))
    lowered = runs.select("id", F.translate("run", _CAPITALS, _SMALL).alias("run"))
    hashed = lowered.select("run", F.crc32(F.concat("id", F.lit(":"), "run")).alias("h"))
    at = F.pmod("h", F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = hashed.select(F.when(F.col("h") % _SLIPS == 0, shorter).otherwise(F.col("run")).alias("word"))
    return (words.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_occurrences))


def _signatures(word: Column, letters: list[Column]) -> Column:
    """The signatures of a word as structs (key, role); ``letters`` are its sorted letters by part.

    Words of equal length share a signature of one part with the role ``=``; a word and one that is a letter
    longer share a signature of two parts, with the roles ``<`` and ``>``.
    """
    length = F.length(word)

    def halves(kept: int, role: str, shorter: Column) -> list[Column]:
        # the halves are those of the shorter word, so that both words cut alike
        left = F.floor(shorter / 2).cast("int")
        sides = [F.substring(word, F.lit(1), left), F.reverse(F.substring(F.reverse(word), F.lit(1), shorter - left))]
        return [F.struct(F.xxhash64(F.lit(kept), shorter, F.lit(side), half, *(F.struct(F.lit(i), letters[i]) for i in parts)).alias("key"),
                         F.lit(role).alias("role"))
                for side, half in enumerate(sides) for parts in combinations(range(len(letters)), kept)]

    return F.array(*halves(1, "=", length), *halves(2, "<", length), *halves(2, ">", length - 1))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` and ``n``.  Each pair comes once, as ``a``, ``n_a``, ``b``, ``n_b``.
    """
    ordered = F.array_join(F.array_sort(F.split("word", "")), "")
    parts = [F.regexp_replace(ordered, f"[^{part}]", "") for part in _PARTS] + [F.translate(ordered, "".join(_PARTS), "")]
    lettered = words.select("word", "n", *(p.alias(f"part{i}") for i, p in enumerate(parts)))
    signed = lettered.select("word", "n", F.inline(_signatures(F.col("word"), [F.col(f"part{i}") for i in range(len(parts))])))
    left = signed.filter("role != '>'").select("key", "role", F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = signed.filter("role != '<'").select("key", F.col("role").alias("other"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    roles = ((F.col("role") == "=") & (F.col("other") == "=") & (F.col("a") < F.col("b"))) | (
        (F.col("role") == "<") & (F.col("other") == ">"))
    met = left.join(right, "key").filter(roles & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "n_a", "b", "n_b").distinct()


def spelling_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """Each word with its usual form and the root that its forms lead to.

    ``words`` has distinct ``word`` and ``n``.  A word's ``form`` is its most frequent near
    word (of equally frequent ones the first in code-point order) if that is at least ``factor`` times as
    frequent, else null; ``form_n`` is its frequency and ``n_near`` the number of near words.  ``root``
    follows forms to the last one, and is the word itself if it has none.
    """
    words = saved(words)
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(
        pairs.select("b", "a", "n_a"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= factor * F.col("n")
    judged = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n")))
    return judged.join(_roots(judged.filter("form is not null").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last.  Each step doubles the distance; since a form is more
    frequent than its word by a factor, there are few."""
    roots, moved = forms.withColumnRenamed("form", "root"), 1
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots, figures = saved_with(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), moved=F.count_if("moved"))
        roots, moved = roots.drop("moved"), figures["moved"]
    return roots


def spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the longer words of ``documents``."""
    return spelling_variants(count_words(read_documents(spark, tables_dir)))
