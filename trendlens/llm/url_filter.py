"""Filtering of web pages by URL: pattern rules looked up by a literal word they need."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.frames import packed, saved, unpacked


@dataclass(frozen=True)
class UrlRule:
    """A rule for URLs: ``name`` says what it fits, ``pattern`` is a regular expression
    sought in host and path, and ``words`` are runs of ASCII letters and digits of which
    every fitting URL has each as a whole word.  Of the fitting rules the one of the
    highest ``rank`` wins; at equal rank, ``block`` before ``allow``, then by name."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int
    explicit: bool = True


def address_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host, its subdomains and the paths that begin with ``path``.
    Longer addresses outrank shorter ones."""
    words = re.findall(r"[0-9A-Za-z]+", host)
    # the last word of a path prefix may go on in the URL, so it is no whole word
    words += re.findall(r"[0-9A-Za-z]+(?=[^0-9A-Za-z])", path)
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?\Q{host}{path}\E", tuple(words), 1000 + len(host + path))


def word_rule(word: str) -> UrlRule:
    """Block URLs that have ``word`` between other characters than letters and digits."""
    return UrlRule(word, "block", rf"(?i)(?<![0-9a-z]){word}(?![0-9a-z])", (word,), len(word), explicit=False)


# Words that mark gambling, adult and piracy sites or pages without prose of their own.
UNWANTED_WORDS = ("adult", "casino", "escort", "hentai", "jackpot", "keygen", "login", "nude", "poker", "porn",
                  "roulette", "sex", "signup", "slots", "torrent", "viagra", "warez", "webcam", "xxx")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def _words(address: Column) -> Column:
    """The distinct words of an address in lower case, and an empty one for rules without words."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(address), "[^0-9a-z]+")))


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow") -> DataFrame:
    """Give every page the verdict of the strongest rule that fits its ``url``.

    Each rule is indexed under that of its words which the fewest URLs contain.
    The words of a URL fetch its candidate rules, and only those run their
    regular expressions.  New columns, which replace any of the same name:
    ``host``, ``path``, ``rule`` (the name of an explicit rule that decided, else
    null) and ``verdict`` (``default`` where no rule fits).  A null URL, or one
    without ``://``, has an empty host and path.  Equal URLs are judged once.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, [w.lower() for w in r.words] or [""], r.rank, r.explicit) for r in rules],
        "name string, verdict string, pattern string, words array<string>, rank int, explicit boolean")
    host, path = split_url(F.col("url"))
    addresses = pages.select(F.concat(host, path).alias("address")).distinct()
    by_word = addresses.select("address", F.explode(_words(F.col("address"))).alias("word"))

    rule_words = table.select("name", "verdict", F.explode("words").alias("word"))
    counts = by_word.join(rule_words.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    rarest = rule_words.join(counts, "word", "left").groupBy("name", "verdict").agg(
        F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), -F.length("word"), "word")).alias("word"))
    index = saved(table.drop("words").join(rarest, ["name", "verdict"]))

    fitting = by_word.join(index, "word").filter(F.expr("address rlike pattern"))
    strongest = fitting.groupBy("address").agg(F.max_by(
        F.struct("name", "verdict", "explicit"), F.struct("rank", "verdict", "name")).alias("best"))
    row_host, row_path = split_url(F.col("row.url"))
    judged = packed(pages).join(strongest, F.concat(row_host, row_path) == F.col("address"), "left")
    return unpacked(judged, pages.columns, host=row_host, path=row_path,
                    rule=F.when(F.col("best.explicit"), F.col("best.name")),
                    verdict=F.coalesce(F.col("best.verdict"), F.lit(default)))


# Parts of the example domains that the page report lets in or keeps out.
EXAMPLE_RULES = (address_rule("allow", "org", "/"), address_rule("block", "example.org", "/es/"),
                 address_rule("block", "example.org", "/en/1"), address_rule("allow", "com", "/fr/"),
                 address_rule("block", "com", "/de/"))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every row of ``pages``."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    rules = [*EXAMPLE_RULES, *map(word_rule, UNWANTED_WORDS)]
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
