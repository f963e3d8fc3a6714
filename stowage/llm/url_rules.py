"""Allowing and blocking URLs by patterns, without trying every pattern on every URL.

Each pattern is filed under one word that every URL it fits must hold: of all
such words, the one that is rarest in the URLs at hand. The words of a URL
fetch the patterns filed under them, and only those run as regular
expressions. So the cost follows the patterns that nearly fit, not the length
of the list.

A pattern is plain text but for these marks:

* ``||`` at its start: the start of the host or of a parent domain of it,
* ``*``: anything,
* ``^``: a character that is neither an ASCII letter nor a digit, or an end of the address.

Patterns are held against host, path and query. ``||example.com/en/`` fits the
English pages of example.com and of all its subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import ascii_lower, saved
from stowage.operators.selection import bounded_broadcast
from stowage.sources.tables import read_table

# Sections of hosts, with their verdicts. Of those that fit a URL, the longest decides.
SECTIONS = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Words of hosts and paths that sell, cheat or track; they decide where no section does.
BLOCKED_WORDS = [
    "adult", "ads", "adserver", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery",
    "payday", "pills", "poker", "porn", "slots", "spam", "tracker", "viagra", "warez", "xxx",
]

_ADDRESS = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_WORD = "[A-Za-z0-9]+"
# A whole word of any URL that fits: neither the pattern's ends nor a * may lengthen it.
_WHOLE_WORD = r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _ADDRESS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def regex_of(pattern: Column) -> Column:
    """The regular expression that a pattern stands for."""
    quoted = F.regexp_replace(pattern, r"([\x21-\x29\x2B-\x2F\x3A-\x40\x5B-\x5D\x5F\x60\x7B-\x7E])", r"\\$1")
    marked = F.replace(F.replace(quoted, F.lit("*"), F.lit(".*")), F.lit("^"), F.lit("(?:[^A-Za-z0-9]|^|$)"))
    return F.concat(F.lit("(?s)"), F.regexp_replace(marked, r"^\\\|\\\|", r"^(?:[^/?]*\\.)?"))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """``rules`` with ``regex`` and ``word``: the rarest word in ``urls`` that the pattern demands.

    A pattern that demands no whole word gets an empty one, and every URL fetches it.
    """
    demands = saved(
        rules.select("pattern", F.explode(F.array_distinct(F.regexp_extract_all("pattern", F.lit(_WHOLE_WORD), F.lit(0)))).alias("word")),
        "rule-words",
    )
    wanted, _ = bounded_broadcast(demands.select("word").distinct())
    uses = _words(urls).join(wanted, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    rarest = (
        demands.join(uses, "word", "left")
        .groupBy("pattern")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word"))["word"].alias("word"))
    )
    return rules.join(rarest, "pattern", "left").select(
        *rules.columns, regex_of(F.col("pattern")).alias("regex"), F.coalesce("word", F.lit("")).alias("word")
    )


def _words(urls: DataFrame) -> DataFrame:
    """``url``, ``address`` and, in a row each, the different ``word``s of the address and an empty one."""
    query = F.coalesce(F.regexp_extract("url", _ADDRESS, 3), F.lit(""))
    addresses = urls.select("url", F.concat(host_of(F.col("url")), path_of(F.col("url")), query).alias("address"))
    found = F.array_union(F.regexp_extract_all("address", F.lit(_WORD), F.lit(0)), F.array(F.lit("")))
    return addresses.select("url", "address", F.explode(found).alias("word"))


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per different ``url`` of ``urls``: the ``pattern`` that decides, its ``priority`` and ``verdict``.

    ``rules`` has ``pattern``, ``verdict`` and ``priority`` (a number). Of the
    patterns that fit, the one of the highest priority decides, then the
    longest, then the last in alphabetical order. URLs that none fits have
    NULLs. So has the NULL URL, unless a pattern fits an empty address.
    Further columns are ignored. No URLs give no rows; without rules, none is decided.
    """
    rules = rules.select("pattern", "verdict", "priority").where("pattern IS NOT NULL").distinct()
    index, _ = bounded_broadcast(saved(index_rules(rules, urls), "rule-index").withColumnRenamed("word", "filed"))
    tried = _words(urls).join(index, (F.col("word") == F.col("filed")) & F.rlike("address", F.col("regex")), "left")
    rank = F.when(F.col("pattern").isNotNull(), F.struct("priority", F.length("pattern"), "pattern"))
    return tried.groupBy("url").agg(F.max_by(F.struct("pattern", "priority", "verdict"), rank).alias("rule")).select("url", "rule.*")


def rule_table(spark: SparkSession, rules: list[tuple[str, str, int]]) -> DataFrame:
    """Rules given as ``(pattern, verdict, priority)``."""
    fields = ["pattern", "verdict", "priority"]
    rows = F.array(*(F.struct(*(F.lit(v).alias(f) for f, v in zip(fields, rule, strict=True))) for rule in rules))
    return spark.range(1).select(F.inline(rows))


def judge_pages(pages: DataFrame, sections: dict[str, str], blocked_words: list[str]) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    ``rule`` is the section that decides, if one fits. Elsewhere ``verdict`` is
    block if a blocked word stands in the address, else allow. ``pattern`` is
    what decided in either case. Pages without a URL are allowed; repeated rows
    give repeated results.
    """
    rules = [(f"||{section}", verdict, 1) for section, verdict in sections.items()]
    rules += [(f"^{word}^", "block", 0) for word in blocked_words]
    pages = pages.select("page_id", "url")
    verdicts = judge_urls(pages, rule_table(pages.sparkSession, rules))
    return pages.join(verdicts, "url", "left").select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.when(F.col("priority") == 1, F.expr("substring(pattern, 3)")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        "pattern",
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every row of ``pages``."""
    return judge_pages(read_table(spark, tables_dir, "pages"), SECTIONS, BLOCKED_WORDS)
