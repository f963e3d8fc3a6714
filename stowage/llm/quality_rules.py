"""Quality rules judged per host.

A document is measured by plain rules (too few words, repeated word windows,
symbols, repeated lines, odd word lengths). A single failure says little
about a page, but a host most of whose documents fail is not worth reading:
failures are counted per host, each rate is shrunk towards the corpus-wide
rate by a beta prior fitted to all hosts, and documents of hosts whose shrunk
rate is too high go with those that fail the basic rules themselves.

Everything runs as DataFrame expressions. A host may hold any share of the
documents: its counts are summed in each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import SPACES, free_name, let, saved
from stowage.operators.selection import bounded_broadcast
from stowage.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PCT = 20
# A host is rejected when one of its shrunk failure rates is above this.
MAX_HOST_RATE = 0.5
# Bounds on the weight of the prior, in documents.
PRIOR_WEIGHT = (2.0, 1000.0)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Failures counted per host: name and condition on the measures.
HOST_RULES = {
    "short": f"n_words < {MIN_WORDS}",
    "repeats": f"100 * n_repeat_words > {MAX_REPEATED_PCT} * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "n_words > 0 AND (word_chars < 3 * n_words OR word_chars > 10 * n_words)",
}


def _repeated_words(words: Column) -> Column:
    """Words inside windows of :data:`WINDOW` words that occur twice or more in the text.

    Windows are compared by a 64-bit hash of their words' hashes. Only texts
    that do repeat a window pay for placing the repeats.
    """

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            placed,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            p,
                            lambda x, j: F.struct(
                                x["i"].alias("i"),
                                (
                                    F.coalesce(F.get(p, j - 1)["h"] == x["h"], F.lit(False))
                                    | F.coalesce(F.get(p, j + 1)["h"] == x["h"], F.lit(False))
                                ).alias("again"),
                            ),
                        ),
                        lambda x: x["again"],
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda at, j: F.coalesce(F.least(F.get(s, j + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def count(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))),
        )
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_measures(text: Column) -> Column:
    """A struct of :data:`MEASURES`, ``n_lines`` (lines that hold a word) and ``base_failed``.

    NULL and empty texts have no words: all counts are 0 and ``base_failed`` is true.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")

    def measured(w: Column) -> Column:
        counts = F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"), F.size(x).cast("long").alias("all"))).alias("lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )
        return let(
            counts,
            lambda c: F.struct(
                c["n_words"].alias("n_words"),
                c["word_chars"].alias("word_chars"),
                c["n_symbols"].alias("n_symbols"),
                c["lines"]["dup"].alias("n_dup_lines"),
                c["n_repeat_words"].alias("n_repeat_words"),
                c["lines"]["all"].alias("n_lines"),
                ((c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PCT * c["n_words"])).alias("base_failed"),
            ),
        )

    return let(words, measured)


def host_failure_rates(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: ``host``, ``n_docs`` and, per rule of :data:`HOST_RULES`, its shrunk failure rate.

    ``measured`` has the columns of :func:`text_measures`. Each rule's prior is
    a beta distribution fitted to all hosts by moments: its mean is the overall
    failure rate, its weight grows as hosts differ less than chance alone would
    make them. Hosts with few documents so keep close to the overall rate.
    Documents without a host are not counted.
    """
    hosts = saved(
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n_docs"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items())),
        "host-failures",
    )
    # One row of sums, whatever the number of hosts.
    sums = hosts.agg(
        F.sum("n_docs").alias("docs"),
        F.count(F.lit(1)).alias("hosts"),
        *(F.sum(name).alias(name) for name in HOST_RULES),
        *(F.sum(F.col(name) * F.col(name) / F.col("n_docs")).alias(f"{name}_sq") for name in HOST_RULES),
    ).first()
    rates = []
    for name in HOST_RULES:
        mean, weight = _beta_prior(sums["docs"] or 0, sums["hosts"], sums[name] or 0, sums[f"{name}_sq"] or 0.0)
        rates.append(((F.col(name) + mean * weight) / (F.col("n_docs") + weight)).alias(name))
    return hosts.select("host", "n_docs", *rates)


def _beta_prior(docs: int, hosts: int, failures: int, squares: float) -> tuple[float, float]:
    """Mean and weight (in documents) of the beta prior of one rule."""
    if not docs:
        return 0.0, PRIOR_WEIGHT[0]
    mean = failures / docs
    chance = mean * (1 - mean)
    spread = squares / docs - mean * mean  # between hosts, weighted by their documents
    beyond = spread - chance * hosts / docs  # less what sampling alone makes
    weight = (chance - spread) / beyond if beyond > 0 else PRIOR_WEIGHT[1]
    return mean, min(max(weight, PRIOR_WEIGHT[0]), PRIOR_WEIGHT[1])


def rejected_hosts(measured: DataFrame, host: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Hosts (column ``host``) with a shrunk failure rate above ``max_rate`` for any rule."""
    rates = host_failure_rates(measured, host)
    return rates.where(F.greatest(*(F.col(name) for name in HOST_RULES)) > max_rate).select("host")


def _with_verdict(measured: DataFrame, host: str, rejected: DataFrame, kept: str, failed: Column) -> DataFrame:
    """Add the boolean ``kept``: the basic rules hold and the host is not rejected."""
    rejected, _ = bounded_broadcast(rejected)
    mark, key = free_name(measured, "host_rejected"), free_name(measured, "rejected_host")
    joined = measured.join(
        rejected.select(F.col("host").alias(key), F.lit(True).alias(mark)), F.col(host) == F.col(key), "left"
    )
    return joined.withColumn(kept, ~failed & F.col(mark).isNull()).drop(key, mark)


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per row of ``docs``: its id, :data:`MEASURES`, ``base_failed`` and ``kept``.

    Repeated rows and NULL ids are judged like any other row; a NULL host is
    never rejected; other columns of ``docs`` are ignored.
    """
    measured = saved(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), text_measures(F.col(text)).alias("m")).select(
            "doc_id", "host", "m.*"
        ),
        "document-measures",
    )
    judged = _with_verdict(measured, "host", rejected_hosts(measured, "host"), "kept", F.col("base_failed"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Texts are measured twice, once for the hosts' rates and once to filter, so
    that no text is written or shuffled on the way.
    """
    hosts = rejected_hosts(docs.select(F.col(host).alias("host"), text_measures(F.col(text)).alias("m")).select("host", "m.*"), "host")
    measures, kept = free_name(docs, "measures"), free_name(docs, "kept")
    judged = _with_verdict(docs.withColumn(measures, text_measures(F.col(text))), host, hosts, kept, F.col(measures)["base_failed"])
    return judged.where(F.col(kept)).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``, with ``source`` as its host."""
    return score_documents(read_table(spark, tables_dir, "documents"))
