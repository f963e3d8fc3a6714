import re
from collections import Counter

from stowage.llm.quality_rules import _beta_prior, host_failure_rates, keep_good_documents, score_documents, text_measures
from tests.llm.rows import documents, frame, ordered

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures_and_basic_rules_equal_a_plain_count(spark):
    rows = documents() + [(900, "### a|b $5 <p> 100% &", "xx", "s1", 0), (901, "x y\nx y\n x y\n\n\nx y", "xx", "s1", 0)]
    expected = []
    for doc_id, text, *_ in rows:
        m = measures(text)
        failed = m[0] < 10 or 100 * m[4] > 20 * m[0]
        expected.append((doc_id, *m, failed, not failed))
    assert ordered(score_documents(frame(spark, rows)).collect()) == ordered(expected)


def test_a_bad_host_loses_all_documents_and_others_none(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good + str(i), "xx", "fine", 0) for i in range(60)]
    rows += [(100 + i, "too short", "xx", "spam", 0) for i in range(40)] + [(200, good, "xx", "spam", 0)]
    rows += [(300, "short", "xx", "new", 0), (301, good, "xx", "new", 0), (302, good, "xx", None, 0)]
    kept = {r["doc_id"] for r in keep_good_documents(frame(spark, rows)).collect()}
    # One failure of two says little about the new host; the failing spam host takes its one good text along.
    assert kept == {*range(60), 301, 302}


def test_rates_shrink_towards_the_mean(spark):
    rows = [(i, "one two", "xx", "a", 0) for i in range(2)] + [(10 + i, "w " * 5 + "v " * 9, "xx", "b", 0) for i in range(98)]
    docs = frame(spark, rows)
    measured = docs.select("source", text_measures(docs["text"]).alias("m")).select("source", "m.*")
    rates = {r["host"]: r["short"] for r in host_failure_rates(measured, "source").collect()}
    assert 0.02 < rates["a"] < 1 and 0 <= rates["b"] < 0.02


def test_prior_of_equal_and_of_unlike_hosts():
    assert _beta_prior(0, 0, 0, 0.0)[0] == 0.0
    assert _beta_prior(1000, 10, 100, 10.0)[1] > _beta_prior(1000, 10, 100, 90.0)[1]


def test_empty_table_and_clashing_columns(spark):
    docs = frame(spark, documents()).withColumnsRenamed({"lang": "n_words", "n_chars": "kept"})
    assert keep_good_documents(docs).columns == docs.columns
    assert score_documents(docs).columns[-1] == "kept"
    assert score_documents(docs.limit(0)).count() == 0
    assert keep_good_documents(docs.limit(0)).count() == 0
