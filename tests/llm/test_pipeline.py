import random

import corpus_pipeline
from tests.llm.rows import DOCUMENT, frame, words


def test_each_stage_acts_on_what_the_last_one_kept(spark, tmp_path):
    draw = random.Random(12)
    text = lambda n=80: " ".join(words(draw, n))
    item, line, copied = text(40), "A footer line that many pages share", text()
    rows = [(i, f"{text()}\n{line}", "xx", f"s{i % 3}", 1) for i in range(20)]
    rows += [(100, copied, "xx", "s0", 1), (101, copied, "xx", "s1", 1), (101, copied, "xx", "s1", 1), (102, "few words", "xx", "s1", 1)]
    rows += [(103, f"{text()} {item} {text()}", "xx", "s2", 1), (None, text(), None, None, None), (104, None, None, None, None)]
    frame(spark, rows, DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = docs.columns, {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/stage{n}")
        docs = spark.read.parquet(f"{tmp_path}/stage{n}")
        assert name == "packing" or docs.columns == columns
        seen[name] = docs.collect()
    ids = {name: sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) for name, rows in seen.items()}
    assert ids["quality_rules"] == [*range(20), 100, 101, 101, 103]
    assert sum(line in r["text"] for r in seen["line_dedup"]) == 1
    assert all(r["n_chars"] == len(r["text"]) for r in seen["line_dedup"])
    # The copies lost all lines to their first document: empty texts are near duplicates of each other.
    assert ids["simhash_dedup"] == [*range(20), 100, 101, 103]
    assert ids["decontamination"] == [*range(20), 100, 101]
    assert set(ids["packing"]) == {*range(20), 100, 101}


def test_run_returns_the_last_stage(spark, tmp_path):
    frame(spark, [], DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
