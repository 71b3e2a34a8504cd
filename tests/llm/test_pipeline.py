"""The whole pipeline: what each stage drops is gone, and clean documents stay."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_each_stage_takes_effect_on_what_the_last_one_kept(spark, tmp_path, monkeypatch):
    clean = {k: prose(k, 90, 400) for k in range(1, 7)}
    shared, passage = prose(50, 12, 400), prose(51, 15, 400)
    words = clean[1].split()
    rows = [
        *clean.items(),
        (7, "too short to keep"),
        (8, None),
        (9, f"{prose(9, 90, 400)}\n{shared}"),
        (10, f"{prose(10, 90, 400)}\n{shared}"),
        # The words of document 1 on other lines: no line equals another, the documents do.
        (11, "\n".join(" ".join(words[k:k + 10]) for k in range(0, 90, 10))),
        (12, f"{prose(12, 60, 400)} {passage} {prose(13, 60, 400)}"),
    ]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    after, stored = {}, corpus_pipeline.stored

    def kept(df, name):
        result = stored(df, name)
        after[name] = [(r.doc_id, r.text) for r in result.select("doc_id", "text").orderBy("doc_id").collect()]
        return result

    monkeypatch.setattr(corpus_pipeline, "stored", kept)
    mix = corpus_pipeline.run(spark, str(tmp_path))

    def ids(name):
        return [i for i, _ in after[name]]

    assert list(after) == [name for name, _ in corpus_pipeline.STAGES]
    assert ids("quality_rules") == [1, 2, 3, 4, 5, 6, 9, 10, 11, 12]
    lines = dict(after["line_dedup"])
    assert list(lines) == ids("quality_rules")
    assert shared in lines[9] and shared not in lines[10] and prose(10, 90, 400) in lines[10]
    assert ids("near_dedup") == [1, 2, 3, 4, 5, 6, 9, 10, 12]
    assert ids("benchmark_decontamination") == [1, 2, 3, 4, 5, 6, 9, 10]
    assert mix.columns == [*docs.columns, "copy"]
    assert after["source_mix"] and set(after["source_mix"]) <= set(after["benchmark_decontamination"])
