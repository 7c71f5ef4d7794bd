"""The whole preparation of a small corpus, with what each step must drop and keep. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from cardledger.session import table_path, write_table
from tests.llm.test_cleaning import labelled, prose

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_step_drops_what_it_is_for(spark, scratch, monkeypatch):
    learned, labels = labelled(spark, ("vileword", "hatefulword"), "toxic")
    rows = [(r.doc_id, r.text, r.doc_id % 2) for r in learned.collect()]
    rude = {r.doc_id for r in labels.where("toxic = 1").collect()}
    first = max(r[0] for r in rows) + 1
    item, original = " ".join(prose(9001, 60)), prose(9002, 200)
    near = [*original[:100], "changed", *original[101:]]
    rows += [(first, " ".join(original), 0), (first + 1, " ".join(near), 1), (first + 2, " ".join(original), 1),
             (first + 3, " ".join([*prose(9003, 80), item, *prose(9004, 80)]), 0),
             (first + 4, None, 0), (first + 5, "", 1), (None, "A text without a number.", 0)]
    docs = spark.createDataFrame([(i, x, "en", f"source {s}", len(x or "")) for i, x, s in rows], COLUMNS)
    write_table(docs, table_path(scratch, "documents"))
    write_table(labels, table_path(scratch, "labels"))
    write_table(spark.createDataFrame([(1, item)], "item_id bigint, text string"), table_path(scratch, "benchmark"))

    kept = {}

    def watched(name, step):
        def run(spark, docs, folder):
            kept[f"before {name}"] = Counter(r.doc_id for r in docs.select("doc_id").collect())
            if name != "token_files":
                assert step(spark, docs.limit(0), folder).columns == docs.columns
            return step(spark, docs, folder)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    written = Counter(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect())

    whole = Counter(r[0] for r in rows)
    assert kept["before toxicity"] == whole
    clean = kept["before near_duplicates"]
    assert set(whole) - set(clean) == rude
    single = kept["before decontamination"]
    assert set(clean) - set(single) == {first + 1, first + 2}
    unseen = kept["before mixing"]
    assert set(single) - set(unseen) == {first + 3}
    assert set(kept["before token_files"]) <= set(unseen) and None in written
    assert written == kept["before token_files"]
