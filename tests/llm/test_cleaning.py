"""Duplicates, benchmark passages, toxicity and quality on small texts, odd rows included."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardledger.llm import decontamination, near_duplicates, quality, similar_lines, toxicity
from cardledger.llm.components import connected_components
from cardledger.llm.edits import banded_edit_distance
from cardledger.llm.text import WordHashes, shingle_hashes
from cardledger.session import Stages

SCHEMA = "doc_id bigint, text string, source string, size int, words string, id int"


def plain_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def prose(seed: int, n: int) -> list[str]:
    """Invented words, made up for the tests."""
    pick = random.Random(seed)
    return ["".join(pick.choice(("ba", "do", "ki", "lu", "me", "ro", "si", "tu")) for _ in range(pick.randint(1, 4)))
            for _ in range(n)]


def table(spark, texts):
    """Documents with columns whose names clash with those that the operators use."""
    return spark.createDataFrame([(k, t, "a", k, "x", None) for k, t in texts], SCHEMA)


def test_banded_edit_distance_equals_the_full_table():
    pick = random.Random(4)
    for _ in range(3000):
        a, b = ("".join(pick.choices("abc", k=pick.randrange(12))) for _ in "ab")
        limit, true = pick.randrange(8), plain_edit_distance(a, b)
        assert banded_edit_distance(a, b, limit) == (true if true <= limit else None)


def test_components_of_chains_stars_and_repeated_edges(spark):
    chain = [(k, k + 1) for k in range(20)]
    star = [(100, 100 + k) for k in range(1, 9)]
    edges = spark.createDataFrame(chain + star + star + [(7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges, Stages(spark, "test")).collect()}
    assert found == {k: 0 for k in range(21)} | {100 + k: 100 for k in range(9)}
    assert connected_components(edges.limit(0), Stages(spark, "test")).count() == 0


def test_near_copies_form_one_group_and_odd_rows_stay(spark, scratch):
    base = prose(1, 300)
    near = [w if k % 40 else "changed" for k, w in enumerate(base)]
    other = prose(2, 300)
    texts = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper() + "!"), (4, " ".join(other)),
             (5, None), (6, None), (7, ""), (8, ""), (9, "one"), (None, "one"), (4, " ".join(other)),
             (10, " ".join(other[150:] + base[:100]))]
    docs = table(spark, texts)
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs, Stages(spark, "test")).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}
    kept = near_duplicates.keep_one_of_each_group(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10]
    assert near_duplicates.near_duplicate_groups(docs.limit(0), Stages(spark, "test")).count() == 0


def test_variants_that_only_resemble_their_original_join_it(spark):
    pick, original = random.Random(11), prose(12, 400)
    texts = [(20, " ".join(original))]
    for k in [*range(20), *range(21, 41)]:
        at = pick.randrange(400)
        texts.append((k, " ".join(original[:at] + prose(1000 + k, 85) + original[at:])))
    found = near_duplicates.near_duplicate_groups(table(spark, texts), Stages(spark, "test"))
    assert {r.group_id for r in found.collect()} == {0}


def test_all_members_of_a_bucket_are_compared(spark):
    """Texts in a chain, each similar to the next only, and others that resemble none; blocks of 3 members."""
    words = [[f"w{k}" for k in range(8 * n, 8 * n + 100)] for n in range(12)]
    words += [[f"x{n}-{k}" for k in range(100)] for n in range(8)]
    ids = random.Random(3).sample(range(100), 20)
    codes = {w: k for k, w in enumerate(sorted({w for x in words for w in x}))}
    rows = [(i, np.array([codes[w] for w in x], dtype=np.uint32).tobytes()) for i, x in zip(ids, words)]
    buckets = spark.createDataFrame([(5, i, 20) for i in ids], "key bigint, id bigint, reach bigint")
    found = near_duplicates.bucket_components(buckets, spark.createDataFrame(rows, "id bigint, codes binary"),
                                              Stages(spark, "test"), block=3)
    groups = {r.node: r.component for r in found.collect()}
    assert groups == {i: min(ids[:12]) for i in ids[:12]}


def test_a_large_bucket_is_compared_like_a_small_one(spark):
    """Every fifth word of the last text differs from the first one's, so that no longer passage is left in common."""
    pick = random.Random(8)
    texts = [[pick.randrange(1 << 32) for _ in range(100)] for _ in range(200)]
    texts.append([w if k % 5 else w ^ 1 for k, w in enumerate(texts[0])])
    codes = spark.createDataFrame([(i, np.array(x, dtype=np.uint32).tobytes()) for i, x in enumerate(texts)], "id bigint, codes binary")
    for members in ([0, 7, 200], range(201)):
        buckets = spark.createDataFrame([(5, i, 1 + (i == 7)) for i in members], "key bigint, id bigint, reach bigint")
        found = near_duplicates.bucket_components(buckets, codes, Stages(spark, "test")).collect()
        assert {r.node: r.component for r in found} == {0: 0, 200: 0}


def test_near_copies_take_few_alignments_each(monkeypatch):
    """Each text has its own changes to every tenth word or so, and about half of the pairs are just similar enough."""
    pick, aligned, alike = random.Random(9), [], near_duplicates._alike
    original = [pick.randrange(1 << 32) for _ in range(300)]
    texts = [np.array([w if pick.random() > 0.1 else pick.randrange(1 << 32) for w in original], dtype=np.uint32)
             for _ in range(200)]
    monkeypatch.setattr(near_duplicates, "_alike", lambda a, b: aligned.append(1) or alike(a, b))
    ids = list(range(200))
    links = near_duplicates._links_between_parts(pa.table({
        "id": ids, "part": ids, "codes": [x.tobytes() for x in texts], "key": [5] * 200, "keys": [[5]] * 200,
        **{x: [0] * 200 for x in ("own", "i", "j")}}))
    connected = {0}
    for _ in ids:
        connected |= {x for a, b in zip(*links.to_pydict().values()) for x in (a, b) if {a, b} & connected}
    apart = [k for k in ids if k not in connected]
    assert not any(alike(texts[a], texts[b]) for a in apart for b in connected)
    assert len(connected) > 150 and len(links) < 200 and len(aligned) < 1000  # all pairs would be 19,900


def test_near_copies_are_found_among_many_texts_with_the_same_passage(spark):
    """600 unlike texts hold the same long passage; 80 of them have a near copy that differs outside of it."""
    pick, passage = random.Random(21), prose(50, 160)
    own = [prose(2000 + k, 100) for k in range(600)]
    texts = [(k, " ".join(w[:50] + passage + w[50:])) for k, w in enumerate(own)]
    for k in range(80):
        changed = [w if pick.random() > 0.08 else "changed" for w in own[k]]
        texts.append((1000 + k, " ".join(changed[:50] + passage + changed[50:])))
    compared = []

    class Counted(Stages):
        def __call__(self, df, name):
            written = super().__call__(df, name)
            if name == "candidates":
                compared.append(written.count())
            return written

    found = near_duplicates.near_duplicate_groups(table(spark, texts), Counted(spark, "test")).collect()
    groups = {r.doc_id: r.group_id for r in found}
    assert sum(groups[1000 + k] == k for k in range(80)) >= 76
    assert all(groups[k] == k for k in range(600))
    assert max(compared) < 8 * len(texts)  # all pairs would be 230,000


def test_long_texts_are_compared_within_the_band():
    pick = random.Random(4)
    long = [pick.randrange(50) for _ in range(300_000)]
    other = long[:1000] + [99] + long[1000:200_000] + long[200_001:]
    assert banded_edit_distance(long, other, 2) == 2
    assert banded_edit_distance(long, other[1:], 2) is None


def test_a_repeated_sentence_leaves_most_sketch_keys():
    text = prose(13, 300)
    one, two = (near_duplicates.order_min_hashes(shingle_hashes(WordHashes().of(x), near_duplicates.SHINGLE_WORDS))
                for x in (text, text + text[100:112]))
    assert (one == two).sum() > near_duplicates.SLOTS / 2


def test_similar_lines_equal_brute_force(spark):
    pick = random.Random(7)
    lines = []
    for length in [*range(30, 35)] * 5 + [*range(1, 30)]:
        base = pick.choices("abc", k=length)
        for _ in range(5):
            line = list(base)
            for _ in range(pick.randrange(4)):
                line[pick.randrange(len(line))] = pick.choice(["", "a", "bc"])
            lines.append("".join(line))
    docs = table(spark, [(k, x) for k, x in enumerate(lines)] + [(900, None), (901, ""), (902, "a short line\n\ta short linE \r\n\nshort\nshorT")])
    found = {r.doc_id: r for r in similar_lines.similar_lines(docs, Stages(spark, "test")).where("doc_id < 900").collect()}
    different = set(lines) - {""}
    assert {lines[k] for k in found} == different
    for doc_id, row in found.items():
        line = lines[doc_id]
        want = sum(x != line and plain_edit_distance(x, line) <= min(2, min(len(x), len(line)) // 10) for x in different)
        assert row.links == want, line
        assert row.copies == lines.count(line)
    short = similar_lines.similar_lines(docs, Stages(spark, "test")).where("doc_id = 902").collect()
    assert sorted(r.links for r in short) == [0, 0, 1, 1]
    assert similar_lines.similar_lines(docs.limit(0), Stages(spark, "test")).count() == 0


def test_every_document_has_its_lines_and_short_lines_are_joined(spark):
    docs = table(spark, [(1, "Menu.\nHome page\n Menu."), (2, "Menu\nHome, page\f"), (3, "\tMenu.\r\nMend."), (4, "--\n---\n\n"),
                         (5, None)])
    found = similar_lines.similar_lines(docs, Stages(spark, "test")).collect()
    assert sorted((r.doc_id, r.copies, r.links) for r in found) == [
        (1, 1, 1), (1, 3, 1), (2, 1, 1), (2, 1, 1), (3, 1, 0), (3, 3, 1), (4, 1, 0), (4, 1, 0)]
    classes = [{r.class_id for r in found if r.doc_id == k} for k in (1, 2, 3)]
    assert classes[0] == classes[1] and len(classes[0]) == 2 and len(classes[0] & classes[2]) == 1


def test_tiling_finds_reordered_and_split_passages(spark):
    item = prose(3, 40)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (None, " ".join(item))],
                                      "item_id bigint, text string")
    filler = prose(4, 100)
    texts = [(1, " ".join(filler + item + filler)), (2, " ".join(item[20:] + filler + item[:20])),
             (3, " ".join(filler + item[:20])), (4, None), (5, ""), (6, "too short"), (7, " ".join(item).upper())]
    found = decontamination.contaminated(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.coverage, r.tiles) for r in found} == {(1, 1, 1.0, 1), (2, 1, 1.0, 2), (7, 1, 1.0, 1)}
    assert decontamination.contaminated(table(spark, texts), benchmark.limit(0)).count() == 0


def test_tiles_are_longest_first_and_never_overlap():
    document, item = list("abcdefgxabcde"), list("abcdeyabcdefg")
    seeds = [(i, j) for i in range(11) for j in range(11) if document[i:i + 3] == item[j:j + 3]]
    assert decontamination.greedy_tiles(seeds, 3) == [(0, 6, 7), (8, 0, 5)]


def test_benchmark_in_blocks_gives_the_same_matches(spark):
    items = [(k, " ".join(prose(k, 30))) for k in range(6)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    blocks = list(decontamination.benchmark_blocks(benchmark, block_words=50))
    assert len(blocks) == 3
    for k, text in items:
        assert [m["item_id"] for block in blocks for m in block.matches(text, 0.8)] == [k]


def best_segments(scores):
    """Maximal segments by their definition: take the best segment, then look left and right of it."""
    spans = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, _, a, b = max(spans, default=(0, 0, 0, 0, 0))
    if total <= 0:
        return []
    return best_segments(scores[:a]) + [(a, b, total)] + [(x + b, y + b, s) for x, y, s in best_segments(scores[b:])]


def test_maximal_segments_equal_their_definition():
    pick = random.Random(2)
    for _ in range(500):
        scores = [pick.choice((-5, -3, -1, 2, 4, 7)) + pick.random() / 100 for _ in range(pick.randrange(12))]
        found = toxicity.maximal_segments([(k, k + 1, s) for k, s in enumerate(scores)])
        want = best_segments(scores)
        assert [x[:2] for x in found] == [x[:2] for x in want]
        assert [x[2] for x in found] == pytest.approx([x[2] for x in want])


def test_segments_of_a_very_long_text():
    """Each run lowers the sum a little more, so that every segment stays open until the end."""
    runs = [(k, k + 1, 1.0 if k % 2 else -1.5) for k in range(400_000)]
    assert len(toxicity.maximal_segments(runs)) == 200_000
    runs = [(k, k + 1, 1.5 if k % 2 else -1.0) for k in range(400_000)]
    assert [x[:2] for x in toxicity.maximal_segments(runs)] == [(1, 400_000)]


def labelled(spark, bad_words, column):
    """Half of the documents hold made-up bad words at random places."""
    pick, rows, labels = random.Random(5), [], []
    for k in range(400):
        text = prose(100 + k, 60)
        if k % 2:
            for _ in range(4):
                text.insert(pick.randrange(len(text)), pick.choice(bad_words))
        rows.append((k, " ".join(text)))
        labels.append((k, k % 2))
    return table(spark, rows), spark.createDataFrame(labels, f"doc_id bigint, {column} int")


def test_toxicity_on_unseen_texts(spark):
    docs, labels = labelled(spark, ["vilework", "vileness", "vilest", "grubling"], "toxic")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 300"), Stages(spark, "test"))
    score = toxicity.toxicity(model, F.col("text"))
    wrong = docs.where("doc_id >= 300").where((score >= 0.5) != (F.col("doc_id") % 2 == 1)).count()
    assert wrong == 0
    odd = table(spark, [(1, None), (2, ""), (3, "vileful vilely vilework ba do ki"), (4, "ba do " * 50_000)])
    found = {r.doc_id: (r.score, r.passages) for r in odd.select(
        "doc_id", score.alias("score"), toxicity.toxic_passages(model, F.col("text")).alias("passages")).collect()}
    assert found[3][0] > 0.7 > 0.3 > max(found[k][0] for k in (1, 2, 4))
    assert [(p.first_word, p.end_word) for p in found[3][1]] == [(0, 3)] and found[1][1] == []


def test_toxicity_without_labels_calls_nothing_toxic(spark):
    docs, labels = labelled(spark, ["grubling"], "toxic")
    model = toxicity.fit_toxicity(docs, labels.limit(0), Stages(spark, "test"))
    assert docs.select(F.max(toxicity.toxicity(model, F.col("text")))).first()[0] < 1e-6


def test_quality_on_unseen_texts(spark):
    rows = []
    for k in range(240):
        lines = [" ".join(prose(10 * k + j, 12)) + "." for j in range(5)]
        if k % 2:  # lines of made-up junk, with an ordinary line before them
            lines[1:] = [" | ".join(prose(10 * k + j, 12)) for j in range(4)]
        rows.append((k, "\n".join(lines)))
    docs = table(spark, rows)
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(240)], "doc_id bigint, quality int")
    model = quality.fit_quality(docs, labels.where("doc_id < 160"), Stages(spark, "test"))
    score = quality.quality(model, F.col("text"))
    assert docs.where("doc_id >= 160").where((score >= 0.5) != (F.col("doc_id") % 2 == 0)).count() == 0
    odd = table(spark, [(1, None), (2, ""), (3, "\n \n"), (4, "a" * 300_000), (5, "x\n" * 20_000)])
    assert all(0 <= r.s <= 1 for r in odd.select(score.alias("s")).collect())
    assert model.score(None) == model.score("") == model.score("\n \n")
    neutral = quality.fit_quality(docs, labels.limit(0), Stages(spark, "test"))
    assert neutral.score("anything") == 0.5
