"""Archives, token files, neighbours, mixing and host reputation on small tables, odd rows included."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardledger.llm import mixing, neighbours, reputation, token_files, warc
from cardledger.session import Stages


def test_archive_round_trip_and_damage():
    pages = [f"<p>{k} {'word ' * k}</p>".encode() for k in range(40)] + [b"", os.urandom(3 << 20)]
    records = [warc.record_bytes(f"urn:page:{k}", "http://a/\r\nx: y", p, warc.sha1_base32(p)) for k, p in enumerate(pages)]
    for count in (0, 1, 42):
        out = io.BytesIO()
        warc.write_archive(out, iter(records[:count]))
        out.seek(0)
        assert [r.payload for r in warc.read_archive(out)] == pages[:count]
    data = out.getvalue()
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_archive(io.BytesIO(data[:-5])))
    wrong = warc.record_bytes("urn:page:1", None, b"abc", warc.sha1_base32(b"abd"))
    with pytest.raises(warc.DamagedArchive, match="digest"):
        warc.parse_record(wrong, 0)
    with pytest.raises(warc.DamagedArchive, match="Content-Length"):
        warc.parse_record(records[0] + b"x", 0)


def test_equal_pages_become_revisits_of_the_largest_id(spark):
    rows = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/", "same"), (4, "c", None), (5, "c", ""),
            (6, "d", "é" * 200_000), (None, "e", "same"), (7, "f", "other"), (7, "f", "other")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")
    stage = Stages(spark, "test")
    archives = warc.write_archives(warc.with_revisits(pages), f"{stage.root}/archives", stage)
    found = warc.read_archives(archives).collect()
    assert sorted(((r.page_id or 0), r.record_type, r.refers_to, r.payload_bytes) for r in found) == [
        (0, "revisit", 3, 4), (1, "revisit", 3, 4), (2, "revisit", 3, 4), (3, "response", None, 4), (4, "revisit", 5, 0),
        (5, "response", None, 0), (6, "response", None, 400_000), (7, "response", None, 5), (7, "response", None, 5)]
    empty = warc.write_archives(warc.with_revisits(pages.limit(0)), f"{stage.root}/none", stage)
    assert warc.read_archives(empty).count() == 0


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_remembered_pieces_encode_like_whole_texts():
    pick = random.Random(1)
    parts = [" ", "\n", "\t", "\r", "\u00a0", "a", "The", "'s", "1", "!", ",", "é", "<|endoftext|>", "\x00", "漢", "\U0001f600"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(10))) for _ in range(5000)]
    for names_are_text in (False, True):
        encoder = token_files.Encoder(definition(), names_are_text)
        assert encoder.encode(texts) == [encoder._whole(x) for x in texts]
    plain = Tokenizer.from_str(definition())
    text = "a <|endoftext|> b"
    found = np.frombuffer(token_files.Encoder(definition()).encode([text])[0], dtype="<u2").tolist()
    assert found == plain.encode(text, add_special_tokens=False).ids


def test_new_words_are_encoded_a_few_at_a_time():
    encoder, sizes = token_files.Encoder(definition()), []
    plain = encoder.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.extend(map(len, texts))
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    text = " ".join(f"word{k}," for k in range(5000))
    found = np.frombuffer(encoder.encode([text])[0], dtype=encoder.type).tolist()
    assert found == plain.encode(text, add_special_tokens=False).ids
    assert max(sizes) < 1000


def test_special_names_do_not_form_between_new_words():
    tokenizer = Tokenizer.from_str(definition())
    tokenizer.add_special_tokens(["a b", "b a"])
    encoder = token_files.Encoder(tokenizer.to_str())
    assert encoder.encode(["x a", "x b"]) == [encoder._whole("x a"), encoder._whole("x b")]


def test_perfect_index_gives_each_key_its_own_slot():
    keys = token_files.document_keys(pa.array([*range(5000), None, None]), np.array([0] * 5001 + [1]))
    index = token_files.PerfectIndex.of(keys)
    assert sorted(index.slots(keys)) == list(range(5002))
    assert len(token_files.PerfectIndex.of(keys[:0]).slots(keys[:0])) == 0


def test_token_files_hold_every_row_in_order(spark):
    rows = [(5, "five words are in here"), (1, None), (3, ""), (5, "again"), (None, "no id"), (None, "none"), (9, "x " * 90_000)]
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id bigint, text string, shard string, copy int")
    found = token_files.tokenized(docs, Stages(spark, "test")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, 3, 5, 5, 9]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    last = found[-1]
    shard = token_files.Shard(last.shard)
    start, length = shard.locate(token_files.document_keys(pa.array([9]), np.array([0])))
    ids = shard.ids(int(start[0]), int(length[0])).tolist()
    assert token_files.encoder(definition()).tokenizer.decode(ids[:-1]) == rows[-1][1] and ids[-1] == token_files.END_ID
    with pytest.raises(KeyError):
        shard.locate(token_files.document_keys(pa.array([12345]), np.array([0])))
    assert token_files.tokenized(docs.limit(0), Stages(spark, "test")).count() == 0


def test_written_words_do_not_stay_in_memory(spark):
    docs = spark.createDataFrame([(k, f"words of text {k}") for k in range(50)], "doc_id bigint, text string")
    token_files.tokenized(docs, Stages(spark, "test"))
    text = definition()

    def remembered(batches):
        kept = token_files.encoder(text)
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(kept.recent) + len(kept.older)]})

    assert {r.n for r in docs.repartition(8).mapInArrow(remembered, "n bigint").collect()} == {0}


def test_graph_search_finds_nearly_all_neighbours():
    vectors = np.random.default_rng(1).normal(size=(1500, 16)).astype(np.float32)
    found, _ = neighbours.Graph.build(vectors).search(vectors[:200], neighbours.SEARCH_BEAM)
    true = ((vectors[:200, None] - vectors[None]) ** 2).sum(axis=2).argsort(axis=1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) / 10 for a, b in zip(found, true)]) > 0.95


def test_neighbours_with_ties_copies_and_unusable_vectors(spark):
    rows = [(k, [float(k), 1.0]) for k in range(30)] + [(100 + k, [5.0, 1.0]) for k in range(20)]
    rows += [(200, None), (300, [0.0, 0.0]), (400, [float("nan"), 1.0]), (500, [1.0, None]), (600, [1.0, 2.0, 3.0]),
             (None, [1.0, 1.0]), (5, [5.0, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, rank int")
    found = neighbours.nearest_neighbours(table, 100, 4, Stages(spark, "test")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [
        (0, 1, 1, 1.0), (0, 2, 2, 2.0), (0, 3, 3, 3.0), (0, 4, 4, 4.0),
        (100, 1, 5, 0.0), (100, 2, 101, 0.0), (100, 3, 102, 0.0), (100, 4, 103, 0.0)]
    assert neighbours.nearest_neighbours(table.limit(0), 100, 4, Stages(spark, "test")).count() == 0


def stated_targets(sizes: dict) -> dict:
    """Share everything by weight; take back what exceeds three times a source and share it again."""
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, rest, total = {}, set(sizes), float(sum(sizes.values()))
    while rest:
        part = {s: (total - sum(target.values())) * weight[s] / sum(weight[x] for x in rest) for s in rest}
        full = {s for s in rest if part[s] > 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in full} if full else part
        rest = rest - full if full else set()
    return target


def test_mix_meets_its_targets_within_one_document(spark):
    pick = random.Random(3)
    rows = [(k, pick.choice(["a", "b", "b", "b", "c", "d", None]), "w " * pick.randrange(1, 60)) for k in range(900)]
    rows += [(1000, "z", "w"), (1001, "a", None), (1002, "empty", ""), (1003, "b", "w " * 5), (1003, "b", "w " * 5)]
    docs = spark.createDataFrame([(*r, 7, 7) for r in rows], "doc_id bigint, source string, text string, size int, target int")
    found = mixing.mix_sources(docs, Stages(spark, "test")).collect()
    sizes, taken, largest = {}, {}, {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    for r in found:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        largest[r.source] = max(largest.get(r.source, 0), r.size)
        assert 0 <= r.taken <= 3 * r.size * (2 if r.doc_id == 1003 else 1) and r.source_size == sizes[r.source]
    want = stated_targets(sizes)
    assert {r.source: pytest.approx(r.target) for r in found} == want
    assert all(abs(taken[s] - want[s]) <= largest[s] + 1e-6 for s in sizes)
    assert len(found) == len({r[0] for r in rows})
    assert sorted(mixing.mix_sources(docs, Stages(spark, "test")).collect(), key=str) == sorted(found, key=str)
    assert mixing.mix_sources(docs.limit(0), Stages(spark, "test")).count() == 0


def test_urls_rules_and_reputation(spark):
    urls = ["HTTP://WWW.Example.NET/en/x?y#z", "http://example.net", "http://badexample.net/en/", "https://a.org/fr/1", "x/y",
            None, "http://example.com/de/?q", "http://example.com?/de/", "a://b://c/d", "http://É.com/A"]
    urls += [f"http://spam{k % 2}.bad.com/{k}" for k in range(60)] + [f"http://good.com/{k}" for k in range(60)]
    pages = spark.createDataFrame([(k, u, "q") for k, u in enumerate(urls)], "page_id bigint, url string, host string")
    outcomes = spark.createDataFrame([(k, int(k < 70)) for k in range(10, 130) if k % 3], "page_id bigint, bad int")
    found = {r.page_id: r for r in reputation.judge_pages(pages, outcomes).collect()}
    assert len(found) == len(urls)
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(10)] == [
        ("www.example.net", "/en/x", "example.net/en/"), ("example.net", "", None), ("badexample.net", "/en/", "net/"),
        ("a.org", "/fr/1", "org/fr/"), ("", "", None), ("", "", None), ("example.com", "/de/", "example.com/de/"),
        ("example.com", "", None), ("b:", "//c/d", None), ("É.com", "/A", None)]
    assert {found[k].verdict for k in range(10, 70)} == {"block"} and {found[k].verdict for k in range(70, 130)} == {"allow"}
    assert reputation.judge_pages(pages, outcomes.limit(0)).where(F.col("rule").isNull() & (F.col("verdict") == "block")).count() == 0
    assert reputation.judge_pages(pages.limit(0), outcomes).count() == 0
