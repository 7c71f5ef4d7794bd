"""Phrases that occur together, compared with counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cardledger.llm.collocations import collocations
from cardledger.session import Stages

SCHEMA = "doc_id bigint, lang string, text string, word string"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(docs, least_count: int, reported: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, lang, text, _ in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least_count}
        covered = {p[k:k + n] for p, a in phrases.items() for n in range(2, len(p)) for k in range(len(p) - n + 1)
                   if 100 * a >= 80 * f[p[k:k + n]]}
        total = sum(a for p, a in f.items() if len(p) == 1)
        best = []
        for p, a in phrases.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, total, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:reported], 1)]
    return sorted(out)


def texts() -> list[tuple]:
    pick = random.Random(3)
    words = ["the", "The", "of", "É", "é", "zz y", "x", "new", "york", " ", "a"] + [f"w{k}" for k in range(60)]
    docs = []
    for k in range(300):
        found = [pick.choice(words[:5 + k % 66]) + pick.choice([" ", "  ", "\t", " ", " ", ", ", "\n", "\r\n", "! "])
                 for _ in range(pick.randrange(120))]
        docs.append((k, pick.choice(["en", "de", "und", None]), "".join(found), "w"))
    docs += [(None, "en", "New York is big. " * 40, "w")] * 60 + [(1, "en", None, None), (2, "fr", "", None)]
    return docs + [(3, "en", "all one piece " * 40_000, "w")]


@pytest.mark.parametrize("least_count, reported, budget", [(5, 40, 4_000_000), (30, 2000, 300)])
def test_phrases_equal_plain_counts(spark, least_count, reported, budget):
    docs = texts()
    found = collocations(spark.createDataFrame(docs, SCHEMA).repartition(5), Stages(spark, "test"), least_count=least_count,
                         reported=reported, budget=budget)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, least_count, reported)


def test_nothing_to_count(spark):
    for docs in ([], [(1, None, None, None), (2, "en", " ,", None)]):
        assert collocations(spark.createDataFrame(docs, SCHEMA), Stages(spark, "test")).count() == 0
