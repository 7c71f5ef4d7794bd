"""The tree of conversation openings, compared with one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from cardledger.llm.conversation_tree import conversation_tree
from cardledger.session import Stages

SCHEMA = "conv_id bigint, turn int, role string, text string, node string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, who in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", opening[-1][1])) if opening else 0
        for depth in range(len(opening) + 1):
            saved[opening[:depth]] += (len(who) - 1) * words
            leaves[opening[:depth]] += not children[opening]
    return sorted((who[0], len(o), members[o[:-1]][0] if o else -1, len(who), children[o], leaves[o], saved[o],
                   hashlib.sha256(",".join(str(c) for c in who if len(conversations[c]) == len(o)).encode()).hexdigest())
                  for o, who in members.items())


def rows_of(df) -> list[tuple]:
    return sorted(tuple(-1 if x is None else x for x in row) for row in df.collect())


def test_openings_equal_a_plain_tree(spark):
    pick = random.Random(5)  # made-up turns from a small choice, so that many openings are shared
    turns = [("user", "hello there"), ("user", "a b c"), ("assistant", ""), ("", "hello there"), ("assistant", "x " * 5000)]
    conversations = {c: [pick.choice(turns[:2 + c % 4]) for _ in range(pick.choice((1, 2, 4, 5, 8, 9, 13)))]
                     for c in range(1, 300)}
    conversations |= {c: [turns[0]] * 8 for c in range(300, 420)} | {420: [turns[1]] * 700, 421: []}
    rows = [(c, k, role or None, text or None, "x") for c, own in conversations.items() for k, (role, text) in enumerate(own)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA), Stages(spark, "test"), ids)
    assert rows_of(found) == plain_tree(conversations)


def test_null_turns_come_first_and_rows_without_conversation_stay_out(spark):
    # Turns made up for the test.
    rows = [(7, 1, "user", "b", ""), (7, None, "user", "a", ""), (3, 0, "user", "a", ""), (3, 0, "user", "a", ""),
            (None, 0, "user", "a", "")]
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA), Stages(spark, "test"))
    assert rows_of(found) == plain_tree({7: [("user", "a"), ("user", "b")], 3: [("user", "a"), ("user", "a")]})


def test_empty_table_has_no_openings(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA), Stages(spark, "test")).count() == 0
