"""Dump and semicolon-export readers on hand-written files with awkward text."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest

from cardledger import schemas
from cardledger.sources.semicolon_csv import read_semicolon_csv
from cardledger.sources.sql_dump import dump_tuples, read_sql_dump, row_text

# A made-up dump: text with commas, parentheses, quotes and backslashes,
# empty and single-space strings, and comment and SET lines around the INSERT.
DUMP = r"""-- Dump of a region table
SET NAMES utf8mb3;
LOCK TABLES `card_region` WRITE;
INSERT INTO `card_region` VALUES (1,'North, (upper)','1 O\'Hare Rd',' ','','','','',''),(2,'Back\\slash','x)y','(',')','','','',''),(3,'NULL',NULL,'a,b','c','say \"hi\"','two\nlines','\\\\n','');
UNLOCK TABLES;
INSERT INTO `card_category` VALUES (1,'Food & drink',''),(2,'Travel; air','');
"""


def test_dump_rows_survive_awkward_text(spark, scratch):
    path = os.path.join(scratch, "dump.sql")
    with open(path, "w") as f:
        f.write(DUMP)
    tables = read_sql_dump(spark, path, {"card_region": schemas.REGION, "card_category": schemas.CATEGORY})
    rows = {r["region_no"]: r for r in tables["card_region"].collect()}
    assert rows[1]["region_name"] == "North, (upper)"
    assert rows[1]["street"] == "1 O'Hare Rd"
    assert rows[1]["city"] == " " and rows[1]["state_prov"] == ""
    assert rows[2]["region_name"] == "Back\\slash" and rows[2]["street"] == "x)y"
    assert rows[2]["city"] == "(" and rows[2]["state_prov"] == ")"
    assert rows[3]["street"] is None and rows[3]["city"] == "a,b" and rows[3]["region_name"] == "NULL"
    assert rows[3]["country"] == 'say "hi"' and rows[3]["mail_code"] == "two\nlines"
    assert rows[3]["phone_no"] == r"\\n"
    cats = sorted(tuple(r) for r in tables["card_category"].collect())
    assert cats == [(1, "Food & drink", ""), (2, "Travel; air", "")]


@pytest.mark.parametrize("block", [37, 200, 5000])
def test_one_long_line_is_read_by_many_tasks(spark, scratch, block):
    """Made-up texts with separators, quotes and backslashes at the places where blocks are cut."""
    pick = random.Random(block)
    parts = ["),(", "'", "\\", ");", "a", "INSERT INTO `x` VALUES (", " ", "é", "\n", ",", "--"]
    texts = {k: "".join(pick.choices(parts, k=pick.randrange(9))) for k in range(600)}

    def written(text: str) -> str:
        return text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")

    with open(os.path.join(scratch, "dump.sql"), "w") as f:
        f.write("-- It's a comment with a quote\nSET NAMES utf8mb3;\n")
        for table, keys in (("one", range(400)), ("two", range(400, 401)), ("one", range(401, 600))):
            f.write(f"INSERT INTO `{table}` VALUES " + ",".join(f"({k},'{written(texts[k])}')" for k in keys) + ";\nUNLOCK TABLES;\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        path = os.path.join(scratch, "dump.sql")
        assert dump_tuples(spark, path).count() == 600
        found = read_sql_dump(spark, path, {"one": schemas.STATUS, "two": schemas.STATUS})
        tables = {name: rows.collect() for name, rows in found.items()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {int(r[0]): r[1] for r in tables["one"]} == {k: x for k, x in texts.items() if k != 400}
    assert {int(r[0]): r[1] for r in tables["two"]} == {400: texts[400]}


def test_dump_of_the_status_list(spark, scratch):
    path = os.path.join(scratch, "status.sql")
    with open(path, "w") as f:
        f.write("INSERT INTO `status` VALUES ('','OPEN'),('X1','ON HOLD');\n")
    rows = read_sql_dump(spark, path, {"status": schemas.STATUS})["status"].collect()
    assert sorted(map(tuple, rows)) == [("", "OPEN"), ("X1", "ON HOLD")]
    named = row_text(spark.createDataFrame(sorted(rows), schemas.STATUS)).collect()
    assert [tuple(r) for r in named] == [(None, "|OPEN"), (None, "X1|ON HOLD")]


def test_dump_timestamps_are_typed(spark, scratch):
    path = os.path.join(scratch, "corp.sql")
    with open(path, "w") as f:
        f.write("INSERT INTO `card_corporation` VALUES "
                "(7,'Acme',' ',' ','','','','','2024-03-01 12:30:00',1,'');\n")
    corp = read_sql_dump(spark, path, {"card_corporation": schemas.CORPORATION})["card_corporation"]
    row = corp.first()
    assert row["expr_dt"] == datetime(2024, 3, 1, 12, 30) and row["region_no"] == 1


def test_semicolon_export_keeps_empty_text(spark, scratch):
    path = os.path.join(scratch, "category.csv")
    with open(path, "w") as f:
        f.write('"category_no";"category_desc";"category_code"\n'
                '1;"Food & drink";""\n'
                '2;"Travel; air";"TR"\n'
                '3;"Say ""hi""";""\n')
    rows = sorted(tuple(r) for r in read_semicolon_csv(spark, path, schemas.CATEGORY).collect())
    assert rows == [(1, "Food & drink", ""), (2, "Travel; air", "TR"), (3, 'Say "hi"', "")]
