"""Prepare a training corpus: from raw documents to token files.

    spark-submit corpus_pipeline.py FOLDER

FOLDER holds ``documents``, ``labels`` and ``benchmark``. Toxic documents go first, so that later steps don't compare
them; then one document of each group of near copies stays, documents that hold benchmark items go, sources are
repeated or thinned to their target weights, and the result is encoded. Every step is written to the shared folder
before the next one reads it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from cardledger.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from cardledger.session import Stages, table_path

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("near_duplicates", near_duplicates.keep_one_of_each_group),
    ("decontamination", decontamination.drop_contaminated),
    ("mixing", mixing.repeat_to_targets),
    ("token_files", token_files.write_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents in ``sf_dir``; returns what the token files hold."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    stage = Stages(spark, "corpus")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).show()
