"""Clean a corpus for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables; it returns the documents it keeps, with the columns of ``documents``. The last one adds
the token ids of each text and the text decoded from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.llm import bpe, decontaminate, linededup, quality, simhash
from reckon.llm.frames import read, stored

STAGES = [
    ("quality rules", quality.drop_poor),
    ("line dedup", linededup.drop_repeated_lines),
    ("near-duplicates", simhash.keep_one_of_each),
    ("benchmark decontamination", decontaminate.drop_contaminated),
    ("tokens", bpe.add_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each result is written before the next stage reads it."""
    documents = read(spark, root, "documents")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, root))
    return documents
