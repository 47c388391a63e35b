"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the other tables, and
works on all that the stage before it kept.  Between stages the documents are written to
the shared scratch space, so a lost executor never costs more than the running stage.

Empty tables give empty results, and columns beside ``doc_id`` and ``text`` pass through
unchanged, whatever their names and values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.mixing import mix
from tessera.llm.quality_rules import keep_good
from tessera.llm.simhash_dedup import drop_near_duplicates
from tessera.llm.tables import stored
from tessera.llm.token_records import encode_documents
from tessera.session import read_table


def quality(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Reject short, repetitive and degenerate documents; null and empty texts are too short.

    Each row is judged by itself, so repeated rows stay or go together.
    """
    return keep_good(docs)


def near_duplicates(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Leave one document of every group of near-duplicates, the one with the smallest doc_id.

    Repeated rows are near-duplicates too.  Null and empty texts form one group, and rows
    without a doc_id all stay.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that contain benchmark items; null and empty texts contain none."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that domains reach their shares of the tokens.

    Null and empty texts have a rate like all others, and repeated rows have the same one.
    """
    return mix(docs, read_table(spark, folder, "labels"))


def token_files(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Write the token ids to record files and list what they hold, one record for each row.

    Null and empty texts are records of the end id alone; rows without a doc_id come first.
    """
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mixture),
    ("token files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
