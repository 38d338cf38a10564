"""From raw documents to training sequences.

Each stage takes ``(spark, docs, root)`` and returns what it keeps of ``docs``;
``root`` is the folder of the stored tables.  All but the last return the columns
of ``docs``.  ``run`` stores the rows between stages, so a lost executor costs at
most the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.corpus import read, saved
from gridloss.llm.packing import pack
from gridloss.llm.quality import good_documents
from gridloss.llm.secret_scan import masked
from gridloss.llm.simhash_dedup import one_of_each
from gridloss.llm.suffix_array_dedup import remove_repeated_strings


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, following the present text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return good_documents(docs, read(spark, root, "labels", "doc_id", "quality"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with close fingerprints, that with the smallest id."""
    return one_of_each(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out strings of 200 bytes or more that stand earlier in the corpus; all documents stay.

    One left without text is later packed as its end token alone, so that every
    document that passed the filters can be found among the sequences.
    """
    found = remove_repeated_strings(docs, characters=True)
    text = F.col("kept").cast("string").alias("text")  # a null text becomes an empty one
    return _counted(found.select(*[text if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay."""
    return _counted(masked(docs))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc.doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


STAGES = [
    ("quality classifier", quality),
    ("near duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("secrets", secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
