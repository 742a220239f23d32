"""Turn a folder of raw documents into tokens of a clean, mixed training corpus.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
works on what the step before it left; all but the last return the columns of
``documents``.  ``run`` applies them one after the other and stores what each
returns in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import bpe, mixing, passages, similar, toxicity
from adlens.llm.tables import read, saved


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a text that has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the clause grammar, learnt from the folder's labels, finds toxic."""
    return toxicity.keep_clean(docs, toxicity.fit(docs, read(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    return similar.keep_one(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document already holds."""
    return _measured(passages.without_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, or blocks of them, until every source has its target share."""
    return _measured(mixing.mixed_texts(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return bpe.encode_documents(docs).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_passages),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the encoded corpus."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
