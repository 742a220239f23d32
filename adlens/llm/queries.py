"""Ready-to-run jobs over a folder that holds ``documents``, ``labels``, ``pages`` and ``embeddings``.

Every function takes ``(spark, base)`` and returns one row for each row of the
table that it works on, with small columns that sum up the operator's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import bpe, licenses, mixing, passages, quality, resampling, sharding, similar, toxicity, vptree, warc
from adlens.llm.labelled import fold
from adlens.llm.tables import read, run_folder


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return vptree.nearest(read(spark, base, "embeddings"), F.pmod(F.col("vec_id"), F.lit(20)) == 0)


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.token_digests(read(spark, base, "documents"))


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a grammar learnt from four fifths of the labels."""
    docs, held_out = read(spark, base, "documents"), fold(F.col("doc_id"), 5) == 0
    grammar = toxicity.fit(docs, read(spark, base, "labels"), learn=~held_out)
    return _judged(toxicity.score(docs, grammar), held_out)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, by a classifier trained on two thirds of the labels."""
    docs, held_out = read(spark, base, "documents"), fold(F.col("doc_id"), 3) == 1
    weights = quality.fit(docs, read(spark, base, "labels"), "quality", learn=~held_out)
    return _judged(quality.score(docs, weights), held_out)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to a WARC archive and report every record as it is read back."""
    path = run_folder(spark, "warc")
    warc.write_archive(read(spark, base, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard and slot of every document, for shards of nearly equal size in bytes."""
    shards = sharding.assign_shards(read(spark, base, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mix, _ = mixing.mix_documents(read(spark, base, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The component of every document, by sets of four-word shingles that are at least 85 % alike."""
    return similar.similar_documents(read(spark, base, "documents"), words_each=4, percent=85).select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document an earlier one already holds, and a digest of the rest."""
    cut = passages.cut_repeats(read(spark, base, "documents").select("doc_id", "text"))
    return cut.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))


def license_scans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document names a license, and which licenses' wording it holds."""
    found = licenses.find_licenses(read(spark, base, "documents"))
    named = F.filter("places", lambda p: p["kind"] == "mention")

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p["first"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        "score",
    )


def target_sample(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(read(spark, base, "documents"), read(spark, base, "benchmark"))
