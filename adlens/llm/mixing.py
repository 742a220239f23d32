"""Mix documents of several sources to target weights, in blocks of words.

The words of each source, document after document, are packed into blocks of a
fixed length.  A source's share of the mix is a number of block draws.  Each
draw goes to a random output shard, so the counts of a source over the shards
follow a multinomial distribution while its total stays exact.  The draws run
through a pseudorandom permutation of the source's block indices, a fresh one
for each pass over the source, and the drawn blocks are joined by index.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.tables import saved

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
MIX_SHARE = 1.5  # words in the mix for each word in the documents
MOST_REPEATS = 2
BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
SHUFFLE_ROUNDS = 16
WORD = r"[^\x20\x09-\x0D]+"
# Documents of one source are ordered within groups of about this many, so that
# no task has to see a whole source.
GROUP_ROWS = 5_000
# Block draws that one task makes.
TASK_DRAWS = 200_000


def word_count(text: Column) -> Column:
    """Number of words, without building them: starts of runs that are not white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, seed: Column, backwards: bool = False) -> Column:
    """A pseudorandom permutation of ``[0, size)``, or its inverse.

    Each round pairs every index with its mirror image around a random point
    and swaps the pair or not; every round undoes itself.
    """
    rounds = range(SHUFFLE_ROUNDS - 1, -1, -1) if backwards else range(SHUFFLE_ROUNDS)

    def swap(x: Column, r: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(seed, r), size) + size - x, size)
        return F.when(F.pmod(F.xxhash64(seed, r, F.greatest(x, mirrored)), F.lit(2)) == 1, mirrored).otherwise(x)

    return F.aggregate(F.array(*[F.lit(r) for r in rounds]), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """The words to take from each source: columns ``source``, ``source_size``, ``target``.

    ``sizes`` has a row (``source``, ``source_size``) for each source; the
    sources come in code-point order, null last.  Their targets are in
    proportion to their weights, except that none exceeds ``most`` times its
    source; what is cut off goes to the others by weight.  So a source is at its
    limit exactly when the level (words for each unit of weight) reaches
    ``limit / weight``, and the level follows from the order of those ratios.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    each = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    all_rows = Window.partitionBy(F.lit(0))
    rows = sizes.select("source", "source_size", each.alias("weight"), (F.col("source_size") * float(most)).alias("limit"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    full, used = F.coalesce(F.sum("limit").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("budget", F.sum("source_size").over(all_rows) * float(share)).withColumns({"level": (F.col("budget") - full) / (F.sum("weight").over(all_rows) - used), "place": F.row_number().over(filling)})
    # The first source, in the order of the ratios, that the level does not fill sets the level of all after it.
    level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("place", "level"))).over(all_rows)["level"]
    return rows.select("source", "source_size", F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def draw_blocks(targets: DataFrame, block: int = BLOCK_WORDS, seed: int = 7, shards: int = OUTPUT_SHARDS) -> DataFrame:
    """The blocks in the mix: ``source_key``, ``pass``, ``block``, ``words`` (taken from its start), ``shard``.

    Each pass over a source draws its blocks in the order of a new permutation
    until the target is met; the last block drawn may be cut short.
    """
    blocks = F.ceil(F.col("source_size") / block).cast("long")
    passes = targets.where("source_size > 0 and target > 0").select("source_key", "source_size", blocks.alias("blocks"), F.round("target").cast("long").alias("wanted"))
    passes = passes.withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((F.col("wanted") - 1) / F.col("source_size")).cast("int"))))
    passes = passes.withColumn("wanted", F.least("source_size", F.col("wanted") - F.col("pass") * F.col("source_size")))
    passes = passes.withColumn("seed", F.xxhash64("source_key", "pass", F.lit(seed)))
    # All blocks are full but the last one; where it is drawn shifts those after it.
    passes = passes.withColumns({"short_at": permuted(F.col("blocks") - 1, F.col("blocks"), F.col("seed"), backwards=True), "gap": F.col("blocks") * block - F.col("source_size")})
    draws = F.least(F.col("blocks"), F.ceil(F.col("wanted") / block) + 1)
    chunk = 1 << 14
    draws = passes.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((draws - 1) / chunk).cast("long")))).withColumn("draws", draws)
    # A few rows unfold to very many, so they are spread first, by the number of draws to come.
    words = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    draws = draws.repartition(int(words / block / TASK_DRAWS) + 1, "source_key", "pass", "chunk")
    draws = draws.withColumn("draw", F.explode(F.sequence(F.col("chunk") * chunk, F.least(F.col("draws"), (F.col("chunk") + 1) * chunk) - 1)))
    start = F.col("draw") * block - F.when(F.col("draw") > F.col("short_at"), F.col("gap")).otherwise(0)
    length = block - F.when(F.col("draw") == F.col("short_at"), F.col("gap")).otherwise(0)
    return draws.select(
        "source_key",
        "pass",
        permuted(F.col("draw"), F.col("blocks"), F.col("seed")).alias("block"),
        F.greatest(F.lit(0), F.least(length, F.col("wanted") - start)).cast("long").alias("words"),
        F.pmod(F.xxhash64("seed", "draw"), F.lit(shards)).cast("int").alias("shard"),
    ).where("words > 0")


def mix_documents(docs: DataFrame, block: int = BLOCK_WORDS, seed: int = 7, weights=WEIGHTS, share: float = MIX_SHARE, most: float = MOST_REPEATS, group_rows: int = GROUP_ROWS) -> tuple[DataFrame, DataFrame]:
    """Decide what the mix takes from each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns two tables.  The first has a row for each document: ``row_key``,
    ``doc_id``, ``size`` in words, ``source_size``, ``target`` and ``taken``
    (words that the mix takes, repeats counted).  The second lists the spans
    taken: ``row_key``, ``pass``, ``first`` (word, from 0), ``words`` and the
    output ``shard``.  ``row_key`` is ``row_key(...)`` of the document, made
    unique among repeated rows by a number.

    Documents without words take no part and have ``taken`` 0.  The same input
    and seed give the same mix, in whatever order the rows come.
    """
    sized = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", row_key().alias("row_key"), word_count(F.col("text")).alias("size")), "mix-sizes")
    count = sized.count()
    sized = sized.withColumns({"source_key": F.xxhash64(F.col("source").isNull(), F.coalesce("source", F.lit("")).cast("binary")), "group": F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(max(1, count // group_rows)))})
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = targets.withColumn("source_key", F.xxhash64(F.col("source").isNull(), F.coalesce("source", F.lit("")).cast("binary"))).drop("source")

    # The place of every document in the row of its source's words.
    groups = sized.groupBy("source_key", "group").agg(F.sum("size").alias("group_size"))
    earlier = Window.partitionBy("source_key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("source_key", "group", F.coalesce(F.sum("group_size").over(earlier), F.lit(0)).alias("group_start"))
    within = Window.partitionBy("source_key", "group").orderBy("row_key", "doc_id")
    placed = sized.withColumns({"upto": F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)), "copy": F.row_number().over(Window.partitionBy("source_key", "group", "row_key").orderBy("doc_id"))})
    placed = placed.join(groups, ["source_key", "group"]).select("source_key", "row_key", "copy", "doc_id", "size", (F.col("group_start") + F.col("upto") - F.col("size")).alias("start"))
    placed = saved(placed, "mix-places")

    spans = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))))
    spans = spans.join(draw_blocks(targets, block, seed).hint("merge"), ["source_key", "block"])
    first = F.greatest(F.col("start"), F.col("block") * block)
    last = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("words"))
    spans = spans.select("row_key", "copy", "pass", (first - F.col("start")).alias("first"), (last - first).alias("words"), "shard").where("words > 0")
    taken = spans.groupBy("row_key", "copy").agg(F.sum("words").alias("taken"))
    result = placed.join(taken, ["row_key", "copy"], "left").join(F.broadcast(targets), "source_key")
    return result.select("row_key", "copy", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")), spans


def row_key() -> Column:
    """A key of a document that depends on its id, source and text alone."""
    return F.xxhash64("doc_id", "source", "text")


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document that is taken more than once gives a row for each pass, and one
    of which only some blocks are taken keeps those words, joined by one space.
    A document that is taken whole keeps its text as it is.  Extra columns are
    carried along unchanged.
    """
    _, spans = mix_documents(docs, **settings)
    spans = spans.groupBy("row_key", "copy", "pass").agg(F.sum("words").alias("_taken"), F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_spans"))
    # A document's own columns stay in one struct, so that their names can't clash with others.
    keyed = docs.select(F.struct("*").alias("document"), row_key().alias("_key"))
    keyed = keyed.withColumn("_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    words = F.regexp_extract_all("document.text", F.lit(WORD), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("_spans", lambda s: F.slice(F.col("_words"), (s["first"] + 1).cast("int"), s["words"].cast("int")))), " ")
    joined = keyed.join(spans, (F.col("_key") == F.col("row_key")) & (F.col("_copy") == F.col("copy"))).withColumn("_words", words)
    text = F.when(F.col("_taken") == F.size("_words"), F.col("document.text")).otherwise(cut)
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])
