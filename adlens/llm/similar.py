"""Find all documents whose sets of word shingles are alike, through a token-group matrix.

Documents that share rare shingles are first compared with the most typical one
of them, which connects nearly all near copies.  A group is a component that
arises so, with the documents around it.  For each group the matrix holds the
union of its members' shingles, and whose they are.  It bounds what a document
can have in common with any member of another component, so only groups that can
hold such a partner are opened.

Members of opened groups are then compared in blocks, unless they are connected
already.  No link between components can be missed, yet a large group of near
copies never meets pair by pair.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.components import components
from adlens.llm.keys import rows_sharing_keys
from adlens.llm.tables import saved
from adlens.llm.words import groups, sequence_hashes, word_hashes

SHARED = 4  # rare shingles that alike documents must share before they are looked at, at least
SHARED_PART = 20  # and at least one in so many of all
SAMPLED_DOCS = 20_000
BLOCK_SETS = 64  # sets that are compared with as many others at once
LEADS = 2  # groups whose typical member a document is compared with at first
COMMON_DOCS = 8  # shingles in so many of the sampled documents are looked up after all others, the commonest last


def shingle_sets(texts: pa.Array, words_each: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text has one shingle of all its words."""
    words, at = word_hashes(texts, lower=True)
    hashes = sequence_hashes(words, words_each)
    out = []
    for a, b in zip(at, at[1:]):
        if b - a >= words_each:
            out.append(np.unique(hashes[a : b - words_each + 1]))
        else:
            out.append(sequence_hashes(words[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64))
    return out


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    """A column of lists out of one array of hashes for each row."""
    ends = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))


def _needed(n: Column, percent: int) -> Column:
    """Shingles that a set of ``n`` must share with any partner."""
    return F.ceil(n * percent / 100)


def _shared(n, percent: int):
    """Rare shingles that a set of ``n`` is indexed with beyond those that it needn't share; works on columns and numbers."""
    least, greatest, up = (F.least, F.greatest, lambda x: _needed(x, percent)) if isinstance(n, Column) else (min, max, lambda x: -(-x * percent // 100))
    part = F.floor(n / SHARED_PART) if isinstance(n, Column) else n // SHARED_PART
    return least(up(n), greatest(F.lit(SHARED) if isinstance(n, Column) else SHARED, part))


def _common_shingles(docs: DataFrame, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of a fixed number of documents that recur in several of them, and in how many.

    They only set the order in which shingles are looked up.  Any order gives
    the same result; this one keeps shingles that many documents hold out of the
    index, where each would meet all the others.
    """
    count = docs.count()

    def sets(batches):
        for batch in batches:
            for a, b in groups(batch.column(0)):
                found = shingle_sets(batch.column(0).slice(a, b - a), words_each)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["shingle"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("common")), F.lit(1 << 20)) < int((1 << 20) * min(1, SAMPLED_DOCS / max(count, 1))) + 1)
    rows = sample.select("text").mapInArrow(sets, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON_DOCS)
    found = rows.toArrow()
    shingles, counts = found["shingle"].to_numpy().view(np.uint64), found["count"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Put documents with a Jaccard similarity of at least ``percent`` into components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links, for every row of ``docs``, with ``row_key`` (a hash of id
    and text) and ``group_key``, which only the rows of one component share.  Words are runs without ASCII
    white space, with A to Z in lower case; shingles have ``words_each`` words.  A
    text with fewer words has one shingle of them all; one without words (or a
    null text) links with nothing.  Rows with a null id take part, and count as
    the largest id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("row_key"))
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, words_each))

    def summed_up(batches):
        for batch in batches:
            for a, b in groups(batch.column(1)):
                part, sizes, keys, rare = batch.slice(a, b - a), [], [], []
                sets = shingle_sets(part.column(1), words_each)
                every = np.concatenate([np.zeros(0, np.uint64), *sets])
                shingles, counts = common.value
                place = np.minimum(np.searchsorted(shingles, every), max(len(shingles) - 1, 0))
                seen = np.where(shingles[place] == every, counts[place], 0) if len(shingles) else np.zeros(len(every), np.int64)
                at = 0
                for found in sets:
                    n = len(found)
                    ordered = found[np.argsort(seen[at : at + n], kind="stable")]
                    at += n
                    sizes.append(n)
                    keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                    needed = -(-n * percent // 100)
                    # The smallest set that can have a partner other than its equal: n / (n + 1) is enough.
                    rare.append(ordered[: n - needed + _shared(n, percent)] if 100 * n >= percent * (n + 1) else found[:0])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(rare)], ["doc_id", "row_key", "n", "set_key", "rare"])

    rows = saved(docs.mapInArrow(summed_up, "doc_id long, row_key long, n long, set_key binary, rare array<long>").withColumn("node", F.xxhash64("set_key")), "shingle-sets")
    last = F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1))
    # Equal sets are one node.
    nodes = rows.where("n > 0").groupBy("node", "set_key").agg(F.min(F.struct(last.alias("id"), "row_key")).alias("first"), F.first("n").alias("n"), F.first("rare").alias("rare"))
    nodes = nodes.select("node", F.col("first.id").alias("first"), F.col("first.row_key").alias("row_key"), "n", "rare")

    # The index of rare shingles, without those that only one node has, and
    # without nodes that then have fewer than any partner would share.
    token = Window.partitionBy("token")
    index = nodes.select("node", F.explode("rare").alias("token")).withColumns({"holders": F.count("*").over(token), "lead": F.min("node").over(token)})
    index = saved(index.where("holders > 1"), "shared-shingles")
    # The smallest partner is the one that must share the fewest.
    fewest = _shared(_needed(F.col("n"), percent), percent)
    leads = index.groupBy("node", "lead").agg(F.count("*").alias("led"), F.sum("holders").alias("holders"))
    own = Window.partitionBy("node")
    leads = leads.withColumns({"all": F.sum("led").over(own), "typical": F.sum("holders").over(own), "place": F.row_number().over(own.orderBy(F.desc("led"), "lead"))})
    leads = leads.where(F.col("place") <= LEADS).join(nodes.select("node", "n", "row_key"), "node").where(F.col("all") >= fewest)
    leads = saved(leads.select("node", "n", "row_key", "lead", "place", "typical"), "group-leads")

    # A slice of the shingles, the same for all sets, larger than what alike sets
    # can differ in.
    slices = max(1, min(8, 60 // max(1, 100 - percent)))

    def whole_sets(batches):
        for batch in batches:
            for a, b in groups(batch.column(1)):
                part = batch.slice(a, b - a)
                found = shingle_sets(part.column(1), words_each)
                some = [f % np.uint64(slices) == 0 for f in found]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists([f[s] for f, s in zip(found, some)]), _lists([f[~s] for f, s in zip(found, some)])], ["node", "some", "rest"])

    # Only texts that may be needed are shuffled, and of repeated rows one is
    # enough.  Both sides of this join and of those with whole sets grow with the
    # documents, so they are merged at every size and never broadcast.
    left = leads.where("place = 1").select("row_key", "node")
    needed = rows_sharing_keys(docs.select("row_key", "text"), left, "row_key")
    texts = needed.join(left.hint("merge"), "row_key").dropDuplicates(["row_key"])
    sets = saved(texts.select("node", "text").mapInArrow(whole_sets, "node long, some array<long>, rest array<long>"), "whole-sets")
    whole = F.concat("some", "rest")
    by_node = sets.select("node", whole.alias("shingles")).hint("merge")

    # Nodes with the same lead are first compared with the most typical of them,
    # whose rare shingles have the most holders.
    typical = leads.where("place = 1").groupBy("lead").agg(F.max_by(F.struct("node", "n"), F.struct("typical", "node")).alias("b"))
    met = saved(leads.join(typical, "lead").select(F.col("node").alias("a"), "b.node", "n", "place", F.col("b.n").alias("n_b")).withColumnRenamed("node", "b"), "typical-members")
    one, two = by_node.select(F.col("node").alias("a"), F.col("shingles").alias("x")), by_node.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    fitting = 100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")
    both = met.where((F.col("a") != F.col("b")) & fitting).select("a", "b").distinct().join(one.hint("merge"), "a").join(two.hint("merge"), "b").withColumn("common", F.size(F.array_intersect("x", "y")))
    first_links = saved(both.where(F.col("common") * 100 >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b"), "first-links")
    labels = components(first_links)

    # A group is a component with the single nodes whose typical member is in it.
    grouped = met.where("place = 1").join(labels.select(F.col("node").alias("a"), F.col("component").alias("mine")), "a", "left")
    grouped = grouped.join(labels.select(F.col("node").alias("b"), F.col("component").alias("near")), "b", "left")
    grouped = saved(grouped.select(F.col("a").alias("node"), "n", F.coalesce("mine", "a").alias("component"), F.coalesce("mine", "near", "b").alias("own")), "groups")

    # The matrix: which components of a group have a shingle.  What only its own
    # component has tells a node nothing.
    def matrix(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("token").alias("held"), F.col("own").alias("other")).agg(F.min("component").alias("low"), F.max("component").alias("high"))

    foreign = (F.col("low") != F.col("component")) | (F.col("high") != F.col("component"))
    index = saved(index.select("node", "token").join(grouped, "node"), "grouped-shingles")
    seen = index.join(matrix(index), (F.col("token") == F.col("held")) & foreign).groupBy("node", "n", "component", "own", "other").agg(F.count("*").alias("shared"))
    visits = saved(_fitting_visits(seen.where(F.col("shared") >= fewest).drop("shared"), grouped, percent), "group-visits")

    # The same over the whole sets of the nodes that are left.
    visitors = saved(visits.select("node", "n", "component", "own").distinct(), "visitors")

    def qualifying(visits: DataFrame, part: Column) -> DataFrame:
        looked_for = sets.select("node", part.alias("shingles"))
        asked = visitors.join(visits.select(F.col("other").alias("own")).distinct(), "own", "left_semi")
        smallest = asked.groupBy(F.col("own").alias("other")).agg(F.min("n").alias("least"))
        held = matrix(asked.join(looked_for.hint("merge"), "node").select("component", "own", F.explode("shingles").alias("token"))).withColumnRenamed("other", "holder")
        shingles = visits.join(looked_for.hint("merge"), "node").select("node", "component", "other", F.explode("shingles").alias("token"))
        found = shingles.join(held.hint("merge"), (F.col("token") == F.col("held")) & (F.col("other") == F.col("holder")) & foreign)
        found = found.groupBy("node", "other").agg(F.count("*").alias("found"))
        bound = visits.join(looked_for.select("node", F.size("shingles").alias("looked_for")), "node").join(found, ["node", "other"], "left").join(smallest, "other")
        most = F.col("n") - F.col("looked_for") + F.coalesce("found", F.lit(0))
        partner = F.greatest(F.col("least"), _needed(F.col("n"), percent))
        return bound.where(most * (100 + percent) >= percent * (F.col("n") + partner)).select("node", "n", "component", "own", "other")

    # The slice alone rules out nearly all groups that share shingles by chance,
    # so few whole sets are unfolded.
    def opening(visits: DataFrame) -> DataFrame:
        likely = saved(qualifying(visits, F.col("some")), "likely-visits") if slices > 1 else visits
        return qualifying(likely, whole).select("node", "component", "own", "other")

    # Both ends of a link open each other's group.  Of two groups the smaller
    # asks first, and the larger only if a member of the smaller can have a partner in it.
    sizes = visitors.groupBy("own").agg(F.count("*").alias("members"))
    ranked = visits.join(sizes, "own").join(sizes.select(F.col("own").alias("other"), F.col("members").alias("others")), "other")
    ranked = saved(ranked.withColumn("asks_first", F.struct("members", "own") <= F.struct(F.col("others").alias("members"), F.col("other").alias("own"))), "ranked-visits")
    opened = saved(opening(ranked.where("asks_first")), "opened-by-smaller")
    answers = ranked.where("not asks_first").join(opened.select(F.col("own").alias("other"), F.col("other").alias("own")).distinct(), ["own", "other"], "left_semi")
    opened = saved(opened.unionByName(opening(saved(answers, "answers"))), "opened-groups")

    # What is left are links between members of different components.  The two
    # sides of every pair of groups are cut into blocks, each of one large
    # component or of several small ones, and blocks are compared as wholes.
    sides = opened.select("node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("side"))
    pair = ["low", "high"]
    mixed = sides.groupBy(pair).agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select(pair)
    sides = sides.join(mixed, pair, "left_semi")
    parts = sides.groupBy(*pair, "side", "component").agg(F.count("*").alias("members"))
    small = parts.groupBy(*pair, "side").agg(F.sum(F.when(F.col("members") <= BLOCK_SETS, F.col("members")).otherwise(0)).alias("rest"))
    parts = parts.join(small, [*pair, "side"])
    large = F.col("members") > BLOCK_SETS
    key = F.when(large, F.xxhash64("node")).otherwise(F.xxhash64("component"))
    block = F.pmod(key, F.ceil(F.when(large, F.col("members")).otherwise(F.col("rest")) / BLOCK_SETS))
    blocks = sides.join(parts, [*pair, "side", "component"]).withColumns({"whole": F.when(large, F.col("component")), "block": block})
    blocks = blocks.join(by_node, "node").groupBy(*pair, "side", "whole", "block").agg(F.collect_list(F.struct("node", "component", "shingles")).alias("sets"))
    blocks = saved(blocks.withColumn("name", F.xxhash64("side", "whole", "block")), "set-blocks")
    other = blocks.select(*pair, F.col("side").alias("side_b"), F.col("whole").alias("whole_b"), F.col("name").alias("name_b"), F.col("sets").alias("sets_b"))
    facing = F.when(F.col("low") == F.col("high"), F.col("name") <= F.col("name_b")).otherwise(~F.col("side") & F.col("side_b"))
    compared = blocks.join(other, pair).where(facing & ~F.coalesce(F.col("whole") == F.col("whole_b"), F.lit(False))).select("sets", "sets_b")
    links = first_links.union(compared.mapInArrow(lambda batches: _compare_blocks(batches, percent), "a long, b long"))

    labels = components(links)
    named = nodes.select("node", "first").join(labels, "node")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.select("node", "component").join(smallest, "component")
    alone = nodes.select("node", "first").join(named, "node", "left").select("node", F.coalesce("component", "node").alias("group_key"), F.coalesce("component_id", "first").alias("component_id"))
    result = rows.join(alone, "node", "left").withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("component_id") < (1 << 63) - 1, F.col("component_id")).alias("component_id"), "row_key", "group_key")


def _fitting_visits(visits: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """The visits to groups that hold a member of another component of a size that the visitor can be alike to.

    Sizes fall into bands whose ends are ``percent`` apart, so partners are in
    the visitor's band or next to it.
    """

    def band(n: str) -> Column:
        return F.floor(F.log(F.col(n).cast("double")) / math.log(100 / percent)) if percent < 100 else F.col(n)

    sizes = grouped.groupBy(F.col("own").alias("other"), band("n").alias("band")).agg(
        F.min("n").alias("least"), F.max("n").alias("greatest"), F.min("component").alias("low"), F.max("component").alias("high"))
    near = F.explode(F.array(band("n") - 1, band("n"), band("n") + 1)).alias("band")
    fits = (100 * F.col("greatest") >= percent * F.col("n")) & (percent * F.col("least") <= 100 * F.col("n"))
    foreign = (F.col("low") != F.col("component")) | (F.col("high") != F.col("component"))
    return visits.select("*", near).join(sizes, ["other", "band"]).where(fits & foreign).select(visits.columns).distinct()


def _compare_blocks(batches, percent: int):
    """One link for every two components of a pair of blocks that have any."""
    for batch in batches:
        for one, two in zip(batch.column(0), batch.column(1)):
            (nodes, parts, tokens, at), (nodes_b, parts_b, tokens_b, at_b) = _unpacked(one.values), _unpacked(two.values)
            every, place = np.unique(np.concatenate([tokens, tokens_b]), return_inverse=True)
            place, place_b = place[: len(tokens)], place[len(tokens) :]
            found = {}
            for i in range(len(nodes)):
                held = np.zeros(len(every), np.int64)
                held[place[at[i] : at[i + 1]]] = 1
                common = np.add.reduceat(held[place_b], at_b[:-1])
                alike = common * 100 >= percent * (at[i + 1] - at[i] + np.diff(at_b) - common)
                for j in np.flatnonzero(alike & (parts_b != parts[i])):
                    found.setdefault((parts[i], parts_b[j]), (nodes[i], nodes_b[j]))
            a, b = zip(*found.values()) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _unpacked(sets: pa.StructArray):
    """Nodes, components, all shingles and the offsets of the sets in a block."""
    nodes, parts, shingles = sets.flatten()
    sizes = pa.compute.list_value_length(shingles).to_numpy(zero_copy_only=False)
    return nodes.to_numpy(zero_copy_only=False), parts.to_numpy(zero_copy_only=False), shingles.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def keep_one(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """One row of every component of ``docs``: that with the smallest id, with all its columns.

    Of rows that also share the id, one stays.  Rows without words all stay.
    """
    found = similar_documents(docs, words_each, percent)
    last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    kept = found.where("n_shingles > 0").groupBy("group_key").agg(F.min(F.struct(last.alias("id"), "row_key")).alias("kept")).select(F.col("kept.row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", row_key())
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(docs.columns).unionByName(docs.where(wordless))
