"""Remove passages that an earlier document already holds.

A window is a run of 50 words.  To find windows that two documents share without
hashing every run of every document, only short runs (anchors) that begin at
certain places are compared: places whose number modulo 31 is in a difference
cover.  Whatever the places of a shared window in its two documents, some offset
puts both at covered places, so the documents share an anchor inside it.  Shared
anchors are then extended: every window around one is hashed whole, with 96
bits, and given up by all documents but the one with the smallest id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.tables import saved
from adlens.llm.words import groups, mix, sequence_hashes, word_hashes

WINDOW_WORDS = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 occurs between two of these
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
_COVERED = np.isin(np.arange(PERIOD), COVER)
LAST = (1 << 63) - 1  # stands for a null id, which comes after all others


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and offsets of the texts, and the places and hashes of their anchors."""
    words, at = word_hashes(texts)
    hashes = sequence_hashes(words, ANCHOR_WORDS)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(hashes)]
    place = np.arange(len(hashes))
    # An anchor matters only inside a whole window, so shorter texts have none.
    kept = _COVERED[(place - at[owner]) % PERIOD] & (place + ANCHOR_WORDS <= at[owner + 1]) & (at[owner + 1] - at[owner] >= WINDOW_WORDS)
    return words, at, place[kept], hashes[kept]


def _pack_anchors(batches):
    for batch in batches:
        for a, b in groups(batch.column(2)):
            part = batch.slice(a, b - a)
            _, at, places, hashes = _anchors(part.column(2))
            cuts = np.searchsorted(places, at)
            packed = [np.unique(hashes[i:j]).tobytes() for i, j in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(packed, pa.binary())], ["text_key", "rank", "anchors"])


def _open_anchors(batches):
    """Rows (meeting place, document, anchor if it is known to be shared).

    Texts of one batch are compared at once; only one of those that share an
    anchor goes on under the anchor's own value, so a passage that very many
    documents hold makes no large group.
    """
    for batch in batches:
        sizes = np.array([len(x) // 8 for x in batch.column(1).to_pylist()], np.int64)
        hashes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
        owner = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), sizes)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
        shared = again | np.concatenate([again[1:], [False]])[: len(hashes)]
        meet = np.where(again, mix(hashes + owner.view(np.uint64)), hashes)
        yield pa.RecordBatch.from_arrays([_signed(meet), pa.array(owner), pa.array(hashes.view(np.int64), mask=~shared)], ["meet", "first", "shared"])


def _open_windows(batches):
    """Rows (window, document, start, given up) of all windows around shared anchors, compared within the batch like anchors."""
    for batch in batches:
        # Copies of the text under other ids are left out here, not by a join condition that would deal the texts anew.
        batch = batch.filter(pc.equal(batch.column(1), batch.column(5)))
        for a, b in groups(batch.column(3)):
            part = batch.slice(a, b - a)
            words, at, places, hashes = _anchors(part.column(3))
            wanted = np.unique(part.column(4).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            places = places[np.isin(hashes, wanted)]
            # A window holds an anchor if it starts at most PERIOD - 1 words before it.
            near = np.zeros(len(words) + 1, np.int64)
            np.add.at(near, np.maximum(places - (PERIOD - 1), 0), 1)
            np.add.at(near, places + 1, -1)
            starts = np.flatnonzero(np.cumsum(near)[: len(words)] > 0)
            owner = np.searchsorted(at, starts, "right") - 1
            whole = starts + WINDOW_WORDS <= at[owner + 1]
            starts, owner = starts[whole], owner[whole]
            if not len(starts):
                continue
            one, two = sequence_hashes(words, WINDOW_WORDS)[starts], sequence_hashes(words, WINDOW_WORDS, second=True)[starts]
            rank = part.column(1).to_numpy(zero_copy_only=False)[owner]
            order = np.lexsort((rank, two, one))
            one, two, rank, owner, starts = one[order], two[order], rank[order], owner[order], starts[order]
            fresh = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
            smallest = rank[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
            given_up = rank > smallest
            yield pa.RecordBatch.from_arrays(
                [
                    _signed(np.where(given_up, mix(one + starts.astype(np.uint64) + mix(rank.view(np.uint64))), one)),
                    pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    pa.array(rank),
                    part.column(2).take(pa.array(owner)),
                    pa.array((starts - at[owner]).astype(np.int32)),
                    pa.array(given_up),
                ],
                ["one", "two", "rank", "nth", "start", "given_up"],
            )


def _cut(batches):
    for batch in batches:
        for a, b in groups(batch.column(1)):
            part, rows = batch.slice(a, b - a), []
            for text, first, starts in zip(*[part.column(i).to_pylist() for i in (1, 2, 3)]):
                words = text.encode().split()
                total = len(words)
                if not first and total >= WINDOW_WORDS:
                    words = []
                elif starts and first:
                    covered = np.zeros(total + 1, np.int64)
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, np.add(starts, WINDOW_WORDS), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:total] == 0)]
                rows.append((total, total - len(words), b" ".join(words).decode()))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["document", "n_words", "n_removed", "kept_words"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Returns ``document`` (the whole input row), ``n_words``, ``n_removed`` and
    ``kept_words``, the rest of the text joined by single spaces.  Words are runs
    without ASCII white space.  All windows are judged on the input.  A null
    text has no words; a null id comes after all others; rows that share an id
    are one document and don't count against each other.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"), F.unhex(F.sha2(text, 256)).alias("text_key"), rank.alias("rank"), text.alias("text"))

    # Equal texts are one; the smallest id stands for them.
    packed = keyed.select("text_key", "rank", "text").mapInArrow(_pack_anchors, "text_key binary, rank long, anchors binary")
    texts = saved(packed.groupBy("text_key").agg(F.min("rank").alias("first"), F.first("anchors").alias("anchors")), "anchors")

    met = Window.partitionBy("meet")
    anchors = texts.select("first", "anchors").where(F.length("anchors") > 0).mapInArrow(_open_anchors, "meet long, first long, shared long")
    anchors = anchors.withColumn("others", F.min("first").over(met) != F.max("first").over(met)).where("shared is not null or others")
    anchors = anchors.groupBy("first").agg(F.collect_set(F.coalesce("shared", "meet")).alias("wanted"))
    # Rows may share an id and yet differ in their texts, which are then numbered.
    names = texts.select("text_key", "first").withColumn("nth", F.row_number().over(Window.partitionBy("first").orderBy("text_key")))
    wanted = names.join(anchors, "first")

    # Both joins take the same columns of the texts, so that these are shuffled once.
    around = keyed.join(wanted, "text_key").select("document", "rank", "nth", "text", "wanted", "first")
    windows = around.mapInArrow(_open_windows, "one long, two int, rank long, nth int, start int, given_up boolean")
    windows = windows.withColumn("smallest", F.min("rank").over(Window.partitionBy("one", "two"))).where("given_up or rank > smallest")
    starts = windows.groupBy(F.col("rank").alias("first"), "nth").agg(F.collect_set("start").alias("starts"))

    decided = names.join(starts, ["first", "nth"], "left").select("text_key", "first", "starts")
    judged = keyed.join(decided, "text_key").select("document", "text", (F.col("rank") == F.col("first")).alias("is_first"), "starts")
    schema = judged.schema["document"].dataType.simpleString()
    return judged.mapInArrow(_cut, f"document {schema}, n_words long, n_removed long, kept_words string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` without the words that ``cut_repeats`` removes; other texts stay as they are."""
    cut = cut_repeats(docs.withColumn("_text", F.col("text")))
    text = F.when(F.col("n_removed") > 0, F.col("kept_words")).otherwise(F.col("document._text"))
    return cut.select(*[text.alias("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])
