"""Document fingerprints from chains of content words that follow common words.

Common words (anchors) occur in running text whatever its topic.  The next
content words after each anchor form a signature, and a document's fingerprint
is its set of signatures.  Fingerprints whose sizes differ too much can't be
alike, so each carries its size partition, and a comparison that asks for a
least likeness stops at the size bound before it looks at any signature.
``compare`` returns exact likenesses, however small, which leaves nothing to
prune.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adlens.llm.words import LETTERS_ONLY, groups, mix, word_hashes

# Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be but by for from has have he in is it not of on or that the this to was were which with
auf das dem den der des die ein eine für im ist mit nicht sich sie und von wird zu
au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une
al como con del el es las lo los no para por se su una y
""".split()
CHAIN = 2  # content words after an anchor
FEWEST = 4  # texts with fewer chains than this take every word as an anchor
LIKENESS = 0.8  # sizes of fingerprints in one partition differ by less than this share

_ANCHOR_HASHES = np.sort(word_hashes(pa.array(sorted(set(ANCHORS))), kinds=LETTERS_ONLY)[0])


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """The fingerprint of every text: its distinct 32-bit signatures, sorted.

    A text with words but without any chain has one signature, of all its
    words; an empty one has none.
    """
    words, at = word_hashes(texts, lower=True, kinds=LETTERS_ONLY)
    place = np.searchsorted(_ANCHOR_HASHES, words)
    common = _ANCHOR_HASHES[np.minimum(place, len(_ANCHOR_HASHES) - 1)] == words
    content = np.flatnonzero(~common)
    ahead = np.cumsum(~common)  # content words up to each word: the index of the next one
    ends = np.searchsorted(content, at[1:])  # where each text's content words end

    def chains(anchors: np.ndarray, end) -> np.ndarray:
        first = ahead[anchors]
        whole = first + CHAIN <= end
        anchors, first = anchors[whole], first[whole]
        found = words[anchors]
        for i in range(CHAIN):
            found = mix(found + words[content[first + i]])
        return found

    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    anchors = np.flatnonzero(common)
    kept = anchors[ahead[anchors] + CHAIN <= ends[owner[anchors]]]
    found, edges = chains(kept, len(content)), np.searchsorted(kept, at)
    out = []
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        own = found[a:b]
        if b - a < FEWEST and at[i + 1] > at[i]:
            own = np.concatenate([own, chains(np.arange(at[i], at[i + 1]), ends[i])])
            if not len(own):
                own = mix(np.cumsum(words[at[i] : at[i + 1]])[-1:])
        out.append(np.unique((own >> np.uint64(32)).astype("<u4")))
    return out


def encoded(fingerprint: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(fingerprint.tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def partition(fingerprint: np.ndarray, likeness: float = LIKENESS) -> int:
    """The size partition of a fingerprint; alike ones are in the same or in neighbouring partitions."""
    return int(math.log(len(fingerprint)) / -math.log(likeness)) if len(fingerprint) else -1


def jaccard(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Share of common signatures, or 0 once it can't reach ``least``; two empty sets are alike."""
    small, large = sorted((a, b), key=len)
    if not len(large):
        return 1.0
    if not len(small) or len(small) < least * len(large):
        return 0.0
    # Signatures beyond the other set's range can't be common.
    a, b = small[: np.searchsorted(small, large[-1], "right")], large[: np.searchsorted(large, small[-1], "right")]
    common = len(np.intersect1d(a, b, assume_unique=True))
    found = common / (len(small) + len(large) - common)
    return found if found >= least else 0.0


def compare(rows: DataFrame, text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """Fingerprint the column ``text`` and say how alike the texts in the columns ``others`` are to it.

    The text columns give way to ``fingerprint`` and ``size_partition``, and for
    each other text ``x`` to ``x_fingerprint`` and ``near_x`` (0 to 1).  All
    other columns stay, but for those that have the name of a new one.  Null
    texts count as empty, and two empty ones are alike.  Every row has a result
    of its own, also a repeated one.
    """
    texts = [text, *others]
    new = ["fingerprint string", "size_partition int", *(f for x in others for f in (f"{x}_fingerprint string", f"near_{x} double"))]
    names = [f.split()[0] for f in new]
    kept = [f for f in rows.schema if f.name not in (*texts, *names)]
    schema = StructType([*kept, *StructType.fromDDL(", ".join(new))])

    def run(batches):
        for batch in batches:
            own, *rest = ([s for a, b in groups(batch[x]) for s in signatures(batch[x].slice(a, b - a))] for x in texts)
            found = [pa.array(map(encoded, own), pa.string()), pa.array(map(partition, own), pa.int32())]
            for other in rest:
                found += [pa.array(map(encoded, other), pa.string()), pa.array(map(jaccard, own, other), pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *found], [*(f.name for f in kept), *names])

    return rows.select(*(f"`{f.name}`" for f in kept), *(f"`{x}`" for x in texts)).mapInArrow(run, schema)
