"""Group spelling variants of frequent words, by pivotal pairs of letters.

Pairs of adjacent letters (grams) are ordered from rare to frequent.  One edit
can destroy at most one of two grams that don't overlap.  So of two words that
differ by one edit, the one whose rare grams end earlier has a gram among its two
chosen ones, the pivots, that the other has among its rarest grams too, its
prefix.  Where that gram stands is limited as well: the edit falls into one half
of the word, so the other half is the same in both words.  Gram and unchanged
half together look a word up; what is found is then verified.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import saved
from adlens.llm.words import groups

LEAST_LETTERS = 6
LEAST_COUNT = 5
COUNTED_WORDS = 500_000  # distinct words that a task counts before it passes them on

# Letters by Latin-1 code, A to Z in lower case; all else separates words.
LETTERS = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 0x20 for b in range(256)).lower()


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text, in Latin-1: runs of ASCII letters and of U+00C0 to U+00FF."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def frequent_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts, for words with enough of both letters and occurrences."""

    def count(batches):
        seen: dict[bytes, int] = {}

        def counted():
            words = pa.array([w.decode("latin-1") for w in seen], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for a, b in groups(batch.column(0)):
                for text in batch.column(0).slice(a, b - a).to_pylist():
                    for word in letter_runs(text):
                        if len(word) >= least_letters:
                            seen[word] = seen.get(word, 0) + 1
                if len(seen) > COUNTED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two places whose grams don't overlap and together cost least; ``places`` ascend.

    ``one`` holds the cheapest single place among the first ones, ``two`` the
    cheapest pair so far.
    """
    one, two = [], None
    for i, (place, cost) in enumerate(zip(places, costs)):
        apart = next((j for j in range(i - 1, -1, -1) if places[j] + 2 <= place), None)
        if apart is not None:
            pair = (one[apart][0] + cost, one[apart][1], place)
            two = min(two, pair) if two else pair
        one.append(min(one[-1], (cost, place)) if one else (cost, place))
    return two[1], two[2]


def lookups(word: str, ranks: dict[str, int]) -> tuple[int, list[tuple[str, int]], list[tuple[str, int]]]:
    """What a word looks others up with, and what others find it by.

    ``ranks`` orders all grams from rare to frequent.  Returns the rank of the
    last gram of the prefix and two lists of (key, place of its gram).  A key
    joins a gram to the half of the word that an edit leaves alone.  The keys to
    be found by also fit halves of words that are one letter shorter or longer.
    """
    n = len(word)
    grams = [word[i : i + 2] for i in range(n - 1)]
    own = [ranks[g] for g in grams]
    prefix = sorted(sorted(range(n - 1), key=own.__getitem__)[:3])
    last = max(own[i] for i in prefix)
    starts, ends = {m // 2 for m in (n - 1, n, n + 1)}, {m - m // 2 for m in (n - 1, n, n + 1)}
    asks = [(grams[p] + half, p) for p in pivots(prefix, [own[i] for i in prefix]) for half in (word[: n // 2] + "-", "-" + word[n // 2 :])]
    # Another place of the last gram counts as well.
    held = [i for i in range(n - 1) if own[i] <= last]
    found = [(grams[p] + half, p) for p in held for half in (*(word[:h] + "-" for h in starts), *("-" + word[n - h :] for h in ends))]
    return last, asks, found


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: every word with each one that differs by exactly one letter.

    The letter may be inserted, deleted or replaced.  ``words`` holds distinct
    words of at least four letters and their counts ``n``.
    """
    # The alphabet bounds the number of grams.
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("gram"))
    grams = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    ranks = words.sparkSession.sparkContext.broadcast({r.gram: i for i, r in enumerate(grams)})
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("asks", pa.bool_()), ("key", pa.string()), ("place", pa.int32()), ("last", pa.int32())])

    def entries(batches):
        for batch in batches:
            rows = []
            for word, n in zip(*(batch.column(i).to_pylist() for i in range(2))):
                last, asks, found = lookups(word, ranks.value)
                rows += [(word, n, True, key, place, last) for key, place in asks]
                rows += [(word, n, False, key, place, last) for key, place in found]
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    index = saved(words.select("word", "n").mapInArrow(entries, "word string, n long, asks boolean, key string, place int, last int"), "word-grams")
    one, two = index.where("asks").alias("one"), index.where("not asks").alias("two")
    limits = (F.col("one.last") <= F.col("two.last")) & (F.abs(F.col("one.place") - F.col("two.place")) <= 1)
    alike = F.levenshtein(F.col("one.word"), F.col("two.word"), 1) == 1
    pairs = one.join(two, (F.col("one.key") == F.col("two.key")) & limits & alike)
    sides = [F.struct(F.col(f"{side}.word").alias("word"), F.col(f"{side}.n").alias("n")) for side in ("one", "two")]
    pairs = pairs.select(F.least(*sides).alias("a"), F.greatest(*sides).alias("b")).distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(both.alias("p")).select(F.col("p.a.word").alias("word"), F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins with it.

    Each round follows every chain twice as far as the one before.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, factor: int = 5) -> DataFrame:
    """Every frequent word with the more usual word that it is a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  A
    word's form is, of those that differ by one letter, the one with the most
    occurrences (``form_n``; ties: the first in code-point order), if it has at
    least ``factor`` times as many as the word; otherwise null.  ``root`` is where
    the chain of forms ends, or the word itself.  Null and empty texts have no
    words; repeated rows count each time.
    """
    words = saved(frequent_words(docs, least_letters, least_count), "frequent-words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(near, "word", "left")
    usual = -F.col("best.less") >= factor * F.col("n")
    found = saved(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
