"""Byte-pair encoding of documents through a trie of their distinct words.

The words of a group of documents are put in order, which lays out their trie
depth first.  Each trie node holds one state: the last token of the encoding of
the prefix that it stands for.  A prefix's state follows from those of shorter
prefixes, because an encoding is right exactly when every two neighbouring
tokens would stay apart if they were encoded alone.  So a prefix shared by many
words is worked out once, and a word's tokens are read off by walking back
through the states.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from adlens.llm.words import groups

# Texts are worked on in groups of about so many characters, longer ones in
# pieces of that length; both bound the memory of a task, never its result.
GROUP_CHARS = 2_000_000
MEMO_WORDS = 500_000
BEYOND_LATIN = re.compile("[^\x00-\u024f\u1e00-\u1eff\u2010-\u2027\u20ac]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class TrieEncoder:
    """Encodes and decodes with a word-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}
        self.packed = {t: i.to_bytes(4, "little") for i, t in self.token.items()}
        self.longest = max(map(len, self.vocab))
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern)
        self.slow_split = Split(Regex(pattern), "removed", invert=True)
        self.normalizer = Tokenizer.from_str(definition).normalizer
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.letters = str.maketrans({chr(b): c for b, c in enumerate(byte_letters())})
        self.apart: dict[tuple[str, str], bool] = {}
        # The encodings of known words, as packed ids and as decoded text.
        self.ids: dict[str, bytes] = {}
        self.text: dict[str, str] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Encode a short run of symbols by merging its best pair until none is left."""
        while len(symbols) > 1:
            ranks = [self.rank.get(p, 1 << 60) for p in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == 1 << 60:
                break
            i = ranks.index(best)
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end) and len(token) > len(self.end):
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether ``left`` followed by ``right`` encodes to just these two tokens (``left`` may be empty)."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > 2_000_000:
                self.apart.clear()
            known = self.merge(self.symbols(left) + self.symbols(right)) == ([left] if left else []) + [right]
            self.apart[left, right] = known
        return known

    def last_token(self, word: str, end: int, tokens: list[str], suffix: str) -> str:
        """The state of the prefix ``word[:end]``, from the states of the shorter ones."""
        vocab, apart = self.vocab, self.apart
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + suffix
            if token in vocab:
                known = apart.get((tokens[start], token))
                if known or known is None and self.stays_apart(tokens[start], token):
                    return token
        raise ValueError(f"no token ends {word[:end]!r}")

    def spelled(self, word: str) -> str:
        """The word in the letters that stand for its bytes."""
        if word.isascii() and word.isalpha():
            return word
        return word.encode("utf-8").decode("latin-1").translate(self.letters)

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet, in one depth-first pass over their trie."""
        before, tokens, suffix = "", [""], len(self.end)
        for letters, word in sorted([(self.spelled(w), w) for w in words.difference(self.ids)]):
            size = len(letters)
            shared, most = 0, min(size - 1, len(before))
            while shared < most and letters[shared] == before[shared]:
                shared += 1
            del tokens[shared + 1 :]
            for end in range(shared + 1, size):
                tokens.append(self.last_token(letters, end, tokens, ""))
            token = self.last_token(letters, size, tokens, self.end)
            found, at = [token], size - len(token) + suffix
            while at:
                token = tokens[at]
                found.append(token)
                at -= len(token)
            found.reverse()
            self.ids[word] = b"".join([self.packed[t] for t in found])
            self.text[word] = " ".join(found)
            before = letters[:-1]

    def decode(self, ids) -> str:
        """The tokens of ``ids`` joined by one space."""
        return " ".join([self.token[i] for i in ids])

    def words(self, text: str) -> list[str]:
        """Words of a text after composing accents and folding case letter by letter.

        Which characters are letters depends on the Unicode version, so texts
        with any beyond the Latin blocks are split by the tokenizers library.
        """
        if not text.isascii():
            if BEYOND_LATIN.search(text):
                return [w for w, _ in self.slow_split.pre_tokenize_str(self.normalizer.normalize_str(text))]
            text = unicodedata.normalize("NFC", text)
        return self.split.findall(text.lower())

    def pieces(self, text: str):
        """The text in runs of words and special tokens, long runs cut at white space."""
        for i, run in enumerate(self.at_special.split(text) if "<" in text else [text]):
            if i % 2:
                yield run, True
                continue
            while len(run) > GROUP_CHARS:
                blank = re.compile(r"[ \t\n\r]").search(run, GROUP_CHARS)
                if not blank:
                    break
                yield run[: blank.start()], False
                run = run[blank.start() :]
            yield run, False

    def encode(self, texts: list[str | None]):
        """For each text, an iterator over (ids as little-endian 32-bit integers, decoded text) of its pieces."""
        cut = [[(run if is_special else self.words(run), is_special) for run, is_special in self.pieces(t or "")] for t in texts]
        if len(self.ids) > MEMO_WORDS:
            self.ids.clear()
            self.text.clear()
        self.learn({w for doc in cut for run, is_special in doc if not is_special for w in run})
        for doc in cut:
            found = []
            for run, is_special in doc:
                if is_special:
                    found.append((self.packed[run], run))
                elif run:
                    found.append((b"".join(map(self.ids.__getitem__, run)), " ".join(map(self.text.__getitem__, run))))
            yield found


def _encoder(shared):
    """One encoder for each Python worker, kept between its tasks."""
    key = hash(shared.value)
    if _ENCODERS.get("key") != key:
        _ENCODERS.update(key=key, encoder=TrieEncoder(shared.value))
    return _ENCODERS["encoder"]


_ENCODERS: dict = {}


def _definition(path: str | None) -> str:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``n_tokens`` to documents with a ``text`` column.

    Text is encoded whole as the tokenizers library does with the same file and
    without added special tokens; special tokens written out in a text get
    their ids.  A null text counts as empty and gives an empty array.  Columns
    already named like the new ones are replaced.  ``tokenizer`` is the path of
    the vocabulary file, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    kept = docs.drop("token_ids", "n_tokens")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def run(batches):
        encoder = _encoder(shared)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for a, b in groups(batch.column(at), GROUP_CHARS):
                part = batch.slice(a, b - a)
                ids = [np.frombuffer(b"".join(p[0] for p in doc), "<u4").astype(np.int32) for doc in encoder.encode(part.column(at).to_pylist())]
                sizes = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(sizes)], [*part.schema.names, "token_ids", "n_tokens"])

    return kept.mapInArrow(run, f"{schema}, token_ids array<int>, n_tokens bigint")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document and return digests of both results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` of the ids as
    little-endian unsigned 32-bit integers and ``decoded_sha256`` of the decoded
    text in UTF-8.  One row per input row, whatever ids repeat; a null text
    counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def run(batches):
        encoder = _encoder(shared)
        for batch in batches:
            for a, b in groups(batch.column(1), GROUP_CHARS):
                part, rows = batch.slice(a, b - a), []
                for doc in encoder.encode(part.column(1).to_pylist()):
                    ids, text = hashlib.sha256(), hashlib.sha256()
                    for i, (raw, decoded) in enumerate(doc):
                        ids.update(raw)
                        text.update((" " * (i > 0) + decoded).encode())
                    rows.append((sum(len(p[0]) for p in doc) // 4, ids.hexdigest(), text.hexdigest()))
                n, ids, text = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(ids), pa.array(text)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
