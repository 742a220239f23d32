"""Cut texts into lower-case words, a bounded number at a time.

A word is a run of digits, ASCII letters and characters beyond ASCII; only A to
Z are put in lower case.  Words are UTF-8 bytes, so a byte table does all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PIECE = 1 << 20
_TABLE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: bytes | None, piece: int = PIECE) -> Iterator[list[bytes]]:
    """Lists of the words of ``text``, in order, each from about ``piece`` bytes; null has none."""
    text, at = (text or b"").translate(_TABLE), 0
    while at < len(text):
        end = text.find(b" ", at + piece)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def utf8(column: pa.Array) -> list[bytes | None]:
    """The values of a string column as UTF-8 bytes."""
    return column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
