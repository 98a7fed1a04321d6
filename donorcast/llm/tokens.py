"""Token ids of whole texts, fast.

``WordTokenizer`` reads the JSON file of a byte-pair tokenizer that works word
by word (lower case, white space dropped, a suffix marks the end of a word) and
gives exactly the ids of the ``tokenizers`` library.  White space always
separates tokens, so ids are looked up per chunk between white space and
remembered.  Unseen Latin chunks are merged by ``tiktoken``; any other chunk
goes to ``tokenizers`` itself.
"""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

_END = b"\xff"  # ends a word; no UTF-8 text has this byte
_LATIN = regex.compile("[!-;=-~¡-ɏ]+")  # without '<', which opens special tokens
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_REMEMBERED = 400_000


def _byte_names() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordTokenizer(dict):
    """Maps a chunk of UTF-8 bytes to its ids, as little-endian 32-bit numbers."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        suffix, names = model["end_of_word_suffix"], _byte_names()
        values = {name: byte for byte, name in names.items()}

        def content(token: str) -> bytes:
            stem = token.removesuffix(suffix)
            return bytes(values[c] for c in stem) + _END * (stem != token)

        tokens = [*names.values(), *(n + suffix for n in names.values()), *(a + b for a, b in model["merges"])]
        contents = [content(t) for t in tokens]
        self.packed = [model["vocab"][t].to_bytes(4, "little") if t in model["vocab"] else None for t in tokens]
        ranks = {c: k for k, c in enumerate(contents)} | {_END: len(contents)}
        self.merged = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.reference = Tokenizer.from_str(definition)

    def __missing__(self, chunk: bytes) -> bytes:
        if chunk[-1:] in (b",", b".") and chunk[:-1].isalpha():
            return self[chunk[:-1]] + self[chunk[-1:]]  # the word is remembered once
        if chunk.isalpha():  # ASCII letters only
            found = self._merge(chunk.lower())
        else:
            text = chunk.decode("utf-8", "replace")
            if _LATIN.fullmatch(text):  # composed characters only, so there is nothing to normalise
                found = b"".join(self._merge(part.encode()) for part in _PARTS.findall(text.lower()))
            else:
                found = np.array(self.reference.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= _REMEMBERED:
            self.clear()
        self[chunk] = found
        return found

    def _merge(self, word: bytes) -> bytes:
        return b"".join([self.packed[k] for k in self.merged(word + _END)])

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))
