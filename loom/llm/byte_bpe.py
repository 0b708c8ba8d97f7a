"""Byte-level BPE encoding of whole texts.

The vocabulary comes from a tokenizer file of the tokenizers library. Texts are
encoded with the same merges by tiktoken, which is about six times as fast on words
it has not seen; the library itself takes the rare texts with special tokens or with
white space that tiktoken's splitter cannot handle, and both are compared once when a
file is loaded.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies of this kind cut a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Longer white space overflows the splitter's stack.
GAP = 10_000
_GAP = re.compile(rf"\s{{{GAP}}}")
_SAMPLE = "It's  a test:\n\n\t3 naïve 漢字 words, isn't it? \r\n 12.50€ \x00"


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the next from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes with the tokenizer file at ``path``; ids are little-endian ``dtype``.

    A special token's string inside a text becomes that token, as the library has it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype, self.code = (np.dtype("<u2"), "H") if size <= 1 << 16 else (np.dtype("<u4"), "I")
        values = {ord(symbol): byte for byte, symbol in byte_symbols().items()}
        self.special = special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(values[ord(c)] for c in token): i for token, i in self.tokenizer.get_vocab().items()
                 if token not in special}
        self.merger = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                                        special_tokens={})
        if self.merger.encode_ordinary(_SAMPLE) != self._library_ids(_SAMPLE):
            raise ValueError(f"{path} is not a byte-level BPE vocabulary whose ids follow its merges")

    def _library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of ``text``; none for a null or empty one."""
        text = text or ""
        hard = len(text) > GAP and _GAP.search(text) or any(name in text for name in self.special)
        ids = self._library_ids(text) if hard else self.merger.encode_ordinary(text)
        return np.frombuffer(array(self.code, ids), self.dtype)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker."""
    return TextEncoder(path)
