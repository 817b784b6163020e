"""Token ids of byte-level vocabularies, for texts of any length.

On long white space tiktoken's word matcher takes time that grows with the square of the length, and gives
up on a million characters. Such runs are one word each, so they are cut out and merged without matching.
"""

from __future__ import annotations

import json
import re
from functools import cache, cached_property

import numpy as np
import tiktoken
from pyspark import SparkFiles

from starloom.llm.bpe import byte_symbols

# How byte-level vocabularies of this family split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space from this length on is cut out: the characters that Unicode calls so, as the pattern does.
LONG_RUN = 1000
_LONG_SPACE = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_RUN},}}")


class ByteCodec:
    """Encodes texts with a tokenizer's JSON file; ``special`` says whether special tokens' strings are those tokens."""

    def __init__(self, path: str, special: bool):
        with open(path, encoding="utf-8") as f:
            told = json.load(f)
        byte_of = {s: b for b, s in enumerate(byte_symbols())}
        added = {t["content"]: t["id"] for t in told["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in told["model"]["vocab"].items() if t not in added}
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.token_bytes[i] = token
        self._fast = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._special = tuple(added) if special else ()
        self._path, self._ranks = path, ranks

    @cached_property
    def _one_word(self) -> tiktoken.Encoding:
        """The same merges for a text that is taken as a single word."""
        return tiktoken.Encoding(f"{self._path} (one word)", pat_str=r"[\s\S]+", mergeable_ranks=self._ranks, special_tokens={})

    def _encode(self, text: str) -> np.ndarray:
        return self._fast.encode_to_numpy(text, allowed_special=set(self._special), disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
            # Before other characters, the last space belongs to what follows.
            end = run.end() if run.end() == len(text) or text.startswith(self._special, run.end()) else run.end() - 1
            parts += [self._encode(text[at:run.start()]), self._one_word.encode_to_numpy(text[run.start():end], disallowed_special=())]
            at = end
        parts.append(self._encode(text[at:]))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]


@cache
def byte_codec(file_name: str, special: bool = True) -> ByteCodec:
    """The codec of a file that was handed to the executors, once in each process."""
    return ByteCodec(SparkFiles.get(file_name), special)
