"""Token ids of a byte-level BPE vocabulary, the same in every task.

The vocabulary file is read once where the job is planned and handed to the
tasks, so executors need no copy of it.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
"""How this family of vocabularies cuts a text before merging bytes."""
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}+(?!\Z)")
"""White space before a word that is long enough to exhaust the pattern matcher's stack."""


def _byte_letters() -> dict[str, int]:
    """The printable letters by which the file writes bytes: printable bytes as themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeTokenizer:
    """Encodes texts with the vocabulary of a ``tokenizers`` JSON file; ids rank the merges.

    An added token that stands in a text, such as ``<|endoftext|>``, becomes its own id, and
    the text on either side is cut by itself.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        self.added = {x["content"]: x["id"] for x in data.get("added_tokens", [])}
        self.vocabulary = {token: i for token, i in data["model"]["vocab"].items() if token not in self.added}

    def __getstate__(self) -> dict:
        return {"added": self.added, "vocabulary": self.vocabulary}

    @cached_property
    def added_tokens(self) -> re.Pattern:
        """Finds added tokens, the longest where several begin."""
        return re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        letters = _byte_letters()
        ranks = {bytes(letters[x] for x in token): i for token, i in self.vocabulary.items()}
        return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text."""
        ids, begin = [], 0
        for found in self.added_tokens.finditer(text):
            ids += [*self.encode_plain(text[begin : found.start()]), self.added[found[0]]]
            begin = found.end()
        return ids + self.encode_plain(text[begin:])

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a text without added tokens. Long white space is cut before its last character, where ``SPLIT`` cuts it too."""
        cuts = [0, *(found.end() - 1 for found in LONG_SPACE.finditer(text)), len(text)]
        return [token for begin, end in zip(cuts[:-1], cuts[1:], strict=True) for token in self.encoding.encode_ordinary(text[begin:end])]
