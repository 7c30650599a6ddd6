"""Byte-pair vocabularies read from a tokenizer file, for counting and for encoding.

The file is a byte-level byte-pair model in JSON.  Words repeat, so both readers
remember what they worked out for each; they stay alive in a Python worker from
task to task and forget everything once ``REMEMBERED`` words are reached.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark import SparkFiles

REMEMBERED = 1_000_000

#: How byte-level models split text before merging.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A blank after other white space, where splitting at blanks would part what belongs together.
RUN_OF_SPACE = re.compile(r"\s ")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file: itself where printable, else the next from code 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


def read_vocabulary(name: str) -> dict:
    """The parsed file, which the driver has sent to the executors under ``name``."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        found = json.load(file)
    split = found["pre_tokenizer"]
    if found["model"]["type"] != "BPE" or found["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
        raise ValueError(f"{name} is not a plain byte-level byte-pair model")
    return found


class MergeCounts(dict):
    """Number of tokens of a blank followed by a word; ``count`` gives that of a whole text.

    A word starts as a linked list of bytes.  A heap holds the adjacent pairs that
    the vocabulary merges, lowest rank first; each merge joins two neighbours and
    may add new pairs.  The count is the number of bytes less the merges made.
    """

    def __init__(self, vocabulary: dict) -> None:
        super().__init__()
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in vocabulary["model"]["merges"]]
        symbols = dict(byte_letters())
        for a, b in merges:
            symbols.setdefault(a + b, len(symbols))
        self.ranks = {}
        for rank, (a, b) in enumerate(merges):
            self.ranks.setdefault(symbols[a] << 32 | symbols[b], (rank, symbols[a + b]))
        self.special = [token["content"] for token in vocabulary["added_tokens"]]
        self.between = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.words = regex.compile(SPLIT)

    def merged_length(self, word: bytes) -> int:
        """Symbols left of a word after all merges."""
        ranks, symbols, end = self.ranks, list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = []
        for k in range(end - 1):
            pair = symbols[k] << 32 | symbols[k + 1]
            if pair in ranks:
                heap.append((ranks[pair][0], k, pair))
        heapq.heapify(heap)
        left = end
        while heap:
            _, k, pair = heapq.heappop(heap)
            other = after[k]
            if other >= end or symbols[k] << 32 | symbols[other] != pair:
                continue  # one of the two has been merged since
            symbols[k], symbols[other] = ranks[pair][1], -1
            left -= 1
            after[k] = following = after[other]
            if following < end:
                before[following] = k
                pair = symbols[k] << 32 | symbols[following]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair][0], k, pair))
            if before[k] >= 0:
                pair = symbols[before[k]] << 32 | symbols[k]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair][0], before[k], pair))
        return left

    def counted(self, text: str) -> int:
        return sum(self.merged_length(word.encode("utf-8")) for word in self.words.findall(text))

    def __missing__(self, word: str) -> int:
        self[word] = found = self.counted(f" {word}")
        return found

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one."""
        if len(self) > REMEMBERED:
            self.clear()
        parts = self.between.split(text)
        total = len(parts) - 1
        for part in parts:
            if RUN_OF_SPACE.search(part):
                total += self.counted(part)
            else:
                first, *words = part.split(" ")
                total += self.counted(first) + sum(map(self.__getitem__, words))
        return total


class TokenIds(dict):
    """Token ids (little-endian 32-bit numbers) of a blank followed by a word; ``encode`` gives those of a whole text."""

    def __init__(self, vocabulary: dict) -> None:
        super().__init__()
        letters = byte_letters()
        special = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
        ranks = {
            bytes(letters[letter] for letter in token): number
            for token, number in vocabulary["model"]["vocab"].items()
            if token not in special
        }
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)

    def encoded(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special=self.special), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        self[word] = found = self.encoded(f" {word}")
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED // 2:
            self.clear()
        if RUN_OF_SPACE.search(text) or any(" " in token for token in self.special):
            return self.encoded(text)
        first, *words = text.split(" ")
        return self.encoded(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def merge_counts(name: str) -> MergeCounts:
    return MergeCounts(read_vocabulary(name))


@lru_cache(maxsize=2)
def token_ids(name: str) -> TokenIds:
    return TokenIds(read_vocabulary(name))
