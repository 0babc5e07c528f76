"""Exact byte-pair encoding and decoding without running the merges.

For every prefix of a word, byte-pair encoding has one last token.  It is the one
among the tokens that end there which the last token of the rest before it can
stand beside: merging would leave the border between the two alone.  So one walk
over the word finds the last token of every prefix, and following them back from
the end gives the ids.  The time grows with the word's length, however long it is.
"""

from __future__ import annotations

import functools
import json
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import release_memory, slices

ENCODED = "doc_id long, ids array<int>"
#: The pre-tokenizer's pattern of byte-level vocabularies of this family.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Chunks whose ids a worker keeps; a full memory is emptied and fills again.
KEPT_CHUNKS = 600_000
LONGEST_KEPT_CHUNK = 64


def shown_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies: themselves if printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary(dict):
    """A byte-level BPE vocabulary; as a dictionary, the ids of each chunk of text asked for so far.

    Ids are kept as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte = shown_bytes()
        ids = content["model"]["vocab"]
        plain = lambda token: bytes(byte[c] for c in token).decode("latin-1")
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # rank, left and right of the merge that makes a token
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            token = ids[left + right]
            if token in self.made:
                raise ValueError(f"two merges make {left + right!r}, so a prefix may have two last tokens")
            self.rank[ids[left], ids[right]] = rank
            self.made[token] = rank, ids[left], ids[right]
        self.suffixes = ahocorasick.Automaton()
        for token, i in ids.items():
            if i in self.made or len(token) == 1:
                self.suffixes.add_word(plain(token), (i, len(token)))
        self.suffixes.make_automaton()
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        spelled = {i: plain(token).encode("latin-1") for token, i in ids.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(token) for token in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.words: dict[str, bytes] = {}
        self.beside: dict[tuple[int, int], bool] = {}

    def stand_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring tokens alone.

        Undoes the merges on either side of the border, the latest first.  A merge
        across it would have come first if its rank is lower; on a tie, the merge
        further left comes first.
        """
        before = float("inf")
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < before:
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or made_left is not None and made_left[0] > made_right[0]:
                before, left = made_left[0], made_left[2]
            else:
                before, right = made_right[0] + 0.5, made_right[1]

    def word(self, word: bytes) -> list[int]:
        """The ids of one word of the pre-tokenizer."""
        tokens, lengths = [0] * (len(word) + 1), [0] * (len(word) + 1)
        known, done = self.beside, 0
        for end, (token, length) in self.suffixes.iter(word.decode("latin-1")):
            if done > end:
                continue
            start = end + 1 - length
            if start:
                pair = tokens[start], token
                apart = known.get(pair)
                if apart is None:
                    apart = known[pair] = self.stand_apart(*pair)
                if not apart:
                    continue
            done = end + 1
            tokens[done], lengths[done] = token, length
        ids, at = [], len(word)
        while at:
            ids.append(tokens[at])
            at -= lengths[at]
        return ids[::-1]

    def __missing__(self, chunk: str) -> bytes:
        ids = b""
        for word in WORDS.findall(chunk):
            known = self.words.get(word)
            if known is None:
                found = self.word(word.encode())
                known = struct.pack(f"<{len(found)}I", *found)
                if len(word) <= LONGEST_KEPT_CHUNK:
                    self.words[word] = known
            ids += known
        if len(chunk) <= LONGEST_KEPT_CHUNK:
            self[chunk] = ids
        return ids

    def plain(self, text: str) -> bytes:
        """The ids of text without special tokens.

        No word reaches across a space between two characters that aren't white
        space, so the text is cut there into chunks, most of which are known.
        """
        if not text:
            return b""
        if re.search(r"\s\s", text):
            chunks = re.split(r"(?<=\S)(?= \S)", text)
        else:
            first, *others = text.split(" ")
            chunks = [first, *[" " + chunk for chunk in others]]
        return b"".join(map(self.__getitem__, chunks))

    def forget(self) -> None:
        self.clear()
        self.words.clear()
        self.beside.clear()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens spelled in it are themselves."""
        if len(self) > KEPT_CHUNKS:
            self.forget()
        ids, at = [], 0
        for found in self.special_pattern.finditer(text):
            ids += [self.plain(text[at : found.start()]), struct.pack("<I", self.special[found[0]])]
            at = found.end()
        return np.frombuffer(b"".join([*ids, self.plain(text[at:])]), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.letters[places].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: doc_id and `ids`, those of its text.

    A null text counts as empty; repeated rows stay repeated.  Every executor must be
    able to read `tokenizer_path`.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer_path)
        for batch in slices(batches):
            encoded = [known.encode(text.as_py() or "") for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            ids = np.concatenate([np.empty(0, "<u4"), *encoded]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])
        known.forget()
        release_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds `text`, decoded from the column `ids`; a column of that name is replaced.

    Null ids count as none.  Bytes that aren't UTF-8 become replacement characters.
    Every executor must be able to read `tokenizer_path`.
    """
    encoded = encoded.drop("text")
    place = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer_path)
        for batch in slices(batches):
            ids = batch.column(place)
            numbers = ids.values.to_numpy()
            texts = [known.decode(numbers[start:end]) for start, end in pairwise(ids.offsets.to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, text string")
