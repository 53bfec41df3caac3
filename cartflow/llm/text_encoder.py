"""Text encoding that matches a ``tokenizers`` tokenizer exactly and is several times faster where fast paths apply."""

import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartflow.llm.arrays import split_words

# Token ids are stored in the format that trainers memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")
# A task clears its word cache once it exceeds this many entries.
WORD_CACHE_SIZE = 500_000

# Latin-1 letters and common trailing punctuation. No Unicode normalization form composes any two of them.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PUNCTUATION = ".,;:!?"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{PUNCTUATION}]*)")


def broadcast_tokenizer(spark: SparkSession, path: Path | str) -> Broadcast:
    """Broadcast a tokenizer from a file on the driver. It is deserialized once per Python worker, not once per task."""
    return spark.sparkContext.broadcast(Tokenizer.from_file(str(path)))


class TextEncoder:
    """Encode text to token ids, enabling each fast path only if it matches the tokenizer on probe inputs.

    If whitespace only separates words, each word is tokenized on first use and cached.
    If letters are also normalized independently and split from trailing punctuation, a plain word
    goes straight to the tokenizer's model, skipping the steps that dominate the library's runtime.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}
        self._spelling: dict[int, str] = {}

        words = ["Two", "words,", "3", "é!", "'s"]
        whitespace_probes = (
            space + space.join(words) + space for space in [*" \t\n\v\f\r", " \n\n "]
        )
        self._goes_by_words = set(map(self._by_library, whitespace_probes)) == {
            b"".join(map(self._by_library, words))
        }
        if self._goes_by_words and tokenizer.normalizer and tokenizer.pre_tokenizer:
            self._spelling = {ord(letter): self._spelled(letter) for letter in LETTERS}
            probes = [
                LETTERS,
                LETTERS[::-1] + PUNCTUATION,
                *LETTERS,
                *(f"Word{mark}" for mark in PUNCTUATION),
            ]
            probes += [
                token.content for token in tokenizer.get_added_tokens_decoder().values()
            ]
            if any(self._learn(word) != self._by_library(word) for word in probes):
                self._known, self._spelling = {}, {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        if not self._goes_by_words:
            return (
                np.frombuffer(self._by_library(text), np.uint32)
                for text in texts.to_pylist()
            )
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        words = split_words(texts)
        get_cached = self._known.get
        ids_by_code = [
            get_cached(word) or self._learn(word)
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        token_ids = pa.array(ids_by_code, pa.large_binary()).take(words.codes)
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, token_ids),
            pa.scalar(b"", token_ids.type),
        )
        return (np.frombuffer(ids, np.uint32) for ids in joined.to_pylist())

    def _learn(self, word: str) -> bytes:
        plain_match = self._spelling and PLAIN_WORD.fullmatch(word)
        if not plain_match:
            ids = self._by_library(word)
        elif plain_match[2]:
            ids = b"".join(
                [
                    self._known.get(part) or self._learn(part)
                    for part in plain_match.groups()
                ]
            )
        else:
            ids = array(
                "I",
                [token.id for token in self._tokenize(word.translate(self._spelling))],
            ).tobytes()
        self._known[word] = ids
        return ids

    def _by_library(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _spelled(self, letter: str) -> str:
        """Return the letter after normalization and pre-tokenization."""
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            self._tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(part for part, _ in parts)
