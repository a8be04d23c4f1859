"""Vectorized tokenization of text batches, without allocating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coursetrail.llm.arrays import is_run_start, flatten_text_bytes
from coursetrail.llm.hashing import hash_strings


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of its first matching pattern, or 0 if none match.

    All bytes above 127 must belong to the same class to avoid splitting UTF-8 characters.
    """
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


NON_BLANK = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """The vocabulary index of each word."""
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""
    starts: np.ndarray
    """The byte offset of each word within the batch."""

    @classmethod
    def split(
        cls, texts: pa.Array, class_table: bytes, fold_case: bool = True
    ) -> "Words":
        """Tokenize into maximal runs of one byte class. ``fold_case`` lowercases ASCII letters."""
        data, text_offsets = flatten_text_bytes(texts)
        raw_bytes = data.tobytes().lower() if fold_case else data.tobytes()
        class_ids = np.frombuffer(raw_bytes.translate(class_table) + b"\0", np.uint8)
        is_boundary = is_run_start(class_ids)
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        runs = pa.LargeStringArray.from_buffers(
            len(run_offsets) - 1, pa.py_buffer(run_offsets), pa.py_buffer(raw_bytes)
        )
        word_indices = np.flatnonzero(class_ids[run_offsets[:-1]])
        words = runs.take(word_indices).dictionary_encode()
        codes = words.indices.to_numpy().astype(np.intp)
        starts = run_offsets[word_indices]
        return cls(
            words.dictionary, codes, np.searchsorted(starts, text_offsets), starts
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]
