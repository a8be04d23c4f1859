"""Tokenizers loaded from tiktoken, tokenizers and sentencepiece vocabulary files.

Each tokenizer stores its file's content and is serialized with the job, so executors do not need
the file. Special token strings in the input are encoded as ordinary text. Each library is imported
lazily, only when its file format is used.
"""

import base64
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by common byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

_PIECE_CHARS = 1 << 14
# Positions where a SPLIT_PATTERN match always ends: before the first and the last character of a
# whitespace run, and where a run of ASCII letters or digits is followed by another ASCII character.
_SPACE = r"[^\S\x1c-\x1f]"
_NO_SPACE = r"[\S\x1c-\x1f]"
_SAFE_SPLIT_PATTERN = re.compile(
    rf"(?<={_NO_SPACE})(?={_SPACE})|(?={_SPACE}{_NO_SPACE})"
    r"|(?:(?<=[A-Za-z])(?![A-Za-z])|(?<=[0-9])(?![0-9]))(?=[\x00-\x7f])"
)


@dataclass(frozen=True)
class Codec:
    """A tokenizer that is ready for use in this process."""

    size: int
    """Exclusive upper bound on token ids, including ``end_id``."""
    end_id: int
    """End-of-document token id, or the first id past the vocabulary if it has no such token."""
    to_ids: Callable[[str], Iterable[Sequence[int]]]
    """Encodes a text as one or more chunks of token ids."""
    to_text: Callable[[list[int]], str]

    def encode(self, text: str) -> np.ndarray:
        """Encode a whole text as token ids and append ``end_id``."""
        chunks = [*self.to_ids(text), [self.end_id]]
        return np.concatenate([np.asarray(chunk, np.uint32) for chunk in chunks])

    def decode(self, ids: Sequence[int]) -> str:
        """Invert :meth:`encode`, except for any normalisation that the tokenizer applies."""
        return self.to_text([token_id for token_id in ids if token_id != self.end_id])


class Tokenizer(ABC):
    """A serializable tokenizer definition that can be sent to executors."""

    @staticmethod
    def load(path: str | None = None) -> "Tokenizer":
        """Load a tokenizer from a ``.tiktoken``, ``.json`` or ``.model`` file.

        The default is ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
        """
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise LookupError(
                    "Give the path of a vocabulary file, or set TOKENIZER_DIR"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        file = Path(path)
        if file.suffix == ".tiktoken":
            lines = map(bytes.split, file.read_bytes().splitlines())
            return ByteBPETokenizer(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            )
        if file.suffix == ".json":
            return JsonTokenizer(file.read_text("utf-8"))
        if file.suffix == ".model":
            return SentencePieceTokenizer(file.read_bytes())
        raise ValueError(f"{path} is not a .tiktoken, .json or .model file")

    @abstractmethod
    def open(self) -> Codec:
        """Build the codec and its lookup tables. Call this once per task and reuse the result."""


@dataclass(frozen=True)
class ByteBPETokenizer(Tokenizer):
    """A byte-level BPE tokenizer defined by each token's merge rank."""

    ranks: dict[bytes, int] = field(repr=False)

    def open(self) -> Codec:
        """Build a codec that encodes long texts in chunks, so memory scales only with the output."""
        import tiktoken

        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        def to_ids(text: str) -> Iterator[np.ndarray]:
            return (
                encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in _split_into_chunks(text)
            )

        return Codec(encoding.n_vocab + 1, encoding.n_vocab, to_ids, encoding.decode)


@dataclass(frozen=True)
class JsonTokenizer(Tokenizer):
    """A tokenizer saved as JSON by the ``tokenizers`` library."""

    definition: str = field(repr=False)
    end_token: str = "<|endoftext|>"

    def open(self) -> Codec:
        """Build a codec with truncation and padding disabled, overriding the file's settings."""
        import tokenizers

        model = tokenizers.Tokenizer.from_str(self.definition)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = True
        vocabulary = model.get_vocab()
        vocab_size = max(vocabulary.values()) + 1
        end_id = vocabulary.get(self.end_token, vocab_size)

        def to_ids(text: str) -> list[list[int]]:
            return [model.encode(text, add_special_tokens=False).ids]

        return Codec(max(vocab_size, end_id + 1), end_id, to_ids, model.decode)


@dataclass(frozen=True)
class SentencePieceTokenizer(Tokenizer):
    """A ``sentencepiece`` model."""

    model: bytes = field(repr=False)

    def open(self) -> Codec:
        """Build a codec that ends documents with the model's EOS id, if it has one."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        vocab_size = model.vocab_size()
        end_id = model.eos_id() if model.eos_id() >= 0 else vocab_size
        return Codec(
            max(vocab_size, end_id + 1),
            end_id,
            lambda text: [model.encode(text)],
            model.decode,
        )


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split a long text only at ``SPLIT_PATTERN`` match boundaries, so token ids are unchanged."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _PIECE_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
