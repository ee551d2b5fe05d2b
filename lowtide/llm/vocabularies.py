"""Adapters for public tokenizers that return the character offsets of each token in a text."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np

Encoder = Callable[[str], tuple[np.ndarray, np.ndarray]]

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# The standard byte-level BPE pre-tokenization pattern. Whitespace is matched 65,536 characters at a time,
# because the regex engine's stack overflows on a run of a million.
BYTE_BPE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"
_MAX_FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, broadcast to executors so that they do not need a local copy."""

    suffix: str
    content: bytes
    split_pattern: str

    @classmethod
    def read(
        cls, path: str | Path | None = None, split_pattern: str = BYTE_BPE_SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a ``.tiktoken``, ``.json`` (Hugging Face tokenizers) or ``.model`` (SentencePiece) file.

        Defaults to ``DEFAULT_TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
        ``split_pattern`` is needed only for ``.tiktoken`` files, which contain just the merge ranks.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        if (
            path.suffix not in _ENCODER_FACTORIES
            or path.stat().st_size > _MAX_FILE_BYTES
        ):
            raise ValueError(f"{path} is not a tokenizer file of a known kind and size")
        return cls(path.suffix, path.read_bytes(), split_pattern)

    def encoder(self) -> Encoder:
        """Return a function from text to token start and end offsets in code points. Special tokens are plain text."""
        return _ENCODER_FACTORIES[self.suffix](self)


def _make_tiktoken_encoder(vocabulary: Vocabulary) -> Encoder:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=vocabulary.split_pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    byte_lengths_by_rank = np.zeros(max(ranks.values()) + 1, np.int64)
    byte_lengths_by_rank[list(ranks.values())] = [len(token) for token in ranks]

    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        byte_lengths = byte_lengths_by_rank[
            encoding.encode_to_numpy(text, disallowed_special=())
        ]
        byte_ends = np.cumsum(byte_lengths)
        # A token may contain part of a multi-byte character; its span then covers the whole character.
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    return encode


def _make_huggingface_encoder(vocabulary: Vocabulary) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: _split_offsets(
        tokenizer.encode(text, add_special_tokens=False).offsets
    )


def _make_sentencepiece_encoder(vocabulary: Vocabulary) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary.content)
    return lambda text: _split_offsets(
        processor.encode(text, return_type="offset_mapping")["offsets"]
    )


def _split_offsets(offsets: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    return starts, ends


_ENCODER_FACTORIES = {
    ".tiktoken": _make_tiktoken_encoder,
    ".json": _make_huggingface_encoder,
    ".model": _make_sentencepiece_encoder,
}
