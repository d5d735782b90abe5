"""Token ids of whole texts, for use inside Spark tasks."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken

#: Merge ranks of a byte-level BPE vocabulary, and the pattern that cuts texts into words for it.
RANKS_FILE = "byte_bpe_50k.tiktoken"
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's one special token comes after its ranks. It is recognised where a text holds it.
END_OF_TEXT = "<|endoftext|>"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class TextEncoder:
    """Encodes texts with a file of byte-level BPE ranks; adds no tokens of its own."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})

    def ids(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def plain_ids(self, text: str) -> np.ndarray:
        """Token ids of ``text``, in which the end-of-text token's name is ordinary text."""
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype("int64")

    def tokens(self) -> list[bytes]:
        """The bytes of every token by its id."""
        return [self._encoding.decode_single_token_bytes(i) for i in range(self._encoding.n_vocab)]
