"""Token ids of texts, by the byte-level BPE vocabulary of a tokenizer folder."""

from __future__ import annotations

import base64
from collections.abc import Callable

# The pattern by which this vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_ID = 50256


def encoder(folder: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids, the same as ``byte_bpe_50k.json`` of ``folder`` gives.

    It reads the rank file of the same vocabulary, which encodes about three
    times as fast.  All ids fit in 16 bits.
    """
    import tiktoken

    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_ID})
    return lambda text: bpe.encode(text, allowed_special="all") if END_OF_TEXT in text else bpe.encode_ordinary(text)
