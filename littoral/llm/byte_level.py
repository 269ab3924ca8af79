"""Vocabulary files of byte-level tokenizers."""

from __future__ import annotations


def byte_level_tokens(definition: dict, suffix: str = "") -> dict[bytes, int]:
    """Bytes and id of each token of a byte-level BPE, without its added tokens.

    Such files write printable Latin-1 bytes as themselves and the others, in
    order, as the characters from number 256 on. A ``suffix`` that marks ends of
    words is kept as it is written.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {token["content"] for token in definition["added_tokens"]}
    out = {}
    for token, number in definition["model"]["vocab"].items():
        if token not in added:
            marked = bool(suffix) and token.endswith(suffix)
            stem = token.removesuffix(suffix) if marked else token
            out[bytes(byte_of[c] for c in stem) + (suffix.encode() if marked else b"")] = number
    return out
