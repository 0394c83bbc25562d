"""Encoding texts as token ids, inside Spark's Python workers."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable
from functools import cache
from unicodedata import is_normalized

from tokenizers import Tokenizer

#: The longest word that a worker remembers; each takes about 200 bytes.
LONGEST_REMEMBERED = 64
#: Python's ``split`` takes these for blanks, tokenizers don't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Punctuation that is encoded apart from the word it follows. Special tokens end in ``>``.
ENDINGS = ".,!?;:\"#$%&*)]"
#: Byte-level vocabularies spell each byte as one visible character: bytes that are visible in Latin-1 as
#: themselves, the others as the characters from U+0100 on, in order.
UNSEEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
SPELLING = {byte: 0x100 + i for i, byte in enumerate(UNSEEN_BYTES)}


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """The ids of words, as little-endian 32-bit integers, encoded when first asked for.

    A word that ends in punctuation is put together from its letters and the punctuation, which the
    tokenizer never joins; so ``end``, ``End,`` and ``end.`` need one encoding between them. Plain
    lower-case words need no normalising or splitting and go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def encode(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(ENDINGS)
        if core and core != word and core[-1].isalpha():
            ids = self[core] + self[word[len(core) :]]
        elif word.isalpha() and word.islower() and is_normalized("NFC", word):
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(SPELLING)
            ids = packed([token.id for token in self.model.tokenize(spelled)])
        elif word.isascii() and word.isalpha():
            ids = self[word.lower()]
        else:
            ids = self.encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def text_encoder(path: str, remembered: int = 1_000_000) -> Callable[[str | None], bytes]:
    """Encodes a text as the ids that the tokenizer at ``path`` gives it, without special tokens.

    For byte-level tokenizers that ignore letter case and drop the white space between words, so that
    each word can be encoded by itself. Workers keep up to about ``remembered`` words from one task to the next.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    known = WordIds(Tokenizer.from_file(path))

    def encode_text(text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in SEPARATORS):
            return known.encode(text)
        if len(known) > remembered:
            known.clear()
        return b"".join(map(known.__getitem__, text.split()))

    return encode_text
