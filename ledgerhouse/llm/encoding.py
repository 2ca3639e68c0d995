"""Tokenizing whole texts with a public tokenizer, each distinct word once.

Byte-level tokenizers never join what a space or line feed after a word
separates. So a text's ids are those of its words in sequence, and words that
repeat are looked up instead of encoded again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from pathlib import Path

from tokenizers import Tokenizer

KEPT, LONG = 400_000, 64  # words kept for lookup (about 200 bytes each), and the longest that is kept
# A word with the white space before it. It ends before a space or line feed that follows a visible character.
WORD = re.compile(r"(?:\A|[ \n])\s*\S*(?:[^\S \n]\s*\S*)*")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The tokenizer file ``name`` of ``folder``, by default of the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class Encoder(dict):
    """Ids of texts as little-endian numbers of ``width`` bytes; by key those of one word.

    Special tokens are not added; their strings in a text count as such unless
    ``plain``. Tokenizers that change texts first or cut words differently encode whole texts.
    """

    def __init__(self, file: bytes, plain: bool = False, kept: int = KEPT):
        super().__init__()
        self.kept = kept
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.tokenizer = Tokenizer.from_str(file.decode())
        self.tokenizer.encode_special_tokens = plain
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        spec = json.loads(file)
        cuts = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.by_word = not spec["normalizer"] and cuts.items() <= (spec["pre_tokenizer"] or {}).items()
        self.by_word &= not any(re.search(r"\s", token["content"]) or token["lstrip"] or token["rstrip"] for token in spec["added_tokens"])
        self.letters = str.maketrans(dict(enumerate(byte_alphabet())))

    def packed(self, ids: list[int]) -> bytes:
        return array("H" if self.width == 2 else "I", ids).tobytes()

    def _ids(self, word: str) -> bytes:
        # The tokenizer cuts after the last letter of a word, and between a line feed and a letter.
        if word.removeprefix(" ").isalpha():
            # What is left to do for letters alone is the model's work.
            letters = word.replace(" ", "Ġ") if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            return self.packed([token.id for token in self.model.tokenize(letters)])
        body = word.rstrip(".,;:!?")
        if body != word and body.removeprefix(" ").isalpha():
            return self[body] + self[word[len(body) :]]
        if word[0] == "\n" and word[1:2].isalpha():
            return self["\n"] + self[word[1:]]
        return self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word) if word else b""
        if len(word) <= LONG:
            if len(self) >= self.kept:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.by_word:
            return b"".join(map(self.__getitem__, WORD.findall(text)))
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
