"""Token ids of whole texts, with the ids of frequent words remembered.

Byte-pair tokenizers never merge across the borders of their word pattern, so a
text's ids are the ids of its words put together. Most words of a corpus repeat;
each Python worker encodes a word once and looks it up afterwards.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: White space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0  -     　"
_LETTER = r"A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII punctuation but the apostrophe, which can start a word such as 'll.
_MARK = r"!-&(-/:-@\[-`{-~"

#: Splits between words for tokenizers that keep white space and put one space before a word.
_KEEPS_SPACE = re.compile(
    rf" ?[{_LETTER}]++(?=[{_MARK}{_SPACE}]|\Z)| ?[{_MARK}]++(?=[{_LETTER}{_SPACE}]|\Z)"
    rf"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]"
)
#: The same for tokenizers that drop white space.
_DROPS_SPACE = re.compile(rf"[{_LETTER}]++(?=[{_MARK}{_SPACE}]|\Z)|[{_MARK}]++(?=[{_LETTER}{_SPACE}]|\Z)|[^{_SPACE}]+")

#: Characters of remembered words per Python worker, which take about 350 MB.
REMEMBERED = 16_000_000


def tokenizer_definition(path: str) -> str:
    """The tokenizer's JSON definition; a bare file name is looked up in the folder TOKENIZER_DIR."""
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts as the tokenizer does without special tokens; ids come as little-endian unsigned 32-bit bytes."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        # a text that holds one of the tokenizer's own tokens isn't divided into words
        own = [re.escape(token["content"]) for token in parts.get("added_tokens") or []]
        self.own_tokens = re.compile("|".join(own) if own else r"(?!)", re.I)
        normal, split = json.dumps(parts.get("normalizer")), parts.get("pre_tokenizer") or {}
        self.words = None
        if normal == "null" and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space"):
            self.words = _KEEPS_SPACE
        elif r'"\\s+"' in normal and split.get("type") == "Sequence" and split["pretokenizers"][0].get("behavior") == "Removed":
            self.words = _DROPS_SPACE
        self.known: dict[str, bytes] = {}
        self.size, self.most = 0, remembered

    def __call__(self, text: str | None) -> bytes:
        if self.words is None or text and self.own_tokens.search(text):
            return self._ids([text or ""])[0]
        words = self.words.findall(text or "")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn(words)
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        if self.size > self.most:
            self.known.clear()
            self.size = 0
        new = [w for w in set(words) if w not in self.known]
        self.known.update(zip(new, self._ids(new)))
        self.size += sum(map(len, new))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def encoder(definition: str, remembered: int) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(definition, remembered)


def documents_as_ids(batch: pa.RecordBatch, definition: str, end_id: int = 0, remembered: int = REMEMBERED) -> list[bytes]:
    """The ids of each text of the batch followed by the end id."""
    encode, end = encoder(definition, remembered), np.array([end_id], "<u4").tobytes()
    return [encode(text.as_py()) + end for text in batch.column("text")]
