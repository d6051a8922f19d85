"""Encoding text into token ids with a ``tokenizers`` file, fast on large corpora.

Most words of a corpus are repeats.  For tokenizers that split text into words before
anything else, each different word is encoded once and then looked up, which gives the
same ids as encoding the whole text several times faster.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: The word pattern for which the short cut below holds, as it stands in the tokenizer file.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same pattern for text in lower case that only has ASCII and accented Latin letters.
_LATIN = "ß-öø-ſ"
_LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LATIN}]+|[0-9]|[^\sa-z0-9{_LATIN}]+")
_LATIN_TEXT = re.compile("[\t\n\r\x20-\x7eÀ-ÖØ-öø-įı-ňŊ-ſ]*")
#: Different words remembered at a time.
REMEMBERED = 1 << 20


class Encoder:
    """Token ids of whole texts by one tokenizer, given as the content of its JSON file."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        plan = json.loads(tokenizer)
        self.special = [t["content"] for t in plan.get("added_tokens") or []]
        kinds = [n["type"] for n in (plan.get("normalizer") or {}).get("normalizers", [])]
        steps = (plan.get("pre_tokenizer") or {}).get("pretokenizers", [])
        pattern = steps[0].get("pattern", {}).get("Regex") if steps else None
        self.by_word = (
            kinds == ["NFC", "Replace", "Lowercase"] and pattern == WORD_PATTERN
            and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        )
        self.known: dict[str, bytes] = {}
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = {c: split.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x180)}

    def __call__(self, text: str) -> np.ndarray:
        """The ids of ``text`` without special tokens around it."""
        if not self.by_word or not _LATIN_TEXT.fullmatch(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        words = _LATIN_WORDS.findall(text.lower())
        try:
            return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
        except KeyError:
            pass
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in {w for w in words if w not in self.known}:
            tokens = self.tokenizer.model.tokenize(word.translate(self.byte_names))
            self.known[word] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(1)
def shared_encoder(tokenizer: str) -> Encoder:
    """The encoder of this Python process, which remembers its words from task to task."""
    return Encoder(tokenizer)
