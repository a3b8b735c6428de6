"""Token ids of many texts with a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from string import punctuation

from tokenizers import Tokenizer

def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordIds(dict):
    """Ids of single words, looked up or else encoded once.

    A line end within a word cuts it in two. A word of Latin letters goes straight to the tokenizer's merge model, and punctuation behind it
    is encoded apart, as the tokenizer itself splits the two. Any other word takes the full way.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, at_start: _WordIds | None = None):
        super().__init__()
        self.at_start = self if at_start is None else at_start
        self.tokenizer, self.model, self.lead = tokenizer, tokenizer.model, lead
        self.lowers = self.full("A") == self.full("a")
        spelled = {c: "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))) for c in range(33, 256)}
        self.spelling = {c: part for c, part in spelled.items() if part}
        self.spelled_lead = "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(lead + "a"))[:-1]
        self.line_end, self.tails = self.full("\n"), {}

    def full(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if self.lead and not word[:1].strip():
            # Behind a space comes white space or the end: there a tokenizer that keeps spaces may join them.
            self[word] = None
            return None
        before, line_end, after = word.partition("\n")
        if line_end and after[:1].strip():
            return self[before] + self.line_end + self.at_start[after]
        letters = word.rstrip(punctuation)
        if not letters.isalpha() or not letters.isascii() and max(letters) > "\xff":
            ids = self.full(self.lead + word)
        elif len(letters) < len(word):
            tail = word[len(letters):]
            if tail not in self.tails:
                self.tails[tail] = self.full(tail)
            return self[letters] + self.tails[tail]
        elif self.lowers and letters != letters.lower():
            return self[letters.lower()]
        else:
            plain = letters if letters.isascii() else letters.translate(self.spelling)
            ids = array("I", [token.id for token in self.model.tokenize(self.spelled_lead + plain)]).tobytes()
        self[word] = ids
        return ids


class WordCachingEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``.

    These tokenizers never join characters across the start of a white-space run, so a text is cut
    before its single spaces and each distinct word is encoded once. The cache is emptied when it
    reaches ``most_words``. Texts that spell out a special token, or in which spaces may join, are
    encoded as a whole.
    """

    def __init__(self, definition: str, most_words: int = 1 << 19):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_words = most_words
        self.first = _WordIds(self.tokenizer, "")
        keeps_spaces = self.first.full("a b") != self.first.full("a") + self.first.full("b")
        self.later = _WordIds(self.tokenizer, " ", self.first) if keeps_spaces else self.first

    def _encoded(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.first.full(text)
        first, *later = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except TypeError:  # One of the words has no ids of its own.
            return self.first.full(text)

    def __call__(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers in a row; null counts as empty."""
        result = []
        for text in texts:
            result.append(self._encoded(text) if text else b"")
            for words in (self.first, self.later):
                if len(words) > self.most_words:
                    words.clear()
                if len(words.tails) > self.most_words:
                    words.tails.clear()
        return result
