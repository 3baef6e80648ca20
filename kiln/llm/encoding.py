"""Token ids of whole texts, exactly as a ``tokenizers`` file gives them, at the speed of a word lookup."""

from __future__ import annotations

import os
import re
from array import array

# White space other than a space or line feed, and runs of those two: such texts are cut with the slower pattern.
OTHER_SPACE = [*"\t\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]
IRREGULAR_SPACE = ["  ", "\n\n", " \n", "\n ", *OTHER_SPACE]
# A single space or line feed between two visible characters. No pre-token of the supported files spans one.
WORD_CUT = re.compile(r"(?<=\S) (?=\S)|(?<=\S)(?=\n\S)")
# A word of composed Latin letters with the line feed before it and the marks after it: up to three pre-tokens.
PLAIN_WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    Both supported kinds of file (byte-level and word-end BPE) cut a text at every single space before they merge,
    so a text's ids are the ids of its words in order.  Texts that hold the opening of a special string go to the
    tokenizer whole.  The memory of words is emptied when it reaches ``max_words``.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        # A byte-level word starts with its space; a word-end vocabulary drops spaces.
        self.lead = self.letters[0x20] if len(self._ids([" "])[0]) else ""
        self.marks = {"": b""}
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _mark(self, mark: str) -> bytes:
        if mark not in self.marks:
            self.marks[mark] = self._ids([mark])[0]
        return self.marks[mark]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space, or begin with their line feed."""
        odd, known, marks = [], self.known, self.marks
        for word in words:
            plain = PLAIN_WORD.fullmatch(word)
            if plain is None:
                odd.append(word)
                continue
            feed, stem, after = plain.groups()
            ids = known.get(key := feed + stem)
            if ids is None:
                letters = stem.lower() if self.lowers else stem
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(self.letters)
                tokens = self.tokenizer.model.tokenize(letters if feed else self.lead + letters)
                ids = known[key] = self._mark(feed) + array("I", [t.id for t in tokens]).tobytes()
            if after:
                known[word] = ids + (marks.get(after) or self._mark(after))
        known.update(zip(odd, self._ids([w if w[:1] == "\n" else " " + w for w in odd])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.max_words:
            self.known.clear()
        words = []
        for text in texts:
            if "<|" in text:
                words.append([text])
            elif any(space in text for space in IRREGULAR_SPACE):
                words.append(WORD_CUT.split(text))
            else:
                words.append(text.replace("\n", " \n").split(" "))
        self._learn({w for parts in words for w in parts[1:]}.difference(self.known))
        firsts = self._ids([parts[0] for parts in words])
        return [first + b"".join(map(self.known.__getitem__, parts[1:])) for first, parts in zip(firsts, words)]
