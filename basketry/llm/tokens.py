"""Token ids of whole texts by the tokenizers library, each distinct word encoded once.

Byte-level BPE starts a new unit at the space before a word, and tokenizers
that drop white space start one after it. Both encode " word" alike wherever
it stands, so a text's ids are those of its words, one after the other. Words
repeat, so looking them up is several times faster than encoding the text. Most
tokenizers also start one at a line end, which then parts words as a space does.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

# A space amid white space, or one after white space at the end, belongs to a longer unit.
JOINED_SPACE = re.compile(r"\s (?:\s|\Z)")
LINE_END = re.compile(r"\n(?<=\S\n)")
MARK = "\x01"  # stands between words that are encoded in one go, and before those without a space
TOGETHER = 50
TEXT_AT_ONCE = 1 << 20  # characters of text whose new words are learnt together


class WordCache:
    """Encodes texts as little-endian unsigned 32-bit ids in bytes.

    For tokenizers whose units never reach over a space into the next word.
    No special tokens are added. Their names in a text become those tokens, as
    the tokenizers library has it by default; with ``plain_names`` they are
    ordinary text. At most ``2 * limit`` words are held: once ``limit`` new ones
    have come, those not used since the last time are forgotten.
    """

    def __init__(self, path: str, limit: int = 750_000, plain_names: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_names
        names = [] if plain_names else [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.names = re.compile("|".join(names)) if names else None
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Marks that are units of their own after a letter.
        self.stops: dict[str, bytes] = {}
        for stop in ",.":
            word, both = self._encode([" a", f" a{stop}"])
            if both.startswith(word) and len(both) == len(word) + 4:
                self.stops[stop] = both[len(word) :]
        # Whether a line's last word and the next line's first one are encoded apart.
        ends = [f"a{c}" for c in f"a1{string.punctuation}"]
        apart, (start,) = self._encode(ends), self._encode(["\nb"])
        self.lines_apart = [ids + start for ids in apart] == self._encode([f"{end}\nb" for end in ends])
        # The ids of a mark between two words. Its last one must occur in no other word.
        a, mark, b, all_three = self._encode([" a", f" {MARK}", " b", f" a {MARK} b"])
        self.mark = np.frombuffer(mark, "<u4") if a + mark + b == all_three else None

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, units: list[str]) -> list[bytes]:
        """The ids of words that each begin with a space, many words at a time."""
        if self.mark is None:
            return self._encode(units)
        result, width = [], 4 * len(self.mark)
        for ids in self._encode([f" {MARK}".join([*units[i : i + TOGETHER], ""]) for i in range(0, len(units), TOGETHER)]):
            ends = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark[-1]) + 4
            result += [ids[start : end - width] for start, end in zip([0, *ends.tolist()], ends.tolist())]
        return result

    def _learn(self, units: Iterable[str]) -> None:
        """Make all ``units`` known."""
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        fresh = set(units).difference(self.known)
        recalled = fresh & self.older.keys()
        self.known.update((u, self.older[u]) for u in recalled)
        fresh -= recalled
        # A word before a comma or full stop is mostly known without it.
        ended = [u for u in fresh if u[-1:] in self.stops and u[-2:-1].isalpha()]
        fresh = fresh.difference(ended).union(u[:-1] for u in ended if u[:-1] not in self.known)
        spaced = [u for u in fresh if not u.startswith(MARK)]
        self.known.update(zip(spaced, self._encode_words([" " + u for u in spaced])))
        others = [u for u in fresh if u.startswith(MARK)]
        self.known.update(zip(others, self._encode([u[1:] for u in others])))
        self.known.update((u, self.known[u[:-1]] + self.stops[u[-1]]) for u in ended)

    def _units(self, text: str) -> list[str] | None:
        """The words of a text, with a mark before those that follow no space; None if it can only be encoded whole."""
        if MARK in text or JOINED_SPACE.search(text) or self.names and self.names.search(text):
            return None
        if self.lines_apart:
            text = LINE_END.sub(f" {MARK}\n", text)
        return (MARK + text).split(" ")

    def words(self, text: str) -> list[bytes]:
        """The ids of a text in pieces that add up to it."""
        units = self._units(text)
        if units is None:
            return self._encode([text])
        try:
            return list(map(self.known.__getitem__, units))
        except KeyError:
            self._learn(units)
            return list(map(self.known.__getitem__, units))

    def encode(self, text: str | None) -> bytes:
        return b"".join(self.words(text)) if text else b""

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; the new words of many texts are learnt together."""
        held: list[tuple[str, list[str] | None]] = []
        size = 0

        def encoded() -> Iterator[bytes]:
            self._learn(set().union(*(units for _, units in held if units)))
            for text, units in held:
                yield b"".join(map(self.known.__getitem__, units)) if units is not None else self._encode([text])[0]

        for text in texts:
            held.append((text or "", self._units(text) if text else []))
            size += len(text or "")
            if size >= TEXT_AT_ONCE:
                yield from encoded()
                held, size = [], 0
        yield from encoded()


@cache
def word_cache(path: str, limit: int = 750_000) -> WordCache:
    """This process's cache for a tokenizer; Spark's workers keep it from task to task."""
    return WordCache(path, limit)
