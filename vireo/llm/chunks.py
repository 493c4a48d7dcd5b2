"""Tokenise repeated chunks of text once.

The byte-level split pattern never lets a piece run across a space that follows a non-white
character, so a text can be cut before every such space and each chunk tokenised by itself.
Most chunks are words that occur again and again.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Generic, TypeVar

V = TypeVar("V")
CUT = re.compile(r"(?<=\S)(?= )")


class ChunkMemo(Generic[V]):
    """Values of chunks, computed in batches and kept up to a fixed number."""

    def __init__(self, compute: Callable[[list[str]], list[V]], limit: int = 700_000):
        self.compute, self.limit = compute, limit
        self.words: dict[str, V] = {}  # by the chunk without its leading space

    def values(self, texts: list[str]) -> list[list[V]]:
        """For each text, the values of its chunks in order."""
        if len(self.words) > self.limit:
            self.words.clear()
        known = self.words.get
        cut, found, new = [], [], set()
        for text in texts:
            parts = text.split(" ")
            values = list(map(known, parts[1:-1]))
            if None in values:
                missing = {w for w, v in zip(parts[1:-1], values) if v is None}
                values = None if any(not w or w[-1].isspace() for w in missing) else values
                new |= missing if values else set()
            if len(parts) == 1 or not parts[0] or parts[0][-1].isspace():
                values = None
            if values is None:  # at its start, or where a space follows white space, a text is cut with care
                parts = CUT.split(text)
            cut.append(parts)
            found.append(values)
        new = list(new)
        self.words.update(zip(new, self.compute([" " + w for w in new])))
        ends = iter(self.compute([c for parts, values in zip(cut, found) for c in (parts if values is None else (parts[0], " " + parts[-1]))]))
        result = []
        for parts, values in zip(cut, found):
            if values is None:
                result.append([next(ends) for _ in parts])
            else:
                if None in values:
                    values = [known(w) if v is None else v for w, v in zip(parts[1:-1], values)]
                result.append([next(ends), *values, next(ends)])
        return result
