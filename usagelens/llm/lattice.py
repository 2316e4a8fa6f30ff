"""All segmentations of many words into vocabulary pieces, held as one table of arcs.

The words are laid out in one string and the vocabulary's automaton passes over it once,
reporting every piece that ends at each character. Positions at the same distance from their
word's start are then settled together, so both the best segmentation (Viterbi) and the sum over
all of them (forward algorithm) take one vectorised step per character of the longest word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from usagelens.llm.vocabulary import LENGTH_BITS, Vocabulary

SEPARATOR = "\0"
CHARS_AT_ONCE = 150_000
NO_PIECE = -1


def blocks(words: Sequence[str]) -> Iterator[Sequence[str]]:
    """Slices of ``words`` of a bounded total length (or of one word)."""
    first, size = 0, 0
    for i, w in enumerate(words):
        if size and size + len(w) > CHARS_AT_ONCE:
            yield words[first:i]
            first, size = i, 0
        size += len(w)
    if first < len(words):
        yield words[first:]


class Lattice:
    """Arcs from ``source`` to ``target`` positions, each labelled with its ``piece``.

    A character that is no piece gets an arc of its own, labelled ``NO_PIECE``, so every word
    has a segmentation. Arcs are sorted by the distance of their target from the word's start;
    arcs to one target are neighbours, longest first.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[str]):
        text = SEPARATOR.join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.ends = self.starts + lengths
        self.size = len(text) + 1
        found = np.fromiter(chain.from_iterable(vocabulary.automaton.iter(text)), np.int64)
        last, value = found[::2], found[1::2]
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        alone = ~np.isin(chars, vocabulary.single_codes)
        alone[self.ends[:-1]] = False  # the separators
        alone = np.flatnonzero(alone)
        target = np.concatenate((last + 1, alone + 1))
        length = np.concatenate((value & ((1 << LENGTH_BITS) - 1), np.ones(len(alone), np.int64)))
        piece = np.concatenate((value >> LENGTH_BITS, np.full(len(alone), NO_PIECE)))
        depth = np.arange(self.size) - np.repeat(self.starts, lengths + 1)
        order = np.lexsort((target, depth[target])) if len(alone) else np.argsort(
            depth[target], kind="stable")
        self.target, self.piece = target[order], piece[order]
        self.source = self.target - length[order]
        self.levels = np.searchsorted(depth[self.target], np.arange(1, depth.max(initial=0) + 2))

    def steps(self) -> Iterator[tuple[slice, np.ndarray]]:
        """The arcs of each distance, and where among them each target's arcs begin."""
        for a, b in zip(self.levels[:-1], self.levels[1:], strict=True):
            if a < b:
                t = self.target[a:b]
                yield slice(a, b), np.flatnonzero(np.append(True, t[1:] != t[:-1]))

    def best_paths(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Arcs of every word's best segmentation, word after word, and their number per word.

        ``scores`` holds one value per piece and, last, that of ``NO_PIECE``. Ties take the
        longest last piece.
        """
        best, arrival = np.zeros(self.size), np.zeros(self.size, np.int64)
        for arcs, first in self.steps():
            total = best[self.source[arcs]] + scores[self.piece[arcs]]
            top = np.maximum.reduceat(total, first)
            target = self.target[arcs]
            best[target[first]] = top
            won = np.flatnonzero(total == np.repeat(top, np.diff(np.append(first, len(total)))))
            arrival[target[won[::-1]]] = won[::-1] + arcs.start
        at, word, trail, owner = self.ends.copy(), np.arange(len(self.ends)), [], []
        while len(word := word[at[word] > self.starts[word]]):
            arcs = arrival[at[word]]
            trail.append(arcs)
            owner.append(word)
            at[word] = self.source[arcs]
        arcs = np.concatenate([*trail[::-1], np.zeros(0, np.int64)])
        owner = np.concatenate([*owner[::-1], np.zeros(0, np.int64)])
        return arcs[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(self.ends))

    def forward(self, logs: np.ndarray) -> np.ndarray:
        """Per position, the logarithm of the summed weight of all segmentations of the word up to there.

        ``logs`` holds the logarithm of one weight per arc, or one row of them per arc.
        Logarithms keep words of any length within double precision.
        """
        total = np.zeros((self.size, *logs.shape[1:]))
        for arcs, first in self.steps():
            ways = total[self.source[arcs]] + logs[arcs]
            top = np.maximum.reduceat(ways, first)
            rest = np.exp(ways - np.repeat(top, np.diff(np.append(first, len(ways))), axis=0))
            total[self.target[arcs][first]] = top + np.log(np.add.reduceat(rest, first))
        return total

    def shares(self, logs: np.ndarray) -> np.ndarray:
        """Per arc, the share that segmentations with it have in the summed weight of its word."""
        total = self.forward(logs)
        share = np.exp(total[self.source] + logs - total[self.target])  # among arcs to one target
        passed = np.zeros(self.size)
        passed[self.ends] = 1.0
        for arcs, _ in reversed(list(self.steps())):
            share[arcs] *= passed[self.target[arcs]]
            np.add.at(passed, self.source[arcs], share[arcs])
        return share
