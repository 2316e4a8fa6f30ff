"""A public piece vocabulary as an Aho-Corasick automaton.

Pieces are stored with plain spaces instead of the format's word marker, so a marker character
that stands in a text is ordinary text. One automaton is built per Python worker and
vocabulary.
"""

from __future__ import annotations

import math
import os
import string
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import sentencepiece

MARKER = "▁"
LENGTH_BITS = 10  # an automaton value holds a piece's id above its length


def default_model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def zipf_scores(ranks: list[float]) -> list[float]:
    """Log-probabilities for pieces of which only the frequency rank (0, -1, -2, ...) is known.

    By Zipf's law the piece of rank r has a probability in proportion to 1 / (r + 1). Ranks
    beyond the vocabulary's size mark pieces that are not to be used; they come last.
    """
    total = math.log(sum(1 / r for r in range(1, len(ranks) + 1)))
    return [-math.log(min(-r, len(ranks)) + 1) - total for r in ranks]


@dataclass(frozen=True)
class Vocabulary:
    """Pieces, scores and byte pieces of one model; small and picklable."""

    surfaces: tuple[str, ...]  # '' for control, unknown and byte pieces
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]  # ids of the 256 byte pieces, in byte order

    @staticmethod
    def load(model_path: str | None = None) -> Vocabulary:
        """Read a SentencePiece model (BPE or unigram) that has byte pieces.

        Raises ``ValueError`` when a piece spans several words: the operators cut texts between words,
        which is only exact when no piece crosses that border.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=model_path or default_model_path())
        ids = range(sp.vocab_size())
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)
                   for i in ids]
        surfaces = tuple("" if s else sp.id_to_piece(i).replace(MARKER, " ")
                         for i, s in zip(ids, special, strict=True))
        if any(" " in p.lstrip(" ") for p in surfaces):
            raise ValueError("a piece of this vocabulary spans several words")
        if any("\0" in p for p in surfaces):
            raise ValueError("a piece of this vocabulary holds a NUL character")
        byte_ids = tuple(sp.piece_to_id(f"<0x{b:02X}>") for b in range(256))
        if len(set(byte_ids)) != 256:
            raise ValueError("this vocabulary has no byte pieces")
        scores = [sp.get_score(i) for i in ids]
        # Merge-based models store ranks: whole numbers down to minus the vocabulary's size.
        if all(s == int(s) for s in scores):
            scores = zipf_scores(scores)
        return Vocabulary(surfaces, tuple(scores), byte_ids)

    @cached_property
    def single_codes(self) -> np.ndarray:
        """Code points of the characters that are pieces by themselves."""
        return np.array([ord(p) for p in self.surfaces if len(p) == 1], np.uint32)

    @cached_property
    def marks(self) -> frozenset[str]:
        """Punctuation and what else comes before it inside pieces.

        No piece has one of these after any other character, so texts may be cut there.
        """
        marks, found = set(), set(string.punctuation)
        while found:
            marks |= found
            found = {a for p in self.surfaces for a, b in zip(p, p[1:], strict=False)
                     if b in marks and a not in marks and a != " "}
        return frozenset(marks)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Yields (index of the last character, id << LENGTH_BITS | length), longest first."""
        a = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, p in enumerate(self.surfaces):
            if p:
                a.add_word(p, i << LENGTH_BITS | len(p))
        a.make_automaton()
        return a

    def __getstate__(self) -> tuple:
        return self.surfaces, self.scores, self.byte_ids

    def __setstate__(self, state: tuple) -> None:
        for k, v in zip(("surfaces", "scores", "byte_ids"), state, strict=True):
            object.__setattr__(self, k, v)


_IN_WORKER: dict[int, Vocabulary] = {}


def shared(vocabulary: Vocabulary) -> Vocabulary:
    """The worker's own copy of ``vocabulary``, so that its automaton is built only once."""
    return _IN_WORKER.setdefault(hash((vocabulary.surfaces, vocabulary.scores)), vocabulary)
