"""Best segmentation of text into the scored pieces of a vocabulary.

A piece vocabulary with one score per piece defines the best segmentation as
that with the largest sum of scores. Ties go, at each end position, to the
piece that starts first. A character that no single piece covers may stand
alone at ten below the lowest score; it is written as its UTF-8 bytes. Blanks
become U+2581 and the text starts with one.

No piece has U+2581 behind another character, and none has a line break, so a
text is cut before those and each unit is segmented once and remembered.
"""

from __future__ import annotations

import os

import ahocorasick

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
MAX_REMEMBERED = 500_000
"""Units remembered in a task's process; beyond that it starts anew."""
_NEVER = float("-inf")
_CUT = "\ud800"  # no valid text holds a lone surrogate


def read_vocabulary(path: str | None = None) -> dict:
    """Pieces, their scores and ids, and the ids of the 256 byte pieces, from
    a SentencePiece model file (by default that in TOKENIZER_DIR)."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = {model.id_to_piece(i): (model.get_score(i), i) for i in plain}
    if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in pieces):
        raise ValueError("a piece holds a blank or a line break behind another character")
    return {"pieces": pieces, "bytes": [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]}


class Segmenter:
    """Enumerates piece matches with an Aho-Corasick automaton and finds the
    best path by dynamic programming."""

    def __init__(self, vocabulary: dict):
        self.pieces = vocabulary["pieces"]
        self.bytes = vocabulary["bytes"]
        self.longest = max(map(len, self.pieces))
        self.unknown = min(score for score, _ in self.pieces.values()) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, (score, i) in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[list[tuple[int, float, int]]]:
        """For each last character: (length, score, id) of the pieces that end
        there, longest first; a lone unknown character has id -1."""
        found: list[list] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            found[end].append(piece)
        for here in found:
            if not here or here[-1][0] > 1:
                here.append((1, self.unknown, -1))
        return found

    def best_path(self, unit: str) -> tuple[float, list]:
        """Score of the best segmentation and, for each end position, the piece
        that ends there on the best way to it, as (length, ..., id)."""
        best, back = [0.0] * (len(unit) + 1), [None] * (len(unit) + 1)
        unknown, lone = self.unknown, (1, -1)
        at, covered = 0, True  # the last end position seen, and whether a single piece covers its character

        def close(to: int) -> None:
            """An uncovered character may stand alone; no piece ends at the positions after ``at``."""
            if not covered and best[at - 1] + unknown > best[at]:
                best[at], back[at] = best[at - 1] + unknown, lone
            for end in range(at + 1, to):
                best[end], back[end] = best[end - 1] + unknown, lone

        for end, piece in self.automaton.iter(unit):  # by end position, the longest piece first
            end += 1
            if end != at:
                if not covered or end > at + 1:
                    close(end)
                at, covered, best[end] = end, False, _NEVER
            length, score, _ = piece
            total = best[end - length] + score
            if total > best[end]:
                best[end], back[end] = total, piece
            if length == 1:
                covered = True
        close(len(unit) + 1)
        return best[-1], back

    def count(self, unit: str) -> complex:
        """Best score (real part) and its number of pieces (imaginary part)."""
        score, back = self.best_path(unit)
        end, n = len(unit), 0
        while end:
            n += 1 if back[end][-1] >= 0 else len(unit[end - 1].encode())
            end -= back[end][0]
        return complex(score, n)

    def ids_of(self, i: int, character: str) -> list[int]:
        """The ids that write a piece; an unknown character takes its bytes."""
        return [i] if i >= 0 else [self.bytes[b] for b in character.encode()]

    def encode(self, unit: str) -> list[int]:
        """Ids of the best segmentation."""
        _, back = self.best_path(unit)
        end, out = len(unit), []
        while end:
            i = back[end][-1]
            if i >= 0:
                out.append(i)
            else:
                out += reversed(self.ids_of(i, unit[end - 1]))
            end -= back[end][0]
        out.reverse()
        return out


def units(text: str) -> list[str]:
    """The text with its leading blank, cut where no piece can reach across."""
    marked = (BLANK + text).replace(" ", BLANK)
    return marked.replace(BLANK, _CUT + BLANK).replace("\n", _CUT + "\n" + _CUT).split(_CUT)


class Remembered(dict):
    """Results of a function of a unit, computed once while they fit."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, unit: str):
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        value = self.function(unit)
        if len(unit) <= 64:
            self[unit] = value
        return value
