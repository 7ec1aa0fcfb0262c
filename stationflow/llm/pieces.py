"""Word pieces of a SentencePiece model, their log-probabilities, and the forward pass.

A space starts a new pre-token and belongs to it, written as ``▁``; one more
is put before the text. Characters without a piece are spelled as bytes.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

SPACE = "▁"
WRITTEN = "\udfff"
"""Stands for a ``▁`` that is part of the text; no valid text holds a lone surrogate."""
BYTE_COST = -20.0


@dataclass
class Pieces:
    """Piece to (log-probability, id), the ids of the 256 byte pieces, and every id's bytes.

    ``endings`` also holds every ending of a piece, with None unless it is a
    piece itself, so that a search for pieces that end somewhere knows when to stop.
    """

    scores: dict[str, tuple[float, int]]
    byte_ids: list[int]
    spelled: list[bytes]

    def __post_init__(self):
        self.endings = {piece[i:]: self.scores.get(piece[i:]) for piece in self.scores for i in range(len(piece))}

    def fallback(self, char: str) -> bytes:
        return (SPACE if char == WRITTEN else char).encode()


def load_pieces(path: str | None = None) -> Pieces:
    """Read a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.

    A model that stores merge ranks instead of log-probabilities gets those of
    Zipf's law: the piece of rank r has probability 1 / ((r + 1) * H).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
             and SPACE not in model.id_to_piece(i)[1:]]
    scores = {i: max(model.get_score(i), -float(len(ids))) for i in plain}  # a lone space may be ranked below all
    if all(s == int(s) for s in scores.values()):
        norm = math.log(sum(1 / (1 - s) for s in scores.values()))
        scores = {i: -math.log(1 - s) - norm for i, s in scores.items()}
    spelled = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    table = {model.id_to_piece(i): (s, i) for i, s in scores.items()}
    return Pieces(table, byte_ids, spelled)


def pretokens(text: str) -> list[str]:
    """Parts of a text that are segmented apart; each stands for ``▁`` and itself."""
    if SPACE in text:
        text = text.replace(SPACE, WRITTEN)
    return text.split(" ")


class Forward:
    """Best segmentations of every prefix of a word, extended character by character.

    ``best[j]`` and ``second[j]`` are the two highest scores over the first j
    characters, ``counts[j]`` the best one's number of pieces; its last piece
    starts at ``back[j]`` and is ``last[j]``, -1 for a character spelled as
    bytes. Entries beyond the word's length are left over from longer words.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.best, self.second, self.counts, self.back, self.last = [0.0], [-math.inf], [0], [0], [-1]

    def read(self, word: str, known: int = 0) -> None:
        """Take in ``word``, whose first ``known`` characters equal those of the last one."""
        best, second, counts, back, last = self.best, self.second, self.counts, self.back, self.last
        if len(best) <= len(word):
            for column in (best, second, counts, back, last):
                column += [0] * (len(word) + 1 - len(column))
        get = self.pieces.endings.get
        for end in range(known + 1, len(word) + 1):
            start = end - 1
            found = get(word[start], 0)
            if found:
                top, piece = best[start] + found[0], found[1]
                next_best, count = second[start] + found[0], counts[start] + 1
            else:
                size = len(self.pieces.fallback(word[start]))
                top, piece = best[start] + BYTE_COST * size, -1
                next_best, count = second[start] + BYTE_COST * size, counts[start] + size
            came = start
            while start and found != 0:  # 0: no piece ends like this
                start -= 1
                found = get(word[start:end], 0)
                if found:
                    score = best[start] + found[0]
                    if score > top:
                        other = second[start] + found[0]
                        next_best = top if top > other else other
                        top, came, piece, count = score, start, found[1], counts[start] + 1
                    elif score > next_best:
                        next_best = score
            best[end], second[end], counts[end], back[end], last[end] = top, next_best, count, came, piece

    def ids(self, word: str) -> list[int]:
        """Piece ids of the whole word's best segmentation."""
        found, at = [], len(word)
        while at:
            piece, at = self.last[at], self.back[at]
            found += [piece] if piece >= 0 else [self.pieces.byte_ids[b] for b in reversed(self.pieces.fallback(word[at]))]
        return found[::-1]


def shared_start(a: str, b: str) -> int:
    """Length of the longest common prefix."""
    shared = 0
    for x, y in zip(a, b):
        if x != y:
            break
        shared += 1
    return shared
