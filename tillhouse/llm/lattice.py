"""A SentencePiece vocabulary with Viterbi segmentation over each word's lattice of pieces.

Pieces are stored with literal spaces instead of the U+2581 marker, so input words include their leading spaces.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from math import inf
from operator import itemgetter

import sentencepiece

SPACE_MARK = "\u2581"
# An out-of-vocabulary character scores this much below the lowest-scoring piece of a unigram model.
_UNKNOWN_PENALTY = 10
# Each of the two caches is cleared when it reaches this many entries.
_CACHE_SIZE = 300_000


@dataclass
class Vocabulary:
    """The ``ids`` and ``scores`` of the normal pieces, and the decoded bytes of every id (``surfaces``).

    If ``merges`` is true, the scores rank the merges of a byte-pair encoding (BPE) model; otherwise they are unigram
    log-probabilities. Out-of-vocabulary characters fall back to ``byte_ids`` if available, or else to ``unknown_id``.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    merges: bool
    unknown_id: int = 0
    byte_ids: list[int] = field(default_factory=list)
    leading_space: bool = True
    normalizer: sentencepiece.SentencePieceProcessor | None = None

    def __post_init__(self) -> None:
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError(
                "pieces that reach from one word into the next are not supported"
            )
        self._openings = {
            piece[:length] for piece in self.ids for length in range(1, len(piece))
        }
        self._unknown_score = min(self.scores.values(), default=0) - _UNKNOWN_PENALTY
        self._steps: dict[str, tuple[str, list[str]]] = {}
        self._may_follow: dict[tuple[str, str], bool] = {}

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model from a local file on the driver."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids, scores, surfaces, byte_ids = {}, {}, [], {}
        for token_id in range(model.get_piece_size()):
            piece = model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = token_id
            elif (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_unused(token_id)
            ):
                surfaces.append(model.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece], scores[piece] = token_id, model.get_score(token_id)

        # This probe detects any normalisation other than adding a leading space.
        probe = "A  ﬁ\té "
        is_identity = model.normalize(probe).replace(SPACE_MARK, " ") in (
            probe,
            f" {probe}",
        )
        return cls(
            ids,
            scores,
            surfaces,
            merges=all(score.is_integer() for score in scores.values()),
            unknown_id=model.unk_id(),
            byte_ids=[token_id for _, token_id in sorted(byte_ids.items())],
            leading_space=model.normalize("a").startswith(SPACE_MARK),
            normalizer=None if is_identity else model,
        )

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word (with its leading spaces), reusing Viterbi state across shared prefixes.

        Processing sorted words is equivalent to a depth-first traversal of a trie. For each prefix of the current
        word, the forward pass stores the score and last piece of the best path. Entries for the prefix shared with
        the previous word are reused, so each trie node is computed once.
        """
        extend = self._extend_by_rank if self.merges else self._extend_by_score
        forward: list[tuple[float, str]] = [(0.0, "")]
        prev_word = ""
        suffixes = [""]
        step_cache = self._steps
        for word in words:
            prefix_len = 0
            for prev_char, curr_char in zip(prev_word, word, strict=False):
                if prev_char != curr_char:
                    break
                prefix_len += 1
            del forward[prefix_len + 1 :], suffixes[prefix_len + 1 :]
            for char in word[prefix_len:]:
                suffix, candidates = step_cache.get(
                    text := suffixes[-1] + char
                ) or self._step(text)
                suffixes.append(suffix)
                forward.append(extend(candidates, forward))
            yield self._traced(forward)
            prev_word = word

    def _step(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that is a proper prefix of a piece, and candidate last pieces, longest first."""
        if len(self._steps) >= _CACHE_SIZE:
            self._steps.clear()
        suffixes = [text[start:] for start in range(len(text))]
        partial_match = next(
            (suffix for suffix in suffixes if suffix in self._openings), ""
        )
        return self._steps.setdefault(
            text,
            (
                partial_match,
                [
                    suffix
                    for suffix in suffixes
                    if suffix in self.ids or len(suffix) == 1
                ],
            ),
        )

    def _traced(self, forward: list[tuple[float, str]]) -> list[int]:
        token_ids, end = [], len(forward) - 1
        while end:
            piece = forward[end][1]
            if piece in self.ids:
                token_ids.append(self.ids[piece])
            elif self.byte_ids:
                token_ids += [self.byte_ids[byte] for byte in reversed(piece.encode())]
            elif token_ids[-1:] != [self.unknown_id]:
                token_ids.append(self.unknown_id)
            end -= len(piece)
        return token_ids[::-1]

    def _extend_by_score(
        self, candidates: list[str], forward: list[tuple[float, str]]
    ) -> tuple[float, str]:
        """Select the path with the highest total score, breaking ties in favour of the longer last piece."""
        paths = (
            (
                forward[-len(piece)][0] + self.scores.get(piece, self._unknown_score),
                piece,
            )
            for piece in candidates
        )
        return max(paths, key=itemgetter(0))

    def _extend_by_rank(
        self, candidates: list[str], forward: list[tuple[float, str]]
    ) -> tuple[float, str]:
        """Select the path that BPE merging would produce, which cannot be found by summing ranks.

        A sequence of pieces is a BPE encoding if and only if every adjacent pair is the encoding of its own text.
        With all other transitions forbidden, exactly one path reaches each prefix.
        """
        pair_cache = self._may_follow
        for piece in candidates:
            path_score, prev_piece = forward[-len(piece)]
            if len(piece) == 1:
                break
            if (is_valid := pair_cache.get((prev_piece, piece))) is None:
                if len(pair_cache) >= _CACHE_SIZE:
                    pair_cache.clear()
                is_valid = pair_cache[prev_piece, piece] = (
                    self._last_after_merging(prev_piece + piece) == piece
                )
            if is_valid:
                break
        return path_score + self.scores.get(piece, self._unknown_score), piece

    def _last_after_merging(self, text: str) -> str:
        symbols, get_score = list(text), self.scores.get
        pair_scores = [
            get_score(left + right, -inf) for left, right in pairwise(symbols)
        ]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            index = pair_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del pair_scores[index]
            if index:
                pair_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -inf
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -inf
                )
        return symbols[-1]
