"""Count unigram tokens without materializing them."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskweave.llm.columns import null_to_empty

# SentencePiece encodes spaces as this marker, and scores unknown characters as its minimum piece score minus this penalty.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 400_000


class UnigramTokenCounter:
    """Counts the pieces in a text's highest-scoring segmentation under a SentencePiece vocabulary.

    Follows the rules of SentencePiece's unigram encoder. Ties are broken in favor of the path with the longest
    last piece. An unknown character counts as one piece per UTF-8 byte if the vocabulary has byte fallback;
    otherwise a run of unknown characters is one piece. Scores are summed in double precision, so where the
    encoder's float32 sums lose a difference to rounding, this counter follows the truly higher-scoring path.
    """

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = range(processor.get_piece_size())
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._has_bytes = any(map(processor.is_byte, piece_ids))

        # If no piece crosses a word boundary, words can be segmented independently and their counts cached.
        can_split_words = _SPACE_MARKER in scores and not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in scores
        )
        self._segments = re.compile(
            f"{_SPACE_MARKER}+[^{_SPACE_MARKER}]*|[^{_SPACE_MARKER}]+"
            if can_split_words
            else "(?s).+"
        )
        self._count_segment = lru_cache(_WORD_CACHE_SIZE if can_split_words else 0)(
            self._viterbi
        )

    def count(self, text: str) -> int:
        return sum(
            map(
                self._count_segment, self._segments.findall(self._model.normalize(text))
            )
        )

    def _viterbi(self, segment: str) -> int:
        """Return the number of pieces on the Viterbi path through ``segment``.

        Matches are ordered by end position, then longest first, so only a strictly better path replaces another.
        """
        matches = self._pieces.iter(segment)
        if not self._characters.issuperset(segment):
            matches = heapq.merge(matches, self._unknowns(segment), key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(segment)
        piece_counts = [0] * (len(segment) + 1)
        unknown_run_end = None
        for last_index, (length, score, n_pieces) in matches:
            end = last_index + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                if not n_pieces:
                    n_pieces = int(unknown_run_end != start)
                    unknown_run_end = end
                best_scores[end] = score
                piece_counts[end] = piece_counts[start] + n_pieces
        return piece_counts[-1]

    def _unknowns(self, segment: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield a match for each unknown character. A piece count of 0 means it is merged with adjacent unknowns."""
        for position, character in enumerate(segment):
            if character not in self._characters:
                yield position, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._has_bytes else 0,
                )


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an ``n_tokens`` column using the local SentencePiece model file at ``model_path``, without a shuffle.

    The model's pieces and scores are treated as a unigram vocabulary, regardless of the training algorithm. Rows are
    counted independently, so duplicate rows and null ids need no special handling. Null and empty texts have 0 tokens.
    """
    model = Path(model_path).read_bytes()

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramTokenCounter(model)
        for texts in batches:
            yield pa.array((counter.count(text.as_py()) for text in texts), pa.int64())

    return docs.withColumn(
        "n_tokens", F.arrow_udf(count_tokens, "bigint")(null_to_empty("text"))
    )
