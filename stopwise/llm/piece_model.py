"""Executor-side SentencePiece model for encoding whole texts, scoring chunks and decoding."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from stopwise.llm.arrays import (
    lengths_to_offsets,
    list_lengths,
    to_list_array,
    concat_ranges,
)
from stopwise.llm.vocabularies import WordCache, resolve_vocabulary_path
from stopwise.llm.words import (
    to_bytes_list,
    decode_utf8,
    from_byte_buffer,
    dictionary_encode_strings,
    to_byte_buffer,
)

SPACE = "▁"

State = tuple[int, int]


@dataclass
class PieceModel:
    """A BPE or unigram SentencePiece model with its lookup tables.

    `proto` is the serialised model, and `plain_proto` is a variant for already normalised text.
    `surfaces` maps each id to its decoded bytes, and `pieces` maps each matchable piece to its id.
    """

    proto: bytes
    plain_proto: bytes
    merges: bool
    pieces: dict[str, int]
    scores: np.ndarray
    surfaces: pa.Array
    drops_space: np.ndarray

    @cached_property
    def longest_piece(self) -> int:
        return max(map(len, self.pieces))

    def normalize(self, texts: pa.Array) -> list[str]:
        return [
            self._library.normalize(decode_utf8(text)) for text in to_bytes_list(texts)
        ]

    def encode(self, normalized: list[str]) -> pa.Array:
        """Encode each text to token ids, once per distinct word if no piece spans two words."""
        data, byte_offsets = to_byte_buffer(pa.array(normalized, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._keeps_words_apart and len(data) > 3:
            first, second, third = SPACE.encode()
            is_boundary[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, dictionary = dictionary_encode_strings(
            from_byte_buffer(data, boundaries)
        )
        ids, id_offsets = self._memo(dictionary)
        token_counts = np.diff(id_offsets)[codes]
        text_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(boundaries, byte_offsets)
        ]
        return to_list_array(
            ids[concat_ranges(id_offsets[codes], token_counts)], text_offsets
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of ids to text. Null and out-of-range ids map to the unknown token."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self._library.unk_id()
        )
        id_offsets = lengths_to_offsets(list_lengths(id_lists))
        data, byte_offsets = to_byte_buffer(self.surfaces.take(ids))
        first_nonempty = (
            np.searchsorted(byte_offsets, byte_offsets[id_offsets[:-1]], side="right")
            - 1
        )
        texts = []
        for row, raw in enumerate(
            to_bytes_list(from_byte_buffer(data, byte_offsets[id_offsets]))
        ):
            has_space_prefix = raw and self.drops_space[ids[first_nonempty[row]]]
            try:
                texts.append((raw[1:] if has_space_prefix else raw).decode())
            except UnicodeDecodeError:
                texts.append(
                    self._library.decode(
                        ids[id_offsets[row] : id_offsets[row + 1]].tolist()
                    )
                )
        return texts

    def states(self, text: str, boundary: int) -> list[State]:
        """Return the (start, end) of each piece that could cover the character at `boundary`."""
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(max(boundary - self.longest_piece + 1, 0), boundary + 1)
            for end in range(
                boundary + 1, min(start + self.longest_piece, len(text)) + 1
            )
            if end - start == 1 or text[start:end] in self.pieces
        ]

    def transfer_matrix(self, text: str, begin: int, end: int) -> np.ndarray:
        """Return the best score from each state at `begin` to each at `end`, up to a constant.

        A position that no piece can span is a forced boundary, shared by every path. If one exists,
        the matrix is the max-plus product of a column vector up to the first forced boundary and a
        row vector from the last. The text between them adds the same constant to every entry.
        """
        entry_states = self.states(text, begin)
        exit_states = self.states(text, end)
        positions = range(begin + 1, end + 1)

        def is_forced_boundary(position: int) -> bool:
            return text[position - 1 : position + 1] not in self._pairs

        if (first := next(filter(is_forced_boundary, positions), None)) is None:
            return self._path_scores(text, entry_states, exit_states)
        last = next(filter(is_forced_boundary, reversed(positions)))
        column = self._path_scores(text, entry_states, [(first, first)])
        return column + self._path_scores(text, [(last, last)], exit_states)

    def _path_scores(
        self, text: str, entry_states: list[State], exit_states: list[State]
    ) -> np.ndarray:
        """Score the path from the start of each entry piece to the start of each exit piece.

        BPE produces the unique segmentation in which every run of pieces re-encodes to itself. A
        BPE path is therefore valid only if its text, including the entry and exit pieces, encodes
        to those same pieces. Exactly one path through a document has a finite score.
        """
        encode = cache(self._plain.encode)

        def encode_state(state: State) -> list[int]:
            piece = text[slice(*state)]
            return [self.pieces[piece]] if piece in self.pieces else encode(piece)

        @cache
        def score_span(start: int, end: int) -> float:
            return self.scores[encode(text[start:end])].sum()

        matrix = np.full((len(entry_states), len(exit_states)), -np.inf)
        suffixes = [encode_state(state) for state in exit_states]
        for row, entry in enumerate(entry_states):
            prefix = encode_state(entry)
            ids_by_end = {
                end: encode(text[entry[0] : end])
                for end in {end for _, end in exit_states}
            }
            for column, ((start, end), suffix) in enumerate(zip(exit_states, suffixes)):
                path_ids = ids_by_end[end]
                is_consistent = (
                    path_ids[: len(prefix)] == prefix
                    and path_ids[len(path_ids) - len(suffix) :] == suffix
                )
                if is_consistent or not self.merges:
                    matrix[row, column] = self.scores[prefix].sum() + score_span(
                        entry[1], start
                    )
        return matrix

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def _plain(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.plain_proto, num_threads=1)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._plain.encode)

    @cached_property
    def _pairs(self) -> set[str]:
        """The character bigrams that occur in any piece."""
        return {
            piece[i : i + 2] for piece in self.pieces for i in range(len(piece) - 1)
        }

    @cached_property
    def _keeps_words_apart(self) -> bool:
        return all(first == SPACE for first, second in self._pairs if second == SPACE)


def load_piece_model(name: str | os.PathLike) -> PieceModel:
    proto = resolve_vocabulary_path(name).read_bytes()
    model = ModelProto.FromString(proto)
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError(f"{name} is no plain BPE or unigram model with byte fallback")

    def decode_piece(piece: ModelProto.SentencePiece) -> bytes:
        if piece.type == piece_types.BYTE:
            return bytes.fromhex(piece.piece[3:-1])
        special_surfaces = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: trainer.unk_surface,
        }
        return special_surfaces.get(
            piece.type, piece.piece.replace(SPACE, " ")
        ).encode()

    strips_leading_space = (
        normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
    )
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
    normalizer.precompiled_charsmap = b""
    return PieceModel(
        proto,
        model.SerializeToString(),
        trainer.model_type == TrainerSpec.BPE,
        {
            p.piece: piece_id
            for piece_id, p in enumerate(model.pieces)
            if p.type == piece_types.NORMAL
        },
        np.array([piece.score for piece in model.pieces]),
        pa.array(map(decode_piece, model.pieces), pa.large_binary()),
        np.array(
            [
                strips_leading_space and piece.piece.startswith(SPACE)
                for piece in model.pieces
            ]
        ),
    )
