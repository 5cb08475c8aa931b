"""A SentencePiece model compiled into a weighted finite-state transducer (WFST) from bytes to piece ids.

The normalisation rules (see ``character_map``) are deterministic, so their output feeds directly into the
lexicon: a trie whose final states emit a piece and return to the start state. The mapping from a space to
the space marker is composed into the lexicon, and out-of-vocabulary characters get a byte fallback arc.
Composing a text with the lexicon produces a lattice, whose shortest path in the tropical semiring (min, +)
is the encoding. Each step is vectorised over all words in a batch.

For a unigram model, an arc's weight is its negated score. BPE scores are merge ranks, not weights. However,
a piece sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of
its own text (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024), so all
other pairs get infinite weight.
"""

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickflow.llm.character_map import CharacterMap
from tickflow.llm.piece_model import BYTE, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from tickflow.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    flag_run_starts,
)
from tickflow.llm.word_cache import WordCache

_UNKNOWN_PENALTY = 10.0
_INFINITE_RANK = np.iinfo(np.int32).max

# Vectorising across words does not pay off once few remain, so longer words are processed individually.
_LONG_WORD_BYTES = 256
_COMPOSE_CHUNK_BYTES = 1 << 14


class PieceTransducer:
    """Batch encoder and decoder that matches the output of the SentencePiece library."""

    def __init__(self, model: PieceModel):
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        kinds = np.array(model.kinds)
        self._is_normal = kinds == NORMAL
        self._unknown = model.kinds.index(UNKNOWN)
        self._surfaces = Ragged.of_bytes(
            pa.array(map(model.surface, range(len(kinds))), pa.binary())
        )
        byte_pieces = np.flatnonzero(kinds == BYTE)
        self._piece_of_byte = byte_pieces[
            np.argsort(self._surfaces.take(byte_pieces).values)
        ].astype(np.int32)

        vocab = {
            model.texts[piece]: piece
            for piece in np.flatnonzero(self._is_normal).tolist()
        }
        self._grammar = _MergeGrammar(vocab, model.scores) if model.is_bpe else None
        self._weights = np.ones(len(kinds)) if model.is_bpe else -np.array(model.scores)
        self._weights[self._unknown] = (
            self._weights[self._is_normal].max() + _UNKNOWN_PENALTY
        )
        self._compile_lexicon(self._grammar.reachable if self._grammar else vocab)
        self._longest_arc = max(4, *(len(text.encode()) for text in vocab))
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as piece ids, splitting it into words at boundaries that no arc can span."""
        rows = self._normalised(Ragged.of_bytes(texts))
        is_boundary = np.ones(len(rows.values), bool)
        is_boundary[1:] = self._never_spanned[
            rows.values[:-1].astype(np.uint16) << 8 | rows.values[1:]
        ]
        ids = self._cache.encode(rows, is_boundary)
        if len(self._piece_of_byte):
            return ids
        return ids.where(
            (ids.values != self._unknown) | flag_run_starts(ids.values, ids.owners)
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode piece ids to bytes. Out-of-vocabulary ids are treated as the unknown piece."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        pieces = np.where(in_vocab, ids.values, self._unknown).astype(np.intp)
        surfaces = self._surfaces.take(pieces)
        texts = Ragged(surfaces.values, surfaces.offsets[ids.offsets])
        if not (self._adds_prefix or self._squeezes_spaces):
            return texts
        text_starts = texts.offsets[:-1][texts.lengths > 0]
        first_pieces = pieces[
            np.searchsorted(surfaces.offsets, text_starts, "right") - 1
        ]
        prefixes = text_starts[
            (texts.values[text_starts] == 0x20) & self._is_normal[first_pieces]
        ]
        return Ragged(
            np.delete(texts.values, prefixes),
            texts.offsets - np.searchsorted(prefixes, texts.offsets),
        )

    def _normalised(self, rows: Ragged) -> Ragged:
        """Apply the character map, remove extra spaces and prepend a space, as configured by the model."""
        non_empty = rows.lengths > 0
        if self._character_map:
            rows = self._character_map.apply(rows)
        if self._squeezes_spaces:
            collapsed = pc.replace_substring_regex(
                rows.to_binary().cast(pa.string()), " +", " "
            )
            rows = Ragged.of_bytes(
                pc.utf8_rtrim(pc.utf8_ltrim(collapsed, " "), f" {SPACE_MARK}")
            )
            non_empty = rows.lengths > 0
        if not self._adds_prefix:
            return rows
        return Ragged.of_lengths(
            np.insert(rows.values, rows.offsets[:-1][non_empty], 0x20),
            rows.lengths + non_empty,
        )

    def _compile_lexicon(self, vocab: dict[str, int]) -> None:
        """Build the lexicon trie. Arcs are keyed by ``state * 256 + byte``, and 0 is the start state."""
        arcs, outputs = {}, [-1]
        for text, piece in vocab.items():
            state = 0
            for char in text:
                prev_state = state
                for byte in char.encode():
                    state = arcs.setdefault(state << 8 | byte, len(outputs))
                    if state == len(outputs):
                        outputs.append(-1)
                if char == SPACE_MARK:
                    arcs[prev_state << 8 | 0x20] = state
            outputs[state] = piece
        keys, self._targets, self._emits = (
            np.array(list(arcs)),
            np.array(list(arcs.values())),
            np.array(outputs),
        )
        self._arcs = pd.Index(keys)

        incoming_arcs = pd.DataFrame({"state": self._targets, "first": keys & 0xFF})
        byte_pairs = incoming_arcs.merge(
            pd.DataFrame({"state": keys >> 8, "second": keys & 0xFF})
        )
        spanned = np.zeros((256, 256), bool)
        spanned[byte_pairs["first"], byte_pairs["second"]] = spanned[:, 0x80:0xC0] = (
            True
        )
        self._never_spanned = ~spanned.ravel()

    def _encode_words(self, words: Ragged) -> Ragged:
        is_long = words.lengths > _LONG_WORD_BYTES
        short_words = words.take(np.flatnonzero(~is_long))
        starts, pieces = self._shortest_paths(short_words, *self._compose(short_words))
        piece_by_offset = np.full(len(words.values), -1)
        piece_by_offset[
            concat_ranges(words.offsets[:-1][~is_long], short_words.lengths)[starts]
        ] = pieces
        for row in np.flatnonzero(is_long):
            for start, piece in self._shortest_long_path(words[row]):
                piece_by_offset[words.offsets[row] + start] = piece

        starts = np.flatnonzero(piece_by_offset >= 0)
        ends = np.append(starts, len(piece_by_offset))[1:]
        pieces = piece_by_offset[starts]
        fallback = (pieces == self._unknown) & (len(self._piece_of_byte) > 0)
        n_ids = np.where(fallback, ends - starts, 1)
        ids = np.repeat(pieces, n_ids).astype(np.int32)
        ids[np.repeat(fallback, n_ids)] = self._piece_of_byte[
            words.values[concat_ranges(starts[fallback], n_ids[fallback])]
        ]
        return Ragged(
            ids, lengths_to_offsets(n_ids)[np.searchsorted(starts, words.offsets)]
        )

    def _compose(self, words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the lattices of all words and return each arc's start offset, end offset and piece id."""
        data = words.values
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        char_end = np.zeros(len(data), np.int64)
        char_end[char_starts] = np.append(char_starts, len(data))[1:]
        word_end = np.repeat(words.offsets[1:], words.lengths)
        has_piece = np.zeros(len(data), bool)
        lattice_arcs = []

        start = char_starts
        pos = char_starts
        state = np.zeros(len(char_starts), np.int64)
        while len(start):
            arc = self._arcs.get_indexer(state << 8 | data[pos])
            matched = np.flatnonzero(arc >= 0)
            start = start[matched]
            pos = pos[matched] + 1
            state = self._targets[arc[matched]]
            final = np.flatnonzero(self._emits[state] >= 0)
            lattice_arcs.append((start[final], pos[final], self._emits[state[final]]))
            has_piece[start[final][pos[final] == char_end[start[final]]]] = True
            active = np.flatnonzero(pos < word_end[start])
            start = start[active]
            pos = pos[active]
            state = state[active]

        oov_starts = char_starts[~has_piece[char_starts]]
        lattice_arcs.append(
            (oov_starts, char_end[oov_starts], np.full(len(oov_starts), self._unknown))
        )
        return tuple(map(np.concatenate, zip(*lattice_arcs)))

    def _shortest_paths(
        self, words: Ragged, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ):
        """Return the start offsets and piece ids on each word's shortest path. Ties go to the longer last arc."""
        n_bytes = len(words.values)
        word_start = np.repeat(words.offsets[:-1], words.lengths)
        depths = ends - word_start[starts]
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        distance = np.full(n_bytes + 1, np.inf)
        best_arc = np.zeros(n_bytes + 1, np.int64)

        for arcs in np.split(
            depth_order, np.flatnonzero(flag_run_starts(depths[depth_order]))[1:]
        ):
            start = starts[arcs]
            end = ends[arcs]
            piece = pieces[arcs]
            cost = self._weights[piece]
            mid_word = np.flatnonzero(start != word_start[start])
            cost[mid_word] += distance[start[mid_word]]
            if self._grammar:
                cost[
                    mid_word[
                        self._grammar.would_merge(
                            pieces[best_arc[start[mid_word]]], piece[mid_word]
                        )
                    ]
                ] = np.inf
            np.minimum.at(distance, end, cost)
            is_best = cost == distance[end]
            np.maximum.at(best_arc, end[is_best], arcs[is_best])

        on_path = np.zeros(n_bytes + 1, bool)
        pos = words.offsets[1:]
        while len(pos):
            on_path[pos] = True
            pos = starts[best_arc[pos]]
            pos = pos[pos != word_start[pos]]
        path = best_arc[on_path]
        return starts[path], pieces[path]

    def _shortest_long_path(self, word: np.ndarray) -> Iterator[tuple[int, int]]:
        """Find the shortest path for one long word, building its lattice in chunks and relaxing arcs one by one."""
        distance = array("d", [0]) + array("d", [np.inf]) * len(word)
        last_start, last_piece = (array("i", [0]) * (len(word) + 1) for _ in range(2))
        would_merge = cache(self._grammar.pair_would_merge) if self._grammar else None
        for offset in range(0, len(word), _COMPOSE_CHUNK_BYTES):
            chunk = word[offset : offset + _COMPOSE_CHUNK_BYTES + self._longest_arc]
            starts, ends, pieces = self._compose(Ragged.of_lengths(chunk, [len(chunk)]))
            in_chunk = np.argsort(starts, kind="stable")[
                : np.sum(starts < _COMPOSE_CHUNK_BYTES)
            ]
            arcs = (
                offset + starts[in_chunk],
                offset + ends[in_chunk],
                pieces[in_chunk],
                self._weights[pieces[in_chunk]],
            )
            for start, end, piece, weight in zip(*(column.tolist() for column in arcs)):
                if distance[start] + weight < distance[end]:
                    if not (
                        would_merge and start and would_merge(last_piece[start], piece)
                    ):
                        distance[end], last_start[end], last_piece[end] = (
                            distance[start] + weight,
                            start,
                            piece,
                        )
        pos = len(word)
        while pos:
            yield last_start[pos], last_piece[pos]
            pos = last_start[pos]


class _MergeGrammar:
    """Checks on demand whether two pieces can be adjacent in a BPE encoding.

    As BPE builds a piece from its characters, its first and last symbols grow. For each boundary, this class
    stores the successive symbols and the highest merge rank seen during each one's lifetime. Two pieces can
    be adjacent unless the symbols at their shared boundary would merge with each other first. Under this
    constraint only one path reaches any lattice position, so its last piece is the only state required.
    """

    def __init__(self, vocab: dict[str, int], scores: tuple[float, ...]):
        ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()
        rank_by_text = {text: ranks[piece] for text, piece in vocab.items()}
        self._n_pieces = len(scores)
        self._width = max(map(len, vocab)) + 1
        # Axes: side (first, last), field (symbol, highest rank), piece, step.
        boundaries = np.full(
            (2, 2, self._n_pieces, self._width), _INFINITE_RANK, np.int32
        )
        boundaries[:, 0, :, 0] = np.arange(self._n_pieces)
        self.reachable, merges = {}, {}
        for text, piece in vocab.items():
            for split in range(1, len(text)):
                if text[:split] in vocab and text[split:] in vocab:
                    merges[
                        vocab[text[:split]] * self._n_pieces + vocab[text[split:]]
                    ] = ranks[piece]
            for side, history in enumerate(_trace_boundary_merges(text, rank_by_text)):
                self.reachable[text] = piece
                boundaries[side, :, piece, : len(history)] = [
                    vocab[symbol] for symbol in history
                ], list(history.values())
        self._first, self._last = boundaries.reshape(2, 2, -1)
        self._rank_of_pair = merges
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_ranks = np.array([*merges.values(), _INFINITE_RANK])

    def would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE would merge across the boundary of each pair of pieces."""
        codes, pairs = pd.factorize(left * self._n_pieces + right)
        merge_mask = np.zeros(len(pairs), bool)
        pair_idx = np.arange(len(pairs))
        left, right = (
            pieces * self._width for pieces in np.divmod(pairs, self._n_pieces)
        )
        while len(pair_idx):
            left_rank = self._last[1][left]
            right_rank = self._first[1][right]
            boundary_keys = (
                self._last[0][left].astype(np.int64) * self._n_pieces
                + self._first[0][right]
            )
            boundary_rank = self._merge_ranks[self._merges.get_indexer(boundary_keys)]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            merge_mask[pair_idx[merged]] = True
            active = np.flatnonzero(
                ~merged & (np.minimum(left_rank, right_rank) < _INFINITE_RANK)
            )
            advance_left = (left_rank <= right_rank)[active]
            pair_idx = pair_idx[active]
            left = left[active] + advance_left
            right = right[active] + ~advance_left
        return merge_mask[codes]

    def pair_would_merge(self, left: int, right: int) -> bool:
        """Return whether BPE would merge across the boundary of a single pair (scalar ``would_merge``)."""
        left = left * self._width
        right = right * self._width
        while True:
            left_symbol, left_rank = self._last[:, left].tolist()
            right_symbol, right_rank = self._first[:, right].tolist()
            boundary_rank = self._rank_of_pair.get(
                left_symbol * self._n_pieces + right_symbol, _INFINITE_RANK
            )
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return True
            if left_rank == right_rank == _INFINITE_RANK:
                return False
            left, right = (
                (left + 1, right) if left_rank <= right_rank else (left, right + 1)
            )


def _trace_boundary_merges(
    text: str, rank_by_text: dict[str, int]
) -> tuple[dict[str, int], ...]:
    """Run BPE on ``text`` and return the histories of its first and last symbols.

    Return an empty tuple if the text does not merge into a single symbol.
    """
    symbols = list(text)
    first_history = {}
    last_history = {}
    while len(symbols) > 1:
        rank, pos = min(
            (rank_by_text.get(symbols[i] + symbols[i + 1], _INFINITE_RANK), i)
            for i in range(len(symbols) - 1)
        )
        if rank == _INFINITE_RANK:
            return ()
        for history, symbol in (
            (first_history, symbols[0]),
            (last_history, symbols[-1]),
        ):
            history[symbol] = max(history.get(symbol, 0), rank)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return first_history | {text: _INFINITE_RANK}, last_history | {text: _INFINITE_RANK}
