"""A SentencePiece vocabulary as arrays that tasks can search and decode with."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from spokehouse.llm.arrays import to_binary_array, flatten_to_bytes
from spokehouse.llm.fm_index import BitVector

SPACE_MARKER = "▁"
NO_PIECE_ID = -1
# Text that any of the usual normalisation rules would change.
NORMALISATION_PROBE = " A  ﬁ\n"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-weights of the pieces by id, and a trie of them.

    Trie nodes are numbered breadth first. Bit ``256 * node + byte`` of ``branches`` says whether
    that child exists, so the ones up to it give the child's number.
    """

    pieces: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray
    branches: BitVector
    piece_at: np.ndarray

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ``ids`` stands for, without the space added in front."""
        data, ends = flatten_to_bytes(self.pieces.take(ids.flatten()))
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = to_binary_array(data, ends[np.append(0, np.cumsum(counts))])
        bare = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_slice(texts, 1, 2**31 - 1), texts
        )
        return pc.if_else(ids.is_valid(), bare, None)


def load_vocabulary(model_path: str, alpha: float = 0.5) -> Vocabulary:
    """Read a model that keeps its input as it is, adds a space in front and falls back to bytes.

    A piece weighs its probability to the power ``alpha``. A unigram model states probabilities; a
    BPE model only ranks its pieces, so they get the probabilities of Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    numbers = range(len(model))
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
    pieces = [
        model.id_to_piece(number).replace(SPACE_MARKER, " ").encode()
        for number in numbers
    ]
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    ordinary = {
        pieces[number]: number
        for number in numbers
        if not any(test(number) for test in special)
    }
    normalised = model.normalize(NORMALISATION_PROBE).replace(SPACE_MARKER, " ")
    unchanged = normalised == " " + NORMALISATION_PROBE
    within_words = not any(b" " in piece.lstrip(b" ") for piece in ordinary)
    if not (unchanged and within_words and all(map(model.is_byte, byte_ids.tolist()))):
        raise ValueError(
            f"{model_path} normalises text, joins words or has no byte pieces"
        )
    for number in set(numbers).difference(ordinary.values()):
        pieces[number] = b""
    for byte, number in enumerate(byte_ids):
        pieces[number] = bytes([byte])

    scores = np.array([model.get_score(number) for number in numbers])
    if (scores == scores.round()).all():
        zipf = 1 / np.arange(1, len(model) + 1)
        scores = np.log(zipf / zipf.sum())
    scores[byte_ids] = scores.min()

    prefixes = {
        piece[:length] for piece in ordinary for length in range(len(piece) + 1)
    }
    nodes = {
        prefix: node
        for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
    }
    branches = np.zeros(256 * len(nodes), bool)
    branches[[256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]] = (
        True
    )
    piece_at = np.array(
        [ordinary.get(prefix, NO_PIECE_ID) for prefix in nodes], np.int32
    )
    return Vocabulary(
        pa.array(pieces, pa.binary()),
        alpha * scores,
        byte_ids,
        BitVector(branches),
        piece_at,
    )


def load_whole_words(model_path: str) -> list[str]:
    """The pieces that are plain words, in the model's order, which puts frequent ones first."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(number) for number in range(len(model)))
    words = (piece[1:] for piece in pieces if piece.startswith(SPACE_MARKER))
    return [word for word in words if word.isascii() and word.isalpha()]
