"""Token ids of whole texts from a `tokenizers` vocabulary, at the cost of a lookup per word.

Running text repeats its words, so texts are cut where words end, and only pieces that a worker
has not met yet go to the tokenizer. The ids equal those of encoding each text in one call.
"""

import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from syncwatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)

# Larger slices than usual, because each distinct piece is looked up once per slice.
TOKENIZING_SLICE_BYTES = 2 << 20

# Beyond this many pieces, or this many of their bytes, a worker forgets those it has not met again.
MAX_KNOWN_PIECES = 600_000
MAX_KNOWN_BYTES = 16 << 20
_PIECES_PER_CALL = 128

# The last but one UTF-8 byte of the white-space characters beyond ASCII.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

_PROBE = (
    "It's one of the 1,024 tests.\n\nA  naïve\u00a0 one: \n\t(yes)!\r\nEnd.\nOr not "
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in the folder, which defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Which bytes, from the third on, begin white space or are a comma or stop after a letter."""
    earlier = data[:-2]
    last = data[1:-1]
    byte = data[2:]
    after_space = np.logical_or.reduce(
        [last <= 32, *(earlier == b for b in _WIDE_SPACE_BYTES)]
    )
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    is_mark = (byte == ord(",")) | (byte == ord("."))
    return (is_space & ~after_space) | (
        is_mark & (last >= ord("a")) & (last <= ord("z"))
    )


class TextEncoder:
    """Encodes texts without added special tokens and ends each with `end_id`.

    It holds the vocabulary itself, so executors need no file. Broadcast it: a Python worker then
    keeps the pieces that it knows from one task to the next. A tokenizer that joins words or marks
    the start of a text, as a probe text shows, gets whole texts instead of pieces. So does one with
    added tokens that a cut could split.

    Args:
        special_tokens_as_text: Whether a special token's string inside a text is spelled out
            like other text. By default it gets its special id, as in `tokenizers`.
    """

    def __init__(self, path: str, end_id: int, *, special_tokens_as_text: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.special_tokens_as_text = special_tokens_as_text
        self.id_count = max(max(self._load().get_vocab().values()), end_id) + 1
        added = "".join(map(str, self._tokenizer.get_added_tokens_decoder().values()))
        self._cuts_texts = set(added).isdisjoint(" \n,.")
        whole = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self._cuts_texts &= self.encode(pa.array([_PROBE]))[0][:-1].tolist() == whole
        self._tokenizer = None

    def _load(self) -> Tokenizer:
        # Tasks already fill the cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self.definition)
        self._tokenizer.encode_special_tokens = self.special_tokens_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remember(
            pa.array([], pa.binary()), np.empty(0, np.uint32), np.empty(0, np.int64)
        )
        return self._tokenizer

    def _remember(self, pieces: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._pieces, self._ids, self._bounds = pieces, ids, lengths_to_offsets(lengths)
        self._met_again = np.zeros(len(pieces), bool)

    def _forget_rare_pieces(self) -> None:
        kept = self._met_again
        lengths = np.diff(self._bounds)[kept]
        ids = self._ids[concat_ranges(self._bounds[:-1][kept], lengths)]
        self._remember(self._pieces.filter(kept), ids, lengths)

    def _learn(self, pieces: pa.Array) -> None:
        ids = [self._ids]
        lengths = []
        texts = pieces.cast(pa.string()).to_numpy(False)
        for some in batched(texts, _PIECES_PER_CALL):
            found = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            found = [encoding.ids for encoding in found]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
            lengths += map(len, found)
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), np.concatenate(ids)
        self._bounds = np.concatenate(
            [self._bounds, self._bounds[-1] + lengths_to_offsets(lengths)[1:]]
        )
        self._met_again = np.pad(self._met_again, (0, len(pieces)))

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """The number of each of these distinct pieces, after learning those that are new.

        The known pieces are looked up among these few, so they need no hash table of their own.
        """
        if self._tokenizer is None:
            self._load()
        if (
            len(self._pieces) > MAX_KNOWN_PIECES
            or self._pieces.nbytes > MAX_KNOWN_BYTES
        ):
            self._forget_rare_pieces()
        places = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        met = np.flatnonzero(places >= 0)
        numbers = np.full(len(pieces), -1)
        numbers[places[met]], self._met_again[met] = met, True
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self._pieces) + np.arange(len(new))
        self._learn(pieces.take(new))
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's. Null counts as empty."""
        data, text_bounds = to_utf8_buffer(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[text_bounds] = True
        if self._cuts_texts:
            is_cut[2:-1] |= _find_split_points(data)
        cuts = np.flatnonzero(is_cut)
        pieces = to_binary_array(data, cuts).dictionary_encode()

        numbers = self._look_up(pieces.dictionary)
        order = pieces.indices.to_numpy()
        starts = self._bounds[numbers]
        lengths = (self._bounds[numbers + 1] - starts)[order]
        ids = self._ids[concat_ranges(starts[order], lengths)]
        bounds = lengths_to_offsets(lengths)[np.searchsorted(cuts, text_bounds)]
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))
