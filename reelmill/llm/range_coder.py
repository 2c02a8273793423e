"""Lossless compression of token ids: a range coder driven by an adaptive mix of order-0 to order-2 predictions.

A block consists of a header (CRC-32 of its ids, id count, compressed alphabet size), its alphabet (the sorted
distinct ids, delta-encoded and deflated) and the range code as 24-bit digits. The model and coder are reset for every
block, so blocks can be decoded independently. Range coding is sequential, so it is vectorised across blocks, with
one array element per block. All arithmetic is exact, so the code is identical on every machine: the coder's integers
stay below 2^52 and therefore fit in doubles, which divide several times faster than 64-bit integers.

Order 0 predicts from symbol frequencies. Orders 1 and 2 each predict the symbol that last followed the same one- or
two-symbol context. The three are mixed with weights based on their hit counts in the same predictor state.
Predictions are updated after every symbol; counts and weights take effect at the start of the next period.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from reelmill.llm.texts import concat_aranges, lengths_to_offsets
from reelmill.llm.tokenizing import ID_TYPE

MAX_BLOCK_IDS = 1 << 15

_HEADER_FORMAT = "<III"
_DIGIT_BITS = 24
_BASE = float(1 << _DIGIT_BITS)
_BYTE_VALUES = np.float32([1, 1 << 8, 1 << 16])
_MIN_RANGE = float(1 << 28)
_COUNT_BITS = 4
_MAX_WEIGHT = 1 << 22
_ORDER2_SLOTS = 2048
_SLOT_STRIDE = 1237
_TRANSPOSE_BLOCK_SIZE = 16
_RECORD_DTYPE = np.dtype(
    [("below", np.uint16), ("count", np.uint16), ("follower", np.int32)]
)

_MAX_PERIOD_LENGTH = 1024
_PERIOD_STARTS = np.array(
    [
        0,
        32,
        64,
        128,
        256,
        512,
        *range(_MAX_PERIOD_LENGTH, MAX_BLOCK_IDS, _MAX_PERIOD_LENGTH),
    ]
)
_PERIODS = np.searchsorted(
    _PERIOD_STARTS[1:], np.arange(MAX_BLOCK_IDS), side="right"
).astype(np.int32)

# A predictor state packs the order-1 and order-2 confidences (0 to 3 each) and whether the predictions agree.
# An event is a state plus two bits that record whether each prediction was correct.
_PREDICTOR_STATES = np.arange(32)
_PRIOR_HITS = (
    np.stack([_PREDICTOR_STATES >> 3, _PREDICTOR_STATES >> 1 & 3], axis=1) ** 2
)


class CorruptBlockError(ValueError):
    pass


def _compute_prediction_weights(
    total0: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Compute the order-1 and order-2 weights per state from each order-0 total weight and its ``event_counts``."""
    event_counts = event_counts.reshape(len(total0), -1, 4)
    misses = event_counts[:, :, :1]
    single_hits = event_counts[:, :, 1:3]
    joint_hits = event_counts[:, :, 3:]
    weights = (
        total0[:, None, None]
        * (4 * single_hits + 2 * joint_hits + _PRIOR_HITS)
        // (4 * misses + 8)
    )
    return np.minimum(weights, _MAX_WEIGHT).astype(np.int32).reshape(-1, 2)


def _predict_symbols(
    symbols: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each position in a block, the symbol that last followed its context and its run length (up to 3)."""
    order = contexts.argsort(kind="stable")
    contexts = contexts.take(order)
    successors = symbols.take(order)
    same_context = contexts[1:] == contexts[:-1]
    is_repeat = same_context & (successors[1:] == successors[:-1])
    seen_twice = same_context[1:] & is_repeat[:-1]
    sorted_entries = (successors[:-1] << 2 | 1) * same_context
    sorted_entries[1:] += seen_twice
    sorted_entries[2:] += seen_twice[1:] & is_repeat[:-2]
    entries = np.zeros(len(symbols), np.int32)
    entries[order[1:]] = sorted_entries
    return entries >> 2, entries & 3


def _count_before_periods(
    flat_indices: np.ndarray, n_periods: int, n_values: int
) -> np.ndarray:
    """Count each value's occurrences before each period. ``flat_indices`` holds period * n_values + value."""
    counts = np.bincount(
        flat_indices + n_values, minlength=(n_periods + 1) * n_values
    ).reshape(-1, n_values)[:-1]
    for previous, current in pairwise(counts[1:]):
        current += previous
    return counts


def _compute_coding_intervals(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the model's interval start, width and total weight for each symbol in one block.

    The encoder has the whole block, so it can sort and count to compute what ``_Mixer`` must learn incrementally.
    """
    history = np.concatenate([np.zeros(2, np.uint16), symbols[:-1]])
    symbols = symbols.astype(np.int32)
    pred1, confidence1 = _predict_symbols(symbols, history[1:])
    pred2, confidence2 = _predict_symbols(
        symbols, history[:-1] * _SLOT_STRIDE + history[1:] & _ORDER2_SLOTS - 1
    )
    period = _PERIODS[: len(symbols)]
    hit1 = pred1 == symbols
    hit2 = pred2 == symbols
    total0 = alphabet_size + _PERIOD_STARTS[: period[-1] + 1] << _COUNT_BITS

    state = (
        period * len(_PREDICTOR_STATES)
        | confidence1 << 3
        | confidence2 << 1
        | (pred1 == pred2)
    )
    event_counts = _count_before_periods(
        (state << 1 | hit2) << 1 | hit1, len(total0), 4 * len(_PREDICTOR_STATES)
    )
    weight1, weight2 = (
        _compute_prediction_weights(total0, event_counts).take(state, axis=0).T.copy()
    )

    flat_indices = (period * alphabet_size + symbols).astype(np.intp)
    counts = _count_before_periods(flat_indices, len(total0), alphabet_size) + 1
    width, end = (
        table.take(flat_indices).astype(np.int32) << _COUNT_BITS
        for table in (counts, counts.cumsum(axis=1))
    )
    start = end - width + weight1 * (pred1 < symbols) + weight2 * (pred2 < symbols)
    return (
        start,
        width + weight1 * hit1 + weight2 * hit2,
        total0.astype(np.int32).take(period) + weight1 + weight2,
    )


class _Mixer:
    """The next-symbol distribution of each block being decoded. Symbols index into the concatenated alphabets.

    All per-symbol state is stored in one record, so a lookup costs a single memory access.
    """

    def __init__(self, alphabet_sizes: np.ndarray) -> None:
        blocks = np.arange(len(alphabet_sizes))
        self._sizes = alphabet_sizes
        self._first = lengths_to_offsets(alphabet_sizes)[:-1]
        self._in_alphabet = concat_aranges(alphabet_sizes).astype(np.uint16)
        self._counts = np.ones(len(self._in_alphabet), np.int64)
        self._records, self._entry1 = np.empty(len(self._counts), _RECORD_DTYPE), (
            self._first << 2
        ).astype(np.int32)
        self._followers1, self._followers2 = self._records["follower"], np.repeat(
            self._entry1, _ORDER2_SLOTS
        )
        self._followers1[:] = np.repeat(self._entry1, alphabet_sizes)
        self._first_slot = blocks * _ORDER2_SLOTS
        self._first_situation = (blocks * len(_PREDICTOR_STATES)).astype(np.int32)
        self._last, self._slot, self._context = (
            self._first,
            self._first_slot,
            np.zeros(len(blocks), np.uint16),
        )
        self._events = np.zeros(len(blocks) * len(_PREDICTOR_STATES) * 4, np.int32)
        self._new_symbols, self._new_events = (
            np.empty((_MAX_PERIOD_LENGTH, len(blocks)), np.int32) for _ in range(2)
        )
        self._step = self._period_start = 0
        self._refresh()

    def predict(self) -> np.ndarray:
        """Compute the mixed next-symbol distribution and return its total weight."""
        if _PERIODS[self._step] != _PERIODS[self._period_start]:
            self._refresh()
        entry2 = self._followers2.take(self._slot)
        self._guess1, self._guess2 = self._entry1 >> 2, entry2 >> 2
        self._confidence1, self._confidence2 = self._entry1 & 3, entry2 & 3
        preds_agree = self._guess1 == self._guess2
        self._situation = (
            self._first_situation
            | self._confidence1 << 3
            | self._confidence2 << 1
            | preds_agree
        )
        self._weight1, self._weight2 = self._weights.take(
            self._situation, axis=0
        ).T.copy()
        return self._total0 + self._weight1 + self._weight2

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``point``: subtract the prediction weights, then look up order 0."""
        pred1_first = self._guess1 <= self._guess2
        offset1 = (
            point
            - self._weight_below(self._records.take(self._guess1))
            - self._weight2 * ~pred1_first
        )
        offset2 = (
            point
            - self._weight_below(self._records.take(self._guess2))
            - self._weight1 * pred1_first
        )
        pred_weight = np.minimum(offset1, self._weight1) * (offset1 > 0) + np.minimum(
            offset2, self._weight2
        ) * (offset2 > 0)
        return self._symbols_by_count.take(
            self._first_count + (point - pred_weight >> _COUNT_BITS)
        )

    def accept(self, local_symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each block's decoded symbol, and return its pre-update interval start and width."""
        index = self._first + local_symbol
        symbol = index.astype(np.int32)
        hit1 = (self._guess1 == symbol).astype(np.int32)
        hit2 = (self._guess2 == symbol).astype(np.int32)
        row = self._step - self._period_start
        entry = symbol << 2 | 1
        self._new_symbols[row], self._new_events[row] = (
            symbol,
            self._situation << 2 | hit2 << 1 | hit1,
        )
        self._followers1[self._last] = entry + np.minimum(self._confidence1, 2 * hit1)
        self._followers2[self._slot] = entry + np.minimum(self._confidence2, 2 * hit2)
        self._last, self._slot = index, self._first_slot + (
            self._context + local_symbol & _ORDER2_SLOTS - 1
        )
        self._context = local_symbol * _SLOT_STRIDE
        self._step += 1

        record = self._records.take(index)
        self._entry1 = record["follower"].copy()
        pred_weight_below = self._weight1 * (self._guess1 < symbol) + self._weight2 * (
            self._guess2 < symbol
        )
        width = (
            (record["count"].astype(np.int32) << _COUNT_BITS)
            + self._weight1 * hit1
            + self._weight2 * hit2
        )
        return self._weight_below(record) + pred_weight_below, width

    @staticmethod
    def _weight_below(records: np.ndarray) -> np.ndarray:
        return records["below"].astype(np.int32) << _COUNT_BITS

    def _refresh(self) -> None:
        """Update counts and weights for a new period. Transposing to count block by block improves cache locality."""
        for counts, pending in (self._counts, self._new_symbols), (
            self._events,
            self._new_events,
        ):
            np.add.at(
                counts,
                _blocked_transpose(pending[: self._step - self._period_start]).ravel(),
                counts.dtype.type(1),
            )
        self._period_start, totals = self._step, self._sizes + self._step
        self._first_count, self._symbols_by_count = lengths_to_offsets(totals)[
            :-1
        ], np.repeat(self._in_alphabet, self._counts)
        self._records["count"] = increments = self._counts.astype(np.uint16)
        increments[self._first[1:] - 1] -= totals[:-1].astype(np.uint16)
        self._records["below"][0], self._records["below"][1:] = 0, increments[
            :-1
        ].cumsum(dtype=np.uint16)
        self._total0 = (totals << _COUNT_BITS).astype(np.int32)
        self._weights = _compute_prediction_weights(totals << _COUNT_BITS, self._events)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in chunks that fit the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TRANSPOSE_BLOCK_SIZE):
        result[:, start : start + _TRANSPOSE_BLOCK_SIZE] = matrix[
            start : start + _TRANSPOSE_BLOCK_SIZE
        ].T
    return result


def _columns(matrix: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, matrix.shape[1], _TRANSPOSE_BLOCK_SIZE):
        yield from matrix[:, start : start + _TRANSPOSE_BLOCK_SIZE].copy().T.astype(
            float, order="C"
        )


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, ID_TYPE))


def _propagate_carries(digit_sums: np.ndarray) -> bytes:
    """Propagate carries through ``digit_sums`` (most significant first) and return the resulting digits as bytes."""
    while (carries := digit_sums >> _DIGIT_BITS).any():
        digit_sums = digit_sums - (carries << _DIGIT_BITS)
        digit_sums[:-1] += carries[1:]
    return (
        digit_sums.astype(ID_TYPE)
        .view(np.uint8)
        .reshape(len(digit_sums), -1)[:, : len(_BYTE_VALUES)]
        .tobytes()
    )


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode ``blocks``, each of which must hold 1 to ``MAX_BLOCK_IDS`` token ids."""
    lengths = np.array([len(ids) for ids in blocks])
    alphabets = []
    starts, widths, totals = np.empty((3, len(blocks), lengths.max()), np.int32)
    id_to_symbol = np.zeros(max(int(ids.max()) for ids in blocks) + 1, np.uint16)
    for ids, start, width, total in zip(blocks, starts, widths, totals):
        sorted_ids, end = np.sort(ids), len(ids)
        alphabet = sorted_ids[np.append(True, sorted_ids[1:] != sorted_ids[:-1])]
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        start[:end], width[:end], total[:end] = _compute_coding_intervals(
            id_to_symbol.take(ids), len(alphabet)
        )
        # Pad shorter blocks with probability-1 symbols, which leave the coder state unchanged.
        start[end:], width[end:], total[end:] = 0, 1, 1
        alphabets.append(alphabet)

    digit_sums = np.zeros((len(blocks), lengths.max() + 2))
    position = np.arange(len(blocks)) * digit_sums.shape[1] + 1
    range_size = np.full(len(blocks), _BASE**2)
    flat_sums = digit_sums.reshape(-1)
    low = np.zeros(len(blocks))
    for start, width, total in zip(
        _columns(starts), _columns(widths), _columns(totals)
    ):
        scale = np.floor(range_size / total)
        low += scale * start
        range_size = scale * width
        (renorm_idx,) = (range_size < _MIN_RANGE).nonzero()
        write_position = position.take(renorm_idx)
        flat_sums[write_position] = low.take(renorm_idx)
        position[renorm_idx], low[renorm_idx], range_size[renorm_idx] = (
            write_position + 1,
            0,
            range_size.take(renorm_idx) * _BASE,
        )
    flat_sums[position] = low

    coded = []
    for ids, alphabet, block_sums, last_idx in zip(
        blocks, alphabets, digit_sums, position % digit_sums.shape[1]
    ):
        deltas = np.diff(alphabet, prepend=0).astype(ID_TYPE)
        compressed_alphabet = zlib.compress(
            deltas.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T.tobytes(), 1
        )
        header = struct.pack(
            _HEADER_FORMAT, _checksum(ids), len(ids), len(compressed_alphabet)
        )
        coded.append(
            header
            + compressed_alphabet
            + _propagate_carries(block_sums[: last_idx + 1].astype(np.int64))
        )
    return coded


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Parse an encoded block into its checksum, id count, alphabet and digits."""
    try:
        checksum, length, alphabet_nbytes = struct.unpack_from(_HEADER_FORMAT, block)
        body = memoryview(block)[struct.calcsize(_HEADER_FORMAT) :]
        byte_planes = np.frombuffer(
            zlib.decompress(body[:alphabet_nbytes]), np.uint8
        ).reshape(ID_TYPE.itemsize, -1)
        alphabet = np.cumsum(
            np.ascontiguousarray(byte_planes.T).view(ID_TYPE), dtype=ID_TYPE
        )
        digits = (
            np.frombuffer(body[alphabet_nbytes:], np.uint8).reshape(
                -1, len(_BYTE_VALUES)
            )
            @ _BYTE_VALUES
        )
    except (struct.error, zlib.error, ValueError) as error:
        raise CorruptBlockError(f"unreadable block: {error}") from error
    if not (0 < len(alphabet) <= length <= MAX_BLOCK_IDS and len(digits) > 1):
        raise CorruptBlockError("impossible sizes in a block's header")
    return checksum, length, alphabet, digits


def decode_blocks(coded: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block into token ids. Raises ``CorruptBlockError`` if any is malformed or fails its checksum."""
    checksums, lengths, alphabets, codes = zip(*map(_parse_block, coded))
    mixer = _Mixer(np.array([len(alphabet) for alphabet in alphabets]))
    digits = np.concatenate(codes)
    position = lengths_to_offsets(np.array([len(code) for code in codes]))[:-1] + 1
    value = digits[position - 1].astype(float) * _BASE + digits[position]
    range_size = np.full(len(coded), _BASE**2)
    symbols = np.empty((max(lengths), len(coded)), np.uint16)
    for step_symbols in symbols:
        total = mixer.predict().astype(float)
        scale = np.floor(range_size / total)
        # The value can only be out of range for a corrupt block or one that is already fully decoded.
        value = np.minimum(value, scale * total - 1)
        step_symbols[:] = mixer.symbol_at((value / scale).astype(np.int32))
        start, width = mixer.accept(step_symbols)
        value -= scale * start
        range_size = scale * width
        (renorm_idx,) = (range_size < _MIN_RANGE).nonzero()
        position[renorm_idx] = next_position = position.take(renorm_idx) + 1
        value[renorm_idx] = value.take(renorm_idx) * _BASE + digits.take(
            next_position, mode="clip"
        )
        range_size[renorm_idx] = range_size.take(renorm_idx) * _BASE

    rows = _blocked_transpose(symbols)
    blocks = [
        alphabet.take(row[:length])
        for alphabet, row, length in zip(alphabets, rows, lengths)
    ]
    if any(_checksum(ids) != checksum for ids, checksum in zip(blocks, checksums)):
        raise CorruptBlockError("a block's ids do not match its checksum")
    return blocks
