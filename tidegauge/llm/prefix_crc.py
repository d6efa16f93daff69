"""Compute the CRC-32 of any substring from the prefix CRCs at its start and end.

A CRC is linear over GF(2), so crc(A + B) = shift(crc(A), len(B)) XOR crc(B), where the shift (see `shift_crcs`)
multiplies by x^(8 * length). XORing the shifted prefix CRC at a substring's start with the prefix CRC at its end
therefore cancels the preceding bytes. After one scan, each substring takes a few table lookups regardless of length.
"""

import numpy as np

# The CRC-32 polynomial used by zlib, in reflected (bit-reversed) form.
POLYNOMIAL = 0xEDB88320
ALL_ONES = np.uint32(0xFFFFFFFF)
LANE_BYTES = 256
# Number of base-256 digits used to represent a length.
LENGTH_DIGITS = 4


def apply_linear_maps(
    tables: np.ndarray, values: np.ndarray, map_index: np.ndarray | int = 0
) -> np.ndarray:
    """Apply linear maps to 32-bit values. Each map is stored as four 256-entry lookup tables, one per input byte."""
    table_offset = map_index * 1024
    result = tables.take(table_offset + (values & 255))
    for byte_index in range(1, 4):
        result ^= tables.take(
            table_offset + 256 * byte_index + (values >> 8 * byte_index & 255)
        )
    return result


def build_shift_tables() -> np.ndarray:
    """Build the CRC shift lookup tables, indexed by the position and value of each base-256 digit of the length."""
    identity = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    shift_map = identity
    for _ in range(8):
        shift_map = shift_map >> 1 ^ (shift_map & 1) * np.uint32(POLYNOMIAL)

    tables = np.empty((LENGTH_DIGITS, 256, 4, 256), np.uint32)
    for digit_tables in tables:
        digit_tables[0] = identity
        for n_filled in 2 ** np.arange(8):
            digit_tables[n_filled : 2 * n_filled] = apply_linear_maps(
                shift_map, digit_tables[:n_filled]
            )
            shift_map = apply_linear_maps(shift_map, shift_map)
    return tables


def shift_crcs(tables: np.ndarray, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each CRC's contribution to the combined CRC after `lengths` more bytes are appended."""
    shifted = apply_linear_maps(tables[0], crcs, lengths & 255)
    for digit_pos in range(1, LENGTH_DIGITS):
        active = np.flatnonzero(lengths >> 8 * digit_pos)
        shifted[active] = apply_linear_maps(
            tables[digit_pos], shifted[active], lengths[active] >> 8 * digit_pos & 255
        )
    return shifted


def compute_prefix_crcs(
    tables: np.ndarray, data: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC of `data[:n]` for each n in `prefix_lengths`.

    The data is split into fixed-size lanes and scanned once, vectorised across lanes. A parallel prefix scan over the
    per-lane CRCs then gives the CRC of all bytes preceding each lane.
    """
    n_lanes = len(data) // LANE_BYTES + 1
    lanes = np.zeros((n_lanes, LANE_BYTES), np.uint8)
    lanes.ravel()[: len(data)] = data
    registers = np.full((LANE_BYTES + 1, n_lanes), ALL_ONES)
    crc_table = tables[0, 1, 0]
    for state, next_state, column in zip(registers, registers[1:], lanes.T.copy()):
        np.bitwise_xor(
            crc_table.take(state.astype(np.uint8) ^ column), state >> 8, out=next_state
        )

    lane_start_crcs = np.append(np.uint32(0), ~registers[-1, :-1])
    span = 1
    while span < n_lanes:
        lane_start_crcs[span:] ^= shift_crcs(
            tables, lane_start_crcs[:-span], np.full(n_lanes - span, span * LANE_BYTES)
        )
        span *= 2

    lane, offset = np.divmod(prefix_lengths, LANE_BYTES)
    return apply_linear_maps(
        tables[0], lane_start_crcs.take(lane), offset
    ) ^ ~registers.take(offset * n_lanes + lane)
