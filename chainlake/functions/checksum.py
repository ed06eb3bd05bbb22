"""EIP-55 mixed-case checksum encoding of addresses.

The checksum requires Keccak-256, which neither Spark nor hashlib provides (SHA3-256 uses different padding). An
address fits in one input block, so a batch of addresses is hashed with a single permutation over NumPy arrays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_ADDRESS_LENGTH = 42
_STATE_BYTES, _RATE_BYTES = 200, 136


def _rho_pi_mapping() -> list[tuple[int, int]]:
    """Return each lane's source lane and rotation offset for the rho and pi steps of FIPS 202."""
    mapping, x, y = [(0, 0)] * 25, 1, 0
    for step in range(1, 25):
        source = x + 5 * y
        x, y = y, (2 * x + 3 * y) % 5
        mapping[x + 5 * y] = source, step * (step + 1) // 2 % 64
    return mapping


def _iota_constants() -> list[int]:
    """Generate the 24 round constants of the iota step with the FIPS 202 linear feedback shift register."""
    constants, register = [0] * 24, 1
    for step in range(24 * 7):
        constants[step // 7] |= (register & 1) << (2 ** (step % 7) - 1)
        register = (register << 1) ^ (0x171 if register & 0x80 else 0)
    return constants


_MOVES = _rho_pi_mapping()
_IOTA = _iota_constants()


def _rotate(lane: np.ndarray, bits: int) -> np.ndarray:
    return (lane << bits) | (lane >> (-bits % 64))


def keccak256(messages: np.ndarray) -> np.ndarray:
    """Return the 32-byte digest of each row of a byte matrix with fewer than 136 columns."""
    count, length = messages.shape
    block = np.zeros((count, _STATE_BYTES), np.uint8)
    block[:, :length] = messages
    block[:, length] ^= 0x01
    block[:, _RATE_BYTES - 1] ^= 0x80
    lanes = list(np.ascontiguousarray(block.view("<u8").T))
    for round_constant in _IOTA:
        parity = [
            lanes[x] ^ lanes[x + 5] ^ lanes[x + 10] ^ lanes[x + 15] ^ lanes[x + 20]
            for x in range(5)
        ]
        theta = [parity[x - 1] ^ _rotate(parity[(x + 1) % 5], 1) for x in range(5)]
        permuted = [
            _rotate(lanes[source] ^ theta[source % 5], bits) for source, bits in _MOVES
        ]
        rows = (permuted[start : start + 5] for start in range(0, 25, 5))
        lanes = [
            row[x] ^ (~row[(x + 1) % 5] & row[(x + 2) % 5])
            for row in rows
            for x in range(5)
        ]
        lanes[0] ^= round_constant
    return np.stack(lanes[:4], axis=1).view(np.uint8)


def to_checksum_addresses(addresses: pa.Array) -> pa.Array:
    """Checksum-encode valid lowercase addresses, preserving nulls. Each distinct address is hashed once."""
    encoded = addresses.dictionary_encode()
    text = encoded.dictionary.to_numpy(zero_copy_only=False).astype(
        f"S{_ADDRESS_LENGTH}"
    )
    digits = text.view(np.uint8).reshape(-1, _ADDRESS_LENGTH)[:, 2:]
    nibble_high_bits = np.unpackbits(keccak256(digits)[:, :20], axis=1)[:, ::4]
    digits -= nibble_high_bits * (digits >= ord("a")) * np.uint8(ord("a") - ord("A"))
    return pa.array(text).cast(pa.string()).take(encoded.indices)


def checksummed(*address_cols: str) -> Column:
    """Return a struct of the named columns in checksum form. Addresses shared across columns are hashed once."""

    def checksum_columns(*columns: pa.Array) -> pa.Array:
        encoded = to_checksum_addresses(pa.concat_arrays(columns))
        count = len(columns[0])
        return pa.StructArray.from_arrays(
            [encoded.slice(i * count, count) for i in range(len(columns))], address_cols
        )

    return arrow_udf(
        checksum_columns, ", ".join(f"{name} STRING" for name in address_cols)
    )(*address_cols)
