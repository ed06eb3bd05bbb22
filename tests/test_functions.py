"""Test column expressions against Python integer arithmetic and published test vectors."""

import random
from datetime import datetime

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chainlake.functions import amounts, hexes, times
from chainlake.functions.checksum import to_checksum_addresses, keccak256
from chainlake.operators.logs import TRANSFER_SIGNATURE
from chainlake.primitives.keyed import exact_sums
from tests import models

# Test vectors from the EIP-55 specification.
CHECKSUMMED_EXAMPLES = [
    "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed",
    "0xfB6916095ca1df60bB79Ce92cE3Ea74c37c5d359",
    "0xdbF03B407c01E7cD3CBea99509d93f8DDDC8C6FB",
    "0xD1220A0cf47c7B9Be7A2E6BA89F429762e7b9aDb",
]


def signed_groups(max_digits: int) -> dict[int, list[int]]:
    """Generate groups of signed integers whose sums trigger carries and borrows at every limb."""
    rng = random.Random(max_digits)

    def generate_value() -> int:
        power = 10 ** rng.choice([*range(0, max_digits, 26), rng.randrange(max_digits)])
        magnitude = rng.choice(
            [0, power, power - 1, rng.randrange(power), 10**max_digits - 1]
        )
        return rng.choice([-1, 1]) * magnitude

    return {
        group: [generate_value() for _ in range(rng.choice([1, 2, 2, 3, 30]))]
        for group in range(1500)
    }


def test_transfer_signature_matches_event_hash():
    event = np.frombuffer(b"Transfer(address,address,uint256)", np.uint8)
    assert (
        "0x" + keccak256(event[None]).tobytes().hex()
        == TRANSFER_SIGNATURE
        == models.SIGNATURE
    )


@settings(deadline=None, database=None)
@given(st.binary(max_size=135))
def test_keccak256_matches_reference_for_short_messages(message):
    assert keccak256(
        np.frombuffer(message, np.uint8)[None]
    ).tobytes().hex() == models.keccak256(message)


def test_checksums_match_eip55_vectors_with_nulls_and_duplicates():
    addresses = [None, *CHECKSUMMED_EXAMPLES, None, CHECKSUMMED_EXAMPLES[0]]
    assert (
        to_checksum_addresses(
            pa.array([address and address.lower() for address in addresses])
        ).to_pylist()
        == addresses
    )


def test_limb_sums_are_exact(spark):
    groups = signed_groups(amounts.MAX_DIGITS)
    rows = [
        (group, str(abs(value)), value > 0)
        for group, values in groups.items()
        for value in values
    ]
    sums_df = (
        spark.createDataFrame(rows, "id INT, digits STRING, is_positive BOOLEAN")
        .withColumn("amount", amounts.parse("digits"))
        .withColumn("amount", amounts.apply_sign("amount", "is_positive"))
        .groupBy("id")
        .agg(amounts.total("amount").alias("amount"))
        .orderBy(amounts.normalize("amount"), "id")
    )
    expected = sorted((sum(values), group) for group, values in groups.items())
    assert sums_df.select(amounts.to_decimal_string("amount"), "id").collect() == [
        (str(total), group) for total, group in expected
    ]


def test_limbs_handle_carries_from_a_trillion_rows(spark):
    limb = 9 * 10**37 - 1
    amount_expr = (
        f"struct(-{limb}BD AS high, {limb}BD AS middle, -{limb}BD AS low) AS amount"
    )
    (text,) = (
        spark.range(1)
        .selectExpr(amount_expr)
        .select(amounts.to_decimal_string("amount"))
        .first()
    )
    assert text == str(limb * (-(10**52) + 10**26 - 1))


def test_arbitrary_precision_sums_are_exact(spark):
    groups = signed_groups(200)
    df = spark.createDataFrame(
        [(group, str(v)) for group, values in groups.items() for v in values],
        "id INT, value STRING",
    )
    assert dict(exact_sums(df, ["id"], "value").collect()) == {
        group: str(sum(values)) for group, values in groups.items()
    }


def test_data_to_decimal_handles_arbitrary_length_hex(spark):
    values = [0, 1, 2**64, 2**128, 2**256 - 1, 2**256, 7**999]
    hex_values = [
        "0x" + value.to_bytes((value.bit_length() + 7) // 8).hex().upper()
        for value in values
    ]
    df = spark.createDataFrame(hex_values, "STRING").select(
        hexes.data_to_decimal("value")
    )
    assert [text for (text,) in df.collect()] == [str(value) for value in values]


def test_quantities_are_parsed_strictly(spark):
    cases = {"0x0": 0, "0x1aF": 431, "0x" + "f" * 15: 16**15 - 1}
    cases |= dict.fromkeys(
        [
            None,
            "",
            "0x",
            "1a",
            "0X1",
            "0x1g",
            "0x-1",
            "0x1\n",
            " 0x1",
            "0x１",
            "0x" + "0" * 16,
        ]
    )
    df = spark.createDataFrame(list(cases), "STRING").select(
        "value", hexes.parse_quantity("value", 15)
    )
    assert dict(df.collect()) == cases


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    df = spark.range(1).select(times.from_unix_seconds("1710037800").alias("time"))
    assert df.select(
        "time", times.hour_start("time"), times.epoch_micros("time")
    ).first() == (
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2),
        1710037800 * 10**6,
    )
