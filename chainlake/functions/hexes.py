"""Validate and convert the hex-encoded hashes, addresses, data and quantities returned by a node.

Each value is `0x` followed by case-insensitive ASCII hex digits. Input is not trimmed. The predicates return false,
never null, for null input.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

ZERO_ADDRESS = "0x" + "0" * 40


def _is_hex(text: str, length_condition: str) -> str:
    # unhex returns null for non-hex input and is several times faster than validating with a regex.
    return f"""coalesce(
        octet_length({text}) {length_condition} AND startswith({text}, '0x') AND unhex(substr({text}, 3)) IS NOT NULL,
        false)"""


def is_word(text: str) -> Column:
    """Check for a 32-byte hex word, such as a hash or a topic."""
    return expr(_is_hex(text, "= 66"))


def is_word_array(texts: str) -> Column:
    """Check that every array element is a 32-byte hex word. An empty array is valid."""
    return expr(f"coalesce(forall({texts}, word -> {_is_hex('word', '= 66')}), false)")


def is_address(text: str) -> Column:
    """Check for a 20-byte hex address."""
    return expr(_is_hex(text, "= 42"))


def is_data(text: str) -> Column:
    """Check for hex data of zero or more whole bytes."""
    return expr(_is_hex(text, "% 2 = 0"))


def parse_quantity(text: str, max_digits: int) -> Column:
    """Parse a quantity of 1 to `max_digits` (at most 15) hex digits, returning null for any other input."""
    is_valid = _is_hex(text, f"BETWEEN 3 AND {max_digits + 2}")
    return expr(
        f"CASE WHEN {is_valid} THEN CAST(conv(substr({text}, 3), 16, 10) AS BIGINT) END"
    )


def word_to_address(word: str) -> Column:
    """Extract the lowercase address from the last 20 bytes of a word, ignoring the padding."""
    return expr(f"concat('0x', lower(substr({word}, 27)))")


def data_to_decimal(data: str) -> Column:
    """Convert valid hex data, read as an unsigned big-endian integer of any length, to a decimal string.

    Spark's built-in conversions are limited to 64 bits. Java's BigInteger has no limit and keeps the rows in the JVM.
    """
    parser = "'org.apache.commons.lang3.math.NumberUtils', 'createBigInteger'"
    return expr(f"java_method({parser}, concat('0x0', substr({data}, 3)))")


def apply_with_packed_hex(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], keys: Collection[str]
) -> DataFrame:
    """Pack non-key strings as binary, apply a shuffling transform that reads no strings but `keys`, then restore them.

    Spark's shuffle compression barely shrinks hex strings, so they are shuffled as bytes at half the size.
    """
    templates = {"string": "{1}", "array<string>": "transform({0}, {0} -> {1})"}
    payload_cols = {
        name: templates[dtype]
        for name, dtype in df.dtypes
        if dtype in templates and name not in keys
    }

    def convert_columns(convert: Callable[[str], str]) -> dict[str, Column]:
        return {
            name: expr(fmt.format(f"`{name}`", convert(f"`{name}`")))
            for name, fmt in payload_cols.items()
        }

    return transform(df.withColumns(convert_columns(_pack_hex))).withColumns(
        convert_columns(_unpack_hex)
    )


def _pack_hex(text: str) -> str:
    """Encode a string as binary with a leading tag byte: 1 for decoded lowercase hex, 0 for any other text."""
    is_lowercase_hex = f"{_is_hex(text, '% 2 = 0')} AND {text} = lower({text})"
    return f"IF({is_lowercase_hex}, concat(X'01', unhex(substr({text}, 3))), concat(X'00', binary({text})))"


def _unpack_hex(packed: str) -> str:
    payload = f"substr({packed}, 2)"
    return f"IF(substr({packed}, 1, 1) = X'01', concat('0x', lower(hex({payload}))), string({payload}))"
