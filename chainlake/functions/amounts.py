"""Exact arithmetic on token amounts of up to 78 digits, beyond Spark's maximum decimal precision of 38.

An amount is a struct of three 26-digit limbs. Limbs are added and subtracted independently, without carrying,
so a sum is three ordinary decimal sums with map-side aggregation. Each limb has 12 digits of headroom, enough for
the carries of a trillion rows. Carries are propagated once, when a result is compared or formatted.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

LIMBS = ("high", "middle", "low")
LIMB_DIGITS = 26
MAX_DIGITS = len(LIMBS) * LIMB_DIGITS

_LIMB_TYPE = "DECIMAL(38, 0)"


def _pack_limbs(limbs: list[str]) -> Column:
    fields = ", ".join(
        f"CAST({limb} AS {_LIMB_TYPE}) AS {name}" for name, limb in zip(LIMBS, limbs)
    )
    return expr(f"struct({fields})")


def _unpack_limbs(amount: str) -> list[str]:
    return [f"({amount}).{name}" for name in LIMBS]


def _carry(limb: str) -> str:
    # Flooring to a power of ten is exact, and far cheaper than dividing decimals.
    return f"bigint(floor({limb}, -{LIMB_DIGITS}) * 1e-{LIMB_DIGITS}BD)"


def _remainder(limb: str) -> str:
    return f"({limb} - floor({limb}, -{LIMB_DIGITS}))"


def is_valid_amount(text: str) -> Column:
    """Check whether the string is valid input for `parse`: 1 to 78 ASCII digits."""
    return expr(rf"{text} RLIKE r'\A[0-9]{{1,{MAX_DIGITS}}}\z'")


def parse(text: str) -> Column:
    def parse_limb(digit_offset: int) -> str:
        digits = f"substr({text}, -{digit_offset + LIMB_DIGITS}, {LIMB_DIGITS})"
        return f"IF(octet_length({text}) > {digit_offset}, CAST({digits} AS {_LIMB_TYPE}), 0)"

    return _pack_limbs(
        [parse_limb(2 * LIMB_DIGITS), parse_limb(LIMB_DIGITS), parse_limb(0)]
    )


def total(amount: str, where: str = "true") -> Column:
    """Sum the amounts of the rows matching `where`, returning zero if no rows match."""
    return _pack_limbs(
        [
            f"coalesce(sum({limb}) FILTER (WHERE {where}), 0)"
            for limb in _unpack_limbs(amount)
        ]
    )


def subtract(left: str, right: str) -> Column:
    return _pack_limbs(
        [f"{a} - {b}" for a, b in zip(_unpack_limbs(left), _unpack_limbs(right))]
    )


def apply_sign(amount: str, is_positive: str) -> Column:
    # Unary minus limits a decimal to 34 digits of precision; subtraction is exact.
    return _pack_limbs(
        [f"IF({is_positive}, {limb}, 0 - {limb})" for limb in _unpack_limbs(amount)]
    )


def normalize(amount: str) -> Column:
    """Propagate carries to produce the canonical form, which compares and sorts numerically."""
    high, middle, low = _unpack_limbs(amount)
    middle = f"({middle} + {_carry(low)})"
    return _pack_limbs(
        [f"{high} + {_carry(middle)}", _remainder(middle), _remainder(low)]
    )


def zero() -> Column:
    return _pack_limbs(["0"] * len(LIMBS))


def to_double(amount: str) -> Column:
    high, middle, low = (f"CAST({limb} AS DOUBLE)" for limb in _unpack_limbs(amount))
    return expr(f"({high} * 1e{LIMB_DIGITS} + {middle}) * 1e{LIMB_DIGITS} + {low}")


def to_decimal_string(amount: str) -> Column:
    """Format an amount as a decimal string without leading zeros, prefixed with '-' if negative."""
    high, middle, low = _unpack_limbs(amount)
    return expr(
        f"IF({high} = 0 AND {middle} = 0, string({low}), {_format_limbs(f'array({low}, {middle}, {high})')})"
    )


def split_limbs(digits: str) -> Column:
    """Split a decimal string of any length into an array of limb strings, least significant first."""
    padded = f"lpad({digits}, CAST(ceil(length({digits}) / {LIMB_DIGITS}) AS INT) * {LIMB_DIGITS}, '0')"
    limbs = f"reverse(regexp_extract_all({padded}, '.{{{LIMB_DIGITS}}}', 0))"
    return expr(
        f"IF(octet_length({digits}) <= {LIMB_DIGITS}, array({digits}), {limbs})"
    )


def join_limbs(limbs: str) -> Column:
    """Format an array of any number of limb sums (least significant first) like `to_decimal_string`."""
    return expr(f"IF(size({limbs}) = 1, string({limbs}[0]), {_format_limbs(limbs)})")


def _format_limbs(limbs: str) -> str:
    """Propagate carries through a limb array and format it. If the final carry is negative, repeat with negated limbs.

    Unrolling this per limb would generate a method too large for the JVM to compile.
    """

    def propagate_carries(sign: str, finish: str) -> str:
        limb = f"(state.carry {sign} limb)"
        digits = f"lpad(string({_remainder(limb)}), {LIMB_DIGITS}, '0') || state.digits"
        merge = f"(state, limb) -> struct({_carry(limb)} AS carry, {digits} AS digits)"
        return f"aggregate({limbs}, struct(0L AS carry, '' AS digits), {merge}, state -> {finish})"

    text = "regexp_replace(string(state.carry) || state.digits, '^0+(?=.)', '')"
    return f"coalesce({propagate_carries('+', f'IF(state.carry >= 0, {text}, NULL)')}, '-' || {propagate_carries('-', text)})"
