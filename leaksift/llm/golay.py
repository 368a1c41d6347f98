"""Fuzzy hash keys: 64-bit fingerprints within Hamming distance 3 always share at least one key.

The binary Golay code is perfect, so every 23-bit segment decodes to one of 4,096 codewords. Decoding
the segment's 23 neighbours as well gives one or six codewords in total. Two segments within Hamming
distance 2 share a neighbour, and therefore a codeword (Berkovich and El-Qawasmeh, 2000).

With three bit errors, one half of a fingerprint has at most one. If that half has none, it is a key by
itself. If it has one, two of its three blocks are intact and the other half has at most two errors:
the key combines those two blocks with a codeword index of a segment of the other half. This yields about
34 keys of 32 to 34 bits, and unrelated fingerprints collide on a key about once in 60 million pairs.
"""

from functools import cache, reduce
from itertools import combinations
from operator import xor

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from leaksift.functions.sqltext import constant

MAX_ERRORS = 3

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# Bit masks for the three blocks of a 32-bit half.
_BLOCK_MASKS = (0x000007FF, 0x003FF800, 0xFFC00000)
_LOW_32_BITS_MASK = 0xFFFFFFFF


def syndrome(segment: int) -> int:
    """Return a 23-bit segment modulo the generator polynomial, which is 0 for a codeword."""
    for shift in reversed(range(_INDEX_BITS)):
        if segment >> (shift + _CHECK_BITS) & 1:
            segment ^= _GENERATOR_POLYNOMIAL << shift
    return segment


@cache
def index_corrections() -> list[list[int]]:
    """Return, per syndrome, the XOR masks that turn a segment's top 12 bits into the indices of nearby codewords.

    The segment or one of its neighbours decodes to a codeword if and only if it is within Hamming distance 4.
    """
    corrections = [[] for _ in range(1 << _CHECK_BITS)]
    bit_syndromes = {
        1 << position: syndrome(1 << position) for position in range(_LENGTH)
    }
    for n_errors in range(5):
        for bits in combinations(bit_syndromes, n_errors):
            corrections[reduce(xor, map(bit_syndromes.get, bits), 0)].append(
                sum(bits) >> _CHECK_BITS
            )
    return corrections


def fuzzy_keys(fingerprints: DataFrame) -> DataFrame:
    """Explode each bigint ``fingerprint`` into one row per fuzzy ``key``."""
    halves = fingerprints.selectExpr(
        "fingerprint",
        f"""stack(2, 0L, fingerprint & {_LOW_32_BITS_MASK}, shiftrightunsigned(fingerprint, 32),
                     1L, shiftrightunsigned(fingerprint, 32), fingerprint & {_LOW_32_BITS_MASK}) AS (side, half, other)""",
    )
    exact_keys = halves.selectExpr(
        "fingerprint", f"{_key(len(_BLOCK_MASKS), 'half', '0')} AS key"
    )

    top_bits = f"(shiftright(other, {_CHECK_BITS}) & {(1 << _INDEX_BITS) - 1})"
    corrections = f"{constant(index_corrections(), 'array<array<int>>')}[{_syndrome_sql('other')}]"
    keys = (
        _key(i, f"half & {_LOW_32_BITS_MASK ^ mask}", f"{top_bits} ^ correction")
        for i, mask in enumerate(_BLOCK_MASKS)
    )
    decoded = halves.select("*", explode(expr(corrections)).alias("correction"))
    return exact_keys.unionByName(
        decoded.selectExpr("fingerprint", f"explode(array({', '.join(keys)})) AS key")
    )


def _key(layout_id: int, exact_bits: str, codeword_index: str) -> str:
    return f"shiftleft(shiftleft(side * 4 + {layout_id}, 32) | ({exact_bits}), {_INDEX_BITS}) | ({codeword_index})"


def _syndrome_sql(value: str) -> str:
    """Build SQL for the :func:`syndrome` of a value's low 23 bits. It is linear, so each bit is a parity check."""
    masks = (
        sum(1 << bit for bit in range(_LENGTH) if syndrome(1 << bit) >> check & 1)
        for check in range(_CHECK_BITS)
    )
    return " | ".join(
        f"shiftleft(bit_count({value} & {mask}) & 1, {check})"
        for check, mask in enumerate(masks)
    )
