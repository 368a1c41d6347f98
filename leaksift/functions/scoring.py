"""SQL expressions that compute a secret's entropy, confidence score and fingerprint."""

from leaksift.functions.sqltext import string
from leaksift.rules.model import GENERIC_ID_WORDS

# Confidence tiers. Rules whose id contains one of these words match a distinctive token format.
DISTINCTIVE_ID_WORDS = (
    "private-key",
    "aws",
    "gcp",
    "azure",
    "github",
    "gitlab",
    "slack",
    "stripe",
    "jwt",
)
DISTINCTIVE_CONFIDENCE = 0.95
NAMED_CONFIDENCE = 0.85
# Confidence for generic rules starts at 0.3 for 3 bits per byte and increases by 0.225 per bit, up to 0.75.
GENERIC_MIN_CONFIDENCE = 0.3
GENERIC_MAX_CONFIDENCE = 0.75
GENERIC_BASE_ENTROPY = 3.0
GENERIC_CONFIDENCE_PER_BIT = 0.225

# Standard thresholds for near-certain credentials and values that look randomly generated.
HIGH_CONFIDENCE = 0.9
HIGH_ENTROPY = 4.0

# Floating-point rounding can put an entropy just below a threshold that it mathematically equals.
_ENTROPY_TOLERANCE = 1e-12


def entropy(value: str) -> str:
    """Compute the Shannon entropy of the UTF-8 bytes, in bits per byte: 0 for empty input, null for null.

    Decoding as Latin-1 gives one character per byte. After sorting, the length of each run of equal
    characters is the count of one byte value, and the input order cannot affect the sum.
    """
    sorted_chars = (
        f"array_join(sort_array(split(decode(binary({value}), 'ISO-8859-1'), '')), '')"
    )
    return rf"""
        aggregate(
            transform(
                regexp_extract_all({sorted_chars}, r'(?s)(.)\1*+', 0), run -> length(run) / octet_length({value})),
            0D,
            (bits, share) -> bits - share * log2(share))"""


def meets_entropy_threshold(bits: str, threshold: str) -> str:
    """Check whether an entropy is at least ``threshold``, within floating-point tolerance."""
    return f"({bits} >= {threshold} - {_ENTROPY_TOLERANCE})"


def confidence(rule_id: str, bits: str) -> str:
    """Compute a finding's confidence score from its rule id and, for generic rules, its entropy."""
    return f"""
        CASE WHEN {_contains_any_word(rule_id, GENERIC_ID_WORDS)} THEN {generic_confidence(bits)}
             WHEN {_contains_any_word(rule_id, DISTINCTIVE_ID_WORDS)} THEN {DISTINCTIVE_CONFIDENCE}D
             WHEN {rule_id} IS NOT NULL THEN {NAMED_CONFIDENCE}D
        END"""


def generic_confidence(bits: str) -> str:
    """Compute a confidence score from entropy alone; null if the entropy is null or NaN."""
    raw_score = f"{GENERIC_MIN_CONFIDENCE}D + ({bits} - {GENERIC_BASE_ENTROPY}D) * {GENERIC_CONFIDENCE_PER_BIT}D"
    clamped_score = f"least({GENERIC_MAX_CONFIDENCE}D, greatest({GENERIC_MIN_CONFIDENCE}D, {raw_score}))"
    return f"IF({bits} IS NULL OR isnan({bits}), NULL, {clamped_score})"


def fingerprint(secret: str) -> str:
    """Compute the lowercase hex SHA-256 digest used as a secret's grouping, join and storage key."""
    return f"sha2({secret}, 256)"


def _contains_any_word(rule_id: str, words: tuple[str, ...]) -> str:
    return f"{rule_id} RLIKE {string('(?i)' + '|'.join(words))}"
