"""Optimizations for running the built-in patterns on the JVM. They do not change the results.

Hints are keyed by pattern, so they also apply to any rule pack that includes a built-in pattern.
"""

from dataclasses import dataclass

from leaksift.rules import builtin


@dataclass(frozen=True)
class PatternHints:
    """Optimization hints for matching a single pattern.

    Every match contains one of ``literals``, if any are given. ``regex`` is an optimized form of
    the pattern. Every match ends with ``closing``, so the text after its last occurrence can be skipped.
    Every valid match contains ``marker``; ``regex`` matches without it only advance the scan and are discarded.
    """

    literals: tuple[str, ...] = ()
    regex: str | None = None
    closing: str | None = None
    marker: str = ""


# The JVM tries each branch of an alternation at every position. Three character classes reject
# most positions first, and the lookbehinds then identify the key-like name from its prefix.
_KEY_NAME = (
    r"(?i)[ackpst][aeopru][ceiksty]"
    r"(?:(?<=api|key)|(?<=aut)h|(?<=cre)dential|(?<=pas)sw(?:or)?d|(?<=sec)ret|(?<=tok)en)"
    r"[\w.-]{0,24}"
)

# Matches every text that a built-in pattern matches. It anchors on a few rare characters and uses
# lookarounds to check for an assignment to a key-like name or a token's fixed prefix, so a single
# fast pass filters out nearly all texts without secrets.
PREFILTER_PATTERN = (
    r"[=:_IJ\-](?:"
    r'(?<=[=:])(?=>?+[ \t]{0,4}+["\x27]?+[\w+/=.~-]{10})(?<='
    + _KEY_NAME
    + r'["\x27]?[ \t]{0,4}:?.)'
    r"|(?<=A[KS]I)A|(?<=PRI)VATE KEY|(?<=sk_)(?:live|test)_|(?<=ghp_|pat_|pat-|oxb-|\.eyJ))"
)

SHORTCUTS = {
    builtin.AWS.pattern: PatternHints(
        ("AKIA", "ASIA"), regex=r"A[KS]IA(?<!\w{5})[A-Z0-9]{16}(?!\w)"
    ),
    builtin.GCP.pattern: PatternHints(
        regex=r"(?i)g(?:cp|oogle)[\w.-]{0,24}key"
        + builtin.ASSIGN
        + r"([\w-]{30,})"
        + builtin.QUOTE
    ),
    builtin.AZURE.pattern: PatternHints(),
    builtin.PRIVATE_KEY.pattern: PatternHints(
        ("PRIVATE KEY",), closing=builtin.KEY_FOOTER
    ),
    builtin.GITHUB.pattern: PatternHints(("ghp_",)),
    builtin.GITHUB_FINE_GRAINED.pattern: PatternHints(("_pat_",)),
    builtin.GITLAB.pattern: PatternHints(("glpat-",)),
    builtin.SLACK.pattern: PatternHints(("xoxb-",)),
    builtin.STRIPE.pattern: PatternHints(("sk_",)),
    # If the first candidate in a run of token characters fails, all later ones do too, so consume the whole run.
    builtin.JWT.pattern: PatternHints(
        (".eyJ",),
        regex=r"eyJ(?<!\weyJ)[\w-]{8,}+(?:\.eyJ[\w-]{8,}+\.[\w-]{8,}+)?",
        marker=".",
    ),
    builtin.GENERIC.pattern: PatternHints(
        regex=_KEY_NAME + builtin.ASSIGN + r"([\w+/=.-]{10,})" + builtin.QUOTE
    ),
}
