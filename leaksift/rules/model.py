"""Data model for detection rules and validated rule packs."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from leaksift.rules.dialect import OK, rule_status

# Substrings of a rule ID that identify a generic rule rather than a provider-specific one.
GENERIC_ID_WORDS = ("generic", "entropy")


class InvalidRuleError(ValueError):
    """Raised when a rule pack is invalid. The message identifies rules and never includes scanned text."""


@dataclass(frozen=True)
class Rule:
    """A regex-based secret detection rule.

    The secret is capture group ``secret_group`` of ``pattern``; if that is 0, or the group is empty or
    unmatched, the whole match is used. A match is reported only if its secret meets ``min_entropy``. The
    rule is evaluated only on texts that contain one of its ``keywords`` (ASCII case-insensitive), or on
    every text if it has no keywords.
    """

    rule_id: str
    pattern: str
    secret_group: int = 0
    min_entropy: float | None = None
    keywords: tuple[str, ...] = ()
    provider: str | None = None
    category: str | None = None
    description: str | None = None
    rule_key: int | None = None

    @property
    def is_generic(self) -> bool:
        """Whether this is a generic rule, which is scored by entropy and has lower priority than specific rules."""
        return any(word in self.rule_id.lower() for word in GENERIC_ID_WORDS)

    @property
    def is_always_tried(self) -> bool:
        return not self.keywords or "" in self.keywords

    @property
    def behaviour(self) -> tuple:
        """The fields that determine the rule's findings, excluding descriptive metadata."""
        return (
            self.rule_id,
            self.pattern,
            self.secret_group,
            self.min_entropy,
            frozenset(self.keywords),
        )


class RulePack:
    """A set of rules applied in one scan. Construction fails if the pack is empty or any rule is invalid."""

    def __init__(self, name: str, rules: Iterable[Rule]):
        self.name = name
        self.rules = tuple(rules)
        if not self.rules:
            raise InvalidRuleError(f"rule pack {name!r} has no rules")
        statuses = (
            (rule.rule_id, rule_status(rule.pattern, rule.secret_group))
            for rule in self.rules
        )
        errors = [
            f"{rule_id} ({status})" for rule_id, status in statuses if status != OK
        ]
        if errors:
            raise InvalidRuleError(
                f"rule pack {name!r} has invalid rules: {', '.join(errors)}"
            )

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    def __len__(self) -> int:
        return len(self.rules)

    def __repr__(self) -> str:
        return f"RulePack({self.name!r}, {len(self)} rules)"

    def ids_in(self, category: str) -> list[str]:
        """Return the IDs of the rules in the given category."""
        return [rule.rule_id for rule in self.rules if rule.category == category]
