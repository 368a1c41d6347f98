"""Detection rules: the rule model, the built-in rules and their regex dialect."""

from leaksift.rules.builtin import BUILTIN
from leaksift.rules.model import InvalidRuleError, Rule, RulePack
from leaksift.rules.providers import PROVIDERS

__all__ = ["BUILTIN", "PROVIDERS", "InvalidRuleError", "Rule", "RulePack"]
