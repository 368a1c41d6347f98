"""Opt-in rule pack that extends the built-in rules with twelve fixed-prefix provider token formats."""

from leaksift.rules.builtin import BUILTIN
from leaksift.rules.model import Rule, RulePack

# (rule ID, provider, category, token prefix, number of alphanumeric characters after the prefix)
TOKEN_FORMATS = (
    ("npm-token", "npm", "Package Tokens", "npm_", 36),
    ("huggingface-token", "Hugging Face", "Model Service Keys", "hf_", 34),
    ("shopify-token", "Shopify", "Service Keys", "shpat_", 32),
    ("digitalocean-token", "DigitalOcean", "Cloud Keys", "dop_v1_", 64),
    ("databricks-token", "Databricks", "Cloud Keys", "dapi", 32),
    ("linear-key", "Linear", "Service Keys", "lin_api_", 40),
    ("pulumi-token", "Pulumi", "Cloud Keys", "pul-", 40),
    ("rubygems-key", "RubyGems", "Package Tokens", "rubygems_", 48),
    ("supabase-token", "Supabase", "Cloud Keys", "sbp_", 40),
    ("newrelic-key", "New Relic", "Service Keys", "NRAK-", 27),
    ("groq-key", "Groq", "Model Service Keys", "gsk_", 52),
    ("replicate-token", "Replicate", "Model Service Keys", "r8_", 37),
)


def _build_prefix_rule(
    rule_id: str, provider: str, category: str, prefix: str, length: int
) -> Rule:
    return Rule(
        rule_id=rule_id,
        pattern=rf"\b{prefix}[A-Za-z0-9]{{{length}}}\b",
        keywords=(prefix.lower(),),
        provider=provider,
        category=category,
        description=f"Credential in the format that {provider} issues",
    )


PROVIDERS = RulePack(
    "providers",
    [*BUILTIN, *(_build_prefix_rule(*token_format) for token_format in TOKEN_FORMATS)],
)
