"""The eleven default detection rules, used when no rule pack is specified."""

from leaksift.rules.model import Rule, RulePack

# Assignment operator in code and configuration: `=`, `:`, `:=` or `=>`,
# with optional quotes and whitespace.
QUOTE = r'["\x27]?'
ASSIGN = QUOTE + r"[ \t]{0,4}(?::=|=>|=|:)[ \t]{0,4}" + QUOTE

# Header and footer lines of an ASCII-armoured private key.
KEY_HEADER = r"-----BEGIN [A-Z0-9 ]{0,32}PRIVATE KEY[A-Z ]{0,8}-----"
KEY_FOOTER = r"-----END [A-Z0-9 ]{0,32}PRIVATE KEY[A-Z ]{0,8}-----"

# Stored findings, allowlists and reports reference these rule IDs, providers and categories.
AWS = Rule(
    rule_id="aws-access-token",
    pattern=r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    keywords=("akia", "asia"),
    provider="AWS",
    category="Cloud Keys",
    description="Identifier of a long-term or temporary AWS access key",
)
GCP = Rule(
    rule_id="gcp-api-key",
    pattern=r"(?i)(?:gcp|google)[a-z0-9_.-]{0,24}key"
    + ASSIGN
    + r"([a-z0-9_-]{30,})"
    + QUOTE,
    secret_group=1,
    keywords=("gcp", "google"),
    provider="GCP",
    category="Cloud Keys",
    description="Value assigned to a setting named like a Google key",
)
AZURE = Rule(
    rule_id="azure-ad-client-secret",
    pattern=r"(?i)azure[a-z0-9_.-]{0,24}secret"
    + ASSIGN
    + r"([a-z0-9_~.-]{30,})"
    + QUOTE,
    secret_group=1,
    keywords=("azure",),
    provider="Azure",
    category="Cloud Keys",
    description="Value assigned to a setting named like an Azure application secret",
)
PRIVATE_KEY = Rule(
    rule_id="private-key",
    pattern=KEY_HEADER + r"[\s\S]+?" + KEY_FOOTER,
    keywords=("-----begin",),
    provider="PEM",
    category="Private Keys",
    description="Armoured private key, from its header to its footer",
)
GITHUB = Rule(
    rule_id="github-pat",
    pattern=r"\bghp_[A-Za-z0-9]{30,}",
    keywords=("ghp_",),
    provider="GitHub",
    category="VCS Tokens",
    description="Classic token of a GitHub user",
)
GITHUB_FINE_GRAINED = Rule(
    rule_id="github-fine-grained-pat",
    pattern=r"\bgithub_pat_[A-Za-z0-9_]{40,}",
    keywords=("github_pat_",),
    provider="GitHub",
    category="VCS Tokens",
    description="Token of a GitHub user, limited to chosen repositories",
)
GITLAB = Rule(
    rule_id="gitlab-pat",
    pattern=r"\bglpat-[A-Za-z0-9_-]{20,}",
    keywords=("glpat-",),
    provider="GitLab",
    category="VCS Tokens",
    description="Token of a GitLab user",
)
SLACK = Rule(
    rule_id="slack-bot-token",
    pattern=r"\bxoxb-[0-9]{8,}-[0-9]{8,}-[A-Za-z0-9]{16,}",
    keywords=("xoxb-",),
    provider="Slack",
    category="Chat Tokens",
    description="Token with which a bot acts in a Slack workspace",
)
STRIPE = Rule(
    rule_id="stripe-access-token",
    pattern=r"\bsk_(?:live|test)_[A-Za-z0-9]{16,}",
    keywords=("sk_live_", "sk_test_"),
    provider="Stripe",
    category="Payment Keys",
    description="Server-side key of a live or test Stripe account",
)
JWT = Rule(
    rule_id="jwt",
    pattern=r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    keywords=("eyj",),
    provider="JWT",
    category="Tokens",
    description="Signed web token with header, claims and signature",
)
GENERIC = Rule(
    rule_id="generic-api-key",
    pattern=r"(?i)(?:api|auth|credential|key|passwd|password|secret|token)[a-z0-9_.-]{0,24}"
    + ASSIGN
    + r"([a-z0-9_+/=.-]{10,})"
    + QUOTE,
    secret_group=1,
    min_entropy=3.0,
    keywords=(
        "api",
        "auth",
        "credential",
        "key",
        "passwd",
        "password",
        "secret",
        "token",
    ),
    provider="Generic",
    category="Entropy",
    description="Random-looking value assigned to a key-like name",
)

BUILTIN = RulePack(
    "builtin",
    [
        AWS,
        GCP,
        AZURE,
        PRIVATE_KEY,
        GITHUB,
        GITHUB_FINE_GRAINED,
        GITLAB,
        SLACK,
        STRIPE,
        JWT,
        GENERIC,
    ],
)
