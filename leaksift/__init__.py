"""Find, score and redact leaked credentials in Spark tables and streams."""

import sys

from pyspark import cloudpickle

from leaksift.functions.columns import (
    confidence,
    count_findings,
    entropy,
    fingerprint,
    mask,
    redact,
    secret_contains,
    secret_findings,
)
from leaksift.operators.locate import finding_context, locate_findings, ordered_findings
from leaksift.operators.raw_dumps import scan_dumps
from leaksift.operators.redact import mask_columns, redact_text
from leaksift.operators.registry import enrich_findings, register, secret_detectors
from leaksift.operators.rule_tuning import ruleset_diff
from leaksift.operators.scan import (
    filter_secrets,
    flag_secrets,
    scan,
    scan_category,
    scan_columns,
)
from leaksift.operators.team_rules import scan_team_rules
from leaksift.operators.triage import (
    confidence_score,
    entropy_score,
    filter_findings,
    summarize_findings,
)
from leaksift.rules import BUILTIN, PROVIDERS, InvalidRuleError, Rule, RulePack
from leaksift.session import build_session
from leaksift.sources.rule_packs import load_pack
from leaksift.streaming.scanning import redact_stream, scan_stream
from leaksift.streaming.sink import StreamSink

__all__ = [
    "BUILTIN",
    "PROVIDERS",
    "InvalidRuleError",
    "Rule",
    "RulePack",
    "StreamSink",
    "build_session",
    "confidence",
    "confidence_score",
    "count_findings",
    "enrich_findings",
    "entropy",
    "entropy_score",
    "filter_findings",
    "filter_secrets",
    "finding_context",
    "fingerprint",
    "flag_secrets",
    "load_pack",
    "locate_findings",
    "mask",
    "mask_columns",
    "ordered_findings",
    "redact",
    "redact_stream",
    "redact_text",
    "register",
    "ruleset_diff",
    "scan",
    "scan_category",
    "scan_columns",
    "scan_dumps",
    "scan_stream",
    "scan_team_rules",
    "secret_contains",
    "secret_detectors",
    "secret_findings",
    "summarize_findings",
]

# Pickle the Python helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
