"""Tests that block-based scans match whole-file scans. All credentials are made up for the tests."""

import gzip

import pytest

from leaksift import PROVIDERS, Rule, RulePack
from leaksift.operators.raw_dumps import scan_dumps
from tests.support import model

COLUMNS = (
    "substring_index(file, '/', -1)",
    "rule_id",
    "exact_offset",
    "line_no",
    "masked",
    "fingerprint",
)
FILLER_TEXT = "some plain words\n" * 200


def write_files(base_dir, contents):
    (base_dir / "nested").mkdir(parents=True)
    for name, text in contents.items():
        data = text.encode(errors="surrogateescape")
        gzip_members = gzip.compress(data[:999]) + gzip.compress(data[999:])
        (base_dir / "nested" / name).write_bytes(
            gzip_members if name.endswith(".gz") else data
        )
    return str(base_dir)


def whole_file_findings(contents, *pack):
    return [
        (
            name,
            finding["rule_id"],
            offset,
            text.encode().count(b"\n", 0, offset) + 1,
            finding["masked"],
            finding["fingerprint"],
        )
        for name, text in contents.items()
        for finding in model.findings(text, *pack)
        for offset in [finding["exact_offset"]]
    ]


def test_rejects_rules_with_unknown_max_match_length(spark, tmp_path):
    with pytest.raises(ValueError, match="acme"):
        scan_dumps(
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            RulePack("own", [Rule("acme", r"acme\s+\w+")]),
        )
