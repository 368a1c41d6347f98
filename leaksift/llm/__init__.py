"""Prepare text corpora for training language models. Nothing else in the library depends on this package."""

from leaksift.llm.alignment import align_tokens, count_links, score_links
from leaksift.llm.decontamination import (
    benchmark_windows,
    drop_contaminated,
    find_contamination,
)
from leaksift.llm.encoders import Encoder, load_encoder
from leaksift.llm.line_dedup import remove_boilerplate
from leaksift.llm.merkle import compare_trees, fingerprint_documents, merkle_tree
from leaksift.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from leaksift.llm.pseudonyms import pseudonymise, restore_originals
from leaksift.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from leaksift.llm.simhash import drop_near_duplicates, near_duplicate_groups
from leaksift.llm.spelling_variants import (
    count_words,
    group_spelling_variants,
    letter_runs,
)
from leaksift.llm.token_counts import count_tokens
from leaksift.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from leaksift.llm.url_filter import judge_captures, validity_intervals
from leaksift.llm.warc import list_captures, read_warc, write_warc

__all__ = [
    "Encoder",
    "QualityModel",
    "ToxicityModel",
    "align_tokens",
    "apply_mix",
    "benchmark_windows",
    "compare_trees",
    "count_links",
    "count_tokens",
    "count_words",
    "cyclic_weights",
    "drop_contaminated",
    "drop_low_quality",
    "drop_near_duplicates",
    "find_contamination",
    "fingerprint_documents",
    "fit_quality_model",
    "fit_toxicity_model",
    "group_spelling_variants",
    "judge_captures",
    "letter_runs",
    "list_captures",
    "load_encoder",
    "merkle_tree",
    "named_weights",
    "near_duplicate_groups",
    "plan_mix",
    "pseudonymise",
    "read_warc",
    "remove_boilerplate",
    "restore_originals",
    "score_links",
    "score_quality",
    "score_toxicity",
    "validity_intervals",
    "write_warc",
]
