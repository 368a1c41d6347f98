"""Fingerprint documents with a Merkle tree, using only built-in Spark functions.

The leaves are the SHA-256 hashes of the paragraphs, which are split on line feeds. A section hashes its
leaves and the root hashes the sections, so two roots are equal if and only if the texts are. A section ends
at an empty paragraph, and after about one paragraph in eight, chosen by its hash (content-defined chunking).
An edit therefore changes only its own branch, even if it adds or removes paragraphs, and a comparison traverses
only the branches that differ. A leaf also stores 64-bit hashes of its sentences, which locate an edit within a
long paragraph. A comparison needs only the two trees, not the texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from leaksift.functions.sqltext import Typed, apply, count_up_to, let, running_total
from leaksift.llm.rows import column, with_struct_fields

# Two of the sixteen possible leading hex digits of a hash sort below this.
_SECTION_BOUNDARY_THRESHOLD = "'2'"
_SENTENCE_TERMINATORS = (". ", "! ", "? ", "。")
_CHANGES_TYPE = """array<struct<
    section_no int, paragraph_no int, start int, n_chars int, spans array<struct<start int, n_chars int>>>>"""


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint``, replacing columns of those names.

    Null is treated as the empty text, which is one empty paragraph. All rows are kept, and duplicate rows get
    the same result. Texts are never truncated, and empty input gives empty output.
    """
    with_tree = with_struct_fields(
        docs, struct(merkle_tree(column(text)).alias("tree"))
    )
    return with_tree.withColumn("fingerprint", col("tree.root"))


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of ``root``, ``n_chars`` (excluding line feeds) and ``sections``.

    Each section contains ``paragraphs``, and each paragraph contains ``sentences``.
    """
    return apply(_build_tree, text)


def compare_trees(old: Column, new: Column) -> Column:
    """Return the diff of two trees as a struct, or null if either tree is null.

    ``is_equal`` compares the roots. ``removed`` lists the paragraphs of ``old`` that are missing from ``new``,
    and ``added`` the reverse, each with its ``section_no``, ``paragraph_no``, ``start`` in code points
    and ``n_chars``. Its ``spans`` give the ``start`` and ``n_chars`` of each sentence missing from the other
    text, or of the whole paragraph if all its sentences are missing. ``likeness`` is the fraction of both texts'
    characters outside the spans: 1 for equal texts, and also if sentences were only moved or repeated.
    """
    return when(old.isNotNull() & new.isNotNull(), apply(_diff_trees, old, new))


def _build_tree(text: str) -> str:
    sentence = "named_struct('hash', xxhash64(sentence), 'n_chars', length(sentence))"
    paragraph = f"""named_struct(
        'hash', sha2(concat('paragraph ', line), 256),
        'paragraph_no', no, 'start', ends[no] - widths[no], 'n_chars', widths[no] - 1,
        'sentences', transform({_split_sentences("line")}, sentence -> {sentence}))"""
    is_section_end = f"one.n_chars = 0 OR one.hash < {_SECTION_BOUNDARY_THRESHOLD} OR one.paragraph_no = size(paragraphs) - 1"
    section = let(
        own="transform(sequence(coalesce(get(lasts, no - 1) + 1, 0), last), place -> paragraphs[place])",
        result=f"named_struct('hash', {_hash_node('section', 'own')}, 'paragraphs', own)",
    )
    return let(
        lines=f"split(coalesce({text}, ''), '\\n', -1)",
        widths="transform(lines, line -> length(line) + 1)",
        ends=running_total("widths"),
        paragraphs=f"transform(lines, (line, no) -> {paragraph})",
        lasts=f"filter(paragraphs, one -> {is_section_end}).paragraph_no",
        sections=f"transform(lasts, (last, no) -> {section})",
        result=f"""named_struct(
            'root', {_hash_node("document", "sections")},
            'n_chars', element_at(ends, -1) - size(ends), 'sections', sections)""",
    )


def _split_sentences(line: str) -> str:
    """Build SQL to split a line into sentences. Marking boundaries with line feeds is much faster than a regex."""
    for terminator in _SENTENCE_TERMINATORS:
        line = f"replace({line}, '{terminator}', '{terminator}\\n')"
    return f"array_remove(split({line}, '\\n'), '')"


def _hash_node(level: str, children: str) -> str:
    """Build SQL to hash a node's children. The level name is included so nodes of different levels cannot collide."""
    return f"sha2(concat('{level} ', array_join({children}.hash, '')), 256)"


def _diff_trees(old: str, new: str) -> str:
    n_changed = "aggregate(flatten(concat(removed, added).spans), 0L, (total, change) -> total + change.n_chars)"
    return let(
        is_equal=f"{old}.root = {new}.root",
        removed=Typed(
            f"if(is_equal, array(), {_unmatched_paragraphs(old, new)})", _CHANGES_TYPE
        ),
        added=Typed(
            f"if(is_equal, array(), {_unmatched_paragraphs(new, old)})", _CHANGES_TYPE
        ),
        result=f"""named_struct(
            'is_equal', is_equal,
            'likeness', 1 - {n_changed} / greatest(bigint({old}.n_chars) + {new}.n_chars, 1),
            'removed', removed, 'added', added)""",
    )


def _unmatched_paragraphs(tree: str, other: str) -> str:
    """Build SQL for the paragraphs of ``tree`` missing from ``other``, skipping sections present in both."""
    missing_leaves = f"filter(section.paragraphs, leaf -> NOT {_contains_hash('their_leaves', 'leaf.hash')})"
    leaves_with_section = f"transform({missing_leaves}, leaf -> named_struct('section_no', no, 'leaf', leaf))"
    other_sentence_hashes = (
        f"flatten(flatten({other}.sections.paragraphs).sentences).hash"
    )
    change = f"""named_struct(
        'section_no', one.section_no, 'paragraph_no', one.leaf.paragraph_no, 'start', one.leaf.start,
        'n_chars', one.leaf.n_chars, 'spans', {_changed_spans("one.leaf", "shared")})"""
    return let(
        their_sections=f"sort_array({other}.sections.hash)",
        their_leaves=f"sort_array(flatten({other}.sections.paragraphs).hash)",
        changed=f"""flatten(transform(
            {tree}.sections, (section, no) -> if({_contains_hash("their_sections", "section.hash")}, array(), {leaves_with_section})))""",
        shared=f"sort_array(array_intersect(flatten(changed.leaf.sentences).hash, {other_sentence_hashes}))",
        result=f"transform(changed, one -> {change})",
    )


def _changed_spans(leaf: str, shared: str) -> str:
    """Build SQL for the spans of a paragraph's sentences whose hashes are not in the sorted array ``shared``.

    If no sentence is shared, a single span covers the whole paragraph.
    """
    is_shared = _contains_hash(shared, "sentence.hash")
    span = f"named_struct('start', {leaf}.start + ends[no] - sentence.n_chars, 'n_chars', sentence.n_chars)"
    spans = (
        f"transform({leaf}.sentences, (sentence, no) -> if({is_shared}, NULL, {span}))"
    )
    sentence_spans = let(
        ends=running_total(f"{leaf}.sentences.n_chars"),
        result=f"filter({spans}, span -> span IS NOT NULL)",
    )
    paragraph_span = (
        f"array(named_struct('start', {leaf}.start, 'n_chars', {leaf}.n_chars))"
    )
    return f"if(size({shared}) > 0 AND exists({leaf}.sentences, sentence -> {is_shared}), {sentence_spans}, {paragraph_span})"


def _contains_hash(sorted_hashes: str, target: str) -> str:
    return (
        f"get({sorted_hashes}, {count_up_to(sorted_hashes, target)} - 1) <=> {target}"
    )
