"""Find all keywords of a rule pack in a single pass over a text, regardless of the number of keywords."""

from collections.abc import Iterable
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

from leaksift.functions.sqltext import constant, string
from leaksift.rules.dialect import quote

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def has_keyword(text: str, keywords: Iterable[str]) -> str:
    """Return whether the text contains any of the non-empty keywords, ignoring ASCII case."""
    return f"{text} RLIKE {string(_search_pattern(_normalise_keywords(keywords)))}"


def triggered_rules(text: str, keywords_by_rule: dict[int, Iterable[str]]) -> str:
    """Return the distinct indices of the rules that have a keyword in the text."""
    keyword_index: dict[str, list[int]] = {}
    for rule_no, keywords in keywords_by_rule.items():
        for keyword in _normalise_keywords(keywords):
            keyword_index.setdefault(keyword, []).append(rule_no)
    # The search reports only the longest keyword at each position, so include the rules of its prefixes too.
    rules_by_keyword = {
        keyword: [
            rule_no
            for end in range(len(keyword))
            for rule_no in keyword_index.get(keyword[: end + 1], ())
        ]
        for keyword in keyword_index
    }
    return f"""
        array_distinct(flatten(transform(
            array_distinct(regexp_extract_all({text}, {string(_search_pattern(sorted(keyword_index)))}, 1)),
            keyword -> {constant(rules_by_keyword, "map<string, array<int>>")}
                [translate(keyword, '{ascii_uppercase}', '{ascii_lowercase}')])))"""


def _normalise_keywords(keywords: Iterable[str]) -> list[str]:
    return sorted({keyword.translate(_TO_LOWER) for keyword in keywords})


def _search_pattern(keywords: list[str]) -> str:
    """Build a JVM regex that captures each keyword while consuming only its first character.

    Consuming one character lets keywords overlap. One character class per leading position rejects
    most of the text before the more expensive trie is evaluated.
    """
    first_class, *remaining_classes = (
        "[" + quote("".join(sorted(set(chars)))) + "]" for chars in zip(*keywords)
    )
    return f"(?is)(?={first_class}{''.join(remaining_classes)})(?=({_trie_pattern(keywords)}))."


def _trie_pattern(words: list[str]) -> str:
    """Build an alternation of sorted words with common prefixes factored out, preferring the longest match."""
    branches = [
        quote(first_char) + _trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    if branches and "" in words:
        branches.append("")
    return "(?:" + "|".join(branches) + ")" if len(branches) > 1 else "".join(branches)
