"""Translate a valid rule pattern for a target regex engine, preserving its matches and group numbers.

Spark uses ``java.util.regex``, which recurses on each iteration of a repeated group and would overflow the
stack on a long token. Most such groups can be rewritten to match iteratively. Patterns for which
:func:`fits_jvm_stack` is still false fall back to :mod:`~leaksift.rules.linear`.
"""

import math
import re
import sys
from functools import cache
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import regex

from leaksift.rules.dialect import SET_MEMBER, Token, tokens

# The default JVM thread stack holds about five times this many frames.
_MAX_FRAMES = 2_000

_LINE_BREAK = r"(?>\r\n|[\n-\r\x85\u2028\u2029])"
_JVM_ANCHORS = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
}
_PYTHON_ANCHORS = {r"\z": r"\Z", r"\Z": r"(?=\n?\Z)"}
_IRREGULAR_POSIX_CLASSES = {
    "ascii": r"\p{ASCII}",
    "word": r"\w",
    "xdigit": r"\p{XDigit}",
}
# Detects every single-character pattern that can match a surrogate pair (two UTF-16 code units).
_MAY_BE_WIDE = re.compile(r"[.^]|\\[SWDpP]|\\x\{\w{5}")
_SURROGATES = range(0xD800, 0xE000)
# Use plain dicts because a cached function cannot be unpickled on executors without this package.
_RANGE_CACHE: dict[Token, list[tuple[int, int]]] = {}
_PROPERTY_CACHE: dict[str, str] = {}


class _Fragment(NamedTuple):
    """A JVM pattern fragment. ``width`` is in UTF-16 code units, or None if variable-width or capturing."""

    text: str
    width: int | None
    frames: float = 1
    # Flags and character class representation, set only if the fragment matches exactly one character.
    as_member: tuple[str, str] | None = None


def to_jvm(pattern: str) -> str:
    """Translate the pattern for ``java.util.regex``."""
    return "(?d)" + _translate_for_jvm(pattern).text


def fits_jvm_stack(pattern: str) -> bool:
    """Return whether the :func:`to_jvm` translation can run on text of any length without a stack overflow."""
    return _translate_for_jvm(pattern).frames <= _MAX_FRAMES


def to_python(pattern: str) -> str:
    """Translate the pattern for Python's ``regex`` module, with ASCII mode and nested sets enabled."""
    return "(?aV1)" + "".join(map(_token_for_python, tokens(pattern)))


def code_ranges(char: Token) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges matched by a ``char`` token, excluding surrogates.

    Outside ASCII, a range can start or end only at a code point listed in the character class, so it is enough
    to test one character per interval between those code points.
    """
    if char not in _RANGE_CACHE:
        translated = _token_for_python(char)
        class_bounds = {
            int(code, 16) + delta
            for code in re.findall(r"\\U(\w{8})", translated)
            for delta in (0, 1)
        }
        matcher = regex.compile(f"(?aV1)(?:{translated})+")
        ranges = []
        for start, stop in (0, _SURROGATES.start), (
            _SURROGATES.stop,
            sys.maxunicode + 1,
        ):
            bounds = sorted(
                code
                for code in {*range(0x81), *class_bounds, start, stop}
                if start <= code <= stop
            )
            samples = "".join(map(chr, bounds[:-1]))
            ranges += [
                (bounds[match.start()], bounds[match.end()] - 1)
                for match in matcher.finditer(samples)
            ]
        _RANGE_CACHE[char] = ranges
    return _RANGE_CACHE[char]


@cache
def _translate_for_jvm(pattern: str) -> _Fragment:
    prefix, remaining_tokens = _rewrite_leading_boundary(
        [token for token in tokens(pattern) if token.kind != "flags"]
    )
    group_stack = [("(?:", [prefix])]
    for token in remaining_tokens:
        branches = group_stack[-1][1]
        if token.kind in ("capture", "group"):
            group_stack.append((token.text, [[]]))
        elif token.kind == "close":
            group = _build_group(*group_stack.pop())
            group_stack[-1][1][-1].append(group)
        elif token.kind == "bar":
            branches.append([])
        else:
            branches[-1].append(
                _apply_quantifier(branches[-1].pop(), token)
                if token.kind == "repeat"
                else _translate_atom(token)
            )
    root = _build_alternation(group_stack[0][1])
    # Hoist flags that apply to the whole pattern so the JVM can merge adjacent characters into one literal.
    ignore_case_values = {
        "i" in token.flags for token in tokens(pattern) if token.kind == "char"
    }
    if ignore_case_values == {True}:
        return root._replace(
            text="(?i)" + re.sub(r"\(\?i:([^()]*)\)", r"\1", root.text)
        )
    return root


def _rewrite_leading_boundary(
    pattern_tokens: list[Token],
) -> tuple[list[_Fragment], list[Token]]:
    """Rewrite a leading ``\\bword`` as ``word`` plus a lookbehind, and return it with the remaining tokens.

    The JVM uses Boyer-Moore search only for patterns that begin with a literal.
    """
    word_tokens = list(
        takewhile(lambda token: re.fullmatch(r"\w", token.text), pattern_tokens[1:])
    )
    if any(
        token.kind == "repeat" for token in pattern_tokens[len(word_tokens) + 1 :][:1]
    ):
        word_tokens = word_tokens[:-1]
    if not word_tokens or pattern_tokens[0].text != r"\b":
        return [], pattern_tokens
    literal = "".join(_translate_atom(token).text for token in word_tokens)
    return [_Fragment(rf"{literal}(?<!\w{literal})", len(word_tokens))], pattern_tokens[
        len(word_tokens) + 1 :
    ]


def _translate_atom(token: Token) -> _Fragment:
    if token.kind == "line_break":
        return _Fragment(_LINE_BREAK, None)
    if token.kind == "anchor":
        return _Fragment(
            _JVM_ANCHORS.get(token.text)
            or f"(?{token.flags.strip('is')}:{token.text})",
            0,
            4,
        )
    if token.text == ".":
        member = r"[\s\S]" if "s" in token.flags else r"[^\n]"
    else:
        member = SET_MEMBER.sub(
            lambda match: _member_for_jvm(match.group()), token.text
        )
    return _char_fragment(
        "i" if "i" in token.flags else "",
        member,
        None if _MAY_BE_WIDE.search(token.text) else 1,
    )


def _char_fragment(flags: str, member: str, width: int | None) -> _Fragment:
    return _Fragment(_with_inline_flags(flags, member), width, 1, (flags, member))


def _with_inline_flags(flags: str, text: str) -> str:
    return f"(?{flags}:{text})" if flags else text


def _build_alternation(branches: list[list[_Fragment]]) -> _Fragment:
    widths = {
        None if any(f.width is None for f in branch) else sum(f.width for f in branch)
        for branch in branches
    }
    text = "|".join(
        "".join(fragment.text for fragment in branch) for branch in branches
    )
    frames = max(sum(fragment.frames for fragment in branch) for branch in branches)
    return _Fragment(text, widths.pop() if len(widths) == 1 else None, frames + 4)


def _build_group(opening: str, branches: list[list[_Fragment]]) -> _Fragment:
    """Build a group, collapsing a non-capturing alternation of single characters into a character class."""
    body = _build_alternation(branches)
    if opening == "(":
        return _Fragment(f"({body.text})", None, body.frames)
    members = [branch[0].as_member if len(branch) == 1 else None for branch in branches]
    if all(members) and len({flags for flags, _ in members}) == 1:
        return _char_fragment(
            members[0][0], f"[{''.join(member for _, member in members)}]", body.width
        )
    return body._replace(text=f"(?:{body.text})")


def _apply_quantifier(fragment: _Fragment, quantifier: Token) -> _Fragment:
    """Apply a quantifier to a fragment, avoiding JVM recursion where possible.

    The JVM matches character classes and fixed-width atomic groups iteratively. Making a fixed-width group
    atomic is safe because all of its alternatives end at the same position.
    """
    min_count, max_count = quantifier.counts
    width = (
        int(fragment.width * min_count)
        if min_count == max_count and fragment.width is not None
        else None
    )
    is_lazy = len(quantifier.text) > 1 and quantifier.text.endswith("?")
    if fragment.as_member and (fragment.width or max_count == math.inf or is_lazy):
        flags, member = fragment.as_member
        return _Fragment(_with_inline_flags(flags, member + quantifier.text), width, 4)
    if fragment.width and max_count > 1:
        return _Fragment(
            f"(?>{fragment.text}){quantifier.text}", width, fragment.frames + 4
        )
    return _Fragment(
        fragment.text + quantifier.text,
        width,
        max(max_count, 1) * (fragment.frames + 2),
    )


def _member_for_jvm(member: str) -> str:
    if member.startswith("[:"):
        name = member.strip("[:^]")
        char_class = _IRREGULAR_POSIX_CLASSES.get(name, rf"\p{{{name.capitalize()}}}")
        return f"[^{char_class}]" if "^" in member else char_class
    if member[1:3] in ("p{", "P{"):
        negated = (member[1] == "P") != (member[3] == "^")
        name = member[3:-1].removeprefix("^")
        return (
            rf"\{'P' if negated else 'p'}{{{'all' if name == 'Any' else 'Is' + name}}}"
        )
    return member


def _token_for_python(token: Token) -> str:
    if token.kind == "line_break":
        return _LINE_BREAK
    if token.kind == "anchor":
        return f"(?{token.flags}:{_PYTHON_ANCHORS.get(token.text, token.text)})"
    if token.kind == "char":
        translated = SET_MEMBER.sub(
            lambda match: _member_for_python(match.group()), token.text
        )
        # `regex` treats [^a]|[^b] as [^ab] unless a class has a second member, so add a surrogate that never occurs.
        return _with_inline_flags(
            token.flags,
            translated[:-1] + r"\ud800]" if token.text.startswith("[^") else translated,
        )
    return token.text


def _member_for_python(member: str) -> str:
    """Translate a class member, expanding Unicode properties to ranges so ASCII mode does not restrict them."""
    if member.startswith(r"\x{"):
        return rf"\U{int(member[3:-1], 16):08x}"
    # `regex` treats a set containing a class and its complement as any character, even if the set is negated.
    if member in (r"\D", r"\S", r"\W") or member.startswith("[:^"):
        return rf"[^{member.lower().replace('^', '')}\ud800]"
    if member[:2] not in (r"\p", r"\P"):
        return member
    if member not in _PROPERTY_CACHE:
        ranges = "".join(
            rf"\U{start:08x}-\U{stop - 1:08x}"
            for start, stop in _property_edges(member)
        )
        # A character class cannot be empty, so map an empty property to a surrogate that never occurs in text.
        _PROPERTY_CACHE[member] = "[" + (ranges or r"\ud800") + "]"
    return _PROPERTY_CACHE[member]


def _property_edges(member: str) -> np.ndarray:
    """Return the half-open ``[start, stop)`` code point ranges of a Unicode property."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    matched_chars = pc.replace_substring_regex(
        code_points.tobytes().decode("utf-32-le"), f"[^{member}]+", ""
    ).as_py()
    is_member = np.zeros(sys.maxunicode + 1, bool)
    is_member[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = True
    return np.flatnonzero(np.diff(is_member, prepend=False, append=False)).reshape(
        -1, 2
    )
