"""Determine which patterns a backtracking regex engine is guaranteed to run in linear time.

Backtracking is slow when many paths reach the same pattern position at the same text offset. A left-to-right
pass over the pattern gives an upper bound on the number of such paths. Alternation sums the path counts, and a
quantifier multiplies them by its number of possible start offsets. That number is small if the repetition is
closely preceded by a character it cannot match, like the underscore in ``acme_[a-z]+!``, and unbounded otherwise.

The bound is conservative: a safe pattern may be rejected, in which case it just runs on the fallback engine.
"""

import math
from functools import cache, reduce
from operator import or_
from typing import NamedTuple

from leaksift.rules.dialect import Token, tokens
from leaksift.rules.spelling import code_ranges, fits_jvm_stack

MAX_STEPS_PER_CHARACTER = 1000

_MAX_NESTING, _MAX_PASSES, _MEMORY = 20, 16, 24
# Character sets are bitmasks with one bit per ASCII character. All non-ASCII characters share this bit index.
_NON_ASCII = 128


class _PatternNode(NamedTuple):
    """A token or a group (a list of branches), with its minimum and maximum repetition counts."""

    body: "Token | list[list[_Item]]"
    least: float = 1
    most: float = 1


class _MatchState(NamedTuple):
    """State at a pattern position: path count (``ways``), step count and preceding character bitmasks (``behind``)."""

    ways: float
    steps: float
    behind: tuple[int, ...] = ()


_UNBOUNDED_STATE = _MatchState(math.inf, math.inf)


@cache
def is_safe_on_jvm(pattern: str) -> bool:
    """Return whether the JVM finds all matches in any text in linear time and without a stack overflow."""
    return steps_per_character(pattern) <= MAX_STEPS_PER_CHARACTER and fits_jvm_stack(
        pattern
    )


def steps_per_character(pattern: str) -> float:
    """Return an upper bound on backtracking steps per input character, or infinity if no small bound is known."""
    group_stack = [[[]]]
    for token in tokens(pattern):
        branches = group_stack[-1]
        if len(group_stack) > _MAX_NESTING:
            return math.inf
        if token.kind in ("capture", "group"):
            group_stack.append([[]])
            branches[-1].append(_PatternNode(group_stack[-1]))
        elif token.kind == "close":
            group_stack.pop()
        elif token.kind == "bar":
            branches.append([])
        elif token.kind == "repeat":
            branches[-1][-1] = _PatternNode(branches[-1][-1].body, *token.counts)
        elif token.kind != "flags":
            branches[-1].append(_PatternNode(token))
    return _analyze_branches(group_stack[0], _MatchState(1, 0), is_last=True).steps


def _analyze_branches(
    branches: list[list[_PatternNode]], start: _MatchState, is_last: bool
) -> _MatchState:
    """Return the merged state after an alternation. ``is_last`` means nothing after it can fail to match."""
    end_states, steps = [], start.steps + start.ways
    for nodes in branches:
        state = start._replace(steps=steps)
        last_required_index = max(
            (index for index, node in enumerate(nodes) if node.least), default=0
        )
        for index, node in enumerate(nodes):
            if state.steps > MAX_STEPS_PER_CHARACTER:
                return _UNBOUNDED_STATE
            state = _analyze_node(node, state, is_last and index >= last_required_index)
        end_states.append(state)
        steps = state.steps
    return _merge_states(end_states)


def _analyze_node(node: _PatternNode, start: _MatchState, is_last: bool) -> _MatchState:
    body, min_reps, max_reps = node
    if isinstance(body, list):
        if max_reps > _MAX_PASSES:
            return _UNBOUNDED_STATE
        states = [start]
        while len(states) <= max_reps:
            states.append(
                _analyze_branches(body, states[-1], is_last and len(states) >= min_reps)
            )
        return _merge_states(states[int(min_reps) :])
    if body.kind != "char":
        history = start.behind if body.kind == "anchor" else ()
        return (
            _MatchState(start.ways, start.steps + start.ways, history)
            if min_reps == max_reps == 1
            else _UNBOUNDED_STATE
        )

    mask = _char_bitmask(body)
    n_starts = next(
        (
            distance
            for distance, prev_mask in enumerate(start.behind, 1)
            if not prev_mask & mask
        ),
        math.inf,
    )
    # Once a trailing quantifier reaches its minimum the match is guaranteed, so further characters are never reread.
    effective_max = min_reps if is_last else max_reps
    counts = range(int(min(min_reps, _MEMORY)), int(min(max_reps, _MEMORY)) + 1)
    return _MatchState(
        start.ways * min(effective_max - min_reps + 1, n_starts),
        start.steps + start.ways * min(effective_max or 1, n_starts),
        _merge_histories([(mask,) * count + start.behind for count in counts]),
    )


def _merge_states(states: list[_MatchState]) -> _MatchState:
    return _MatchState(
        sum(state.ways for state in states),
        states[-1].steps,
        _merge_histories([state.behind for state in states]),
    )


def _merge_histories(histories: list[tuple[int, ...]]) -> tuple[int, ...]:
    if len(histories) == 1:
        return histories[0][:_MEMORY]
    return tuple(reduce(or_, masks) for masks in zip(*histories))[:_MEMORY]


@cache
def _char_bitmask(char: Token) -> int:
    clamped_ranges = (
        (min(low, _NON_ASCII), min(high, _NON_ASCII)) for low, high in code_ranges(char)
    )
    return reduce(or_, ((2 << high) - (1 << low) for low, high in clamped_ranges), 0)
