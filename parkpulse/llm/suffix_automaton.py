"""A word-level suffix automaton (Blumer et al., 1985) for finding repeated substrings."""

from collections.abc import Iterable, Sequence

Span = tuple[int, int]

# Indexed by state: transitions by word, suffix link, length of the longest substring, and length
# of that substring's longest repeated suffix. Plain lists are fast to broadcast.
Automaton = tuple[list[dict], list[int], list[int], list[int]]


def build_automaton(passages: Iterable[tuple[Sequence[bytes], int]]) -> Automaton:
    """Build an automaton from ``(words, copies)`` passages. Matches never span two passages."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    duplicate_states = []
    last = 0
    for separator, (words, copies) in enumerate(passages):
        for word in (*words, separator):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            if copies > 1:
                duplicate_states.append(last)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state < 0:
                continue
            next_state = transitions[state][word]
            if lengths[next_state] == lengths[state] + 1:
                links[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            links.append(links[next_state])
            lengths.append(lengths[state] + 1)
            links[next_state] = links[last] = clone
            while state >= 0 and transitions[state].get(word) == next_state:
                transitions[state][word] = clone
                state = links[state]

    # The target of a suffix link has at least two end positions. Any other state has exactly one.
    repeated_states = {*links, *duplicate_states}
    repeat_lengths = [
        lengths[state if state in repeated_states else link]
        for state, link in enumerate(links)
    ]
    return transitions, links, lengths, repeat_lengths


def may_match(automaton: Automaton, words: Sequence[bytes], min_words: int) -> bool:
    """Check whether ``words`` may contain a match of length ``min_words``, with no false negatives.

    Short probes are spaced so that every such match contains a full probe. Most words are skipped.
    """
    transitions = automaton[0]
    probe_length = (min_words + 1) // 2
    for start in range(0, len(words) - probe_length + 1, min_words - probe_length + 1):
        state = 0
        for word in words[start : start + probe_length]:
            if not (state := transitions[state].get(word)):
                break
        else:
            return True
    return False


def find_repeated_spans(
    automaton: Automaton, words: Sequence[bytes], min_words: int
) -> list[Span]:
    """Return the maximal spans covered by ``min_words``-word windows that repeat in the automaton.

    Uses matching statistics: for each position in ``words``, the longest substring that ends there
    and occurs in the automaton's passages.
    """
    transitions, links, lengths, repeat_lengths = automaton
    state = match_length = 0
    spans = []
    for end, word in enumerate(words, 1):
        while state and word not in transitions[state]:
            state = links[state]
            match_length = lengths[state]
        state = transitions[state].get(word, 0)
        if state:
            match_length += 1
            if match_length >= min_words and repeat_lengths[state] >= min_words:
                extends_previous = spans and spans[-1][1] >= end - min_words
                spans.append(
                    (spans.pop()[0] if extends_previous else end - min_words, end)
                )
    return spans
