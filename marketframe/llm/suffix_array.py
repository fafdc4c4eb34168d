"""Suffix arrays of short integer sequences by linear grouping."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order; a suffix before its extensions.

    Phase 1 sorts suffixes into groups by the Lyndon word that each begins with.
    Groups start out as first symbols and are handled from the highest down:
    each suffix finds the nearest earlier suffix in a lower group, and those
    found move, by how often they were, to new groups behind their old ones.
    Phase 2 walks along the growing array and places, in front of every
    suffix placed, the chain of earlier ones that point to each other.
    """
    n = len(symbols) + 1  # position n - 1 is the empty suffix
    members: dict[int, set[int]] = {}
    group, first_of_end, start = [0] * n, [0] * n, 1
    by_symbol = defaultdict(list)
    for i, symbol in enumerate(symbols):
        by_symbol[symbol].append(i)
    members[0] = {n - 1}
    for symbol in sorted(by_symbol):
        found = by_symbol[symbol]
        members[start] = set(found)
        for i in found:
            group[i] = start
        first_of_end[start + len(found) - 1] = start
        start += len(found)

    before = [-1] * n  # nearest earlier suffix in a lower group
    end = n - 1
    while end > 0:
        now = first_of_end[end]
        for i in sorted(members[now]):
            j = i - 1
            while j >= 0 and group[j] >= now:
                j = before[j]
            before[i] = j
        moved = defaultdict(set)
        for j, times in Counter(before[i] for i in members[now]).items():
            if j >= 0:
                moved[-times, group[j]].add(j)
        for (_, old), found in sorted(moved.items()):
            rest = members[old] - found
            if not rest:
                continue
            new = old + len(rest)
            members[old], members[new] = rest, found
            first_of_end[new + len(found) - 1], first_of_end[new - 1] = new, old
            for j in found:
                group[j] = new
        end = now - 1

    result, placed = [-1] * n, [False] * n
    free = {start: start for start in members}
    result[0], placed[n - 1] = n - 1, True
    for rank in range(n):
        j = result[rank] - 1
        while j >= 0 and not placed[j]:
            result[free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = True
            j = before[j]
    return result[1:]


def shared_prefixes(symbols: list[int], order: list[int]) -> list[int]:
    """For every suffix, how many symbols it shares with the suffix most like it."""
    n = len(symbols)
    rank, best, same = [0] * n, [0] * n, 0
    for place, i in enumerate(order):
        rank[i] = place
    for i in range(n):
        if not rank[i]:
            same = 0
            continue
        j = order[rank[i] - 1]
        while i + same < n and j + same < n and symbols[i + same] == symbols[j + same]:
            same += 1
        best[i], best[j] = max(best[i], same), max(best[j], same)
        same = max(0, same - 1)
    return best
