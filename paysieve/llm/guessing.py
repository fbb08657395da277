"""Estimate password strength as the guesses a pattern-aware attacker needs (after Wheeler, USENIX Security 2016)."""

import heapq
import math
import re
from collections.abc import Iterable, Iterator

# Passwords and placeholders that any attacker tries first, roughly the most common first.
COMMON_PASSWORDS = """
password admin secret test example changeme default welcome login root user guest letmein master token key pass
your my the new old here none null true false empty dummy sample demo temp placeholder redacted hidden required
optional string value foo bar hello iloveyou monkey dragon football baseball sunshine princess shadow hunter
""".split()
# The rows of a US keyboard without and with Shift; each row sits half a key to the right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
# Maps common leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("@4310$57", "aaeiosst")

MAX_PATTERN_CHARS = 24
MAX_BITS = 256.0
SEGMENT_PENALTY_BITS = 2.0
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (KEYBOARD_ROWS, SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_DATE = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}|{_MONTH}([-./_]?){_DAY}\2{_YEAR}|{_YEAR}([-./_]?){_MONTH}\3{_DAY}",
    re.ASCII,
)
_FOUR_DIGIT_YEAR = re.compile(r"(?:19|20)\d\d", re.ASCII)


def brute_force_bits(character: str) -> float:
    """Return the bits needed to brute-force the character's class: digits, single-case letters, symbols or non-ASCII."""
    if not character.isascii():
        return math.log2(100)
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


class PasswordStrengthEstimator:
    """Scores a value by its minimum-cost segmentation into words, dates, repeats, keyboard walks and brute force.

    ``ranked_words`` are the lowercase words that the attacker knows besides :data:`COMMON_PASSWORDS`, most frequent
    first. Costs are in bits (log2 of the number of guesses), and each segment adds :data:`SEGMENT_PENALTY_BITS`.
    """

    def __init__(self, ranked_words: Iterable[str] = ()):
        self.ranks = {
            word: rank
            for rank, word in enumerate(
                dict.fromkeys([*COMMON_PASSWORDS, *ranked_words]), 2
            )
        }
        self.prefixes = {
            word[:length] for word in self.ranks for length in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        return self.segment(value)[0]

    def segment(self, value: str) -> tuple[float, list[tuple[str, str]]]:
        """Return the minimum cost of ``value`` and its segments as (pattern, text) pairs.

        If the cost exceeds :data:`MAX_BITS`, return that limit and no segments. Costs only increase, so positions
        that cannot be reached within the limit are pruned. This keeps the search fast even for multi-megabyte values.
        """
        best = {0: (0.0, 0, "")}
        best_brute_force = {}
        frontier = [0]
        while frontier and (start := heapq.heappop(frontier)) < len(value):
            base_cost = best[start][0] + SEGMENT_PENALTY_BITS
            brute_force_cost, brute_force_start = min(
                best_brute_force.get(start, (math.inf, 0)), (base_cost, start)
            )
            best_brute_force[start + 1] = (
                brute_force_cost + brute_force_bits(value[start]),
                brute_force_start,
            )
            candidates = [
                (end, (base_cost + cost, start, pattern))
                for pattern, end, cost in self.patterns(value, start)
            ]
            for end, candidate in [
                (start + 1, (*best_brute_force[start + 1], "brute_force")),
                *candidates,
            ]:
                if candidate < best.get(end, (MAX_BITS,)):
                    if end not in best:
                        heapq.heappush(frontier, end)
                    best[end] = candidate
        if len(value) not in best:
            return MAX_BITS, []
        segments, end = [], len(value)
        while end:
            _, start, pattern = best[end]
            segments.append((pattern, value[start:end]))
            end = start
        return best[len(value)][0], segments[::-1]

    def patterns(self, value: str, start: int) -> Iterator[tuple[str, int, float]]:
        """Yield (pattern, end, cost) for every pattern that begins at ``start``."""
        lookahead = value[start : start + MAX_PATTERN_CHARS]
        for pattern, matches in (
            ("word", self._words(lookahead)),
            ("date", _match_dates(lookahead)),
            ("walk", _match_keyboard_walks(lookahead)),
        ):
            for length, cost in matches:
                yield pattern, start + length, cost
        for end, cost in self._repeats(value, start):
            yield "repeat", end, cost

    def _words(self, lookahead: str) -> Iterator[tuple[int, float]]:
        """Match dictionary words, scored by rank plus one bit per leet substitution and per minority-case letter."""
        for length in range(1, len(lookahead) + 1):
            token = lookahead[:length]
            word = token.lower().translate(LEET_SUBSTITUTIONS)
            if word not in self.prefixes:
                return
            if word in self.ranks:
                n_upper = sum(map(str.isupper, token))
                n_lower = sum(map(str.islower, token))
                variation_bits = sum(
                    ord(character) in LEET_SUBSTITUTIONS for character in token
                ) + min(n_upper, max(n_lower, 1))
                yield length, math.log2(self.ranks[word]) + variation_bits

    def _repeats(self, value: str, start: int) -> Iterator[tuple[int, float]]:
        """Match repeats, scored by shortest unit and repeat count. A long match must cover nearly all of its run."""
        for length in range(1, MAX_PATTERN_CHARS // 2 + 1):
            unit = value[start : start + length]
            if value.startswith(unit, start + length) and unit not in (2 * unit)[1:-1]:
                limit = (
                    start + MAX_PATTERN_CHARS
                    if value.endswith(unit, 0, start)
                    else len(value)
                )
                run = re.compile(f"(?:{re.escape(unit)})++").match(value, start, limit)
                cost = self.bits(unit) - SEGMENT_PENALTY_BITS
                ends = range(start + 2 * length, run.end() + 1, length)
                for end in {*ends[:MAX_PATTERN_CHARS], *ends[-MAX_PATTERN_CHARS:]}:
                    yield end, cost + math.log2((end - start) / length)


def _match_dates(lookahead: str) -> Iterator[tuple[int, float]]:
    """Match a year from 1900 to 2099, or a date in that range in one of a few common formats."""
    if lookahead[0].isdigit():
        for length in range(4, min(len(lookahead), 10) + 1):
            if _FOUR_DIGIT_YEAR.fullmatch(lookahead, 0, length):
                yield length, math.log2(200)
            elif _DATE.fullmatch(lookahead, 0, length):
                yield length, math.log2(
                    200 * 365 * (1 if lookahead[:length].isdigit() else 4)
                )


def _match_keyboard_walks(lookahead: str) -> Iterator[tuple[int, float]]:
    """Match walks of three or more adjacent keys, scored by starting key, length, turns and Shift changes."""
    cost = math.log2(len(_KEY_POSITIONS))
    direction = None
    for length in range(2, len(lookahead) + 1):
        prev_key, key = lookahead[length - 2 : length]
        if prev_key not in _KEY_POSITIONS or key not in _KEY_POSITIONS:
            return
        step = (
            _KEY_POSITIONS[key][0] - _KEY_POSITIONS[prev_key][0],
            _KEY_POSITIONS[key][1] - _KEY_POSITIONS[prev_key][1],
        )
        if step not in _NEIGHBOUR_OFFSETS:
            return
        shift_changed = (prev_key in SHIFTED_ROWS[_KEY_POSITIONS[prev_key][0]]) != (
            key in SHIFTED_ROWS[_KEY_POSITIONS[key][0]]
        )
        cost = (
            cost
            + shift_changed
            + (step != direction) * math.log2(len(_NEIGHBOUR_OFFSETS))
        )
        direction = step
        if length >= 3:
            yield length, cost + math.log2(length)
