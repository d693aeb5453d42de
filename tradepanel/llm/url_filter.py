"""Allow or block URLs by glob rules, all matched at once by a Shift-And automaton.

Each rule character is one bit of a state vector that spans several machine words. Reading a byte
shifts the state by one and masks it with the bits that accept the byte; a `*` is a self-loop. Each
URL is scanned once regardless of the number of rules, and no shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.frames import add_columns
from tradepanel.llm.urls import extract_host, extract_path
from tradepanel.llm.words import to_utf8_buffer

# The masks take 64 bytes per state and are sent to every executor, so this caps them at 64 MiB.
MAX_STATES = 2**20
_STATE_WORDS_PER_BATCH = 2**17

# Separates host from path. UTF-8 never uses this byte, and no wildcard can match across it.
_SEPARATOR_BYTE = 0xFF
_ANY_BYTE = range(_SEPARATOR_BYTE)
_UTF8_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_LEADING_BYTES = [
    byte for byte in _ANY_BYTE if byte not in _UTF8_CONTINUATION_BYTES
]


@dataclass(frozen=True)
class Rule:
    """Glob patterns for a host, including its subdomains, and for a path prefix.

    `*` matches any sequence of characters, `?` matches one, and a trailing `$` anchors the end of
    the path. Matching rules are ranked by highest `priority`, then longest name, then block before
    allow.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


# Pages without useful training text: account, shopping and search pages, feeds and binary files.
LOW_VALUE_PATHS = (
    "*/wp-admin/",
    "*/cgi-bin/",
    "*/login$",
    "*/login.*",
    "*/signup$",
    "*/cart$",
    "*/checkout/",
    "*/search$",
    "*/tag/*/page/",
    "*/calendar/????/??",
    "*/feed$",
    "*/sitemap*.xml$",
    "*.css$",
    "*.js$",
    "*.jpg$",
    "*.png$",
    "*.gif$",
    "*.mp?$",
    "*.zip$",
    "*.exe$",
)
LOW_VALUE_RULES = tuple(
    Rule("block", "*", path, priority=-1) for path in LOW_VALUE_PATHS
)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    url_col: str = "url",
) -> DataFrame:
    """Add the canonical `host` and `path`, the top-ranked matching `rule` and its `verdict`.

    If no rule matches, `rule` is null and the verdict is `default`. A null URL, or one without
    `://`, has an empty host and path. Long URLs are not truncated, duplicate rows get the same
    verdict, empty input returns an empty result, and other columns are preserved.
    """
    ranked = sorted(
        rules, key=lambda r: (-r.priority, -len(r.name), r.verdict != "block", r.name)
    )
    automaton = _GlobAutomaton(ranked)
    names = pa.array([rule.name for rule in ranked] + [None], pa.string())
    verdicts = pa.array([rule.verdict for rule in ranked] + [default])

    def match_rules(addresses: pa.Array) -> list[pa.Array]:
        rule_idx = automaton.first_match(addresses)
        return [names.take(rule_idx), verdicts.take(rule_idx)]

    parsed = pages.withColumns(
        {"host": extract_host(F.col(url_col)), "path": extract_path(F.col(url_col))}
    )
    host = F.col("host").cast("binary")
    path = F.col("path").cast("binary")
    address = F.concat(F.lit(b"."), host, F.lit(bytes([_SEPARATOR_BYTE])), path)
    return add_columns(parsed, [address], match_rules, "rule string, verdict string")


class _GlobAutomaton:
    """All rule states packed into one bit vector, with two transition masks per input byte."""

    def __init__(self, rules: Sequence[Rule]):
        globs = [_rule_to_glob(rule) for rule in rules]
        n_states = sum(1 + len(glob) - glob.count(b"*") for glob in globs)
        if n_states > MAX_STATES:
            raise ValueError(
                f"The rules need {n_states} states; at most {MAX_STATES} are allowed"
            )
        self.enter, self.stay = np.zeros((2, 256, n_states // 64 + 1), np.uint64)
        self.start = np.zeros(n_states // 64 + 1, np.uint64)
        final_states, state = [], -1
        for glob in globs:
            # Start states have no incoming transition, so bits can't shift in from the prior rule.
            state += 1
            self.start[state // 64] |= _state_bitmask(state)
            for symbol in glob:
                if symbol == ord("*"):
                    self.stay[_ANY_BYTE, state // 64] |= _state_bitmask(state)
                    continue
                state += 1
                if symbol == ord("?"):
                    self.enter[_UTF8_LEADING_BYTES, state // 64] |= _state_bitmask(
                        state
                    )
                    self.stay[_UTF8_CONTINUATION_BYTES, state // 64] |= _state_bitmask(
                        state
                    )
                else:
                    self.enter[symbol, state // 64] |= _state_bitmask(state)
            final_states.append(state)
        self.final_words = np.array(final_states, np.int64) // 64
        self.final_bits = np.array(
            [_state_bitmask(state) for state in final_states], np.uint64
        )

    def first_match(self, addresses: pa.Array) -> np.ndarray:
        """Return each address's first matching rule index, or the rule count if none matches."""
        data, offsets = to_utf8_buffer(addresses)
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths)
        rule_idx = np.empty(len(lengths), np.int64)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self.start))
        for rows in np.split(length_order, range(batch_size, len(lengths), batch_size)):
            states = self._run(data, offsets[rows], lengths[rows])
            matches = states[:, self.final_words] & self.final_bits != 0
            rule_idx[rows] = np.column_stack(
                [matches, np.ones(len(rows), bool)]
            ).argmax(axis=1)
        return rule_idx

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan addresses in lockstep and return their end states. `lengths` must be ascending."""
        states = np.tile(self.start, (len(starts), 1))
        for position, n_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            state = states[n_finished:]
            byte = data[starts[n_finished:] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self.enter[byte] | state & self.stay[byte]
        return states


def _rule_to_glob(rule: Rule) -> bytes:
    """Build a rule's glob. Addresses start with a dot, so `*.` matches a host or its subdomains."""
    path = rule.path[:-1] if rule.path.endswith("$") else f"{rule.path}*"
    return b"*." + rule.host.encode().lower() + bytes([_SEPARATOR_BYTE]) + path.encode()


def _state_bitmask(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)
