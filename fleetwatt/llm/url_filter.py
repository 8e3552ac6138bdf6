"""URL allowlist and blocklist filtering with a bit-parallel wildcard automaton.

Each rule expands to glob patterns over the canonical URL. All patterns are concatenated into a
single bit vector, one bit per pattern position, and matched simultaneously using Shift-And
(Baeza-Yates and Gonnet, 1992) with self-loops for the wildcards. Each URL byte costs a few word
operations per 64 pattern positions, and no input can cause backtracking.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from fleetwatt.llm.batches import lengths_to_offsets, utf8_bytes
from fleetwatt.llm.corpus import cast_id
from fleetwatt.llm.urls import extract_host, extract_path

ALLOW, BLOCK = "allow", "block"

# Delimiter between host and path, neither of which can contain it. Wildcards never match it.
_SEPARATOR = "#"

# State buffer size in 64-bit words, which determines how many URLs are matched per batch.
_STATE_WORDS = 1 << 16


class UrlRule(NamedTuple):
    """A verdict for URLs matching any of ``globs``. Create with :func:`site_rule` or :func:`wildcard_rule`."""

    verdict: str
    name: str
    globs: tuple[str, ...]
    is_site: bool


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule for ``host`` and its subdomains with the path prefix ``path``. Both are matched literally."""
    glob = re.sub(r"[*?\\]", r"\\\g<0>", f"{host}{_SEPARATOR}{path}") + "*"
    return UrlRule(verdict, host + path, (glob, f"*.{glob}"), True)


def wildcard_rule(verdict: str, host: str = "*", path: str = "*") -> UrlRule:
    """Build a rule from host and path globs: ``*`` matches any text, ``?`` one character, and a backslash escapes."""
    return UrlRule(verdict, f"{host} {path}", (f"{host}{_SEPARATOR}{path}",), False)


def _host_word_rule(word: str) -> UrlRule:
    """Build a rule blocking hosts with ``word`` as a leading or inner token, delimited by dots or hyphens."""
    globs = (
        f"{prefix}{word}{suffix}*{_SEPARATOR}*"
        for prefix in ("", "*.", "*-")
        for suffix in ".-"
    )
    return UrlRule(BLOCK, f"host word {word}", tuple(globs), False)


# Hostname keywords for gambling, drug, adult, spam and advertising sites.
_BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
)

# Login, checkout and download paths, which contain no prose.
_BLOCKED_PATHS = (
    "*/wp-admin/*",
    "*/wp-login.php",
    "*/login",
    "*/cart",
    "*/checkout",
    "*.exe",
    "*.apk",
    "*.zip",
)

BLOCKLIST_RULES = (
    *map(_host_word_rule, _BLOCKED_HOST_WORDS),
    *(wildcard_rule(BLOCK, path=path) for path in _BLOCKED_PATHS),
)


def _compile_glob(glob: str) -> tuple[np.ndarray, np.ndarray]:
    """Compile a glob into per-state byte masks for incoming transitions and self-loops. State 0 is the start."""
    all_bytes = np.arange(256)
    non_separator = all_bytes != ord(_SEPARATOR)
    continuation = all_bytes >> 6 == 0b10
    empty_mask = np.zeros(256, bool)
    enter_masks = [empty_mask]
    loop_masks = [empty_mask]
    for symbol in re.findall(r"\\?.", glob, re.DOTALL):
        if symbol == "*":
            loop_masks[-1] = non_separator
        elif symbol == "?":
            enter_masks.append(non_separator & ~continuation)
            loop_masks.append(continuation)
        else:
            for byte in symbol[-1].encode():
                enter_masks.append(all_bytes == byte)
                loop_masks.append(empty_mask)
    return np.array(enter_masks), np.array(loop_masks)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, least significant bit first."""
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, 64 - bits.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


class GlobAutomaton:
    """Matches many globs against whole strings at once."""

    def __init__(self, globs: Sequence[str]):
        enter_masks, loop_masks = (
            zip(*map(_compile_glob, globs), strict=True) if globs else ((), ())
        )
        offsets = lengths_to_offsets([len(states) for states in enter_masks])
        empty = np.zeros((0, 256), bool)
        states = np.arange(offsets[-1])
        self._enter, self._keep = (
            _pack_bits(np.concatenate([empty, *masks]).T)
            for masks in (enter_masks, loop_masks)
        )
        self._initial = _pack_bits(np.isin(states, offsets[:-1]))
        self._final = _pack_bits(np.isin(states, offsets[1:] - 1))
        self._ends = offsets[1:]

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each non-null string, or -1 if none matches."""
        batch_size = max(_STATE_WORDS // len(self._initial), 1)
        matches = [
            self._run(strings.slice(start, batch_size))
            for start in range(0, len(strings), batch_size)
        ]
        return np.concatenate([np.empty(0, np.int64), *matches])

    def _run(self, strings: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(strings)
        # Sort by descending length so that the unfinished strings are always the leading rows.
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.tile(self._initial, (len(order), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            prev_states = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = prev_states << np.uint64(1)
            shifted[:, 1:] |= prev_states[:, :-1] >> np.uint64(63)
            states[:num_active] = (
                shifted & self._enter[byte] | prev_states & self._keep[byte]
            )

        accepted = (states & self._final)[np.argsort(order)]
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word_index)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        return np.where(
            bits != 0, np.searchsorted(self._ends, lowest_set_bit, side="right"), -1
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Classify each row's ``url`` as allowed or blocked, without a shuffle.

    Site rules take precedence over wildcard rules, then longer names over shorter ones, then block
    over allow. Returns ``page_id``, ``host``, ``path``, ``rule`` (the applied site rule), ``verdict``
    and ``pattern`` (the applied wildcard rule). Both rule names are null when ``default`` applies.

    A null URL or one without ``://`` is matched with an empty host and path. Duplicate rows and null
    ids are preserved, and long URLs are never truncated.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"A verdict must be {ALLOW!r} or {BLOCK!r}")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            not rule.is_site,
            -len(rule.name),
            rule.verdict != BLOCK,
            rule.name,
        ),
    )
    automaton = GlobAutomaton([glob for rule in ranked_rules for glob in rule.globs])
    # Row 0 holds the default for unmatched URLs, followed by one row per glob.
    verdict_lookup = pa.RecordBatch.from_pylist(
        [{"verdict": default}]
        + [
            {"verdict": rule.verdict, "rule" if rule.is_site else "pattern": rule.name}
            for rule in ranked_rules
            for _ in rule.globs
        ],
        pa.schema(dict.fromkeys(["rule", "verdict", "pattern"], pa.string())),
    )

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("url")
            verdicts = verdict_lookup.take(automaton.first_match(batch["url"]) + 1)
            yield pa.record_batch(
                passthrough.columns + verdicts.columns,
                names=passthrough.column_names + verdicts.column_names,
            )

    url_parts = pages.select(
        cast_id("page_id"),
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    return url_parts.withColumn(
        "url", concat_ws(_SEPARATOR, "host", "path")
    ).mapInArrow(
        classify_partition,
        "page_id long, host string, path string, rule string, verdict string, pattern string",
    )
