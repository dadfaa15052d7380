"""Allows or blocks URLs by the longest matching rule in a broadcast trie.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. The trie is keyed by host
labels from right to left, with path segments branching off any label. Lookup cost therefore depends on the length of
the URL, not on the number of rules.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, translate

from tabulith.llm.batches import make_arrow_udf, to_struct_array, sanitize_text

VERDICTS = ("allow", "block")
# The trie is broadcast, so cap its size.
MAX_RULE_CHARS = 10_000_000

_ROOT = 0
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = ""

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """From a line such as `block example.com/ads/`."""
        verdict, entry = line.split()
        host, slash, path = entry.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def entry(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple[int, int, bool]:
        """Sort key that prefers the longer entry, then the longer host, then `block` over `allow`."""
        return len(self.entry), len(self.host), self.verdict == "block"


class RuleTrie:
    """A trie with integer node IDs. Host label edges end in a dot and path segment edges in a slash, avoiding collisions.

    Each rule is stored at its terminal node, keyed by the path after its last slash, which must prefix the next segment.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._edges: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], Rule] = {}
        self._longest_rest: dict[int, int] = {}
        total_chars = 0
        for verdict, host, path in rules:
            rule = Rule(verdict, host.encode().lower().decode(), path)
            if verdict not in VERDICTS or not host or path[:1] not in ("", "/"):
                raise ValueError(
                    f"A rule needs one of {VERDICTS}, a host, and no path or one from '/': {rule}"
                )
            if (total_chars := total_chars + len(rule.entry)) > MAX_RULE_CHARS:
                raise ValueError(
                    f"The rules are too large to broadcast: the limit is {MAX_RULE_CHARS} characters."
                )
            self._add(rule)

    def longest_match(self, host: str, path: str) -> Rule | None:
        return max(
            self._fitting(host, path.split("/")),
            key=lambda rule: rule.precedence,
            default=None,
        )

    def _add(self, rule: Rule) -> None:
        node, (*segments, prefix) = _ROOT, rule.path.split("/")
        for key in (*_label_keys(rule.host), *(f"{segment}/" for segment in segments)):
            node = self._edges.setdefault((node, key), len(self._edges) + 1)
        self._rules[node, prefix] = max(
            rule, self._rules.get((node, prefix), rule), key=lambda r: r.precedence
        )
        self._longest_rest[node] = max(self._longest_rest.get(node, 0), len(prefix))

    def _fitting(self, host: str, segments: list[str]) -> Iterator[Rule]:
        host_node = _ROOT
        for key in _label_keys(host):
            node = host_node = self._edges.get((host_node, key))
            if host_node is None:
                return
            for segment in segments:
                prefix_lengths = range(
                    min(len(segment), self._longest_rest.get(node, -1)) + 1
                )
                yield from filter(
                    None,
                    (
                        self._rules.get((node, segment[:length]))
                        for length in prefix_lengths
                    ),
                )
                if (node := self._edges.get((node, f"{segment}/"))) is None:
                    break


def _label_keys(host: str) -> list[str]:
    return [f"{label}." for label in reversed(host.split("."))]


def apply_url_rules(
    pages: DataFrame, rules: Iterable[Rule], default: str = "allow"
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule` (best match or null) and `verdict` columns, derived from `url`.

    The host runs from the first `://` up to `/`, `?` or `#`, is ASCII-lowercased, and includes any port or username.
    The path runs from there up to `?` or `#`. Both are empty for a null URL or one without `://`. If no rule matches,
    the verdict is `default`. All rows and other columns are preserved, and no shuffle is required.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default must be one of {VERDICTS}.")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        )
        return to_struct_array(
            rule=pa.array([rule and rule.entry for rule in matches], pa.string()),
            verdict=pa.array(
                [rule.verdict if rule else default for rule in matches], pa.string()
            ),
        )

    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, _UPPER, _UPPER.lower()), "path": path}
    )
    match_udf = make_arrow_udf(
        pages.sparkSession, match_rules, "rule string, verdict string"
    )
    classified = parsed.withColumn("rule", match_udf("host", "path"))
    return classified.withColumns(
        {"rule": col("rule.rule"), "verdict": col("rule.verdict")}
    )
