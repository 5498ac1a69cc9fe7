"""Allow or block pages by URL, scaling to rule lists as large as those used by ad blockers.

Each rule is indexed by one token that every matching URL must contain, choosing the rarest in the corpus.
Looking up a URL's tokens yields a few candidate rules, and only their regular expressions are evaluated, so
the cost per URL is nearly independent of the number of rules.
"""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    concat,
    explode,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

from wardledger.llm.rows import text_or_empty, expand_struct
from wardledger.llm.tasks import make_batched_udf

ALLOW, BLOCK = "allow", "block"
# The rules are broadcast and take about 100 MB at this limit.
MAX_RULES = 500_000

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Captures a URL's host, path and query. The path and query include their leading delimiter.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Rules are matched against the normalized URL: scheme and fragment removed, host lowercased.
_SUBDOMAIN_PREFIX_PATTERN = r"\A(?:[^/?]*\.)?"
_SEPARATOR_PATTERN = r"(?:\A|[^A-Za-z0-9]|\Z)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _tokenize(text: str) -> set[str]:
    return {token.lower() for token in re.findall(_TOKEN_PATTERN, text)}


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`. Paths are case-sensitive."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def tokens(self) -> set[str]:
        """Return the tokens every matching URL contains. A token that ends the path is skipped, as it may be only a prefix."""
        return _tokenize(self.host) | _tokenize(
            self.path.rstrip(string.ascii_letters + string.digits)
        )

    @cached_property
    def expression(self) -> re.Pattern:
        """The compiled regex to match against a normalized URL."""
        host = re.escape(self.host.translate(_ASCII_LOWER))
        return re.compile(
            rf"{_SUBDOMAIN_PREFIX_PATTERN}{host}(?![^/?]){re.escape(self.path)}"
        )


@dataclass(frozen=True)
class PatternRule:
    """Matches when `pattern` occurs in a URL's combined host, path and query, ignoring ASCII case.

    `*` matches any sequence of characters. `^` matches one character that is not an ASCII letter or digit, or either end.
    A leading `||` anchors the pattern to the start of the host or one of its labels; a trailing `|` anchors it to the end.
    """

    verdict: str
    pattern: str

    def __str__(self) -> str:
        return self.pattern

    @property
    def _body(self) -> str:
        """The pattern with its anchors removed and `*` added at each unanchored end."""
        body = self.pattern[2:] if self.pattern.startswith("||") else "*" + self.pattern
        return body[:-1] if body.endswith("|") else body + "*"

    def tokens(self) -> set[str]:
        """Return the tokens every matching URL contains: those not adjacent to a wildcard."""
        return {
            token.lower()
            for token in re.findall("[A-Za-z0-9*]+", self._body)
            if "*" not in token
        }

    @cached_property
    def expression(self) -> re.Pattern:
        """The compiled regex to match against a normalized URL."""
        parts = [
            _SEPARATOR_PATTERN.join(map(re.escape, part.split("^")))
            for part in self._body.split("*")
        ]
        # Atomic groups commit each inner part to its first match, which prevents catastrophic backtracking.
        inner = "".join(f"(?>.*?{part})" for part in parts[1:-1])
        suffix = ".*" + parts[-1] if len(parts) > 1 else ""
        prefix = _SUBDOMAIN_PREFIX_PATTERN if self.pattern.startswith("||") else r"\A"
        return re.compile(
            rf"{prefix}{parts[0]}{inner}{suffix}\Z",
            re.ASCII | re.DOTALL | re.IGNORECASE,
        )


Rule = SiteRule | PatternRule

# A starter blocklist for gambling, adult, pharmacy, spam and advertising sites, account pages and executable downloads.
BLOCKLIST_PATTERNS = tuple(PatternRule(BLOCK, pattern) for pattern in """
    ^casino^ ^casinos^ ^poker^ ^bets^ ^betting^ ||adult^ ^porn^ ^xxx^ ^cheap^pills^ ^viagra^ ^cialis^
    ||spam^ ^link^farm^ ||ads^ ||adserver^ /wp-admin/ /wp-login.php^ /login? /checkout? .exe| .apk|
    """.split())


class RuleIndex:
    """An inverted index of rules by rarest token, in precedence order. Rules with no token are checked for every URL."""

    def __init__(self, rules: Sequence[Rule], url_counts: Mapping[str, int]):
        self.rules = sorted(
            set(rules),
            key=lambda rule: (
                type(rule) is not SiteRule,
                -len(str(rule)),
                rule.verdict != BLOCK,
                str(rule),
            ),
        )
        rule_counts = Counter(token for rule in self.rules for token in rule.tokens())

        def frequency_key(token: str) -> tuple:
            return url_counts.get(token, 0), rule_counts[token], -len(token), token

        self._filed: dict[str, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(self.rules):
            self._filed[min(rule.tokens(), key=frequency_key, default="")].append(
                rule_id
            )

    def candidates(self, normalized_url: str) -> list[Rule]:
        """Return the rules indexed by any of the URL's tokens, plus those with no token, in precedence order."""
        rule_ids = [
            rule_id
            for token in ("", *_tokenize(normalized_url))
            for rule_id in self._filed.get(token, ())
        ]
        return [self.rules[rule_id] for rule_id in sorted(rule_ids)]

    def deciding_rule(self, normalized_url: str) -> Rule | None:
        """Return the highest-precedence matching rule, or None if no rule matches."""
        return next(
            (
                rule
                for rule in self.candidates(normalized_url)
                if rule.expression.search(normalized_url)
            ),
            None,
        )


def _extract_url_parts() -> tuple[Column, Column, Column]:
    url = make_valid_utf8(text_or_empty("url"))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query


def build_rule_index(rules: Sequence[Rule], pages: DataFrame) -> RuleIndex:
    """Index the rules using token frequencies from the `url` column of `pages`. The frequencies only affect speed."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules fit one index, not {len(rules)}")
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {invalid_verdicts}")
    rule_tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens()}), pa.string()
    )
    rule_tokens_df = pages.sparkSession.createDataFrame(
        pa.table({"token": rule_tokens})
    )
    url_tokens = transform(
        regexp_extract_all(concat(*_extract_url_parts()), lit(_TOKEN_PATTERN), 0),
        lambda token: lower(token),
    )
    matched_df = pages.select(explode(array_distinct(url_tokens)).alias("token")).join(
        broadcast(rule_tokens_df), "token"
    )
    return RuleIndex(rules, dict(matched_df.groupBy("token").count().collect()))


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add or replace `host`, `path` and `verdict`, plus `rule` or `pattern` for the winning site or pattern rule, if any.

    The host runs from the first `://` to the next `/`, `?` or `#`, so it includes any port; the path then runs
    to `?` or `#`. Both are empty if the URL is null or has no `://`. Site rules take precedence over patterns. Within
    each type the longest rule wins, and block beats allow on a tie. If no rule matches, the verdict is `default`.
    URLs are matched without truncation and rows are evaluated independently, with no shuffle.
    """
    broadcast_index = pages.sparkSession.sparkContext.broadcast(index)

    def classify_url(normalized_url: str) -> dict[str, str]:
        rule = broadcast_index.value.deciding_rule(normalized_url)
        if rule is None:
            return {"verdict": default}
        return {
            "rule" if isinstance(rule, SiteRule) else "pattern": str(rule),
            "verdict": rule.verdict,
        }

    def classify_batch(normalized_urls: pa.Array) -> pa.Array:
        result_type = pa.struct(
            dict.fromkeys(("rule", "verdict", "pattern"), pa.string())
        )
        return pa.array(map(classify_url, normalized_urls.to_pylist()), result_type)

    classify_udf = make_batched_udf(
        pages.sparkSession,
        classify_batch,
        "struct<rule:string,verdict:string,pattern:string>",
    )
    host, path, query = _extract_url_parts()
    return expand_struct(
        pages.withColumns({"host": host, "path": path}),
        classify_udf(concat("host", "path", query)),
    )
