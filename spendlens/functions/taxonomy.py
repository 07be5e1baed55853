"""Ordered product-category rules compiled into one ``CASE`` expression.

A rule set is a small table ``(rule_rank, label, trigger_text, match_kind)``.
Labels are tried by ascending rank and the first label with a matching trigger
wins; a name no label matches is ``Other``. ``substring`` triggers match
anywhere in the lower-cased name, ``word_end`` triggers must be followed by the
end of the name or a non-word character, and ``whole_word`` triggers must also
be preceded by the start or a non-word character. Word characters are Unicode
letters, decimal digits and underscore.

The rules are configuration with a fixed, small size, so they are read once on
the driver (after a size check) and turned into one expression. It looks for
triggers as plain text, which is several times faster than one regular expression
of all of them; only names that hold a word trigger are matched against a pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "Other"
MAX_RULES = 10_000
WORD_CHAR = r"[\p{L}\p{Nd}_]"
NON_WORD = r"[^\p{L}\p{Nd}_]"
MATCH_KINDS = ("substring", "word_end", "whole_word")
_SPECIAL = set("\\.^$|?*+()[]{}")


@dataclass(frozen=True)
class Rule:
    rank: int
    label: str
    trigger: str
    kind: str


def trigger_pattern(trigger: str, kind: str) -> str:
    """Regular expression (Java and RE2 compatible) for one trigger."""
    body = "".join("\\" + ch if ch in _SPECIAL else ch for ch in trigger)
    if kind == "substring":
        return body
    if kind == "word_end":
        return "%s(%s|$)" % (body, NON_WORD)
    if kind == "whole_word":
        return "(^|%s)%s(%s|$)" % (NON_WORD, body, NON_WORD)
    raise ValueError("unknown match_kind %r; expected one of %s" % (kind, MATCH_KINDS))


def label_patterns(rules: list[Rule]) -> list[tuple[str, str]]:
    """``(label, pattern)`` pairs in priority order, one alternation per label."""
    by_label: dict[str, tuple[int, list[str]]] = {}
    for r in sorted(rules, key=lambda r: (r.rank, r.label, r.trigger, r.kind)):
        rank, pats = by_label.setdefault(r.label, (r.rank, []))
        p = trigger_pattern(r.trigger, r.kind)
        if p not in pats:
            pats.append(p)
    ordered = sorted(by_label.items(), key=lambda kv: (kv[1][0], kv[0]))
    return [(label, "(?:%s)" % "|".join(pats)) for label, (_, pats) in ordered]


def collect_rules(rules_df: DataFrame) -> list[Rule]:
    """Read a rules table on the driver; it must stay small."""
    small = rules_df.select("rule_rank", "label", "trigger_text", "match_kind").distinct()
    rows = small.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError("category rule table exceeds %d rules" % MAX_RULES)
    return [Rule(int(r.rule_rank), r.label, r.trigger_text, r.match_kind) for r in rows]


def _holds(name: Column, triggers: list[str]) -> Column:
    return F.exists(F.lit(triggers), lambda t: F.contains(name, t))


def _matches(name: Column, rules: list[Rule]) -> Column:
    """Whether any of ``rules`` matches the lower-cased ``name``."""
    plain = [r.trigger for r in rules if r.kind == "substring"]
    words = [r for r in rules if r.kind != "substring"]
    if not words:
        return _holds(name, plain)
    pattern = "|".join(trigger_pattern(r.trigger, r.kind) for r in words)
    word = _holds(name, [r.trigger for r in words]) & name.rlike(pattern)
    return _holds(name, plain) | word if plain else word


def category_expr(name: Column, rules: list[Rule]) -> Column:
    """The first matching label for a product name (null reads as ''), else ``Other``."""
    by_label = {label: [r for r in rules if r.label == label] for label, _ in label_patterns(rules)}
    if not by_label:
        return F.lit(OTHER)

    def first_label(lowered: Column) -> Column:
        expr = F
        for label, own in by_label.items():
            expr = expr.when(_matches(lowered, own), F.lit(label))
        return expr.otherwise(F.lit(OTHER))

    # As an element, the name is lower-cased once and not for each label.
    return F.transform(F.array(F.lower(F.coalesce(name, F.lit("")))), first_label)[0]
