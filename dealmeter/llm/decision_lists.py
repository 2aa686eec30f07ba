"""Learn a decision list of threshold rules by sequential covering.

This is incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). A rule is grown
on two thirds of the examples, pruned on the other third, and kept if its true positives outweigh
its false-positive cost. Covered examples are removed, and the next rule is learned from the rest.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RULES = 16
MAX_CONDITIONS = 4
MIN_COVERAGE = 2
# One false positive costs as much as this many false negatives.
FALSE_POSITIVE_COST = 20


class Example(NamedTuple):
    """A training example: one row's feature values and whether the rules should match it."""

    values: Mapping[str, float]
    is_target: bool


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on a number or a Column."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def learn_rules(examples: Sequence[Example]) -> list[Rule]:
    """Learn rules for the positive class, in evaluation order. ``examples`` must be shuffled."""
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        by_class = sorted(examples, key=lambda example: not example.is_target)
        grow_set = [example for i, example in enumerate(by_class) if i % 3 != 2]
        rule = _prune_rule(_grow_rule(grow_set), by_class[2::3])
        true_pos, false_pos = _count_matches(rule, examples)
        if (
            not rule
            or true_pos < MIN_COVERAGE
            or true_pos <= FALSE_POSITIVE_COST * false_pos
        ):
            break
        rules.append(rule)
        examples = [example for example in examples if not _matches(rule, example)]
    return rules


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    cases = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        predicate = reduce(
            operator.and_, (cond.holds(F.col(cond.statistic)) for cond in rule)
        )
        cases = cases.when(predicate, " and ".join(map(str, rule)))
    return cases


def _matches(rule: Rule, example: Example) -> bool:
    return all(cond.holds(example.values[cond.statistic]) for cond in rule)


def _count_matches(rule: Rule, examples: Sequence[Example]) -> tuple[int, int]:
    """Count the rule's true positives and false positives."""
    matched_labels = [
        example.is_target for example in examples if _matches(rule, example)
    ]
    return sum(matched_labels), len(matched_labels) - sum(matched_labels)


def _grow_rule(examples: Sequence[Example]) -> Rule:
    """Greedily add the condition with the highest information gain until only positives match."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and all(_count_matches((), examples)):
        gain, _, condition = max(_candidate_splits(examples), default=(0.0, 0.0, None))
        if gain <= 0:
            break
        rule += (condition,)
        examples = [example for example in examples if _matches((condition,), example)]
    return rule


def _candidate_splits(
    examples: Sequence[Example],
) -> Iterator[tuple[float, float, Condition]]:
    """Yield the FOIL gain, margin and condition of each split midway between adjacent values."""
    n_total = len(examples)
    n_pos = sum(example.is_target for example in examples)
    for feature in examples[0].values:
        ranked = sorted(
            (example.values[feature], example.is_target) for example in examples
        )
        n_pos_below = 0
        for n_below, ((value, is_target), (next_value, _)) in enumerate(
            pairwise(ranked), 1
        ):
            n_pos_below += is_target
            if value == next_value:
                continue
            above = n_pos_below * n_total < n_pos * n_below
            true_pos, n_matched = (
                (n_pos - n_pos_below, n_total - n_below)
                if above
                else (n_pos_below, n_below)
            )
            gain = true_pos * math.log2(
                _weighted_precision(true_pos, n_matched)
                / _weighted_precision(n_pos, n_total)
            )
            margin = (next_value - value) / (ranked[-1][0] - ranked[0][0])
            yield gain, margin, Condition(feature, above, (value + next_value) / 2)


def _weighted_precision(true_pos: int, n_matched: int) -> float:
    return true_pos / (true_pos + FALSE_POSITIVE_COST * (n_matched - true_pos))


def _prune_rule(rule: Rule, examples: Sequence[Example]) -> Rule:
    """Return the rule's highest-scoring prefix on the examples, preferring the shortest on ties."""

    def score_prefix(prefix: Rule) -> int:
        true_pos, false_pos = _count_matches(prefix, examples)
        return true_pos - FALSE_POSITIVE_COST * false_pos

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
