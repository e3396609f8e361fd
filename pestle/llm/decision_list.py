"""Learning an ordered list of threshold rules by sequential covering (IREP; Fürnkranz and Widmer, 1994).

A rule is grown on two thirds of the examples, by adding the condition with the greatest FOIL gain
until it covers only targets. It is then cut back to the beginning that does best on the other third.
The examples that it covers are set aside, and the next rule is learned from the rest.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", np.ndarray, Column)
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A feature above a threshold, or at most at it."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate it on arrays of examples, or express it on columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Conditions that must all hold."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate it on arrays of examples, or express it on columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """The list as one CASE expression, giving the text of the first rule that holds or else null."""
    nothing = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda earlier, rule: earlier.when(rule.holds(features), str(rule)),
        rules,
        nothing,
    )


def learn_rules(
    features: Examples,
    is_target: np.ndarray,
    *,
    min_support: int = 3,
    min_precision: float = 0.8,
    max_conditions: int = 4,
    seed: int = 0,
) -> list[Rule]:
    """Rules that pick out the targets, in the order in which they apply.

    Learning ends with the first rule that covers fewer than ``min_support`` of the remaining targets
    or is right less often than ``min_precision``. Without both kinds of example there are no rules.
    """
    random = np.random.default_rng(seed)
    remaining = np.ones(len(is_target), bool)
    rules = []
    while (remaining & is_target).sum() >= max(min_support, 1):
        for_pruning = np.zeros_like(remaining)
        for kind in (is_target, ~is_target):
            for_pruning[random.permutation(np.flatnonzero(remaining & kind))[2::3]] = (
                True
            )
        conditions = _grow_rule(
            features, is_target, remaining & ~for_pruning, max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, features, is_target, for_pruning)
        covered = remaining & rule.holds(features)
        if (
            is_target[covered].sum() < min_support
            or is_target[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    features: Examples, is_target: np.ndarray, covered: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and not is_target[covered].all():
        splits = [
            _find_best_split(name, above, values[covered], is_target[covered])
            for name, values in features.items()
            for above in (True, False)
            if np.ptp(values[covered]) > 0
        ]
        gain, _, best = max(splits, key=lambda split: split[:2], default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(best)
        covered = covered & best.holds(features)
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition]:
    """The greatest gain, the relative width of the gap that its threshold lies in, and the condition."""
    levels, level = np.unique(values, return_inverse=True)
    kept = np.bincount(level).cumsum()[:-1]
    targets = np.bincount(level, is_target).cumsum()[:-1]
    if above:
        kept = len(values) - kept
        targets = is_target.sum() - targets
    gains = targets * (
        np.log2(np.maximum(targets, 1) / kept) - np.log2(is_target.mean())
    )
    low, high = levels[gains.argmax() :][:2]
    return (
        float(gains.max()),
        (high - low) / (abs(high) + abs(low)),
        Condition(name, above, float(low + high) / 2),
    )


def _prune_rule(
    conditions: Sequence[Condition],
    features: Examples,
    is_target: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """The shortest beginning of the conditions that has the best smoothed precision on the held-out examples."""

    def worth(rule: Rule) -> float:
        hits = is_target[held_out & rule.holds(features)]
        return (hits.sum() + 1) / (len(hits) + 2)

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=worth,
    )
