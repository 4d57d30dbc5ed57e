"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the
remaining third. The examples it covers are removed before the next rule is grown (Cohen, "Fast
Effective Rule Induction", 1995).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARISONS = {"<": operator.lt, ">": operator.gt}
_CONFIDENCE_Z = 1.96
_MAX_FAILURES = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test (``<`` or ``>``) on the feature named by ``measure``."""

    measure: str
    comparison: str
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on either NumPy arrays or Spark columns."""
        return _COMPARISONS[self.comparison](features[self.measure], self.threshold)

    def __str__(self) -> str:
        return f"{self.measure} {self.comparison} {self.threshold:.15g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, covering the rows that satisfy all of them."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression for the index of the first rule that covers a row, or null."""
    case_expr = F.when(F.lit(False), -1)
    for index, rule in enumerate(rules):
        case_expr = case_expr.when(rule.covers(features), index)
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    targets: np.ndarray,
    *,
    min_precision: float = 0.5,
    max_conditions: int = 4,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules that cover the positive examples in ``targets``.

    A rule is accepted if its precision exceeds ``min_precision`` on the pruning set and, with 95%
    confidence, on all remaining examples. This avoids fitting rules to label noise.
    """
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while targets.any() and failures < _MAX_FAILURES:
        prune_mask = np.zeros(len(targets), bool)
        for class_mask in (targets, ~targets):
            prune_mask[rng.permutation(np.flatnonzero(class_mask))[2::3]] = True
        conditions = _grow_rule(
            _rows(features, ~prune_mask), targets[~prune_mask], max_conditions
        )
        rule = _prune(conditions, _rows(features, prune_mask), targets[prune_mask])
        covered = rule.covers(features) if rule else np.zeros(len(targets), bool)
        validation_targets = targets[covered & prune_mask]
        is_precise = validation_targets.sum() > min_precision * len(validation_targets)
        if is_precise and _wilson_lower_bound(targets[covered]) > min_precision:
            rules.append(rule)
            features = _rows(features, ~covered)
            targets = targets[~covered]
            failures = 0
        else:
            failures += 1
    return rules


def _rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(
    features: Mapping[str, np.ndarray], targets: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    conditions = []
    while len(conditions) < max_conditions and targets.any() and not targets.all():
        splits = (
            split
            for item in features.items()
            for split in _find_best_splits(*item, targets)
        )
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, targets = _rows(features, covered), targets[covered]
    return conditions


def _find_best_splits(
    feature_name: str, values: np.ndarray, targets: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return ``(FOIL gain, normalized margin, condition)`` for the best split in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    cum_counts = np.cumsum(
        [np.bincount(inverse, targets), np.bincount(inverse)], axis=1
    )
    splits = []
    for comparison, (positives, totals) in (
        ("<", cum_counts[:, :-1]),
        (">", cum_counts[:, -1:] - cum_counts[:, :-1]),
    ):
        gains = positives * np.log2(np.maximum(positives, 1) / totals / targets.mean())
        low, high = unique_values[gains.argmax() :][:2]
        condition = Condition(feature_name, comparison, _rounded_midpoint(low, high))
        splits.append((gains.max(), (high - low) / values.std(), condition))
    return splits


def _rounded_midpoint(low: float, high: float) -> float:
    """Return the midpoint of ``low`` and ``high``, rounded to a precision that suits the gap."""
    return round(float(low + high) / 2, -math.floor(math.log10((high - low) / 2)))


def _prune(
    conditions: list[Condition], features: Mapping[str, np.ndarray], targets: np.ndarray
) -> Rule | None:
    """Return the prefix of a rule that scores best on the pruning set, preferring the shortest."""

    def score_rule(rule: Rule) -> int:
        covered_targets = targets[rule.covers(features)]
        return 2 * covered_targets.sum() - len(covered_targets)

    prefixes = (Rule(tuple(conditions[:end])) for end in range(1, len(conditions) + 1))
    return max(prefixes, key=score_rule, default=None)


def _wilson_lower_bound(covered_targets: np.ndarray) -> float:
    """Return the lower bound of the Wilson score interval for a rule's precision."""
    positives = covered_targets.sum()
    total = len(covered_targets)
    z = _CONFIDENCE_Z
    margin = z * math.sqrt(positives * (total - positives) / total + z * z / 4)
    return (positives + z * z / 2 - margin) / (total + z * z)
