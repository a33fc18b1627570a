"""Decision lists learned by sequential covering with reduced-error pruning, based on Cohen's RIPPER (1995)."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(
        self, statistics: Statistics | Mapping[str, Column]
    ) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A rule that assigns a label to rows matching all of its conditions."""

    conditions: tuple[Condition, ...]
    label: str

    def __str__(self) -> str:
        return f"{self.label}: {' AND '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules in which the first match determines the label."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none match."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_all_conditions(rule.conditions, statistics), str(rule)
            )
        return case_expr


def learn_decision_list(
    statistics: Statistics,
    labels: Sequence[str | None],
    min_support: int = 3,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules for each label, least frequent first. Examples labelled None are negatives for every rule.

    Each rule is grown on two thirds of the uncovered examples and pruned on the rest. It is accepted if its precision
    exceeds 50% on both sets and it has at least ``min_support`` true positives in total. The examples it covers are
    then excluded from further training. Examples should be in random order.
    """
    labels = np.array(labels, object)
    uncovered, rules = np.ones(len(labels), bool), []
    for label, _ in sorted(
        Counter(filter(None, labels)).items(), key=lambda label_count: label_count[::-1]
    ):
        positives = labels == label
        # Ignore examples with other labels, since another rule is expected to cover them anyway.
        relevant = positives | np.equal(labels, None)
        while True:
            grow_mask, prune_mask = _split(uncovered & relevant, positives)
            conditions = _prune_rule(
                _grow_rule(statistics, positives, grow_mask, max_conditions),
                statistics,
                positives,
                prune_mask,
            )
            if not conditions:
                break
            covered = _matches_all_conditions(conditions, statistics) & uncovered
            has_positive_margin = all(
                _margin(covered & mask, positives) > 0
                for mask in (grow_mask, prune_mask)
            )
            if not has_positive_margin or (covered & positives).sum() < min_support:
                break
            rules.append(Rule(conditions, label))
            uncovered &= ~covered
    return DecisionList(tuple(rules))


def _matches_all_conditions(
    conditions: Sequence[Condition], statistics: Statistics | Mapping[str, Column]
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(statistics) for condition in conditions))


def _margin(covered: np.ndarray, positives: np.ndarray) -> int:
    return int((covered & positives).sum() - (covered & ~positives).sum())


def _split(
    example_mask: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return stratified grow and prune masks, holding out every third example of each class for pruning."""
    prune_mask = np.zeros(len(example_mask), bool)
    for class_mask in (positives, ~positives):
        prune_mask[np.flatnonzero(example_mask & class_mask)[2::3]] = True
    return example_mask & ~prune_mask, prune_mask


def _grow_rule(
    statistics: Statistics, positives: np.ndarray, covered: np.ndarray, limit: int
) -> tuple[Condition, ...]:
    """Greedily add up to ``limit`` highest-gain conditions until the rule covers only positive examples."""
    conditions = []
    while (
        len(conditions) < limit
        and (covered & positives).any()
        and (covered & ~positives).any()
    ):
        candidates = [
            _find_best_condition(name, above, values[covered], positives[covered])
            for name, values in statistics.items()
            for above in (True, False)
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(statistics)
    return tuple(conditions)


def _find_best_condition(
    name: str, above: bool, values: np.ndarray, positives: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return ``((gain, gap), condition)`` for the highest FOIL gain. The gap around the threshold is a tiebreaker."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return (0.0, 0.0), None
    n_positive = np.cumsum(np.bincount(value_indices, positives))[:-1]
    n_covered = np.cumsum(np.bincount(value_indices))[:-1]
    if above:
        n_positive = positives.sum() - n_positive
        n_covered = len(values) - n_covered
    gains = n_positive * (
        np.log2(np.maximum(n_positive, 1) / n_covered) - np.log2(positives.mean())
    )
    best_idx = gains.argmax()
    low, high = unique_values[best_idx : best_idx + 2].tolist()
    return (gains[best_idx], (high - low) / values.std()), Condition(
        name, above, _round_number_between(low, high)
    )


def _round_number_between(low: float, high: float) -> float:
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    statistics: Statistics,
    positives: np.ndarray,
    prune_mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``conditions`` that minimises errors on the pruning set."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _margin(
            _matches_all_conditions(prefix, statistics) & prune_mask, positives
        ),
        default=(),
    )
