"""Decision lists of threshold rules, learned by sequential covering and applied as a single Spark expression.

Each rule is grown using FOIL information gain on two thirds of the examples not covered by an earlier rule, and then
pruned on the remaining third. See Cohen, "Fast Effective Rule Induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``column > threshold`` if ``above``, otherwise ``column <= threshold``."""

    column: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the predicate on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the SQL text of the first rule that matches each row, or null if none does."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        predicate = reduce(
            and_, (condition.holds(col(condition.column)) for condition in rule)
        )
        case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    max_conditions: int = 4,
    max_rules: int = 30,
) -> list[Rule]:
    """Learn rules that match the examples whose ``labels`` are true. The examples must be in random order.

    Training stops when the best remaining rule falls below ``min_precision``. Precision is smoothed with one extra
    false positive, so a rule must cover several examples to be accepted.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    prune_mask = np.arange(len(labels)) % 3 == 2
    while len(rules) < max_rules and (
        grown := _grow_rule(examples, labels, uncovered & ~prune_mask, max_conditions)
    ):
        rule = _prune_rule(
            grown, examples, np.where(labels, 1, -1) * uncovered, prune_mask
        )
        covered = _coverage_mask(rule, examples) & uncovered
        if (covered & labels).sum() < min_precision * (covered.sum() + 1):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _coverage_mask(rule: Rule, examples: Examples) -> np.ndarray:
    return reduce(
        and_, (condition.holds(examples[condition.column]) for condition in rule)
    )


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray, max_conditions: int
) -> Rule:
    rule: Rule = ()
    while (
        len(rule) < max_conditions
        and labels[covered].any()
        and not labels[covered].all()
    ):
        splits = (
            _find_best_split(column, above, values[covered], labels[covered])
            for column, values in examples.items()
            for above in (True, False)
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule += (condition,)
        covered = covered & _coverage_mask(rule, examples)
    return rule


def _find_best_split(
    column: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the gain, normalized margin (a tie-breaker) and condition of the best split for a column and direction."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(
        (values[:-1] != values[1:]) & (true_positives[:-1] > 0)
    )
    if not len(split_indices):
        return 0.0, 0.0, None
    gains = true_positives[split_indices] * np.log2(
        true_positives[split_indices] / (split_indices + 1) / labels.mean()
    )
    low, high = sorted(values[split_indices[gains.argmax()] :][:2])
    return (
        gains.max(),
        (high - low) / values.std(),
        Condition(column, above, _round_number_between(low, high)),
    )


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of ``[low, high]``."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        number for number in rounded if abs(number - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    rule: Rule, examples: Examples, weights: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Return the rule prefix that scores best on the pruning set. Break ties by overall score, then shortest prefix."""

    def score_prefix(conditions: Rule) -> tuple[int, int]:
        covered = _coverage_mask(conditions, examples)
        return weights[covered & prune_mask].sum(), weights[covered].sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
