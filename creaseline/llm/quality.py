"""Interpretable quality classifier based on a sparse rule ensemble (Friedman and Popescu's RuleFit, 2008).

Shallow trees are trained on text statistics, and each decision path becomes a candidate rule. Lasso logistic
regression selects a few of the rules, which are compiled into a single column expression. Scoring is then a
projection that needs no Python UDF or shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.text import quoted
from creaseline.llm.expressions import split_words
from creaseline.llm.forests import Rule, fit_forest, iter_decision_paths

# Each count is the length of the text after removing all matches of the pattern.
_CHARACTER_COUNTS = {
    "visible": r"\s+",
    "capitals": r"\P{Lu}+",
    "digits": r"\P{N}+",
    "stops": r"[^.!?]+",
    "symbols": r"""[\p{L}\s.,\p{M}\p{N};:!?'"()-]+""",
}
STATISTICS = {
    "n_words": "words",
    "word_length": "visible / greatest(words, 1)",
    "distinct_word_share": "distinct_words / greatest(words, 1)",
    "vocabulary_growth": "ln(1 + distinct_words) / ln(2 + words)",
    "capital_share": "capitals / greatest(visible, 1)",
    "digit_share": "digits / greatest(visible, 1)",
    "symbol_share": "symbols / greatest(visible, 1)",
    "stops_per_word": "stops / greatest(words, 1)",
    "words_per_line": "words / lines",
    "distinct_line_share": "distinct_lines / lines",
}

_MAX_ITERATIONS = 200_000
_TOLERANCE = 0.001


@dataclass(frozen=True)
class RuleEnsemble:
    """Models quality log-odds as ``intercept`` plus the weight of each matching rule (SQL over ``STATISTICS``)."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        terms = [
            f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` between 0 and 1 for every row, based only on its full ``text``.

        Null text is treated as empty, and identical texts get identical scores. Duplicate rows are preserved, and
        extra columns are ignored.
        """
        return _with_statistics(documents, F.col("doc_id")).select(
            F.col("kept").alias("doc_id"), self.probability().alias("score")
        )

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all input columns regardless of their names."""
        features = _with_statistics(
            documents, F.struct(*map(quoted, documents.columns))
        )
        return features.filter(self.probability() >= threshold).select("kept.*")


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 24,
    depth: int = 4,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train a rule ensemble to predict the binary ``quality`` column of ``labels`` from document text.

    At most ``max_examples`` labelled documents are sampled by id hash. Labels that are not 0 or 1, or have no
    matching document, are skipped. If a document has multiple labels, the maximum is used. With a single class or
    no examples, the model has no rules and predicts the smoothed positive rate for every text.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("double").alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = _with_statistics(texts, F.struct("doc_id", "label")).select(
        "kept.*", *STATISTICS
    )
    sample = (
        examples.distinct().orderBy(*examples.columns).limit(max_examples).toArrow()
    )
    y, *columns = (sample[name].to_numpy() for name in ("label", *STATISTICS))
    features = np.column_stack(columns)
    num_positive = int(y.sum())

    forest = (
        fit_forest(documents.sparkSession, features, y, trees, depth)
        if 0 < num_positive < len(y)
        else []
    )
    rules = sorted(
        {_simplify_rule(path) for tree in forest for path in iter_decision_paths(tree)},
        key=lambda rule: (len(rule), rule),
    )
    if not rules:
        return RuleEnsemble(
            math.log((num_positive + 1) / (len(y) - num_positive + 1)), {}
        )
    # Deduplicate rules that match the same examples, keeping the shortest, so the weight is not split between them.
    rules = list(
        {
            _evaluate_rule(rule, features).tobytes(): rule for rule in reversed(rules)
        }.values()
    )
    intercept, weights = fit_lasso_logistic(
        np.column_stack([_evaluate_rule(rule, features) for rule in rules]), y, penalty
    )
    return RuleEnsemble(
        intercept,
        {
            _rule_to_sql(rule): weight
            for rule, weight in zip(rules, weights, strict=True)
            if weight
        },
    )


def _with_statistics(documents: DataFrame, passthrough: Column) -> DataFrame:
    """Compute the ``STATISTICS`` of each row's text, and include ``passthrough`` as the ``kept`` column."""
    text = F.col("text")
    parsed = documents.select(
        passthrough.alias("kept"), F.coalesce(text, F.lit("")).alias("text")
    ).select(
        "kept",
        split_words(text).alias("words"),
        F.split(text, "\n").alias("lines"),
        *(
            F.length(F.regexp_replace(text, pattern, "")).alias(name)
            for name, pattern in _CHARACTER_COUNTS.items()
        ),
    )
    size_exprs = [f"size({column}) AS {column}" for column in ("words", "lines")]
    distinct_exprs = [
        f"size(array_distinct({column})) AS distinct_{column}"
        for column in ("words", "lines")
    ]
    statistics_sql = ", ".join(
        f"double({expr}) AS {name}" for name, expr in STATISTICS.items()
    )
    # The generator blocks predicate pushdown, which would otherwise recompute a statistic for each rule.
    counts = parsed.selectExpr("kept", *size_exprs, *distinct_exprs, *_CHARACTER_COUNTS)
    return counts.selectExpr("kept", f"inline_outer(array(struct({statistics_sql})))")


def _simplify_rule(path: Rule) -> Rule:
    """Reduce a decision path to the tightest lower and upper bound on each feature."""
    bounds: dict[tuple[int, bool], float] = {}
    for feature, is_upper, threshold in path:
        bounds[feature, is_upper] = (min if is_upper else max)(
            threshold, bounds.get((feature, is_upper), threshold)
        )
    return tuple((*key, bound) for key, bound in sorted(bounds.items()))


def _evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [
            (features[:, feature] <= bound) == is_upper
            for feature, is_upper, bound in rule
        ]
    )


def _rule_to_sql(rule: Rule) -> str:
    names = list(STATISTICS)
    return " AND ".join(
        f"{names[feature]} {'<=' if is_upper else '>'} {bound!r}D"
        for feature, is_upper, bound in rule
    )


def fit_lasso_logistic(
    rule_matrix: np.ndarray, y: np.ndarray, penalty: float
) -> tuple[float, list[float]]:
    """Return the intercept and weights that minimise mean log loss plus ``penalty`` times the weights' L1 norm.

    Uses accelerated proximal gradient descent with restarts, on deduplicated rows with centred columns.
    """
    packed = np.packbits(np.column_stack([y > 0, rule_matrix]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    means = rule_matrix.mean(axis=0)
    sample_weights = counts / len(y)
    design = np.column_stack(
        [np.ones(len(unique_indices)), rule_matrix[unique_indices] - means]
    )
    y = y[unique_indices]
    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)

    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        updated = (
            lookahead
            - step_size
            * (sample_weights * ((1 + np.tanh(design @ lookahead / 2)) / 2 - y))
            @ design
        )
        updated -= np.clip(updated, -shrinkage, shrinkage)
        if np.abs(updated - lookahead).max() <= step_size * penalty * _TOLERANCE:
            return float(updated[0] - means @ updated[1:]), updated[1:].tolist()
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
    raise ArithmeticError(
        f"the rule weights did not settle in {_MAX_ITERATIONS} iterations"
    )
