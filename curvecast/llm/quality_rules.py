"""Score document quality with weak supervision: heuristic rules weighted by accuracies learned without labels.

Each rule is a labelling function that votes good, votes bad or abstains. Assuming independent errors,
expectation-maximisation estimates each rule's accuracy from the agreement between rules (Dawid and Skene, 1979;
Ratner et al., "Data Programming", 2016). Documents are filtered on their posterior probability of being good, so a
single spurious negative vote does not remove one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.frames import text_or_empty
from curvecast.llm.text_statistics import compute_text_statistics
from curvecast.session import checkpoint

MAX_RULES = 13
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Rule:
    """A rule over text statistics that votes bad if the SQL predicate ``bad`` holds, else good if ``good`` does."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), -1)
            .when(F.expr(self.good), 1)
            .otherwise(0)
            .cast("tinyint")
        )


# Well-formed words only indicate quality if the text is not just repeating a few of them.
_HAS_DIVERSE_VOCABULARY = "n_distinct_words >= sqrt(n_words)"

RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.4 * n_letters"),
    Rule("word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
    Rule("vocabulary", bad=f"NOT {_HAS_DIVERSE_VOCABULARY}"),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good=f"n_letters > 0.9 * word_chars AND {_HAS_DIVERSE_VOCABULARY}",
    ),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good=f"n_plain_words > 0.85 * n_words AND {_HAS_DIVERSE_VOCABULARY}",
    ),
    Rule(
        "sentences",
        bad="n_words > 100 * (n_sentences + 1)",
        good=f"n_words < 40 * n_sentences AND n_closed_lines > 0.5 * n_lines AND {_HAS_DIVERSE_VOCABULARY}",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and the accuracy of each rule."""

    prior: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given an array of votes (1 good, -1 bad, 0 abstain)."""
        log_likelihood_ratio = sum(
            votes[i] * _log_odds(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + F.exp(-(log_likelihood_ratio + F.lit(_log_odds(self.prior)))))


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model with EM, where ``counts[i]`` documents have the vote pattern ``patterns[i]``.

    Each accuracy is smoothed with a few mostly correct pseudo-votes. This prior breaks the symmetry between the two
    classes and sets the accuracy of a rule that always abstains. A rule that appears worse than chance is ignored,
    not inverted.
    """
    prior = 0.5
    accuracies = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        prob_good = 1 / (
            1
            + np.exp(
                -patterns @ np.log(accuracies / (1 - accuracies)) - _log_odds(prior)
            )
        )
        expected_correct = (counts * prob_good) @ (patterns > 0) + (
            counts * (1 - prob_good)
        ) @ (patterns < 0)
        prev_params = np.append(accuracies, prior)
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (patterns != 0) + _PRIOR_VOTES
        )
        accuracies = np.maximum(accuracies, 0.5)
        prior = float((counts @ prob_good + 1) / (counts.sum() + 2))
        if np.abs(np.append(accuracies, prior) - prev_params).max() < 1e-10:
            break
    return LabelModel(prior, tuple(accuracies.tolist()))


def fit_label_model(votes_df: DataFrame, num_rules: int) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows, aggregated into at most ``3 ** num_rules`` pattern counts."""
    pattern_counts = votes_df.groupBy("votes").count().toArrow()
    patterns = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_rules)
    )
    order = np.lexsort(patterns.T)
    return estimate_accuracies(
        patterns[order], pattern_counts["count"].to_numpy()[order]
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    base_failed: str = BASE_FAILED,
) -> DataFrame:
    """Return each row's ``doc_id`` and text statistics with the result of applying ``rules``.

    ``posterior`` is the probability that the document is good, and ``objections`` lists the rules that voted bad.
    ``kept`` is true if the posterior is at least ``min_probability`` and the SQL predicate ``base_failed`` is false.

    Each row is evaluated on its full text, regardless of its id. Rows are not deduplicated, so duplicates also count
    towards the fit. A null or empty text has all-zero statistics and fails the default base check. Empty input yields
    empty output. Extra columns are ignored, regardless of their names.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    stats_df = checkpoint(
        docs.select(
            "doc_id", compute_text_statistics(text_or_empty()).alias("counts")
        ).select("doc_id", "counts.*")
    )
    votes_df = stats_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    posterior = fit_label_model(votes_df, len(rules)).posterior(F.col("votes"))
    failed_rules = F.array(
        *(F.when(F.col("votes")[i] < 0, rule.name) for i, rule in enumerate(rules))
    )
    return votes_df.select(
        *stats_df.columns,
        F.expr(base_failed).alias("base_failed"),
        (~F.expr(base_failed) & (posterior >= min_probability)).alias("kept"),
        posterior.alias("posterior"),
        F.array_join(failed_rules, ",").alias("objections"),
    )
