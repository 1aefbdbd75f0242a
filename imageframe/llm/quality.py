"""Document quality by weak supervision, in DataFrame expressions only.

Simple rules look at counts of each text and vote *good*, *bad* or abstain. No rule decides alone:
expectation-maximisation over the counts of vote patterns estimates how often each rule votes which way on
good and on bad documents, and a document's posterior probability of being good follows from its votes. A
rule that often blames documents which the others approve of loses its say. Vote patterns number at most ``3 ** len(RULES)`` whatever the corpus size, and only their counts reach the
driver.

Defined results: a null text counts as empty and has no words. An empty table gives a model of the
assumptions alone. Signal columns replace input columns of the same name.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.session import scratch_path

#: Rule name: (condition for a bad vote, condition for a good vote); the rule abstains otherwise.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    "repeats": ("n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "repeated_lines": ("n_dup_lines >= 3 AND n_dup_lines > 0.3 * n_lines", None),
    "word_length": ("word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
                    "word_chars BETWEEN 3 * n_words AND 9 * n_words"),
    "capitals": ("n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"),
    "exclamations": ("n_exclamations > 0.1 * n_words", "n_exclamations < 0.02 * n_words"),
    "sentences": ("n_stops < 0.004 * n_words", "n_stops BETWEEN 0.01 * n_words AND 0.5 * n_words"),
}
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_capitals", "n_exclamations", "n_stops"]
ROUNDS = 100
VOTES = (-1, 0, 1)
#: What is assumed of a rule before its votes are counted: the share of good and of bad documents that it
#: votes against. The first counts as much as a tenth of all rows, or a few votes could not tell junk from
#: a rule's mistakes; the second as much as one row.
BLAMES_GOOD, BLAMES_BAD = 0.01, 0.3
TRUST = 0.1

_BLANKS = " \t\n\u000b\f\r"
_SPLIT = r"[\x20\x09-\x0D]+"


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts named in ``SIGNALS``.

    Words are runs without white space. ``n_repeat_words`` counts the words inside three-word windows
    that occur at least twice in the text; ``n_dup_lines`` the lines with a word that equal an earlier
    line.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in SIGNALS]).alias("own")
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(own, body.alias("body"), F.btrim(body, F.lit(_BLANKS)).alias("trimmed")).select(
        "own", "body",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", _SPLIT)).alias("words"),
        F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "").alias("lines"),
    )
    hashed = split.select(
        "own", "body", "words", "lines",
        F.expr("""transform(slice(words, 1, greatest(size(words) - 2, 0)),
                            (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))""").alias("windows"))
    repeated = hashed.select(
        "own", "body", "words", "lines",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
               F.sort_array(F.expr("transform(windows, (h, i) -> struct(h, i))"))).alias("sorted"))
    starts = repeated.select(
        "own", "body", "words", "lines",
        F.expr("""sort_array(transform(
            filter(sorted, (s, i) -> s.h <=> get(sorted, i - 1).h OR s.h <=> get(sorted, i + 1).h),
            s -> s.i))""").alias("starts"))
    covered = F.expr("""coalesce(aggregate(starts, struct(-3 AS last, 0L AS n),
                                 (a, p) -> struct(p AS last, a.n + least(3, p - a.last) AS n), a -> a.n), 0L)""")
    count = lambda pattern: F.regexp_count("body", F.lit(pattern)).cast("long")
    return starts.select(
        "own.*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        count(r"\p{Lu}").alias("n_capitals"),
        count("!").alias("n_exclamations"),
        count(r"[.?]").alias("n_stops"),
    )


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated windows."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def _vote(rule: str) -> Column:
    """-1 for bad, 1 for good, 0 for no vote."""
    bad, good = RULES[rule]
    vote = F.when(F.expr(bad), -1)
    return (vote.when(F.expr(good), 1) if good else vote).otherwise(0)


@dataclass
class QualityModel:
    """The share of bad documents, and each rule's vote probabilities on good and on bad ones."""

    bad_share: float
    good: dict[str, dict[int, float]]
    bad: dict[str, dict[int, float]]

    def log_odds(self, rule: str, vote: int) -> float:
        """How much a vote speaks for a bad document."""
        return math.log(self.bad[rule][vote] / self.good[rule][vote])

    def prior(self) -> float:
        return math.log(self.bad_share / (1 - self.bad_share))

    def badness(self, votes: dict[str, int]) -> float:
        return 1 / (1 + math.exp(-self.prior() - sum(self.log_odds(r, v) for r, v in votes.items())))

    def probability(self) -> Column:
        """Posterior probability that the document with these signals is good."""
        odds = F.lit(self.prior())
        for rule in self.good:
            vote = _vote(rule)
            odds = odds + F.when(vote == -1, self.log_odds(rule, -1)).when(vote == 1, self.log_odds(rule, 1)).otherwise(self.log_odds(rule, 0))
        return 1 / (1 + F.exp(odds))


def _estimate(patterns: list[tuple[dict[str, int], int]], badness: list[float], rules: list[str]) -> QualityModel:
    """Shares and vote probabilities, given how likely each vote pattern is to be a bad document's."""
    total = sum(n for _, n in patterns)
    weights = [n * b for b, (_, n) in zip(badness, patterns)], [n * (1 - b) for b, (_, n) in zip(badness, patterns)]
    model = QualityModel((sum(weights[0]) + 1) / (total + 2), {}, {})
    for rule in rules:
        others = [1 + sum(n for p, n in patterns if p[rule] == v) for v in (0, 1)]
        for votes, own, blames, trust in ((model.bad, weights[0], BLAMES_BAD, 1), (model.good, weights[1], BLAMES_GOOD, 1 + TRUST * total)):
            assumed = {-1: blames, 0: (1 - blames) * others[0] / sum(others), 1: (1 - blames) * others[1] / sum(others)}
            votes[rule] = {v: (trust * assumed[v] + sum(w for w, (p, _) in zip(own, patterns) if p[rule] == v)) / (trust + sum(own)) for v in VOTES}
    return model


def weigh(patterns: list[tuple[dict[str, int], int]], rules: list[str]) -> QualityModel:
    """The model that explains the counts of vote patterns. At the start each pattern with a bad vote is thought bad."""
    badness = [0.9 if -1 in votes.values() else 0.0 for votes, _ in patterns]
    for _ in range(ROUNDS):
        model = _estimate(patterns, badness, rules)
        badness = [model.badness(votes) for votes, _ in patterns]
    return model


def fit(signals: DataFrame) -> QualityModel:
    """Estimate the rules' accuracies from every row of ``signals`` that passes the base checks; no labels are needed.

    ``signals`` should be a stored table: filters on columns not yet worked out repeat their expressions.
    """
    rows = signals.filter(~base_failed()).groupBy(*[_vote(r).alias(r) for r in RULES]).count().collect()
    return weigh([({r: row[r] for r in RULES}, row["count"]) for row in rows], list(RULES))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the base checks and are good with at least ``threshold``.

    The rows are stored once with their signals in the shared checkpoint folder, for the fit and the filter.
    """
    # The input row travels in one struct, so a column named like a signal comes back unchanged.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("judged_text"))
    path = scratch_path(docs.sparkSession, "judged")
    with_signals(rows, "judged_text").drop("judged_text").write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)
    return judged.filter(~base_failed() & (fit(judged).probability() >= threshold)).select("row.*")
