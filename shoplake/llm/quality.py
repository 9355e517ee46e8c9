"""Judge document quality by rules that vote, weighted by estimated accuracy.

Each rule votes for a document, against it, or abstains.  No rule is trusted:
expectation-maximisation over the votes of the whole corpus estimates how often
each rule votes each way on good and on bad documents, without any labels.  A
document is kept if it is then more likely good than bad.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

#: Per rule and vote, its probability on good and on bad documents.
VoteTable = dict[str, dict[int, tuple[float, float]]]

SPACES = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text: runs without space, tab or line breaks."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def words_in_repeats(words: Column, hashes: Column) -> Column:
    """Words that lie in a window of three which occurs twice or more.

    ``hashes`` holds (h, i) of every window, sorted."""
    twice = F.filter(
        hashes,
        lambda x, j: F.coalesce(x["h"] == F.get(hashes, j - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get(hashes, j + 1)["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    # A window adds the words that the one before it does not cover.
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("at"), (s["n"] + F.least(F.lit(3), i - s["at"])).alias("n")),
        lambda s: s["n"],
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(covered)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per row that the rules judge; NULL texts count as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0))),
            lambda i: F.struct(
                F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
                i.alias("i"),
            ),
        )
    )
    removed = lambda pattern: F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))
    return (
        docs.select(F.col(id_col), text.alias("_text"))
        .withColumns({"_words": word_array(F.col("_text")), "_lines": lines})
        .withColumn("_windows", windows)
        .select(
            id_col,
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.regexp_replace("_text", SPACES, "")).cast("long").alias("word_chars"),
            removed(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            words_in_repeats(F.col("_words"), F.col("_windows")).cast("long").alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            removed(r"\p{Lu}+").cast("long").alias("n_capitals"),
            removed("!+").cast("long").alias("n_exclamations"),
        )
    )


@dataclass(frozen=True)
class Rule:
    """Votes against a document from ``bad`` on and for it up to ``good``;
    otherwise, and where ``value`` is NULL, it abstains."""

    name: str
    value: Column
    bad: float = math.inf
    good: float = -math.inf

    def vote(self) -> Column:
        against = self.value >= self.bad
        return F.when(against, -1).when(self.value <= self.good, 1).otherwise(0).alias(self.name)


def default_rules() -> list[Rule]:
    """One rule per defect, which says nothing about the other defects, and one
    that speaks for texts that are far from all of them."""
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    defects = [
        Rule("symbols", share("n_symbols", "n_words"), 0.1),
        Rule("capitals", share("n_capitals", "word_chars"), 0.3),
        Rule("exclamations", share("n_exclamations", "n_words"), 0.2),
        Rule("repeats", share("n_repeat_words", "n_words"), 0.3),
        Rule("copied_lines", share("n_dup_lines", "n_lines"), 0.35),
        Rule("word_length", F.abs(share("word_chars", "n_words") - 6), 5.0),
    ]
    return [*defects, Rule("prose", F.greatest(*[r.value / r.bad for r in defects]), good=0.5)]


#: What is believed of a rule before any vote is seen: the probability of each
#: vote on (good, bad) documents, and its weight as a share of the documents.
PRIOR_VOTES = {-1: (0.01, 0.3), 0: (0.49, 0.5), 1: (0.5, 0.2)}
PRIOR_WEIGHT = 0.05


def rule_accuracies(
    patterns: list[tuple[tuple[int, ...], int]], names: list[str], tolerance: float = 1e-6, rounds: int = 200
) -> tuple[float, VoteTable]:
    """Estimate by expectation-maximisation, without labels: the share of good
    documents, and per rule and vote its probability on (good, bad) ones.

    ``patterns`` counts the documents by their votes.  The prior keeps the two
    classes from trading places."""
    share, table = 0.8, {name: dict(PRIOR_VOTES) for name in names}
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        good = []
        for votes, _ in patterns:
            odds = math.log(share / (1 - share))
            for name, v in zip(names, votes, strict=True):
                odds += math.log(table[name][v][0] / table[name][v][1])
            good.append(1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
        weight, good_n = PRIOR_WEIGHT * total, sum(n * g for (_, n), g in zip(patterns, good, strict=True))
        for i, name in enumerate(names):
            for v, (if_good, if_bad) in PRIOR_VOTES.items():
                cast = [(n, g) for (votes, n), g in zip(patterns, good, strict=True) if votes[i] == v]
                for_good, for_all = sum(n * g for n, g in cast), sum(n for n, _ in cast)
                table[name][v] = (
                    (for_good + weight * if_good) / (good_n + weight),
                    (for_all - for_good + weight * if_bad) / (total - good_n + weight),
                )
        before, share = share, (good_n + 1) / (total + 2)
        if abs(before - share) < tolerance:
            break
    return share, table


def good_probability(share: float, table: VoteTable) -> Column:
    """Posterior probability of a good document from its votes."""
    odds = F.lit(math.log(share / (1 - share)))
    for name, votes in table.items():
        weight = F.lit(0.0)
        for v, (good, bad) in votes.items():
            weight = F.when(F.col(name) == v, math.log(good / bad)).otherwise(weight)
        odds = odds + weight
    return 1 / (1 + F.exp(-odds))


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: list[Rule] | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Returns id_col, the counts of :func:`measures`, base_failed, kept and
    quality (the probability of a good document) for every row.

    base_failed marks documents with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` of them in repeats; these are not kept.
    NULL and empty texts fail.  An empty table gives an empty result."""
    rules = rules or default_rules()
    names = [r.name for r in rules]
    counted = stored(measures(docs, id_col, text_col), "quality-measures")
    votes = counted.select("*", *[r.vote() for r in rules])
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    # At most three to the power of the number of rules, whatever the corpus.
    patterns = votes.filter(~failed).groupBy(*names).agg(F.count("*")).collect()
    share, table = rule_accuracies([(tuple(r[:-1]), r[-1]) for r in patterns], names)
    quality = good_probability(share, table)
    return votes.select(
        *counted.columns, failed.alias("base_failed"), (~failed & (quality >= 0.5)).alias("kept"),
        quality.alias("quality"), *names,
    )
