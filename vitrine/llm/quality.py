"""Keep good documents by weak supervision.

Simple rules each vote "good", vote "bad" or abstain. Expectation-maximisation over how often each
combination of votes occurs estimates how accurate each rule is, without labels. A document stays when
its posterior probability of being good reaches one half, so one odd statistic does not reject a
document that every other rule finds sound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import WHITE, bind, words
from vitrine.session import stored

SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes in text order."""
    shifted = lambda s: F.slice(s, 2, F.size(s))
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    pairs = bind(
        placed,
        lambda s: F.zip_with(s, shifted(s), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"]))),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))
    # A repeated window covers its words up to where the next repeated window starts.
    covered = bind(
        starts,
        lambda s: F.zip_with(s, shifted(s), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
    )
    return F.aggregate(covered, F.lit(0), lambda total, x: total + x)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row (``row``, statistics) per document; ``row`` holds the input's own columns.

    Counts are of the whole text, however long. NULL and empty texts have zero for every count, and an
    empty table gives no rows. Names in the input never clash with those of the statistics.
    """
    row = F.struct(*[docs[c] for c in docs.columns])
    body = F.coalesce(docs[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE))) > 0)
    split = docs.select(row.alias("row"), body.alias("body"), words(docs[text]).alias("words"), lines.alias("lines"))
    n = F.size("words")
    following = lambda i: [F.get(F.col("words"), i + k) for k in range(1, WINDOW)]
    started = F.transform("words", lambda w, i: F.xxhash64(w, *following(i)))
    windows = F.slice(started, F.lit(1), F.greatest(n - (WINDOW - 1), F.lit(0)))
    counted = split.select(
        "row",
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("body", SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        F.regexp_replace("body", r"[^\p{L}\p{M}]+", "").alias("letters"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    counted = counted.withColumns(
        {"n_letters": F.length("letters").cast("bigint"), "n_capitals": F.length(F.regexp_replace("letters", r"\P{Lu}+", "")).cast("bigint")}
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return counted.withColumn(
        "n_repeat_words", F.when(repeats, _repeated_words(F.col("windows"))).otherwise(0).cast("bigint")
    ).drop("windows", "letters")


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("tinyint")


def rule_votes() -> dict[str, Column]:
    """1 good, -1 bad, 0 abstain, for each rule over the text statistics.

    Symbols, the share of letters and the length of words tell prose from junk either way, so every
    text has several votes and each rule is measured against the others. Capitals and repetition vote
    only against a text, since one without them is not good for that alone. Between the two bounds of
    a rule it abstains.
    """
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    symbols, letters, length = share("n_symbols", "n_words"), share("n_letters", "word_chars"), share("word_chars", "n_words")
    never = F.lit(False)
    return {
        "symbols": _vote(symbols <= 0.05, symbols > 0.2),
        "letters": _vote(letters >= 0.93, letters < 0.9),
        "word_length": _vote(length.between(3, 7), (length < 2) | (length > 14)),
        "capitals": _vote(never, share("n_capitals", "word_chars") > 0.5),
        "repetition": _vote(never, share("n_repeat_words", "n_words") > 0.15),
        "duplicate_lines": _vote(never, share("n_dup_lines", "n_lines") > 0.5),
    }


@dataclass(frozen=True)
class RuleModel:
    """How often each rule's votes are right, against even odds before any vote."""

    accuracy: dict[str, float]

    def weight(self, rule: str) -> float:
        return math.log(self.accuracy[rule] / (1 - self.accuracy[rule]))

    def posterior(self) -> Column:
        """Probability that a document is good, from its vote columns."""
        odds = sum((F.col(r) * F.lit(self.weight(r)) for r in self.accuracy), F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rules: list[str], steps: int = 100, tolerance: float = 1e-6) -> RuleModel:
    """Estimate the rules' accuracies by expectation-maximisation over all rows of ``votes``.

    Spark counts the rows of each combination of votes. Those counts, at most three to the power
    of the number of rules, are all that the steps need. An empty table leaves the first guess.
    """
    counts = [(row["n"], [row[r] for r in rules]) for row in votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).collect()]
    model = RuleModel({r: 0.8 for r in rules})
    for _ in range(steps):
        # Ten imagined votes at the first guess steady a rule that hardly ever votes.
        right, cast = {r: 8.0 for r in rules}, {r: 10.0 for r in rules}
        for n, row in counts:
            good = 1 / (1 + math.exp(-sum(v * model.weight(r) for r, v in zip(rules, row))))
            for r, v in zip(rules, row):
                if v:
                    right[r] += n * (good if v > 0 else 1 - good)
                    cast[r] += n
        # A rule can lose its say, but a vote never counts for the other side.
        new = RuleModel({r: min(max(right[r] / cast[r], 0.5), 0.999) for r in rules})
        moved = max(abs(new.accuracy[r] - model.accuracy[r]) for r in rules)
        model = new
        if moved < tolerance:
            break
    return model


def judge(stats: DataFrame, model: RuleModel | None = None) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior) and ``kept`` to :func:`text_statistics` rows.

    The model is fitted on the rows that pass the base checks unless one is given. A posterior of exactly
    one half keeps a document; one without any votes has that. Pass a written
    table: each condition here would otherwise work the statistics out of the texts again.
    """
    rules = rule_votes()
    voted = stats.withColumn("base_failed", base_failed()).withColumns({f"vote_{r}": v for r, v in rules.items()})
    names = [f"vote_{r}" for r in rules]
    model = model or fit_rules(voted.where(~F.col("base_failed")), names)
    return (
        voted.withColumn("quality", model.posterior())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
        .drop(*names)
    )


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with their columns unchanged.

    NULL, empty and very short texts are rejected; repeated rows share one fate.
    """
    return judge(stored(text_statistics(docs, text), "text-statistics")).where("kept").select("row.*")
