"""Quality filtering by weak supervision, in DataFrame expressions only.

Rules look at a document's surface features and vote good or bad, or abstain.
How far each rule can be trusted is not set by hand: expectation-maximisation
over all documents estimates each rule's vote probabilities for good and for bad
text, and a document is kept by the posterior probability that it is good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import run_dir
from cartwise.sources.sinks import write_table

#: Bits of a position in a packed window; the rest holds the window's hash.
POSITION_BITS = 26
#: Words in which distinct ones are counted at a time, as their share falls with the length of a text.
STRETCH_WORDS = 2000


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Each window becomes one long, its hash above its position, so that sorting
    brings equal windows together.  Neighbours with the same hash are compared
    word by word.
    """
    low = (1 << POSITION_BITS) - 1
    packed = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.shiftleft(F.xxhash64(words[i], words[i + 1], words[i + 2]), POSITION_BITS).bitwiseOR(i.cast("long"))))

    def near(windows: Column, x: Column, i: Column) -> Column:
        return F.shiftrightunsigned(x.bitwiseXOR(F.get(windows, i)), POSITION_BITS) == 0

    def same(a: Column, b: Column) -> Column:
        p, q = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
        return (words[p] == words[q]) & (words[p + 1] == words[q + 1]) & (words[p + 2] == words[q + 2])

    def repeated(windows: Column) -> Column:
        return F.filter(windows, lambda x, i: (near(windows, x, i + 1) & same(x, F.get(windows, i + 1)))
                        | (near(windows, x, i - 1) & same(x, F.get(windows, i - 1))))

    # A repeated window covers three words, less where the next repeated window begins.
    def covered(windows: Column) -> Column:
        at = F.sort_array(F.transform(windows, lambda x: x.bitwiseAND(low)))
        return F.aggregate(at, F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("words")),
                           lambda acc, p: F.struct(p.alias("last"), (acc["words"] + F.least(F.lit(3), p - acc["last"])).alias("words")),
                           lambda acc: acc["words"])

    def once(value: Column, use) -> Column:  # names an array so that it is made once
        return F.transform(F.array(value), use)[0]

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(once(packed, lambda w: F.when(
        F.exists(F.sequence(F.lit(1), F.size(w) - 1), lambda i: near(w, w[i], i - 1)), once(repeated(w), covered)).otherwise(0)))


def _distinct_words(words: Column) -> Column:
    """Distinct words of each stretch of a text, summed over all stretches."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(STRETCH_WORDS))
    return F.aggregate(starts, F.lit(0).cast("long"), lambda total, i: total + F.size(F.array_distinct(F.slice(words, i, STRETCH_WORDS))))


def quality_features(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Surface features of each text of ``docs`` (``doc_id``, ``text``); a null text has no words.

    Columns named in ``carried`` are returned as well.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, "[ \t-\r]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \t-\r]"))

    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("long")

    return (
        docs.select(F.col("doc_id").cast("long"), text.alias("text"), words.alias("words"), lines.alias("lines"), *carried)
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            count("[#*$%&|<>]").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeat_words(F.col("words")).alias("n_repeat_words"),
            _distinct_words(F.col("words")).alias("n_distinct_words"),
            F.size("lines").cast("long").alias("n_lines"),
            count("[^\\p{L}\\p{M}\\p{N} \t-\r]").alias("n_marks"),
            count("\\p{Lu}").alias("n_capitals"),
            *carried,
        )
    )


def quality_rules() -> dict[str, Column]:
    """Votes over the columns of ``quality_features``: 1 for good, -1 for bad, 0 to abstain.

    Junk is seldom bad in every way, so a rule that finds nothing wrong abstains;
    only plain prose, normal in all respects at once, earns a good vote.
    """
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))

    def bad(condition: Column) -> Column:
        return F.when(condition, -1).otherwise(0)

    prose = (F.col("n_symbols") * 50 <= words) & (F.col("n_marks") * 10 <= chars) & (F.col("n_capitals") * 5 <= chars) \
        & (F.col("n_repeat_words") * 10 <= 4 * words) & chars.between(2 * words, 14 * words)
    return {
        "prose": F.when(prose, 1).otherwise(0),
        "symbols": bad(F.col("n_symbols") * 10 >= words),
        "marks": bad(F.col("n_marks") * 9 >= chars),
        "capitals": bad(F.col("n_capitals") * 10 >= 3 * chars),
        "repeats": bad(F.col("n_repeat_words") * 10 > 4 * words),
        "few_words": bad(F.col("n_distinct_words") * 5 <= words),
        "repeated_lines": bad(F.col("n_dup_lines") * 10 >= 3 * F.col("n_lines")),
        "word_length": bad((chars < 2 * words) | (chars > 14 * words)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how often each rule casts each vote on good and on bad ones."""

    good_share: float
    good: dict[str, dict[int, float]]
    bad: dict[str, dict[int, float]]

    def weight(self, rule: str, vote: int) -> float:
        return log(self.good[rule][vote] / self.bad[rule][vote])

    def probability(self, votes: dict[str, int]) -> float:
        """Probability that a document with these votes is good."""
        odds = log(self.good_share / (1 - self.good_share)) + sum(self.weight(n, votes[n]) for n in self.good)
        return 1 / (1 + exp(-max(-500.0, min(500.0, odds))))

    def posterior(self) -> Column:
        """The same probability over columns named as the rules."""
        odds = F.lit(log(self.good_share / (1 - self.good_share)))
        for n in self.good:
            odds = odds + F.element_at(F.array(*(F.lit(self.weight(n, v)) for v in (-1, 0, 1))), F.col(n) + 2)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: list[tuple[dict[str, int], int]], names: list[str], rounds: int = 50) -> VoteModel:
    """Estimate a vote model by expectation-maximisation over patterns of votes and their document counts.

    It starts from rules that abstain half of the time and else are right nine times
    in ten.  A hundred such documents of either kind stay in the estimate, so that
    the classes can't trade places where one of them is rare.
    """
    start = {1: {-1: 0.05, 0: 0.5, 1: 0.45}, 0: {-1: 0.45, 0: 0.5, 1: 0.05}}
    model = VoteModel(0.8, {n: start[1] for n in names}, {n: start[0] for n in names})
    for _ in range(rounds):
        sums = {k: {n: {v: 100 * p for v, p in start[k].items()} for n in names} for k in (0, 1)}
        total = {0: 100.0, 1: 100.0}
        for votes, documents in patterns:
            p = model.probability(votes)
            for k, share in ((1, p), (0, 1 - p)):
                total[k] += share * documents
                for n in names:
                    sums[k][n][votes[n]] += share * documents
        shares = {k: {n: {v: x / total[k] for v, x in sums[k][n].items()} for n in names} for k in (0, 1)}
        model = VoteModel(total[1] / (total[0] + total[1]), shares[1], shares[0])
    return model


def quality_verdicts(docs: DataFrame, threshold: float = 0.5, carried: Sequence[str] = ()) -> DataFrame:
    """Features, votes, posterior and verdict of each row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts under 50 words or with over half their words in
    repeated windows; they are never kept.  Null and empty texts fail.  Repeated
    rows are judged each; columns named in ``carried`` are returned, others are ignored;
    an empty table gives no rows.
    """
    rules = quality_rules()
    features = quality_features(docs, carried)
    votes = write_table(features.select("*", *(v.alias(n) for n, v in rules.items())), run_dir(docs.sparkSession, "quality-votes"))
    # At most 3 to the number of rules rows, whatever the number of documents.
    patterns = votes.groupBy(*rules).agg(F.count("*").alias("documents")).collect()
    model = fit_votes([(r.asDict(), r.documents) for r in patterns], list(rules))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return votes.withColumn("base_failed", failed).withColumn("quality", model.posterior()) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality features and verdict of every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
