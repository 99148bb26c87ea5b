"""Document quality by weak supervision.

No single rule decides. Each rule votes *good* (1) or *bad* (-1) or abstains
(0); expectation-maximisation over the counts of vote patterns estimates how
often each rule is right and how common good documents are, without labels.
A document's posterior probability of being good combines the votes with
those accuracies. Two hard limits stay: very short texts and texts that
mostly repeat themselves are rejected whatever the votes say.

All per-document work is built-in SQL functions in one pass over the texts.
The estimation sees one row per vote pattern, at most 3 to the power of the
number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import GAP_PATTERN, held, let, packed, read_documents, word_array

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _repeated_words(words: Column) -> Column:
    """Words covered by a window of five words that occurs at least twice in the text."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(h: Column) -> Column:
        ranked = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(r: Column) -> Column:
            same = lambda k, other: F.coalesce(
                F.get(r, k)["h"] == F.get(r, other)["h"], F.lit(False))
            twice = F.filter(F.sequence(F.lit(0), F.size(r) - 1),
                             lambda k: same(k, k - 1) | same(k, k + 1))
            return F.array_sort(F.transform(twice, lambda k: F.get(r, k)["i"]))

        return F.aggregate(
            let(ranked, starts),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, s: F.struct((a["n"] + s + WINDOW - F.greatest(s, a["end"])).alias("n"),
                                  (s + WINDOW).alias("end")),
            lambda a: a["n"])

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
            .otherwise(covered(h))))


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules look at; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_replace(x, GAP_PATTERN, "") != "")
    by_words = let(word_array(text), lambda w: F.struct(
        F.size(w).alias("n"), _repeated_words(w).alias("repeat")))
    by_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return let(F.struct(by_words.alias("w"), by_lines.alias("l")), lambda c: F.struct(
        c["w"]["n"].cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, GAP_PATTERN, "")).cast("long").alias("word_chars"),
        only("#*$%&|<>").cast("long").alias("n_symbols"),
        c["l"]["dup"].cast("long").alias("n_dup_lines"),
        c["w"]["repeat"].cast("long").alias("n_repeat_words"),
        c["l"]["n"].cast("long").alias("n_lines"),
        only(r"\p{Lu}").cast("long").alias("n_upper"),
        only(".!?").cast("long").alias("n_stops")))


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def votes(c: Column) -> dict[str, Column]:
    """Vote of each rule on a document's counts: 1 good, -1 bad, 0 abstain."""
    symbols, capitals = _share(c["n_symbols"], c["n_words"]), _share(c["n_upper"], c["word_chars"])
    stops, repeats = _share(c["n_stops"], c["n_words"]), _share(c["n_repeat_words"], c["n_words"])
    word_length = _share(c["word_chars"], c["n_words"])
    bad = lambda condition: F.when(condition, -1).otherwise(0)
    return {
        "symbols": bad(symbols > 0.1),
        "capitals": bad(capitals > 0.3),
        "sentences": bad((stops > 0.5) | (stops < 0.01) & (c["n_words"] >= 50)),
        "repeated_words": bad(repeats > 0.2),
        "repeated_lines": bad(_share(c["n_dup_lines"], c["n_lines"]) > 0.5),
        "word_length": bad((word_length < 2) | (word_length > 15)),
        "prose": F.when((symbols < 0.02) & (capitals < 0.15) & (repeats < 0.1)
                        & stops.between(0.02, 0.4) & word_length.between(3, 12), 1).otherwise(0),
    }


@dataclass(frozen=True)
class VoteModel:
    """Estimated accuracy of each rule when it does vote."""

    accuracy: dict[str, float]

    def probability(self, votes: Column) -> Column:
        """Posterior probability that a document is good, from its struct of votes."""
        odds = F.lit(0.0)
        for rule, a in self.accuracy.items():
            odds = odds + votes[rule] * math.log(a / (1 - a))
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rules: list[str],
              rounds: int = 100, start: float = 0.9, prior_share: float = 0.05) -> VoteModel:
    """Expectation-maximisation over (votes, number of documents) pairs.

    Good and bad are equally likely before any vote. Each rule starts at
    accuracy ``start``, backed by ``prior_share`` of its own votes, and is at
    worst uninformative (0.5). A rule that never votes keeps ``start``.
    """
    accuracy = [start] * len(rules)
    for _ in range(rounds):
        right, cast = [0.0] * len(rules), [0.0] * len(rules)
        for pattern, n in patterns:
            odds = sum(v * math.log(a / (1 - a)) for v, a in zip(pattern, accuracy, strict=True))
            good = 1 / (1 + math.exp(-odds))
            for j, v in enumerate(pattern):
                if v:
                    cast[j] += n
                    right[j] += n * (good if v > 0 else 1 - good)
        accuracy = [min(0.99, max(0.5, (r + start * prior_share * n) / ((1 + prior_share) * n)))
                    if n else start for r, n in zip(right, cast, strict=True)]
    return VoteModel(dict(zip(rules, accuracy, strict=True)))


def judge_quality(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts, votes, posterior and verdict of every row of ``docs``.

    Returns ``row`` (the columns of ``docs``, or those named in ``keep``), ``counts``, ``votes``, ``probability``,
    ``base_failed`` and ``kept``. Every row gets a verdict: null and empty
    texts have no words and fail, repeated rows are judged alike, and an
    empty table gives an empty result. The texts are read once; the judged
    rows are checkpointed on shared storage before the vote model is fitted.
    """
    judged = held(
        docs.select(packed(docs, keep), text_counts(F.col(f"`{text}`")).alias("counts"))
        .withColumn("votes", F.struct(*[v.cast("int").alias(k) for k, v in votes(F.col("counts")).items()])))
    rules = judged.schema["votes"].dataType.names
    patterns = [(tuple(r["votes"]), r["count"]) for r in judged.groupBy("votes").count().collect()]
    counts = F.col("counts")
    return (judged
            .withColumn("probability", fit_votes(patterns, rules).probability(F.col("votes")))
            .withColumn("base_failed", (counts["n_words"] < MIN_WORDS)
                        | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their own columns."""
    return judge_quality(docs, text).where("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document with the counts behind it."""
    judged = judge_quality(read_documents(spark, root), keep=["doc_id"])
    return judged.select("row.doc_id", *[f"counts.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "probability")
