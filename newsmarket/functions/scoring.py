"""Three-class sentiment scoring as column expressions.

A scorer maps texts to logits and declares the order of its labels.  The
default is a word-list stand-in written entirely in Spark expressions, so it
runs inside whole-stage code generation and can be checked with SQL.  It is a
stand-in for a trained financial sentiment model, not such a model; a real
model plugs in through :mod:`newsmarket.models.text_model`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word lists of the stand-in scorer (lower-case tokens).
POSITIVE_WORDS = ("gain", "gains", "rally", "rebound", "surge", "strong", "higher", "record", "optimism", "upgrade")
NEGATIVE_WORDS = ("loss", "slump", "selloff", "slide", "weak", "lower", "tariff", "tariffs", "risk", "downgrade")

# Order in which the stand-in emits its logits.
LABEL_ORDER = ("negative", "neutral", "positive")


@dataclass(frozen=True)
class LexiconScorer:
    """Word-count scorer: logit ``weight * hits / tokens`` per polar class, 1 for neutral."""

    positive: tuple[str, ...] = POSITIVE_WORDS
    negative: tuple[str, ...] = NEGATIVE_WORDS
    weight: float = 50.0
    neutral_logit: float = 1.0
    labels: tuple[str, ...] = field(default=LABEL_ORDER)

    def counts(self, text: Column) -> dict[str, Column]:
        """Token count and hits of each word list, with JVM regular expressions only.

        Tokens are maximal runs of ``a-z`` in the lower-cased text.  Runs are
        counted by collapsing each run to one marker letter; hits are words
        of a list bounded on both sides by a non-letter.
        """
        low = F.lower(text)
        n_tokens = F.length(F.regexp_replace(F.regexp_replace(low, "[a-z]+", "a"), "[^a]+", ""))
        return {
            "tokens": n_tokens,
            "positive": F.size(F.regexp_extract_all(low, F.lit(_word_pattern(self.positive)), 0)),
            "negative": F.size(F.regexp_extract_all(low, F.lit(_word_pattern(self.negative)), 0)),
        }

    def logits(self, text: Column) -> dict[str, Column]:
        c = self.counts(text)
        scale = F.when(c["tokens"] > 0, F.lit(self.weight) / c["tokens"]).otherwise(F.lit(0.0))
        return {
            "negative": c["negative"] * scale,
            "neutral": F.lit(self.neutral_logit),
            "positive": c["positive"] * scale,
        }


def _word_pattern(words) -> str:
    alts = "|".join(sorted(set(words), key=lambda w: (-len(w), w)))
    return f"(?<![a-z])(?:{alts})(?![a-z])"


def validate_labels(labels) -> tuple[str, ...]:
    """A scorer must declare each of the three labels exactly once."""
    labels = tuple(labels or ())
    if sorted(labels) != sorted(LABEL_ORDER):
        raise ValueError(f"scorer must declare its label order over {LABEL_ORDER}, got {labels!r}")
    return labels


def softmax3(logits: dict[str, Column]) -> dict[str, Column]:
    """Numerically stable softmax over three named logit columns."""
    m = F.greatest(*logits.values())
    ex = {k: F.exp(v - m) for k, v in logits.items()}
    total = ex["negative"] + ex["neutral"] + ex["positive"]
    return {k: v / total for k, v in ex.items()}


def softmax_array(logits: Column) -> Column:
    """Softmax of an ``array<double>`` of logits."""
    m = F.array_max(logits)
    ex = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / total)


def sentiment_label(negative: Column, positive: Column, threshold: float = 0.5) -> Column:
    """Positive if ``positive > t`` and above negative; negative likewise; else neutral.

    This is not an argmax: a largest probability under the threshold is neutral.
    """
    return (
        F.when((positive > threshold) & (positive > negative), F.lit("positive"))
        .when((negative > threshold) & (negative > positive), F.lit("negative"))
        .when(positive.isNotNull() & negative.isNotNull(), F.lit("neutral"))
    )


def net_score(negative: Column, positive: Column) -> Column:
    """``positive - negative``, in [-1, 1]."""
    return positive - negative


def score_columns(text: Column, scorer: LexiconScorer | None = None) -> dict[str, Column]:
    """Probabilities, label and net score of a text column; all null for null text."""
    scorer = scorer or LexiconScorer()
    validate_labels(scorer.labels)
    probs = softmax3(scorer.logits(text))
    present = text.isNotNull()
    neg = F.when(present, probs["negative"])
    neu = F.when(present, probs["neutral"])
    pos = F.when(present, probs["positive"])
    return {
        "negative": neg,
        "neutral": neu,
        "positive": pos,
        "sentiment": sentiment_label(neg, pos),
        "score": net_score(neg, pos),
    }


def with_scores(df, text_col: str = "text", scorer: LexiconScorer | None = None, keep_logits: bool = False):
    """Append ``negative``, ``neutral``, ``positive``, ``sentiment`` and ``score`` to ``df``.

    The work is staged over three projections (tokens, counts, probabilities)
    so that each intermediate is computed once per row: the optimizer does
    not merge a projection whose non-trivial outputs are used more than once.
    """
    scorer = scorer or LexiconScorer()
    validate_labels(scorer.labels)
    text = F.col(text_col)
    c = scorer.counts(text)
    staged = df.withColumn("_n", c["tokens"]).withColumn("_p", c["positive"]).withColumn("_m", c["negative"])
    scale = F.when(F.col("_n") > 0, F.lit(scorer.weight) / F.col("_n")).otherwise(F.lit(0.0))
    staged = staged.withColumn("_ln", F.col("_m") * scale).withColumn("_lp", F.col("_p") * scale)
    staged = staged.withColumn("_mx", F.greatest(F.col("_ln"), F.col("_lp"), F.lit(scorer.neutral_logit)))
    staged = staged.withColumn("_en", F.exp(F.col("_ln") - F.col("_mx"))).withColumn(
        "_e0", F.exp(F.lit(scorer.neutral_logit) - F.col("_mx"))).withColumn("_ep", F.exp(F.col("_lp") - F.col("_mx")))
    staged = staged.withColumn("_tot", F.col("_en") + F.col("_e0") + F.col("_ep"))
    present = text.isNotNull()
    staged = staged.withColumn("negative", F.when(present, F.col("_en") / F.col("_tot"))).withColumn(
        "neutral", F.when(present, F.col("_e0") / F.col("_tot"))).withColumn(
        "positive", F.when(present, F.col("_ep") / F.col("_tot")))
    staged = staged.withColumn("sentiment", sentiment_label(F.col("negative"), F.col("positive"))).withColumn(
        "score", net_score(F.col("negative"), F.col("positive")))
    return staged.drop("_n", "_p", "_m", "_ln", "_lp", "_mx", "_en", "_e0", "_ep", "_tot")


def top_label(negative: Column, neutral: Column, positive: Column) -> tuple[Column, Column]:
    """Best label and its probability; ties go to neutral, then positive, then negative."""
    best = F.greatest(neutral, positive, negative)
    label = (
        F.when(neutral == best, F.lit("neutral"))
        .when(positive == best, F.lit("positive"))
        .when(negative == best, F.lit("negative"))
    )
    return label, best


def reply_top(inference_result: Column) -> tuple[Column, Column]:
    """Label and score of the highest-scoring element of a classifier reply.

    Ties go to the earlier element: the position enters the ordering negated.
    """
    best = F.array_max(
        F.transform(
            inference_result,
            lambda e, i: F.struct(e["score"].alias("score"), (-i).alias("neg_pos"), e["label"].alias("label")),
        )
    )
    return best["label"], best["score"]
