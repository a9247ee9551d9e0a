"""Mixing domains to target weights with soft membership, with DataFrame functions only.

Most documents do not say which domain they belong to. A word model fitted on a
labelled table gives every document a probability for each domain. Documents then
get rates - how often each is to be used - such that the expected tokens of each
domain meet a target. The rates minimise the squared distance to the targets by
projected gradient steps; a step needs one number per domain from the whole corpus.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.session import Stages

#: Labelled documents that the word model is fitted on, and words that it knows.
SAMPLE, VOCABULARY = 20_000, 2_000


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")), " ")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``posteriors``, the probability of each of ``domains``.

    ``labelled`` has ``doc_id`` and ``domain`` for some of the documents; rows that
    are null or name another domain are ignored. Words are weighed by how often the
    labelled documents of each domain use them; as words of one text are far from
    independent, their evidence counts by the root of their number. A text without known words gets the
    share of each domain among the labelled documents. ``docs`` needs a unique
    column ``row``.
    """
    places = F.create_map(*[x for i, d in enumerate(domains) for x in (F.lit(d), F.lit(i))])
    known = (labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(SAMPLE)
             .select("doc_id", F.element_at(places, F.col("domain")).alias("place")))
    sample = docs.select("doc_id", "text").join(known, "doc_id")
    each = [F.sum((F.col("place") == i).cast("long")).alias(f"n{i}") for i in range(len(domains))]
    words = sample.select("place", F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *each).orderBy(F.desc("n"), "word").limit(VOCABULARY)
    with Stages(docs.sparkSession, "words") as stages:
        words, sizes = stages.keep(words), known.agg(*each).first()
        totals = words.agg(*[F.sum(f"n{i}") for i in range(len(domains))]).first()
        logs = [F.log((F.col(f"n{i}") + 0.5) / float((totals[i] or 0) + VOCABULARY / 2)).alias(f"log{i}") for i in range(len(domains))]
        shares = [((sizes[i] or 0) + 1) / (sum(s or 0 for s in sizes) + len(domains)) for i in range(len(domains))]
        # At most VOCABULARY rows are broadcast.
        model = F.broadcast(words.select("word", *logs))
        found = (docs.select("row", F.explode(_words(F.col("text"))).alias("word")).join(model, "word")
                 .groupBy("row").agg(*[(F.sum(f"log{i}") / F.sqrt(F.count(F.lit(1)))).alias(f"log{i}") for i in range(len(domains))]))
        scores = [F.coalesce(f"log{i}", F.lit(0.0)) + F.log(F.lit(s)) for i, s in enumerate(shares)]
        top = F.greatest(*scores) if len(scores) > 1 else scores[0]
        sized = docs.select("row", "doc_id", F.size(F.filter(_words(F.col("text")), lambda w: w != "")).cast("long").alias("n_tokens"))
        joined = sized.join(found, "row", "left").withColumn("_e", F.array(*[F.exp(s - top) for s in scores]))
        total = F.aggregate("_e", F.lit(0.0), lambda a, x: a + x)
        return stages.result(joined.select("row", "doc_id", "n_tokens", F.transform("_e", lambda x: x / total).alias("posteriors")))


def fit_rates(members: DataFrame, weights: list[float], epochs: float = 1.0, least: float = 0.0,
              tolerance: float = 1e-4, most_steps: int = 60) -> DataFrame:
    """Add ``rate``: how often to use each document so that domains meet their ``weights``.

    ``members`` comes from ``domain_posteriors``. The target of a domain is its share
    of ``weights`` times all tokens times ``epochs``. No rate is below ``least``. With
    a positive ``least``, targets are raised together until none asks for less of a
    domain than that. Steps end when no domain's total moves by more than
    ``tolerance`` of its target. Targets out of reach are met as closely as possible.
    Rates that still move after ``most_steps`` are used as they are, with a warning.
    """
    n = len(weights)
    tokens = [F.sum(F.col("n_tokens") * F.get("posteriors", F.lit(i))) for i in range(n)]
    have = [float(x or 0.0) for x in members.agg(*tokens).first()]
    shares = [w / sum(weights) for w in weights]
    wanted = max([sum(have) * epochs, *(least * h / s for h, s in zip(have, shares) if s > 0)])
    targets = [s * wanted for s in shares]
    steps: list[list[float]] = []

    def rate() -> Column:
        start = F.lit(float(max(1.0, least)))
        if not steps:
            return start
        history = F.array(*[F.array(*map(F.lit, s)) for s in steps])
        return F.aggregate(history, start, lambda r, s: F.greatest(F.lit(float(least)), r - F.aggregate(
            F.zip_with("posteriors", s, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)))

    before = None
    while len(steps) < most_steps:
        used = members.select("n_tokens", "posteriors", rate().alias("rate"))
        now = [float(x or 0.0) for x in used.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.get("posteriors", F.lit(i)))
                                                  for i in range(n)]).first()]
        if before and all(abs(a - b) <= tolerance * max(t, 1.0) for a, b, t in zip(now, before, targets)):
            break
        steps.append([(a - t) / h if h else 0.0 for a, t, h in zip(now, targets, have)])
        before = now
    else:
        warnings.warn(f"domain totals still move after {most_steps} steps", RuntimeWarning, stacklevel=2)
    return members.withColumn("rate", rate())


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], epochs: float = 1.0,
        least: float = 0.0) -> DataFrame:
    """Per row of ``docs`` (``row``, ``doc_id``, ``text``) its domain probabilities, rate and number of copies.

    ``copies`` is the rate rounded up or down by a draw that depends only on the
    doc_id, so that copies add up to the rates and a rerun decides alike. Null and
    empty texts have no tokens and are used like others. Without weights, every
    document is used once.
    """
    domains = sorted(weights)
    if not domains:
        return docs.select("row", "doc_id", F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = domain_posteriors(docs, labelled, domains)
    rated = fit_rates(members, [weights[d] for d in domains], epochs, least)
    draw = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    best = F.array_position("posteriors", F.array_max("posteriors")).cast("int")
    return rated.withColumn("domain", F.element_at(F.array(*map(F.lit, domains)), best)).withColumn(
        "copies", F.floor(F.col("rate") + draw).cast("int"))


def tempered_weights(labelled: DataFrame, power: float = 0.8) -> dict[str, float]:
    """Shares of the labelled domains, drawn towards each other by a power below 1."""
    counts = {r["domain"]: r["count"] for r in labelled.where(F.col("domain").isNotNull()).groupBy("domain").count().collect()}
    return {d: (n / sum(counts.values())) ** power for d, n in counts.items()}


__all__ = ["domain_posteriors", "fit_rates", "mix", "tempered_weights"]
