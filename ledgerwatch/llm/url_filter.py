"""URL filter: explicit rules first, then a character language model.

Rules name a host and the start of a path; the models see the whole URL.  URLs that a rule judges are the
samples of two variable-order Markov models, one of accepted and one of
blocked URLs.  A character's probability after the three characters before it is
smoothed with shorter contexts where the long one is rare.  Other URLs
are blocked when the blocked model explains them better, per character, by more
than a margin that is calibrated on a fifth of the samples, kept from training.
Everything is DataFrame operations; the models are counts of four-character runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import stored

ORDER = 4
SMOOTHING = 2.0
HELD_OUT = 5
#: (verdict, host, path); the longest that fits wins.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for null or without ``://``."""
    part = lambda k: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(part(2), F.lit(""))


def with_rules(urls: DataFrame, rules=RULES) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` for ``urls(host, path)``; null where no rule fits."""
    rule = verdict = F.lit(None).cast("string")
    for outcome, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith(
            "path", F.lit(path)
        )
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, outcome).otherwise(verdict)
    return urls.withColumn("rule", rule).withColumn("rule_verdict", verdict)


def _runs(urls: DataFrame) -> DataFrame:
    """Every four-character run of ``url``, started before the first character.

    The runs carry the other columns but not the URL, so work grows with its length only.
    """
    text = F.concat(F.lit("^" * (ORDER - 1)), "url", F.lit("$"))
    letters = urls.withColumn("letters", F.split(text, ""))
    at = F.sequence(F.lit(0), F.size("letters") - ORDER)
    run = lambda i: F.concat(*(F.get("letters", i + k) for k in range(ORDER)))
    kept = [c for c in urls.columns if c != "url"]
    return letters.select(*kept, F.explode(F.transform(at, run)).alias("run"))


def run_scores(runs: DataFrame) -> DataFrame:
    """``(run, score)``: log-likelihood ratio, accepted over blocked, of each run's last character.

    ``runs(run, allow, block)`` holds the counts of both samples for every run
    to score.  Each longer context refines the estimate of the next shorter one.
    """
    scores = runs.select("run", "allow", "block")
    for side in ("allow", "block"):
        scores = scores.withColumn(f"p_{side}", F.lit(1 / 256))
    for length in range(1, ORDER + 1):
        context, seen = F.substring("run", ORDER - length + 1, length - 1), F.right("run", F.lit(length))
        known = runs.withColumn("context", context).withColumn("seen", seen)
        totals = known.groupBy("context").agg(
            F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block")
        )
        counts = known.groupBy("seen", "context").agg(
            F.sum("allow").alias("n_allow"), F.sum("block").alias("n_block")
        )
        level = counts.join(totals, "context").drop("context")
        scores = scores.withColumn("seen", seen).join(level, "seen").drop("seen")
        for side in ("allow", "block"):
            smoothed = (F.col(f"n_{side}") + SMOOTHING * F.col(f"p_{side}")) / (
                F.col(f"all_{side}") + SMOOTHING
            )
            scores = scores.withColumn(f"p_{side}", smoothed)
        scores = scores.drop("n_allow", "n_block", "all_allow", "all_block")
    return scores.select("run", F.log(F.col("p_allow") / F.col("p_block")).alias("score"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages(page_id, url)``.

    ``verdict`` is ``allow`` or ``block``, by the rule that fits or else by the
    models; ``score`` is the length-normalised log-likelihood ratio.  Without samples
    of both kinds every score is near zero and URLs without a rule are allowed.
    """
    host, path = host_and_path(F.col("url"))
    url = F.coalesce("url", F.lit("")).alias("url")
    judged = with_rules(pages.select("page_id", url, host.alias("host"), path.alias("path")), rules)
    # Two hashes stand for a URL: 96 bits, so that no two of many billions share both.
    judged = judged.withColumns({"key1": F.xxhash64("url"), "key2": F.hash("url")})
    key = ["key1", "key2"]
    urls = stored(judged.groupBy(*key, "url", "rule_verdict").agg(F.count("*").alias("pages")), "urls")
    held_out = F.pmod("key1", F.lit(HELD_OUT)) == 0
    sample = lambda kind: F.sum(F.when(~held_out & (F.col("rule_verdict") == kind), F.col("pages")).otherwise(0))
    runs = _runs(urls)
    counts = runs.groupBy("run").agg(sample("allow").alias("allow"), sample("block").alias("block"))
    scores = stored(run_scores(stored(counts, "urls")), "urls")
    scored = stored(
        runs.join(scores, "run")
        .groupBy(*key, "rule_verdict")
        .agg(F.avg("score").alias("score")),
        "urls",
    )
    spread = {
        r["rule_verdict"]: (r["mean"], r["sd"] or 0.0)
        for r in scored.filter(held_out & F.col("rule_verdict").isNotNull())
        .groupBy("rule_verdict")
        .agg(F.avg("score").alias("mean"), F.stddev("score").alias("sd"))
        .collect()
    }
    if len(spread) == 2:  # where both kinds of sample are equally many deviations away
        (a, sa), (b, sb) = spread["allow"], spread["block"]
        margin = (a * sb + b * sa) / (sa + sb) if sa + sb else (a + b) / 2
    else:
        margin = -1.0
    by_model = F.when(F.col("score") < margin, "block").otherwise("allow")
    return judged.join(scored.drop("rule_verdict"), key).select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_model).alias("verdict"), "score"
    )
