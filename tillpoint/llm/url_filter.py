"""URL filter: rules first, then a ratio of two character language models.

URLs that a rule allows or blocks teach two Markov models, one of accepted and one of
rejected URLs.  The order varies: a character's probability after its last ORDER
characters is smoothed by that after one character less, and so on down to all
characters being alike.  Each URL gets the mean over its characters of
ln P(accepted model) - ln P(rejected model), and the threshold is the value that
separates the taught URLs best.

Counts, models and scores are DataFrame joins and aggregates over n-grams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import land, lower_ascii
from tillpoint.sources.tables import read_table

#: (verdict, host, start of the path); a host stands for its subdomains as well.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
ORDER = 4
#: How much the shorter context weighs against what was counted after the longer one.
PRIOR = 2.0
CHARACTERS = 256
#: Models of up to this many n-grams (some 30 bytes each) are sent to every task.
BROADCAST_GRAMS = 500_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the text between the first :// and the next /, ? or #, A-Z in lower
    case, and what follows up to ? or #.  Both are empty for null or without a ://."""
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    shown = F.regexp_extract(after, r"^([^?#]*)", 1)
    return lower_ascii(F.regexp_extract(shown, r"^([^/]*)", 1)), F.regexp_extract(shown, r"(?s)^[^/]*(.*)$", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(urls: DataFrame, longest: int, shortest: int | None = None) -> DataFrame:
    """Each character of ``text`` with up to longest - 1 characters before it, once for
    each length asked for; the text starts after ``longest`` line feeds."""
    padded = F.concat(F.lit("\n" * (longest - 1)), F.col("text"))
    lengths = range(shortest or longest, longest + 1)
    rows = urls.withColumn("_padded", padded).select(
        "*", F.explode(F.sequence(F.lit(longest), F.length("_padded"))).alias("_at"))
    parts = F.array(*[F.substring(F.col("_padded"), F.col("_at") - n + 1, F.lit(n)) for n in lengths])
    return rows.select(*urls.columns, F.explode(parts).alias("gram"))


def ratio_model(urls: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, ratio): ln P(accepted) - ln P(rejected) of the last character of each n-gram
    of order + 1 characters that stands in ``urls`` (text, verdict, n), after the others."""
    sides = {"allow": "accepted", "block": "rejected"}
    counts = land(grams(urls, order + 1, 1).groupBy("gram").agg(*[
        F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0)).alias(side)
        for verdict, side in sides.items()]), "url-grams")
    model = None
    for size in range(1, order + 2):
        own = counts.where(F.length("gram") == size)
        after = own.groupBy(F.expr("substring(gram, 1, length(gram) - 1)").alias("context")).agg(
            *[F.sum(side).alias(f"{side}_all") for side in sides.values()])
        own = own.withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)")).join(after, "context")
        if model is None:
            shorter = own.select("*", *[F.lit(1 / CHARACTERS).alias(f"{s}_shorter") for s in sides.values()])
        else:
            shorter = own.withColumn("_tail", F.expr("substring(gram, 2)")).join(model.select(
                F.col("gram").alias("_tail"), *[F.col(f"{s}_p").alias(f"{s}_shorter") for s in sides.values()]), "_tail")
        model = shorter.select("gram", *[
            ((F.col(s) + PRIOR * F.col(f"{s}_shorter")) / (F.col(f"{s}_all") + PRIOR)).alias(f"{s}_p")
            for s in sides.values()])
    return model.select("gram", (F.log("accepted_p") - F.log("rejected_p")).alias("ratio"))


def best_threshold(taught: DataFrame) -> float:
    """The threshold over (verdict, ratio, n) with the fewest errors, both sides weighing
    the same; ratios are counted in steps of 0.01 between -10 and 10."""
    step = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("ratio"))) * 100).cast("int")
    bins = {(r["verdict"], r["step"]): r["n"] for r in taught.groupBy("verdict", step.alias("step")).agg(
        F.sum("n").alias("n")).collect()}
    total = {v: sum(n for (x, _), n in bins.items() if x == v) for v in ("allow", "block")}
    if not total["allow"] or not total["block"]:
        return 0.0
    wrong, best = 1.0, []  # below every ratio all is allowed: all blocked URLs are wrong
    least = wrong
    steps = sorted({s for _, s in bins})
    for at, following in zip(steps, [*steps[1:], steps[-1] + 2]):
        wrong += bins.get(("allow", at), 0) / total["allow"] - bins.get(("block", at), 0) / total["block"]
        if wrong < least - 1e-12:
            least, best = wrong, [(at + following) / 200]
    return best[0] if best else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and score (log-likelihood difference per character,
    less the threshold) to every row of ``pages``.

    A rule that fits decides; otherwise a score of 0 or more allows.  A null or empty url
    has no characters: its mean is 0, so the threshold alone decides.  Without URLs of
    both verdicts to learn from, all others are allowed.  Repeated rows stay, and columns
    of the five names are replaced."""
    added = ("host", "path", "rule", "verdict", "score")
    host, path = url_parts(F.col("url"))
    names = [c for c in pages.columns if c not in added]
    # Every distinct URL is judged once; n tells how many pages have it.
    urls = pages.groupBy("url").agg(F.count(F.lit(1)).alias("n")).select(
        "url", "n", host.alias("host"), path.alias("path"))
    urls = land(urls.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "url", "n", "host", "path", "found.*", F.coalesce("url", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("id")), "urls")
    model = land(ratio_model(urls.select("text", "verdict", "n")), "url-model")
    if model.count() <= BROADCAST_GRAMS:
        model = F.broadcast(model)
    scored = land(grams(urls.select("id", "text"), ORDER + 1).join(model, "gram").groupBy("id").agg(
        F.avg("ratio").alias("ratio")), "url-scores")
    judged = land(urls.join(scored, "id", "left").withColumn("ratio", F.coalesce("ratio", F.lit(0.0))), "urls-judged")
    threshold = best_threshold(judged.where("verdict is not null"))
    score = F.col("ratio") - F.lit(threshold)
    verdicts = judged.select(
        F.col("url").alias("_url"), "host", "path", "rule", score.alias("score"),
        F.coalesce("verdict", F.when(score >= 0, "allow").otherwise("block")).alias("verdict"))
    return pages.select(*names).join(verdicts, F.col("url").eqNullSafe(F.col("_url"))).select(*names, *added)


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score")
