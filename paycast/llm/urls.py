"""URL filter: host rules first, then a character model of accepted against rejected URLs.

URLs that a rule decides train two smoothed variable-order Markov models over
characters, one of accepted and one of rejected URLs.  Every other URL is judged
by the difference of its log-likelihoods under the two, divided by its length,
against a threshold that separates held-out decided URLs best.

The models read the whole URL as it stands, with scheme, query and fragment.  They
keep every context of the lengths in ``CONTEXTS`` that was seen, so they grow with
the URLs and are joined to the characters to judge, never held in one place.
Everything is built-in DataFrame functions.

A null url or one without ``://`` has an empty host and path, fits no rule and
gets the method's verdict on its empty text: ``allow``, the verdict also when
one of the two classes has no URL to learn from.  Every row gives one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.pages import host_of
from paycast.llm.steps import saved
from paycast.sources.tables import read_table

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# Numbers of characters before a character that its chance is learned for.
CONTEXTS = (0, 1, 2, 3, 5, 8, 12)
# The chance of a character that nothing is known of.
UNKNOWN = 1 / 256
# Stands for each missing character before the start.
BLANK = "\x02"
# Pseudo-counts that a shorter context's estimate weighs in a longer one's.
BACKING = 4.0
# One URL in so many is kept from learning, to set the threshold on.
HELD_OUT = 5
# Steps of the length-normalised difference between which thresholds are tried.
STEP = 0.02


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, a hash or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path begins the url's, with its verdict."""
    found = None
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def text_of(url: Column, host: Column) -> Column:
    """The whole url with its host in lower case; empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.concat(F.regexp_extract(url, r"(?s)^(.*?://)", 1), host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1))


def grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row for each character of ``text``: the kept columns and ``gram``, the character after its longest context."""
    padded = F.concat(F.lit(BLANK * CONTEXTS[-1]), "text")
    urls = urls.where("text <> ''").select(*keep, padded.alias("padded"), F.explode(F.sequence(F.lit(1), F.length("text"))).alias("at"))
    return urls.select(*keep, F.substring("padded", F.col("at"), F.lit(CONTEXTS[-1] + 1)).alias("gram"))


def in_contexts(pieces: DataFrame) -> DataFrame:
    """Each row once for every length of context, with ``context`` and ``next``, the character after it."""
    size = F.explode(F.array(*map(F.lit, CONTEXTS)))
    return (pieces.withColumn("size", size).withColumn("next", F.substring("gram", CONTEXTS[-1] + 1, 1))
            .withColumn("context", F.substring("gram", CONTEXTS[-1] + 1 - F.col("size"), F.col("size"))))


def character_models(decided: DataFrame) -> DataFrame:
    """For every context seen: how often in accepted and rejected URLs, in all and before each next character."""
    accepted, rejected = (F.sum((F.col("verdict") == v).cast("long")) for v in ("allow", "block"))
    counts = grams(decided, "verdict").groupBy("gram").agg(accepted.alias("allow"), rejected.alias("block"))
    counts = in_contexts(counts).groupBy("context", "next").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    return saved(counts.groupBy("context").agg(
        F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"),
        F.collect_list(F.struct("next", "allow", "block")).alias("followers")), "models")


def likelihood_gain(urls: DataFrame, models: DataFrame, key: str, *keep: str) -> DataFrame:
    """Per row ``key`` the mean over its characters of their log-likelihood accepted less rejected.

    A longer context's estimate takes in that of the next shorter one, the less the more often the context was seen.
    """
    pieces = grams(urls, key, *keep)
    seen = in_contexts(pieces.select("gram").distinct()).join(models, "context")
    follower = F.get(F.filter("followers", lambda f: f["next"] == F.col("next")), F.lit(0))
    seen = seen.select("gram", F.struct("size", "all_allow", "all_block", *(
        F.coalesce(follower[v], F.lit(0)).alias(v) for v in ("allow", "block"))).alias("level"))

    def chance(verdict: str) -> Column:
        return F.aggregate("levels", F.lit(UNKNOWN), lambda shorter, level: (
            (level[verdict] + BACKING * shorter) / (level[f"all_{verdict}"] + BACKING)))

    gains = seen.groupBy("gram").agg(F.sort_array(F.collect_list("level")).alias("levels"))
    gains = saved(gains.select("gram", (F.log(chance("allow")) - F.log(chance("block"))).alias("gain")), "characters")
    return pieces.join(gains, "gram").groupBy(key, *keep).agg(F.avg("gain").alias("gain"))


def best_threshold(scored: DataFrame) -> float:
    """The gain from which on URLs are accepted so that both classes (``verdict``) are told apart best.

    Where no URL lies between the classes, it is the middle of the gap.
    The gains are counted in steps, so the driver gets one row for each step and class.
    """
    bins = scored.groupBy(F.floor(F.col("gain") / STEP).alias("bin"), "verdict").agg(F.count("*").alias("n")).collect()
    total = {v: sum(r.n for r in bins if r.verdict == v) for v in ("allow", "block")}
    if not all(total.values()):
        return 0.0
    share, best = 0.0, (0.0, 0.0)
    steps = sorted({r.bin for r in bins})
    for step, following in zip(steps, [*steps[1:], steps[-1] + 1], strict=True):
        share += sum((1 if r.verdict == "block" else -1) * r.n / total[r.verdict] for r in bins if r.bin == step)
        best = max(best, (share, (step + 1 + following) / 2 * STEP))
    return best[1]


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Per page row: page_id, host, path, rule, verdict and ``gain`` (null where a rule decides)."""
    url = F.col("url").cast("string")
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                        text_of(url, host_of(url)).alias("text"))
    urls = urls.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    urls = saved(urls.select("row", "page_id", "host", "path", "text", "fit.rule", "fit.verdict"), "urls")
    decided = urls.where("verdict is not null")
    fold = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT))
    classes = {r.verdict for r in decided.select("verdict").distinct().collect()}
    if len(classes) < 2:
        return urls.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"),
                           F.lit(None).cast("double").alias("gain"))
    models = character_models(decided.where(fold != 0))
    gains = saved(likelihood_gain(urls.where(F.col("verdict").isNull() | (fold == 0)), models, "row", "verdict"), "gains")
    threshold = best_threshold(gains.where("verdict is not null"))
    gains = gains.where("verdict is null").drop("verdict")
    judged = F.when(F.col("gain") < threshold, "block").otherwise("allow")
    return urls.join(gains, "row", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "gain")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages"))
