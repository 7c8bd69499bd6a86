"""Allow or block pages by their URL: listed rules first, gradient-boosted trees for the rest.

The trees see only the URL's wording: lengths, depth, digits, entropy, parameters and what
is known of its suffix.  They learn from URLs whose verdict is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

Rule = tuple[str, str]
#: (verdict, host and start of path)
RULES: Sequence[Rule] = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
LABELLED_ROWS = 10_000
_PARTS = 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's.  Of two
    equal rules the blocking one counts.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "block")):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(slash + rest))
        text, verdict = F.when(fits, F.lit(rule)).otherwise(text), F.when(fits, F.lit(action)).otherwise(verdict)
    return text, verdict


def _entropy(text: Column) -> Column:
    """Bits per character, from how often each character comes in ``text``."""
    def term(char: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / F.length(text)
        return -share * F.log2(share)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda sum_, c: sum_ + F.when(c != "", term(c)).otherwise(0.0))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe the wording of a URL; all are 0 for an empty one."""
    def share(pattern: str, text: Column) -> Column:
        return F.coalesce(F.regexp_count(text, F.lit(pattern)) / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "longest_part": F.array_max(F.transform(F.split(url, r"[/.?&=#-]"), F.length)),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")),
        "host_labels": F.size(F.filter(F.split(host, r"\."), lambda part: part != "")),
        "digit_ratio": share("[0-9]", url),
        "path_digit_ratio": share("[0-9]", path),
        "vowel_ratio": share("[aeiou]", host),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")),
        "encrypted": F.startswith(F.lower(url), F.lit("https")).cast("int"),
    }


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, labelled: DataFrame | None = None, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """A verdict on every URL: ``page_id, host, path, rule, verdict, block_score``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored, and every row comes back once.
    Where a rule fits, its verdict stands and ``rule`` names it.  Elsewhere ``rule`` is null and the
    trees decide; ``block_score`` is their probability that the URL is to be blocked.

    ``labelled`` has ``url`` and ``verdict``; by default the URLs that the rules decide serve as
    labelled ones.  The trees are fitted on at most ``labelled_rows`` different ones, chosen by hash, while
    suffix counts cover all pages.  If there are not both verdicts to learn from, every URL without a
    rule gets the only verdict known, or "allow".  A null URL counts as an empty text.
    """
    ensure_checkpoint_dir(pages.sparkSession)

    def described(urls: DataFrame) -> DataFrame:
        """``url`` with host, path, rule, features and suffix; each part is worked out once, for the next."""
        host, path = host_and_path(F.col("_url"))
        urls = urls.withColumns({"host": host, "path": path})
        rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
        suffix = F.substring_index("host", ".", -1)
        return urls.withColumns({"rule": rule, "ruled": verdict, "suffix": suffix} | lexical_features(F.col("_url"), F.col("host"), F.col("path")))

    known = described(pages.select("page_id", F.coalesce("url", F.lit("")).alias("_url")))
    if labelled is None:
        examples = known.where(F.col("ruled").isNotNull()).select("_url", F.col("ruled").alias("answer"))
    else:
        examples = labelled.select(F.coalesce("url", F.lit("")).alias("_url"), F.col("verdict").alias("answer")).where("answer IS NOT NULL")
    examples = described(examples.distinct().orderBy(F.xxhash64("_url"), "_url", "answer").limit(labelled_rows))
    examples = examples.withColumn("label", (F.col("answer") == "block").cast("double")).checkpoint()

    labels = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    usual = labels.get(1.0, 0) / max(1, sum(labels.values()))
    blocked = examples.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("seen"))
    suffixes = known.groupBy("suffix").agg(F.count("*").alias("pages")).join(blocked, "suffix", "left").select(
        F.col("suffix").alias("_suffix"), F.log2(F.col("pages") + 1.0).alias("suffix_pages"),
        ((F.coalesce("blocked", F.lit(0)) + 5 * usual) / (F.coalesce("seen", F.lit(0)) + 5)).alias("suffix_blocked"),
        F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("_part"),  # most URLs may share one suffix
    )
    names = [*lexical_features(F.lit(""), F.lit(""), F.lit("")), "suffix_pages", "suffix_blocked"]
    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")

    def vectors(rows: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("_url"), F.lit(_PARTS)) == F.col("_part")
        full = rows.join(suffixes, (F.col("suffix") == F.col("_suffix")) & part, "left").drop("_suffix", "_part")
        return assembler.transform(full.fillna(0.0, names))

    if len(labels) == 2:
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=5, labelCol="label", featuresCol="features", cacheNodeIds=False)
        model = trees.fit(vectors(examples).select("features", "label", "_url").coalesce(1).sortWithinPartitions(F.xxhash64("_url"), "_url", "label"))
        judged = model.transform(vectors(known)).withColumn("block_score", vector_to_array("probability")[1])
    else:
        judged = known.withColumn("block_score", F.lit(next(iter(labels), 0.0)))
    decided = F.coalesce("ruled", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", decided.alias("verdict"), "block_score")

