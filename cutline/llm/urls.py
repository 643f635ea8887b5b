"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    exists,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    when,
)

from cutline.llm.corpus import lower_ascii, text_or_empty
from cutline.llm.spans import let
from cutline.llm.staging import skew_join, sample_at_most, checkpoint, checkpoint_narrow

MAX_EXAMPLES = 100_000
# Host keywords for commonly blocked categories: adult, advertising, drugs, fraud, gambling and piracy.
BLOCKLIST_WORDS = (
    "ads adserver adult bet bets betting casino escort gambling keygen malware payday phishing pills poker porn scam "
    "slots spam viagra warez xxx"
).split()
# Minimum number of labelled URLs required to compute statistics for a suffix.
_MIN_URLS_PER_SUFFIX = 5
_HOST_FOLDS = 5
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class UrlRule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def _parse_urls(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Parse `url` into its components, passing through `extra_columns`.

    The suffix columns are `top_level` (last host label), `site` (last two) and `section` (site and first path segment).
    """
    url = text_or_empty("url")
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_df = df.select(
        *extra_columns,
        url.alias("url"),
        lower_ascii(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    site = substring_index("host", ".", -2)
    section = concat(site, substring_index("path", "/", 2))
    return parsed_df.withColumns(
        {
            "top_level": substring_index("host", ".", -1),
            "site": site,
            "section": section,
        }
    )


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        return let(
            1 - length(replace(text, char)) / length(text), lambda p: acc - p * log2(p)
        )

    return when(
        text != "",
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term),
    ).otherwise(0.0)


def _lexical_features() -> dict[str, Column]:
    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    return {
        "length": length("url"),
        "host_length": length("host"),
        "host_depth": count_matches("host", r"[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "path_depth": count_matches("path", "[^/]+"),
        "digit_ratio": count_matches("url", "[0-9]") / greatest(length("url"), lit(1)),
        "entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
        "n_parameters": count_matches("query", "[^&]+"),
        "n_tracking_parameters": count_matches(
            "query", "(?:^|&)(?:utm_[a-z]+|fbclid|gclid|ref)="
        ),
        "extension_length": length(
            regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)
        ),
    }


def url_features(urls: DataFrame) -> DataFrame:
    """Return each `url` with its lexical features."""
    return _parse_urls(urls).select(
        "url", *(value.alias(name) for name, value in _lexical_features().items())
    )


def label_by_words(
    urls: DataFrame, keywords: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Generate weak labels for use when no reviewed labels are available.

    A `url` is `blocked` if its host contains a keyword as a whole word. URLs without a host are dropped.
    """
    has_keyword = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(keywords)).cast("array<string>")
    )
    return (
        _parse_urls(urls)
        .filter(col("host") != "")
        .select("url", has_keyword.alias("blocked"))
    )


def _host_fold() -> Column:
    return pmod(F.hash("host"), lit(_HOST_FOLDS))


def _suffix_statistics(examples: DataFrame, suffix: str) -> DataFrame:
    """Compute the out-of-fold URL count and block rate for each suffix value and host fold."""
    out_of_fold_labels = (
        when(_host_fold() != fold, col("label")) for fold in range(_HOST_FOLDS)
    )
    stats_by_fold = (
        when(
            count(label) >= _MIN_URLS_PER_SUFFIX,
            struct(count(label).alias("n"), avg(label).alias("share")),
        )
        for label in out_of_fold_labels
    )
    stats_df = examples.groupBy(suffix).agg(
        array(*stats_by_fold).alias(f"{suffix}_figures")
    )
    return checkpoint_narrow(stats_df.filter(exists(f"{suffix}_figures", isnotnull)))


class UrlClassifier:
    """A gradient-boosted tree classifier trained on rows with a `url` and a `blocked` label.

    Suffix statistics (URL count and block rate) are computed from all distinct labelled rows. Each URL uses
    out-of-fold statistics to prevent label leakage from its own host. The trees are fitted on a sample of at most
    `max_examples` rows. Unlabelled rows are ignored. If there is only one class, it is predicted for every URL; if
    there are no labels, no URL is blocked.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        n_trees: int = 20,
        max_depth: int = 4,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ):
        labelled_df = labelled_df.select(
            "url", col("blocked").cast("double").alias("label")
        ).dropna(subset="label")
        examples = checkpoint_narrow(_parse_urls(labelled_df.distinct(), "label"))
        self._prior = examples.agg(avg("label")).first()[0] or 0.0
        self._model = None
        self._suffixes = {
            suffix: _suffix_statistics(examples, suffix)
            for suffix in ("top_level", "site", "section")
        }
        if 0 < self._prior < 1:
            sample_df = self._with_features(
                sample_at_most(examples, "url", max_examples, seed)
            )
            # Boosting scans the bounded sample once per level of every tree, so more partitions only add overhead.
            sample_df = sample_df.repartition(1).sortWithinPartitions("url", "label")
            train_df = checkpoint(
                sample_df.select(
                    "features",
                    col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
                )
            )
            self._model = GBTClassifier(
                maxIter=n_trees, maxDepth=max_depth, stepSize=0.2, seed=seed
            ).fit(train_df)

    def _with_features(self, parsed_df: DataFrame) -> DataFrame:
        features = list(_lexical_features().values())
        for suffix, stats_df in self._suffixes.items():
            parsed_df = skew_join(parsed_df, stats_df, suffix, "url", "left")
            oof_stats = col(f"{suffix}_figures")[_host_fold()]
            features += [
                coalesce(oof_stats["n"], lit(0)),
                coalesce(oof_stats["share"], lit(self._prior)),
            ]
        return parsed_df.withColumn(
            "features",
            array_to_vector(array(*(value.cast("double") for value in features))),
        )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `host`, `path` and `block_probability` columns, replacing any existing columns with those names."""
        scored_df = _parse_urls(urls, struct("*").alias("row"))
        probability = lit(self._prior)
        if self._model is not None:
            scored_df = self._model.transform(self._with_features(scored_df))
            probability = vector_to_array(col("probability"))[1]
        row = col("row").withField("host", col("host")).withField("path", col("path"))
        return scored_df.select(
            row.withField("block_probability", probability).alias("row")
        ).select("row.*")


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching `host` and `path`. Block rules win ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Adds `host`, `path`, `block_probability`, the deciding `rule` or null, and the `verdict`, allow or block.

    The host follows the first `://` and has A to Z in lower case; for a null URL or one without `://`, host and path
    are empty. The longest rule that fits decides, and of equally long ones a block. Where none fits, the classifier
    blocks above the threshold. If none is given, it is trained on `label_by_words` of these pages: rules state a policy
    for some sites, and would teach it nothing about the others. Every row stays, also repeated ones and those without
    an id; columns with the names of the results are replaced, and an empty table stays empty.
    """
    rule_match = _match_rule(rules)
    if classifier is None:
        classifier = UrlClassifier(label_by_words(pages))
    predicted_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule_match["verdict"], predicted_verdict)
    return classifier.score(pages).withColumns(
        {"rule": rule_match["rule"], "verdict": verdict}
    )
