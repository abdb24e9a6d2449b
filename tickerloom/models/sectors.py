"""Naive Bayes classifier that predicts a listing's sector from its name, market cap and returns.

The model is a table of (feature, sector, intercept, slope), and a sector's log-odds for a listing
is the sum of intercept + slope * value over the listing's features. Every listing has the bias
feature 'any', which encodes the prior. Name tokens and the market cap's order of magnitude are count
features; each month's standardized return is modelled as Gaussian around its sector's mean. Training
is one aggregation and prediction is one join, with no limit on vocabulary size or number of sectors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import named_columns
from tickerloom.functions.statistics import stdev
from tickerloom.functions.values import ascii_lower
from tickerloom.operators.cross_section import RANK_DECIMALS
from tickerloom.operators.skew import join_skewed
from tickerloom.schemas import LISTING_KEY_SCHEMA
from tickerloom.workspace import checkpoint

# Pseudocount, in listings, that shrinks sector estimates towards the market-wide estimate.
_SMOOTHING = 3
# A token that appears in only one name does not generalize to other listings.
_MIN_LISTINGS_PER_FEATURE = 2
_RETURN_LIMIT = 0.5
_HOLDOUT_MODULUS = 5
_WORD_PATTERN = r"\p{L}+"


def with_split(companies: DataFrame) -> DataFrame:
    """Add `data_split` ('unlabelled', 'train' or 'holdout'), hashing by symbol to prevent train/holdout leakage."""
    split_expr = f"""CASE
        WHEN sector IS NULL OR {ascii_lower('sector')} IN ('', 'n/a') THEN 'unlabelled'
        WHEN crc32(symbol) % {_HOLDOUT_MODULUS} = 0 THEN 'holdout'
        ELSE 'train'
    END AS data_split"""
    return companies.selectExpr(
        *LISTING_KEY_SCHEMA, split_expr, "sector", "company_name", "mkt_cap_usd"
    )


def build_features(listings: DataFrame, panel: DataFrame) -> DataFrame:
    """Build a (feature, value) array for each listing from `with_split`. Only return features have a value."""
    name_tokens = f"regexp_extract_all(coalesce({ascii_lower('company_name')}, ''), r'{_WORD_PATTERN}', 0)"
    word_features = f"transform(array_distinct({name_tokens}), word -> 'word:' || word)"
    cap_feature = "'cap:' || coalesce(string(floor(log10(mkt_cap_usd))), 'none')"
    count_features = f"transform(array('any', {cap_feature}) || {word_features}, feature -> struct(feature, double(NULL) AS value))"
    return listings.join(
        _standardized_return_features(panel), "symbol", "left"
    ).selectExpr(
        *LISTING_KEY_SCHEMA,
        "data_split",
        "sector",
        f"{count_features} || coalesce(moves, array()) AS features",
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit the model on the training split of the `build_features` output."""
    train_df = examples.filter("data_split = 'train'")
    sector_counts_df = train_df.groupBy("sector").count()
    priors_df = sector_counts_df.withColumn(
        "prior", F.col("count") / train_df.selectExpr("count(*)").scalar()
    )
    grouped = train_df.selectExpr("sector", "inline(features)").groupBy(
        "feature", "sector"
    )
    stats_df = join_skewed(
        checkpoint(grouped.agg(*named_columns(n="count(*)", total="sum(value)"))),
        priors_df,
        ["sector"],
    )
    window = "OVER (PARTITION BY feature)"
    pooled_df = stats_df.selectExpr(
        "*",
        f"sum(n) {window} AS n_overall",
        f"sum(total) {window} / sum(n) {window} AS mean",
    )
    smoothed_df = pooled_df.filter(
        f"n_overall >= {_MIN_LISTINGS_PER_FEATURE} OR feature = 'any'"
    ).selectExpr("*", f"(total - n * mean) / (n + {_SMOOTHING}) AS shift")
    intercept_expr = f"""CASE
        WHEN feature = 'any' THEN ln(prior)
        WHEN shift IS NULL THEN log1p(n / ({_SMOOTHING} * prior))
        ELSE -shift * (mean + shift / 2)
    END AS intercept"""
    return smoothed_df.selectExpr(
        "feature", "sector", intercept_expr, "coalesce(shift, 0D) AS slope"
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the most probable sector for each listing, with its probability as `confidence`."""
    listing_cols = [*LISTING_KEY_SCHEMA, "data_split", "sector"]
    weights_df = model.withColumnRenamed("sector", "candidate")
    terms_df = join_skewed(
        examples.selectExpr(*listing_cols, "inline(features)"),
        weights_df,
        ["feature"],
        "left",
    )
    log_odds_df = terms_df.groupBy(*listing_cols, "candidate").agg(
        *named_columns(
            log_odds=f"round(sum(intercept + slope * coalesce(value, 0D)), {RANK_DECIMALS})"
        )
    )
    top_sector_df = log_odds_df.groupBy(listing_cols).agg(
        *named_columns(
            best="max(struct(log_odds, candidate))", all_odds="collect_list(log_odds)"
        )
    )
    return top_sector_df.selectExpr(
        *listing_cols,
        "best.candidate AS predicted_sector",
        "try_divide(1, aggregate(sort_array(all_odds), 0D, (s, x) -> s + exp(x - best.log_odds))) AS confidence",
    )


def holdout_accuracy(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row with the holdout accuracy of the model and of the training majority-class baseline."""
    majority_sector = (
        model.filter("feature = 'any'")
        .selectExpr("max(struct(intercept, sector)).sector")
        .scalar()
    )
    return (
        predictions.filter("data_split = 'holdout'")
        .withColumn("commonest", majority_sector)
        .selectExpr(
            "count(*) AS n_holdout",
            "avg(int(predicted_sector = sector)) AS accuracy",
            "avg(int(commonest = sector)) AS baseline_accuracy",
        )
    )


def _standardized_return_features(panel: DataFrame) -> DataFrame:
    """Build features from each symbol's returns, clipped and standardized to zero mean and unit variance."""
    window = "OVER (PARTITION BY symbol)"
    return (
        panel.filter("ret IS NOT NULL")
        .selectExpr(
            "*", f"greatest(-{_RETURN_LIMIT}, least({_RETURN_LIMIT}, ret)) AS limited"
        )
        .selectExpr(
            "*",
            f"try_divide(limited - avg(limited) {window}, {stdev('limited', window)}) AS value",
        )
        .filter("value IS NOT NULL")
        .groupBy("symbol")
        .agg(
            *named_columns(
                moves="collect_list(struct(concat('return:', trade_date) AS feature, value))"
            )
        )
    )
