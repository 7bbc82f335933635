"""Cross-validation, backtesting and hyperparameter tuning for the price model."""

import datetime
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep import sizing
from doorstep.operators import cleaning
from doorstep.pricing.features import compute_feature_means
from doorstep.pricing.model import (
    PREDICTION,
    Boosting,
    PriceModel,
    TrainingSet,
    absolute_error,
)
from doorstep.scratch import materialize
from doorstep.sources.stores import create_small_df

BACKTEST_WEEKS = (3, 2, 1)

_MAX_CONCURRENT_FITS = 12
_SCORE_SCHEMA = "train_rows bigint, test_rows bigint, baseline_mae double, rounds int, model_mae double"


class Score(NamedTuple):
    """Holdout error of a model and of a baseline that always predicts the training mean."""

    train_rows: int
    test_rows: int
    baseline_mae: float | None
    rounds: int
    model_mae: float | None


def cross_validate(
    clean_df: DataFrame, num_folds: int = 5, settings: Boosting = Boosting()
) -> DataFrame:
    """Return one score per fold. Folds are assigned by listing id to prevent train/test leakage."""
    spark = clean_df.sparkSession
    fold = F.coalesce(F.pmod("id", num_folds), F.lit(0))
    scores = _run_fits_concurrently(
        clean_df,
        lambda i: _fit_and_score(
            clean_df.where(fold != i), clean_df.where(fold == i), settings
        ),
        range(num_folds),
    )
    rows = [(i, *score) for i, score in enumerate(scores) if score.test_rows]
    return create_small_df(spark, rows, f"fold int, {_SCORE_SCHEMA}")


def backtest(
    clean_df: DataFrame,
    cutoffs: Sequence[datetime.date],
    horizon: datetime.timedelta = datetime.timedelta(days=7),
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Score each cutoff: train on rows ingested by then and test on the following ``horizon``."""
    spark = clean_df.sparkSession
    ingest_date = F.col("ingest_date")

    def score_cutoff(cutoff: datetime.date) -> Score:
        is_test = (ingest_date > cutoff) & (ingest_date <= cutoff + horizon)
        return _fit_and_score(
            clean_df.where(ingest_date <= cutoff), clean_df.where(is_test), settings
        )

    rows = [
        (day, *score)
        for day, score in zip(
            cutoffs, _run_fits_concurrently(clean_df, score_cutoff, cutoffs)
        )
    ]
    return create_small_df(spark, rows, f"cutoff date, {_SCORE_SCHEMA}")


def backtest_last_weeks(
    records: DataFrame, settings: Boosting = Boosting()
) -> DataFrame:
    """Backtest on records with cutoffs three, two and one weeks before the latest ingest date."""
    max_date = records.agg(F.max("ingest_date")).first()[0]
    cutoffs = (
        [max_date - datetime.timedelta(weeks=n) for n in BACKTEST_WEEKS]
        if max_date
        else []
    )
    clean_df = cleaning.fill_missing_values(
        cleaning.get_first_occurrences(records.where(cleaning.is_valid_record()))
    )
    return backtest(materialize(clean_df), cutoffs, settings=settings)


def tune(
    clean_df: DataFrame,
    depths: Sequence[int] = (6, 8),
    learning_rates: Sequence[float] = (0.05, 0.1),
    settings: Boosting = Boosting(),
) -> tuple[PriceModel, DataFrame]:
    """Return the best model and all scores of a grid search, validating on ids divisible by 5."""
    spark = clean_df.sparkSession
    is_validation = F.pmod("id", 5).eqNullSafe(0)
    train_df = clean_df.where(~is_validation)
    validation_df = clean_df.where(is_validation)
    training_set = TrainingSet.prepare(train_df, compute_feature_means(train_df))
    param_grid = sorted(product(depths, learning_rates))

    def fit_candidate(params: tuple[int, float]) -> PriceModel:
        return training_set.fit(
            replace(settings, depth=params[0], learning_rate=params[1])
        )

    models = _run_fits_concurrently(train_df, fit_candidate, param_grid)
    scores = _score(models, training_set.size, validation_df)
    best_index = min(range(len(param_grid)), key=lambda i: scores[i].model_mae or 0)
    report = create_small_df(
        spark,
        [(*param_grid[i], *score, i == best_index) for i, score in enumerate(scores)],
        f"depth int, learning_rate double, {_SCORE_SCHEMA}, best boolean",
    )
    column_mapping = {"test_rows": "validation_rows", "model_mae": "validation_mae"}
    return models[best_index], report.withColumnsRenamed(column_mapping)


def _fit_and_score(
    train_df: DataFrame, test_df: DataFrame, settings: Boosting
) -> Score:
    """Fit and score a model. Imputation values and encodings come from the training data only."""
    if train_df.isEmpty() or test_df.isEmpty():
        return Score(train_df.count(), test_df.count(), None, settings.rounds, None)
    training_set = TrainingSet.prepare(train_df, compute_feature_means(train_df))
    return _score([training_set.fit(settings)], training_set.size, test_df)[0]


def _score(
    models: Sequence[PriceModel], train_rows: int, test_df: DataFrame
) -> list[Score]:
    """Score models in a single pass. They must share a training set, and thus its encodings."""
    prediction_cols = [f"{PREDICTION}_{i}" for i in range(len(models))]
    df = models[0].encode(test_df)
    for prediction_col, model in zip(prediction_cols, models):
        df = model.predict_encoded(df).withColumnRenamed(PREDICTION, prediction_col)
    test_rows, baseline_mae, *model_maes = df.agg(
        F.count("*"),
        F.avg(absolute_error(F.lit(models[0].encodings.mean_price))),
        *[F.avg(absolute_error(prediction_col)) for prediction_col in prediction_cols],
    ).first()
    return [
        Score(train_rows, test_rows, baseline_mae, model.settings.rounds, model_mae)
        for model, model_mae in zip(models, model_maes)
    ]


def _run_fits_concurrently(
    listings: DataFrame, fit_fn: Callable, fit_args: Iterable
) -> list:
    """Run independent fits concurrently, since each is a long chain of short jobs with idle gaps.

    Each fit caches its own copy of ``listings`` and reads it for every tree level, so concurrency
    is limited to the number of copies that fit in cluster memory.
    """
    spark = listings.sparkSession
    max_copies = (
        sizing.get_parallelism(spark)
        * sizing.MAX_ROWS_PER_TASK
        // max(1, listings.count())
    )
    with ThreadPoolExecutor(max(1, min(max_copies, _MAX_CONCURRENT_FITS))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), arg)
            for arg in fit_args
        ]
        return [future.result() for future in futures]
