"""The end-to-end pipeline: ingest uploaded CSV files, train a model and screen a feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscreen.functions.labels import class_count_aggregates
from adscreen.functions.spam import SpamPattern
from adscreen.ledger.table import Ledger
from adscreen.model.forest import DEFAULT_FOREST, ForestSettings
from adscreen.model.fraud_model import FraudModel
from adscreen.operators.words import Dictionaries
from adscreen.plans.ingest import ingest_with_ids
from adscreen.plans.prepare import PreparedSets, prepare_sets
from adscreen.plans.screen import start_screening
from adscreen.schema import ARCHIVE_SCHEMA
from adscreen.sources import storage
from adscreen.sources.feed import Feed
from adscreen.sources.tables import repartition_if_needed
from adscreen.streaming.runner import DRAIN
from adscreen.streaming.screening import read_verdicts


@dataclass(frozen=True)
class PipelineInputs:
    """Inputs to a pipeline run: labelled CSV uploads for training, a feed to screen and reference data."""

    uploads: str
    feed: Feed
    starting_counts: DataFrame
    exempt: DataFrame
    patterns: Sequence[SpamPattern]
    dictionaries: Dictionaries


def run_all(
    spark: SparkSession,
    inputs: PipelineInputs,
    output_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Run every stage that has no output in ``output_dir`` yet, and return the result of :func:`summarize`.

    Stages exchange data only through persisted outputs, which are published when the stage completes.
    Rerunning after an interruption therefore skips the completed stages and retries the incomplete one.
    """
    ads_path = f"{output_dir}/ads"
    sets_path = f"{output_dir}/sets"
    model_path = f"{output_dir}/model"
    ledger = Ledger(spark, f"{output_dir}/ledger")

    if not storage.exists(spark, ads_path):
        ingest_with_ids(spark, inputs.uploads, ads_path)
    if not storage.exists(spark, sets_path):
        with storage.publishing(spark, sets_path) as staging_dir:
            prepare_sets(
                repartition_if_needed(
                    spark.read.schema(ARCHIVE_SCHEMA).parquet(ads_path)
                ),
                inputs.patterns,
                staging_dir,
            )
    if not storage.list_versions(spark, model_path):
        train = PreparedSets.read(spark, sets_path).train
        FraudModel.fit(train, inputs.patterns, inputs.dictionaries, settings).save(
            spark, model_path
        )
    if not ledger.exists():
        ledger.reset(inputs.starting_counts)

    verdicts_path = f"{output_dir}/verdicts"
    checkpoint = f"{output_dir}/checkpoint"
    start_screening(
        spark,
        inputs.feed,
        model_path,
        ledger.path,
        verdicts_path,
        checkpoint,
        inputs.exempt,
        DRAIN,
    ).awaitTermination()
    return summarize(spark, output_dir)


def summarize(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row of counts from the persisted outputs. ``first_blocked`` covers only the first delivery."""
    sets = PreparedSets.read(spark, f"{output_dir}/sets")
    status_by_metric = {
        "blocked": "blocked",
        "judged_fake": "fake",
        "judged_genuine": "genuine",
    }
    verdict_counts = (
        read_verdicts(spark, f"{output_dir}/verdicts")
        .groupBy("delivery_no")
        .agg(
            F.count("*").alias("stream_ads"),
            *[
                F.count_if(F.col("status") == status).alias(name)
                for name, status in status_by_metric.items()
            ],
        )
        .agg(
            *[F.sum(name).alias(name) for name in ("stream_ads", *status_by_metric)],
            F.min_by("blocked", "delivery_no").alias("first_blocked"),
        )
    )
    counts = {
        "train_ads": sets.train.count(),
        "test_ads": sets.test.count(),
        **verdict_counts.fillna(0).first().asDict(),
        "ledger_companies": Ledger(spark, f"{output_dir}/ledger").read().count(),
    }
    return sets.features.agg(*class_count_aggregates()).withColumns(
        {name: F.lit(n).cast("long") for name, n in counts.items()}
    )
