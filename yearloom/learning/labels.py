"""Classifiers that learn manually curated run labels from world pathways and propose labels for unlabelled runs."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat_ws, count, expr, lit

from yearloom.operators.reshape import pivot, drop_nulls
from yearloom.operators.runs import get_known_families, get_categorized_runs
from yearloom.operators.sampling import assign_holdout
from yearloom.operators.selection import (
    filter_variables,
    filter_world_co2,
    filter_world,
)
from yearloom.sources.csv_files import publish_csv
from yearloom.sources.datasets import VersionedDirectory
from yearloom.sources.scratch import stage
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import CO2, GDP, POPULATION, RUN_KEY

log = logging.getLogger(__name__)


def build_pathway_features(
    points: DataFrame, variables: dict[str, str], years: Sequence[int]
) -> DataFrame:
    """Pivot to one row per run and one column per variable and year (e.g. ``gdp_2050``), dropping incomplete runs."""
    columns = {
        f"{name}_{year}": f"{year} {variable}"
        for name, variable in variables.items()
        for year in years
    }
    filtered = filter_variables(points, variables.values()).filter(
        col("year").isin(*years)
    )
    with_pivot_key = filtered.withColumn("cell", concat_ws(" ", "year", "variable"))
    return drop_nulls(pivot(with_pivot_key, RUN_KEY, "cell", columns), *columns)


def fit_classifier(
    training: DataFrame, feature_cols: Sequence[str], seed: int
) -> PipelineModel | None:
    """Fit a model that maps ``feature_cols`` to a ``predicted`` label, or return None if ``training`` is empty.

    Uses a random forest, which is robust to the tenfold spikes and placeholder values in the pathways.
    """
    if training.isEmpty():
        return None
    # handleInvalid="keep" adds an extra class, so the forest has the two it requires even if all labels are the same.
    indexer = StringIndexer(
        inputCol="label",
        outputCol="label_index",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(training)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label_index", numTrees=40, maxDepth=7, seed=seed
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel(
        [
            assembler,
            forest.fit(indexer.transform(assembler.transform(training))),
            label_decoder,
        ]
    )


def label_runs(
    workspace: Workspace, name: str, features: DataFrame, labels: DataFrame, seed: int
) -> DataFrame:
    """Train a classifier on 80% of the labelled runs and predict ``label`` for all runs.

    Writes the ``model``, the ``predictions`` and their ``accuracy`` on the 20% holdout set under ``name``.
    The model is saved and reloaded before scoring, which verifies that the saved copy is usable.
    """
    runs = stage(
        assign_holdout(
            features.join(labels, RUN_KEY, "left"), col("label").isNotNull(), seed
        )
    )
    training = runs.filter(col("label").isNotNull() & ~col("held_out"))
    model = fit_classifier(
        training, [column for column in features.columns if column not in RUN_KEY], seed
    )
    if model is None:
        scored = runs.withColumn("predicted", lit(None).cast("string"))
    else:
        model_path = VersionedDirectory(
            workspace.spark, workspace.output / name / "model"
        ).publish(lambda path: model.save(str(path)))
        scored = PipelineModel.load(str(model_path)).transform(runs)
    predictions = workspace.dataset(f"{name}/predictions").write(
        scored.select(*RUN_KEY, "label", "held_out", "predicted")
    )

    is_correct = (col("predicted") == col("label")).cast("double")
    accuracy = predictions.filter("held_out").agg(
        count("*").alias("runs"), avg(is_correct).alias("accuracy")
    )
    log.info(
        "%s on held-out runs: %s",
        name,
        workspace.dataset(f"{name}/accuracy").write(accuracy).first().asDict(),
    )
    return predictions


def predict_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Learn warming categories from world CO2 pathways and propose one for runs excluded from the products."""
    workspace = Workspace(spark, data_dir, output_dir)
    features = build_pathway_features(
        filter_world_co2(workspace.table("observations")),
        {"co2": CO2},
        [2030, 2050, 2100],
    )
    labels = get_categorized_runs(workspace.table("run_categories")).withColumnRenamed(
        "category", "label"
    )
    return label_runs(workspace, "category_prediction", features, labels, seed)


def predict_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Learn socio-economic families from population and GDP and propose one for unlabelled runs.

    The proposals are also published as a CSV file with the schema of the family table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    variables = {"population": POPULATION, "gdp": GDP}
    years = [2050, 2100]
    # Trees split on one column at a time, so add income per capita as a derived feature.
    income_features = {
        f"income_{year}": expr(
            f"coalesce(try_divide(gdp_{year}, population_{year}), 0)"
        )
        for year in years
    }
    features = build_pathway_features(
        filter_world(workspace.table("observations")), variables, years
    ).withColumns(income_features)
    labels = get_known_families(workspace.table("run_families")).withColumnRenamed(
        "ssp", "label"
    )
    predictions = label_runs(workspace, "family_prediction", features, labels, seed)
    proposals = predictions.filter(col("label").isNull()).select(
        *RUN_KEY, col("predicted").alias("ssp")
    )
    publish_csv(
        drop_nulls(proposals, "ssp"),
        workspace.output / "family_prediction" / "proposals",
    )
    return predictions
