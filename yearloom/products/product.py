"""Shared product build logic: input change detection and data quality reports."""

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from yearloom import __version__
from yearloom.operators.series import preaggregate_points, find_conflicting_keys
from yearloom.session import Result, alongside, run_concurrently
from yearloom.sources.csv_files import publish_csv, read_csv
from yearloom.sources.schemas import TABLE_SCHEMAS, conform_to_schema
from yearloom.sources.scratch import staged
from yearloom.sources.tables import Workspace
from yearloom.vocabulary import RUN_REGION_YEAR_KEY, REGIONAL_SERIES_KEY

log = logging.getLogger(__name__)


def first_unit() -> Column:
    """Return an aggregate expression for the first non-null unit, ordered by run, region, year and variable."""
    keyed_unit = when(
        col("unit").isNotNull(), struct(*RUN_REGION_YEAR_KEY, "variable", "unit")
    )
    return F.min(keyed_unit)["unit"]


def publish_report(workspace: Workspace, job: str, name: str, df: DataFrame) -> None:
    """Publish ``df`` as ``reports/<job>/<name>``, and log a warning if it is not empty."""
    dataset = workspace.dataset(_report_name(job, name))
    if count := dataset.write(df).count():
        log.warning("%s: %d rows of %s, see %s", job, count, name, dataset.location)


def _report_name(job: str, name: str) -> str:
    return f"reports/{job}/{name}"


class Build(ExitStack):
    """Context for one product build. Reports and checks run concurrently and finish before the product is published."""

    def __init__(self, workspace: Workspace, product: str):
        super().__init__()
        self.work = workspace
        self.product = product

    def lookups(self, *names: str) -> list[DataFrame]:
        """Snapshot lookup tables as CSV in the product's report directory, and read the snapshots back.

        These tables are edited manually without notice, so the snapshots record which entries the build used.
        """

        def snapshot_table(name: str) -> DataFrame:
            snapshot_dir = publish_csv(
                self.work.table(name),
                self.work.output / _report_name(self.product, name),
            )
            return read_csv(self.work.spark, snapshot_dir, TABLE_SCHEMAS[name])

        return run_concurrently(self.work.spark, snapshot_table, names)

    def start(self, task: Callable[[], Result]) -> Future[Result]:
        """Run ``task`` concurrently with the build. If it raises, the product is not published."""
        return self.enter_context(alongside(self.work.spark, task))

    def report(self, name: str, build_report: Callable[[], DataFrame]) -> None:
        """Run ``build_report`` in the background and publish its result as a report on the product."""
        self.start(
            lambda: publish_report(self.work, self.product, name, build_report())
        )

    def report_conflicts(self, observations: DataFrame) -> None:
        """Report duplicate keys with conflicting values. The product uses the maximum value."""
        self.report(
            "conflicting_keys",
            lambda: find_conflicting_keys(observations, REGIONAL_SERIES_KEY),
        )

    def in_common_unit(
        self, observations: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform``, set ``unit`` to the observations' first unit, and report mixed units and conflicts.

        The observations are scanned and grouped once: ``transform`` and the reports share the output of
        ``preaggregate_points``.
        """
        inputs = self.enter_context(
            staged(
                self.work.spark,
                preaggregate_points(observations, [*REGIONAL_SERIES_KEY, "unit"]),
            )
        )
        inputs_with_year = inputs.withColumnRenamed("first_year", "year")
        unit_future = self.start(
            lambda: inputs_with_year.agg(
                first_unit(), F.min("unit") != F.max("unit")
            ).first()
        )
        result = transform(inputs)
        unit, has_mixed_units = unit_future.result()
        unit_counts = inputs.groupBy("unit").agg(F.sum("points").alias("count"))
        self.report(
            "mixed_units", lambda: unit_counts.filter(lit(bool(has_mixed_units)))
        )
        self.report_conflicts(inputs)
        return result.withColumn("unit", lit(unit).cast("string"))


@dataclass(frozen=True, eq=False)
class Product:
    """A dataset that ``recipe`` computes from input ``tables`` and ``upstream`` products, configured by ``settings``.

    ``key`` lists the columns used to match rows between two versions of the dataset.
    """

    name: str
    schema: StructType
    key: Sequence[str]
    recipe: Callable[[Build], DataFrame]
    tables: Sequence[str] = ()
    upstream: Sequence["Product"] = ()
    settings: Sequence[str] = ()

    def lineage(self) -> list["Product"]:
        """Return all upstream products in topological order, followed by this product."""
        return list(
            dict.fromkeys(
                [
                    *(
                        product
                        for dependency in self.upstream
                        for product in dependency.lineage()
                    ),
                    self,
                ]
            )
        )

    def provide(self, workspace: Workspace) -> DataFrame:
        """Bring the product and its upstream products up to date, and return the published data."""
        build_products(workspace, [self])
        return self.read(workspace)

    def read(self, workspace: Workspace) -> DataFrame:
        """Read the published product and validate it against its schema."""
        return conform_to_schema(
            workspace.dataset(self.name).read(), self.schema, self.name
        )

    def is_current(self, workspace: Workspace) -> bool:
        """Return whether this and all upstream products were built from the current inputs and not refreshed since."""
        return all(
            (workspace.dataset(product.name).marker() or {}).get("inputs")
            == product._describe_inputs(workspace)
            for product in self.lineage()
        )

    def build(self, workspace: Workspace, force: bool = False) -> bool:
        """Write the product unless it was already built from the same inputs. Return whether it was written.

        Any refresh is rolled back first, since its submissions are not among the inputs. The rollback copies no rows,
        even after a compaction, as long as the originally built version still exists.
        """
        dataset = workspace.dataset(self.name)
        dataset.undo_upserts()
        build_marker = (dataset.marker() or {}).get("built")
        if build_marker and all(
            (dataset.location / folder).exists() for folder in build_marker["folders"]
        ):
            dataset.publish(lambda folder: build_marker)
        inputs = self._describe_inputs(workspace)
        if not force and (dataset.marker() or {}).get("inputs") == inputs:
            log.info("%s is up to date", self.name)
            return False
        with Build(workspace, self.name) as build:
            df = conform_to_schema(self.recipe(build), self.schema, self.name)
            dataset.write(df, check=lambda written: build.close(), inputs=inputs)
        log.info("%s written to %s", self.name, dataset.location)
        return True

    def refresh(
        self, workspace: Workspace, updates: DataFrame, runs: DataFrame
    ) -> DataFrame:
        """Upsert ``updates`` into the built product, replacing all rows of ``runs``, and return the full product."""
        dataset = workspace.dataset(self.name)
        return dataset.upsert(
            conform_to_schema(updates, self.schema, self.name),
            runs,
            inputs="refreshed",
            built=dataset.marker(),
        )

    def _describe_inputs(self, workspace: Workspace) -> dict:
        return {
            "library": __version__,
            "tables": {name: workspace.fingerprint(name) for name in self.tables},
            "upstream": {
                dependency.name: workspace.dataset(dependency.name).marker()["folders"]
                for dependency in self.upstream
            },
            "settings": {
                name: workspace.settings[name]
                for name in self.settings
                if workspace.settings.get(name)
            },
        }


def build_products(
    workspace: Workspace, targets: Iterable[Product], force: bool = False
) -> list[str]:
    """Bring ``targets`` and their upstream products up to date. Return the names of the products written.

    All input schemas are validated before anything is written. Each product starts as soon as its dependencies
    finish, so independent products build concurrently.
    """
    products = list(
        dict.fromkeys(product for target in targets for product in target.lineage())
    )
    tables = {table for product in products for table in product.tables}
    # Fingerprint the tables first, so that a change made during this build is detected by the next one.
    run_concurrently(
        workspace.spark,
        lambda name: (workspace.fingerprint(name), workspace.table(name)),
        tables,
    )
    futures: dict[Product, Future[bool]] = {}

    def build_when_ready(product: Product) -> bool:
        for dependency in product.upstream:
            futures[dependency].result()
        return product.build(workspace, force)

    with ExitStack() as stack:
        for product in products:
            futures[product] = stack.enter_context(
                alongside(workspace.spark, partial(build_when_ready, product))
            )
    return [product.name for product in products if futures[product].result()]
