"""Registry of jobs by name. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from yearloom.analysis.abatement import abatement_by_technology, avoided_emissions
from yearloom.analysis.demand import electricity_per_vehicle, element_demand_by_category
from yearloom.analysis.ensemble import (
    approx_ensemble_quantiles,
    category_pathway_percentiles,
    model_balanced_mean,
    shared_driver_groups,
)
from yearloom.analysis.metals import metal_per_avoided_co2
from yearloom.analysis.pathways import emission_drivers, net_zero_and_budget
from yearloom.analysis.power import (
    gross_capacity_additions,
    implied_capacity_factor,
    renewable_share_milestones,
)
from yearloom.coverage.demand import (
    demand_runs_without_transport,
    emission_scope_coverage,
    emissions_demand_coverage,
    supply_demand_overlap,
)
from yearloom.coverage.inventory import (
    approx_coverage_counts,
    approx_variable_overlap,
    reporting_coverage_rollup,
    time_step_profile,
)
from yearloom.coverage.regions import capacity_region_gaps
from yearloom.coverage.transport import (
    road_freight_side_by_side,
    transport_coverage_audit,
    transport_runs_without_road_passenger,
)
from yearloom.ingest.export import export_wide_csv, stratified_run_sample
from yearloom.ingest.load import clean_observations, load_wide_files
from yearloom.ingest.ratings import recategorize_observations
from yearloom.ingest.submissions import (
    observations_as_of,
    submission_change_report,
    submitted_value_history,
    upsert_submissions,
)
from yearloom.ingest.uploads import csv_upload_rejects, load_csv_uploads
from yearloom.interpolation.accuracy import (
    family_fill_error,
    spline_holdout_error,
    spline_overshoot_audit,
)
from yearloom.interpolation.totals import (
    balance_supply_to_world,
    complete_variable_tree,
)
from yearloom.interpolation.yearly import (
    interpolate_coarse_scales,
    interpolate_common_axis,
    interpolate_decade_knots,
    interpolate_shape_preserving,
)
from yearloom.learning.downscaling import downscale_coarse_runs, downscaling_error
from yearloom.learning.income_curves import (
    electricity_income_elasticity,
    vehicle_ownership_curve,
)
from yearloom.learning.infill import infill_transport_emissions
from yearloom.learning.labels import predict_category, predict_family
from yearloom.learning.membership import infer_region_membership
from yearloom.learning.pathways import (
    pathway_clusters,
    pathway_components,
    similar_pathways,
)
from yearloom.learning.plausibility import implausible_series_scores
from yearloom.learning.power_gaps import infill_power_counterfactual
from yearloom.learning.upscaling import upscale_regional_runs
from yearloom.learning.vehicles import infill_vehicle_stock
from yearloom.plans.build import build_all_products, build_with_derived_lists
from yearloom.plans.refresh import (
    refresh_emissions_incremental,
    refresh_published_products,
    refresh_supply_incremental,
)
from yearloom.plans.release import publish_product_release
from yearloom.products.capacity import renewable_capacity
from yearloom.products.emissions import (
    co2_emissions_yearly,
    co2_scopes_yearly,
    electricity_carbon_intensity,
)
from yearloom.products.income import family_mean_fill, gdp_per_capita_future
from yearloom.products.shares import abatement_growth_shares, growth_shares_since_2020
from yearloom.products.supply import electricity_supply_yearly
from yearloom.products.transport import non_rail_ratio, transport_electricity_future
from yearloom.quality.base_year import base_year_vetting, harmonize_to_base_year
from yearloom.quality.capture import ccs_sign_check, ccs_value_sample
from yearloom.quality.duplicates import duplicate_key_report
from yearloom.quality.product_rules import (
    counterfactual_gaps,
    supply_correction_impact,
    technology_split_audit,
)
from yearloom.quality.run_lists import (
    resolve_correction_chains,
    run_list_audit,
    wind_relabel_audit,
)
from yearloom.quality.spelling import (
    standardize_observations,
    unit_conflicts,
    variable_name_variants,
)
from yearloom.quality.sums import regions_against_world, variable_hierarchy_check
from yearloom.streaming.monitors import (
    stream_daily_intake,
    stream_revision_alerts,
    stream_run_readiness,
)
from yearloom.streaming.tables import (
    stream_clean_submissions,
    stream_latest_values,
    stream_supply_refresh,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        # Loading, merging and exporting
        load_wide_files,
        clean_observations,
        load_csv_uploads,
        csv_upload_rejects,
        upsert_submissions,
        submission_change_report,
        submitted_value_history,
        observations_as_of,
        recategorize_observations,
        export_wide_csv,
        stratified_run_sample,
        # Data products
        gdp_per_capita_future,
        family_mean_fill,
        transport_electricity_future,
        non_rail_ratio,
        renewable_capacity,
        electricity_supply_yearly,
        co2_emissions_yearly,
        co2_scopes_yearly,
        electricity_carbon_intensity,
        abatement_growth_shares,
        growth_shares_since_2020,
        # Building and refreshing
        build_all_products,
        build_with_derived_lists,
        publish_product_release,
        refresh_supply_incremental,
        refresh_emissions_incremental,
        refresh_published_products,
        # Coverage
        transport_coverage_audit,
        transport_runs_without_road_passenger,
        road_freight_side_by_side,
        demand_runs_without_transport,
        supply_demand_overlap,
        emissions_demand_coverage,
        emission_scope_coverage,
        reporting_coverage_rollup,
        time_step_profile,
        approx_coverage_counts,
        approx_variable_overlap,
        capacity_region_gaps,
        # Quality audits
        base_year_vetting,
        harmonize_to_base_year,
        ccs_sign_check,
        ccs_value_sample,
        duplicate_key_report,
        supply_correction_impact,
        technology_split_audit,
        counterfactual_gaps,
        run_list_audit,
        wind_relabel_audit,
        resolve_correction_chains,
        unit_conflicts,
        variable_name_variants,
        standardize_observations,
        variable_hierarchy_check,
        regions_against_world,
        # Interpolation and reconciliation
        spline_overshoot_audit,
        spline_holdout_error,
        family_fill_error,
        complete_variable_tree,
        balance_supply_to_world,
        interpolate_coarse_scales,
        interpolate_decade_knots,
        interpolate_common_axis,
        interpolate_shape_preserving,
        # Analyses
        avoided_emissions,
        abatement_by_technology,
        electricity_per_vehicle,
        element_demand_by_category,
        metal_per_avoided_co2,
        category_pathway_percentiles,
        approx_ensemble_quantiles,
        model_balanced_mean,
        shared_driver_groups,
        net_zero_and_budget,
        emission_drivers,
        renewable_share_milestones,
        implied_capacity_factor,
        gross_capacity_additions,
        # Machine learning
        downscale_coarse_runs,
        downscaling_error,
        electricity_income_elasticity,
        vehicle_ownership_curve,
        infill_transport_emissions,
        infill_vehicle_stock,
        infill_power_counterfactual,
        infer_region_membership,
        upscale_regional_runs,
        predict_category,
        predict_family,
        similar_pathways,
        pathway_clusters,
        pathway_components,
        implausible_series_scores,
        # Streaming
        stream_daily_intake,
        stream_run_readiness,
        stream_revision_alerts,
        stream_clean_submissions,
        stream_latest_values,
        stream_supply_refresh,
    )
}
