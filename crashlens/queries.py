"""Runnable queries: each function takes a SparkSession and the folder that holds the crash
tables as ``{folder}/{name}.parquet`` and returns the lazy result DataFrame.

These are the entry points a scheduler or notebook calls; the analyses themselves live in
:mod:`crashlens.plans` and take already-opened tables, so they work on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import approx, asked, clusters, coded, dependencies, etl, outcomes, patterns, places, profiling, release, report, risk_model, studies
from crashlens.runtime import job_output_dir
from crashlens.schemas import TABLE_NAMES
from crashlens.sources.readers import open_tables, scan_format, table_paths
from crashlens.sources.writers import sink_format


def _tables(spark: SparkSession, root: str, *names: str):
    return open_tables(spark, root, "parquet", names)


# The ten analyses in their crash-level form.


def male_death_records(spark: SparkSession, root: str) -> DataFrame:
    """Number of persons rows of males whose death counter exceeds two."""
    return coded.male_death_records(_tables(spark, root, "persons"))


def two_wheeler_units(spark: SparkSession, root: str) -> DataFrame:
    """Number of units rows whose body style contains ``MOTORCYCLE`` (police motorcycles too)."""
    return coded.two_wheeler_units(_tables(spark, root, "units"))


def fatal_no_airbag_makes(spark: SparkSession, root: str) -> DataFrame:
    """Top makes by (unit, person) pairs of a crash where a driver died and no airbag deployed."""
    return coded.fatal_no_airbag_makes(_tables(spark, root, "units", "persons"))


def licensed_hit_and_run(spark: SparkSession, root: str) -> DataFrame:
    """Number of (licensed person, hit-and-run unit) pairs sharing a crash."""
    return coded.licensed_hit_and_run(_tables(spark, root, "units", "persons"))


def top_state_without_females(spark: SparkSession, root: str) -> DataFrame:
    """Licence state with the most persons rows whose gender is known and not ``FEMALE``."""
    return coded.top_state_without_females(_tables(spark, root, "persons"))


def injury_makes_3rd_to_5th(spark: SparkSession, root: str) -> DataFrame:
    """Makes ranked 3rd to 5th by person casualties credited to every unit of the crash."""
    return coded.injury_makes_3rd_to_5th(_tables(spark, root, "units", "persons"))


def top_ethnicity_by_body_style(spark: SparkSession, root: str) -> DataFrame:
    """For each body style, the commonest ethnicity over (unit, person) pairs of a crash."""
    return coded.top_ethnicity_by_body_style(_tables(spark, root, "units", "persons"))


def alcohol_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Top driver ZIP codes by (person, alcohol-flagged unit) pairs sharing a crash."""
    return coded.alcohol_zip_codes(_tables(spark, root, "units", "persons"))


def insured_severe_no_property(spark: SparkSession, root: str) -> DataFrame:
    """Crash ids pairing insured units damaged above ``'DAMAGED 4'`` (text order) with ``'NONE'`` notes."""
    return coded.insured_severe_no_property(_tables(spark, root, "units", "damages"))


def speeding_makes(spark: SparkSession, root: str) -> DataFrame:
    """Top makes over (unit, charge, person) triples of a crash with a speed charge, a licensed
    person, a common colour and one of the alphabetically last plate states."""
    return coded.speeding_makes(_tables(spark, root, "units", "charges", "persons"))


def top_vehicle_colors(spark: SparkSession, root: str) -> DataFrame:
    """The k colours with most units rows, ``'NA'`` and NULL left out, ranked."""
    return coded.top_vehicle_colors(_tables(spark, root, "units"))


def top_states_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The k alphabetically last non-numeric plate state codes, with their units row counts."""
    return coded.top_states_by_name(_tables(spark, root, "units"))


# The ten questions as they are stated.


def crashes_with_male_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Number of crashes whose male persons' death counters sum to more than two."""
    return asked.crashes_with_male_deaths(_tables(spark, root, "persons"))


def two_wheeler_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct crashes with a unit whose body style contains ``MOTORCYCLE``."""
    return asked.two_wheeler_crashes(_tables(spark, root, "units"))


def fatal_no_airbag_makes_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Top makes counting each unit once, over crashes where a driver died without airbag."""
    return asked.fatal_no_airbag_makes_by_vehicle(_tables(spark, root, "units", "persons"))


def licensed_hit_and_run_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Number of hit-and-run units whose own driver holds a valid licence."""
    return asked.licensed_hit_and_run_vehicles(_tables(spark, root, "units", "persons"))


def top_state_female_free_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Licence state (not NULL, not ``'NA'``) with most distinct crashes that have no female."""
    return asked.top_state_female_free_crashes(_tables(spark, root, "persons"))


def injury_makes_by_own_unit(spark: SparkSession, root: str) -> DataFrame:
    """Makes ranked 3rd to 5th by injuries plus deaths recorded on their own units."""
    return asked.injury_makes_by_own_unit(_tables(spark, root, "units"))


def top_ethnicity_by_own_body_style(spark: SparkSession, root: str) -> DataFrame:
    """For each body style, the commonest ethnicity among the people of its own vehicles."""
    return asked.top_ethnicity_by_own_body_style(_tables(spark, root, "units", "persons"))


def alcohol_zip_codes_by_crash(spark: SparkSession, root: str) -> DataFrame:
    """Top driver ZIP codes by distinct crashes where that driver's own unit cites alcohol."""
    return asked.alcohol_zip_codes_by_crash(_tables(spark, root, "units", "persons"))


def insured_severe_no_property_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct property-free crashes with an insured unit damaged above level 4 on both scales."""
    return asked.insured_severe_no_property_count(_tables(spark, root, "units", "damages"))


def speeding_makes_by_driver(spark: SparkSession, root: str) -> DataFrame:
    """Top makes by units whose own licensed driver has a speed charge."""
    return asked.speeding_makes_by_driver(_tables(spark, root, "units", "charges", "persons"))


# Profiles and referential checks.


def column_value_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored values of chosen columns with their row counts, NULL included."""
    return profiling.column_value_domains(_tables(spark, root, "units", "persons"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and NULL count of every column of every table, one scan per table."""
    return profiling.null_profile(_tables(spark, root, *TABLE_NAMES))


def damage_scale_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each damage-scale label of either scale, its numeric level and its row count per scale."""
    return profiling.damage_scale_levels(_tables(spark, root, "units"))


def state_code_integer_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct plate state code with its row count and its integer reading, if any."""
    return profiling.state_code_integer_values(_tables(spark, root, "units"))


def person_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Person keys held by two or more rows: how many rows and how many distinct versions."""
    return profiling.person_key_duplicates(_tables(spark, root, "persons"))


def unit_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Unit keys held by two or more rows: how many rows and how many distinct versions."""
    return profiling.unit_key_duplicates(_tables(spark, root, "units"))


def orphan_persons(spark: SparkSession, root: str) -> DataFrame:
    """Persons whose (CRASH_ID, UNIT_NBR) matches no units row, counted per person key."""
    return profiling.orphan_persons(_tables(spark, root, "persons", "units"))


def orphan_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charges whose person key matches no persons row, counted per person key."""
    return profiling.orphan_charges(_tables(spark, root, "charges", "persons"))


def invalid_person_values(spark: SparkSession, root: str) -> DataFrame:
    """Persons rows breaking each plausibility rule; all rules appear, 0 when none break it."""
    return profiling.invalid_person_values(_tables(spark, root, "persons"))


def unit_total_injury_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Units rows whose total-injury counter differs from its three injury-class counters."""
    return profiling.unit_total_injury_mismatch(_tables(spark, root, "units"))


def unit_deaths_below_persons_killed(spark: SparkSession, root: str) -> DataFrame:
    """Units whose recorded death count is below the number of their own persons killed."""
    return profiling.unit_deaths_below_persons_killed(_tables(spark, root, "units", "persons"))


def charge_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Charges per offence text after folding case and spacing, with distinct persons charged."""
    return profiling.charge_category_counts(_tables(spark, root, "charges"))


def damage_property_categories(spark: SparkSession, root: str) -> DataFrame:
    """Damaged-property notes per normalised text, with distinct crashes."""
    return profiling.damage_property_categories(_tables(spark, root, "damages"))


def contributing_factor_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct units and crashes citing each contributing factor in any of the three columns."""
    return profiling.contributing_factor_crashes(_tables(spark, root, "units"))


def repeat_vehicles_by_vin(spark: SparkSession, root: str) -> DataFrame:
    """Valid VINs found in two or more distinct crashes, with the first and last crash id."""
    return profiling.repeat_vehicles_by_vin(_tables(spark, root, "units"))


def model_year_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Model-year count, range and mean per make over plausible years."""
    return profiling.model_year_by_make(_tables(spark, root, "units"))


def person_casualty_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each persons row's injuries plus deaths; NULL when either counter is NULL."""
    return profiling.person_casualty_totals(_tables(spark, root, "persons"))


# Outcome rates and breakdowns.


def endorsement_mix_by_licence_class(spark: SparkSession, root: str) -> DataFrame:
    """Distinct units per (driver licence class, endorsement) of the unit's own drivers."""
    return outcomes.endorsement_mix_by_licence_class(_tables(spark, root, "endorsements", "persons"))


def restriction_injury_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per licence restriction: units carrying it, and those with a killed or incapacitated person."""
    return outcomes.restriction_injury_outcomes(_tables(spark, root, "restrictions", "persons"))


def ethnicity_body_style_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons per (own vehicle body style, ethnicity), placeholders and NULLs included."""
    return outcomes.ethnicity_body_style_counts(_tables(spark, root, "units", "persons"))


def fatal_crashes_by_first_harm(spark: SparkSession, root: str) -> DataFrame:
    """Per first harmful event: distinct crashes, fatal crashes, and the fatal share."""
    return outcomes.fatal_crashes_by_first_harm(_tables(spark, root, "units", "persons"))


def hit_and_run_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per plate state: units, hit-and-run units (any of their rows flagged) and the share."""
    return outcomes.hit_and_run_by_state(_tables(spark, root, "units"))


def insured_share_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Per make: units, insured units (any of their rows insured) and the share."""
    return outcomes.insured_share_by_make(_tables(spark, root, "units"))


def killed_by_make_and_body_style(spark: SparkSession, root: str) -> DataFrame:
    """Per (make, body style) of the person's own vehicle: distinct persons and killed persons."""
    return outcomes.killed_by_make_and_body_style(_tables(spark, root, "units", "persons"))


def top_makes_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The k makes with most units within each plate state, ranked 1..k, ties by make."""
    return outcomes.top_makes_per_state(_tables(spark, root, "units"))


def restraint_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per restraint use: distinct persons, killed and incapacitated persons, and the death rate."""
    return outcomes.restraint_outcomes(_tables(spark, root, "persons"))


def helmet_outcomes_motorcycles(spark: SparkSession, root: str) -> DataFrame:
    """Per helmet use of people on motorcycles: distinct persons, killed persons and the rate."""
    return outcomes.helmet_outcomes_motorcycles(_tables(spark, root, "persons", "units"))


def age_band_severity(spark: SparkSession, root: str) -> DataFrame:
    """Persons rows per (age band, injury severity), repeats included."""
    return outcomes.age_band_severity(_tables(spark, root, "persons"))


def alcohol_positive_drivers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per driver licence state: distinct drivers, those with a positive alcohol result, the share."""
    return outcomes.alcohol_positive_drivers_by_state(_tables(spark, root, "persons"))


def unlicensed_driver_share_by_plate_state(spark: SparkSession, root: str) -> DataFrame:
    """Per plate state: units with a driver, those driven by an unlicensed driver, the share."""
    return outcomes.unlicensed_driver_share_by_plate_state(_tables(spark, root, "units", "persons"))


# Approximate aggregates.


def approx_distinct_crashes_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct crashes per driver licence state (NULL as a group)."""
    return approx.approx_distinct_crashes_by_state(_tables(spark, root, "persons"))


def approx_make_distinct_vins(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct valid VINs per make (NULL as a group)."""
    return approx.approx_make_distinct_vins(_tables(spark, root, "units"))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate age quartiles per injury severity over ages 1 to 120."""
    return approx.approx_age_quantiles(_tables(spark, root, "persons"))


def approx_top_driver_zips(spark: SparkSession, root: str) -> DataFrame:
    """The k most frequent stored driver ZIP texts with their counts."""
    return approx.approx_top_driver_zips(_tables(spark, root, "persons"))


# Cleaning and shaping jobs. Jobs that write replace their own folder under the session's
# shared output folder (see crashlens.runtime) and return what was written.


def load_crash_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the six crash tables opened from the folder."""
    return etl.table_row_counts(open_tables(spark, root, "parquet"))


def crash_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per crash in units or persons: units, persons, killed persons, hit-and-run flag."""
    return etl.crash_summary(_tables(spark, root, "units", "persons"))


def zip_code_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Each stored driver ZIP text with the five-digit ZIP code read from it and its row count."""
    return etl.zip_code_normalized(_tables(spark, root, "persons"))


def person_unit_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every persons row with its own vehicle's attributes (NULLs where no unit matches),
    written to the job's output folder, replacing the last run, and read back."""
    out = job_output_dir(spark, "person_unit_wide")
    sink_format(etl.person_unit_wide(_tables(spark, root, "persons", "units")), out, "parquet")
    return spark.read.parquet(out)


def units_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Units without exact repeated rows (re-reports stay), written to the job's output
    folder, replacing the last run, and read back."""
    out = job_output_dir(spark, "units_deduplicated")
    sink_format(etl.units_deduplicated(_tables(spark, root, "units")), out, "parquet")
    return scan_format(spark, out, "parquet", "units")


def quarantine_bad_units(spark: SparkSession, root: str) -> DataFrame:
    """Units rows split into a clean table and a quarantine table with reasons, both written
    to the job's output folder; returns rows per reason as read back from the two tables."""
    out = job_output_dir(spark, "quarantine_bad_units")
    etl.quarantine_units(_tables(spark, root, "units")["units"], f"{out}/clean", f"{out}/quarantine")
    return etl.reason_counts(spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/quarantine"))


def _report_settings(spark: SparkSession, root: str, variant: str) -> dict:
    return {
        "inputs": table_paths(root, "parquet"),
        "input_format": "parquet",
        "output": job_output_dir(spark, f"crash_report_{variant}"),
        "output_format": "csv",
        "variant": variant,
    }


def crash_report_coded(spark: SparkSession, root: str) -> DataFrame:
    """The whole report job over the folder's tables with crash-level definitions; returns the
    written report."""
    return report.run_report(spark, _report_settings(spark, root, "coded"))


def crash_report_asked(spark: SparkSession, root: str) -> DataFrame:
    """The whole report job over the folder's tables with per-entity definitions; returns the
    written report."""
    return report.run_report(spark, _report_settings(spark, root, "asked"))


# Graph and model jobs.


def vehicle_crash_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Crashes linked through shared valid VINs: each crash's cluster id (its smallest crash
    id), the cluster's crash count and its distinct VINs."""
    return clusters.vehicle_crash_clusters(_tables(spark, root, "units"))


def fatality_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores of held-out persons: ``CRASH_ID, UNIT_NBR, PRSN_NBR, label, score``."""
    return risk_model.fatality_risk_model(_tables(spark, root, "persons", "units"))


def top_offence_states(spark: SparkSession, root: str) -> DataFrame:
    """The k plate states (not NULL, ``'NA'`` or numeric) with most charges on their units."""
    return asked.top_offence_states(_tables(spark, root, "units", "charges"))


def report_table_coded(spark: SparkSession, root: str) -> DataFrame:
    """The ten-row report with crash-level definitions, without writing it."""
    return report.report_table(open_tables(spark, root, "parquet")).select("analysis_no", "result")


def deaths_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Killed persons per hour of day of death; hour NULL when the time is missing or invalid."""
    return outcomes.deaths_by_hour_of_day(_tables(spark, root, "persons"))


def bac_level_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per blood-alcohol band of tested persons: distinct persons, those killed, and the rate."""
    return outcomes.bac_level_outcomes(_tables(spark, root, "persons"))


def ejection_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Ejection and deaths of people by restraint use."""
    return studies.ejection_outcomes(_tables(spark, root, "persons"))


def driver_drug_results(spark: SparkSession, root: str) -> DataFrame:
    """Drivers by drug category and drug test result, with alcohol results and deaths."""
    return studies.driver_drug_results(_tables(spark, root, "persons"))


def transporter_workload(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles and crashes by transporter, with its main destination."""
    return studies.transporter_workload(_tables(spark, root, "units"))


def offences_charged_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of offences charged to one person, with their lift over chance."""
    return studies.offences_charged_together(_tables(spark, root, "charges"))


def collision_partner_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Deaths by own and partner's body style in two-vehicle crashes."""
    return studies.collision_partner_deaths(_tables(spark, root, "units", "persons"))


def adjusted_death_odds(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted odds ratios of death for four risk factors."""
    return studies.adjusted_death_odds(_tables(spark, root, "persons"))


def person_public_release(spark: SparkSession, root: str) -> DataFrame:
    """The publishable person table, written to the job's output folder and read back."""
    out = job_output_dir(spark, "person_public_release")
    sink_format(studies.person_public_release(_tables(spark, root, "persons")), out, "parquet")
    return spark.read.parquet(out)


def unit_case_files(spark: SparkSession, root: str) -> DataFrame:
    """Nested case files of all vehicles, written to the job's output folder and read back."""
    out = job_output_dir(spark, "unit_case_files")
    sink_format(studies.unit_case_files(_tables(spark, root, "units", "persons", "charges", "endorsements", "restrictions")), out, "parquet")
    return spark.read.parquet(out)


def severity_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """People and deaths by state, make and body style, with all subtotals."""
    return patterns.severity_subtotals(_tables(spark, root, "units", "persons"))


def matched_belt_effect(spark: SparkSession, root: str) -> DataFrame:
    """Deaths of unbelted people against those of belted people of nearest age."""
    return patterns.matched_belt_effect(_tables(spark, root, "persons"))


def death_rate_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Death rates by person type and restraint use with confidence intervals."""
    return patterns.death_rate_intervals(_tables(spark, root, "persons"))


def risk_factor_sets(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of circumstances that are frequent among people killed."""
    return patterns.risk_factor_sets(_tables(spark, root, "units", "persons"))


def make_death_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Deaths by make against those to expect from people, belts and body styles."""
    return patterns.make_death_ratio(_tables(spark, root, "units", "persons"))


def _with_places(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Crash tables by name, and the two tables of places beside them."""
    extra = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in names if name not in TABLE_NAMES}
    return extra | _tables(spark, root, *(name for name in names if name in TABLE_NAMES))


def crash_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Where severe crashes concentrate."""
    return places.crash_hotspots(_with_places(spark, root, "persons", "crash_locations"))


def transporter_distance(spark: SparkSession, root: str) -> DataFrame:
    """How far each transporter takes the vehicles it removes."""
    return places.transporter_distance(_with_places(spark, root, "units", "crash_locations", "tow_places"))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the vehicle records that nearly determine another; the records that break such a rule are written
    to the job's output folder."""
    units = _tables(spark, root, "units")["units"]
    found = dependencies.find_dependencies(units)
    sink_format(dependencies.breaking_rows(units, found), job_output_dir(spark, "column_dependencies"), "parquet")
    return found


def person_release_by_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The person table with ages and ZIP codes as shared ranges, written to the job's output folder and read back."""
    out = job_output_dir(spark, "person_release_by_ranges")
    sink_format(release.person_release_by_ranges(_tables(spark, root, "persons")["persons"]), out, "parquet")
    return spark.read.parquet(out)
