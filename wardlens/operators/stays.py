"""Patient timelines: stays, index admissions, readmissions and episodes.

An *acute visit* is an inpatient or emergency visit with a non-null patient and start time. A *stay*
is an acute visit that has ended. A patient's stays are ordered by start, end and ID, across
hospitals. An *index admission* is a first stay, or one that follows the previous stay by more than
the washout period. A stay is *readmitted* if another acute visit starts within the readmission
window after its end, both bounds inclusive.

No step self-joins a patient's visits. Each is a single ordered pass over the timeline, which
``apply_per_group`` range-partitions for patients with too many visits for one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.concepts import EMERGENCY, INPATIENT
from wardlens.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from wardlens.plans.groups import RegularGroups, max_before, apply_per_group, sum_before
from wardlens.program import HRRP, Category, Program

PATIENT_KEYS = ["person_id"]
START_COLUMN = "visit_start_datetime"
END = "visit_end_datetime"
VISIT_COLUMNS = ["visit_occurrence_id", "person_id", "hospital_id", START_COLUMN, END]
FLAG_COLUMNS = [*VISIT_COLUMNS, "los_hours", "readmitted_30d"]
_STAY_ORDER = [START_COLUMN, END, "visit_occurrence_id"]


def is_acute() -> Column:
    """Return whether a visit is an inpatient or emergency visit."""
    return F.col("visit_concept_id").isin(INPATIENT, EMERGENCY)


def filter_dated_visits(visits: DataFrame) -> DataFrame:
    """Return visits of any type with a non-null patient and start time."""
    return visits.filter(
        F.col("person_id").isNotNull() & F.col(START_COLUMN).isNotNull()
    )


def filter_acute_visits(visits: DataFrame) -> DataFrame:
    """Return acute visits, including those with no end time, without deduplicating."""
    return filter_dated_visits(visits).filter(is_acute())


def filter_stays(visits: DataFrame) -> DataFrame:
    """Return acute visits that have ended, without deduplicating."""
    return (
        filter_acute_visits(visits)
        .filter(F.col(END).isNotNull())
        .select(*VISIT_COLUMNS)
    )


def stays(visits: DataFrame) -> DataFrame:
    """Return one row per stay, with the length of stay in whole hours."""
    return filter_stays(visits).distinct().withColumn("los_hours", _los_hours())


def flag_stays(
    patient_groups: RegularGroups, acute_df: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Return the flagged stays in ``acute_df``, the distinct acute visits of ``patient_groups``.

    Adds ``los_hours``, ``readmitted_30d``, ``is_index`` and ``previous_start``.

    Each acute visit emits a start event, and each stay also emits events where its readmission
    window opens and closes. The difference in the running count of starts between those two events
    is the number of visits that began in the window.
    """
    start = F.unix_micros(START_COLUMN)
    end = F.unix_micros(END)
    window_end = end + program.return_days * MICROS_PER_DAY
    # Timestamp ties sort as window open, visit start, window close, so both bounds are inclusive.
    is_open, is_start, is_close = (F.col("mark") == position for position in range(3))
    event_times = F.posexplode(F.array(end, start, window_end)).alias("mark", "instant")
    events_df = acute_df.select("*", event_times).filter(F.col("instant").isNotNull())
    timeline_df = patient_groups.running(
        events_df,
        ["instant", "mark", END, "visit_occurrence_id"],
        started=sum_before(is_start.cast("bigint")),
        last_stay=max_before(
            F.when(is_start & end.isNotNull(), F.struct(START_COLUMN, END))
        ),
    )
    start_count = F.col("started")
    stays_df = (
        timeline_df.filter(end.isNotNull())
        .groupBy(*acute_df.columns)
        .agg(
            F.sum(F.when(is_close, start_count).when(is_open, -start_count)).alias(
                "starts_in_window"
            ),
            F.max(F.when(is_start, F.col("last_stay")[START_COLUMN])).alias(
                "previous_start"
            ),
            F.max(F.when(is_start, F.col("last_stay")[END])).alias("previous_end"),
        )
    )
    # A stay that ends at or before its start can fall in its own window; that is not a readmission.
    own_start_count = start.between(end, window_end).cast("bigint")
    return stays_df.select(
        *acute_df.columns,
        _los_hours().alias("los_hours"),
        (F.col("starts_in_window") > own_start_count)
        .cast("bigint")
        .alias("readmitted_30d"),
        _is_index(F.col("previous_end"), program).alias("is_index"),
        "previous_start",
    )


def with_onsets(
    patient_groups: RegularGroups,
    df: DataFrame,
    diagnoses: DataFrame,
    program: Program = HRRP,
) -> DataFrame:
    """Add the patient's earliest onset in each category as ``onset_<category>``."""
    onsets_df = diagnoses.groupBy(*PATIENT_KEYS).agg(
        *(
            F.min(
                F.when(
                    F.col("hrrp_category") == category.name, F.col("condition_onset")
                )
            ).alias(f"onset_{category.slug}")
            for category in program.categories
        )
    )
    return patient_groups.attach(df, onsets_df)


def is_in_category(category: Category) -> Column:
    """Return whether a stay with onset columns belongs to a category. Diagnoses never expire."""
    return F.col(f"onset_{category.slug}") <= F.col(START_COLUMN)


def is_index_in_category(category: Category) -> Column:
    """Return whether a flagged stay with onset columns is an index admission for a category.

    A category includes all of a patient's stays from its earliest onset onward. A stay is therefore
    either the first in the category, or has the same previous stay within the category as overall,
    in which case the all-cause ``is_index`` flag applies.
    """
    is_first = F.col("previous_start") < F.col(f"onset_{category.slug}")
    return is_in_category(category) & (F.col("is_index") | is_first)


def build_flagged_stays(
    visits: DataFrame, diagnoses: DataFrame | None = None, program: Program = HRRP
) -> DataFrame:
    """Return every stay with its flags, plus onset columns if ``diagnoses`` is given.

    ``diagnoses`` is the output of either function in ``wardlens.operators.categories``.
    """

    def add_flags(patient_groups: RegularGroups) -> DataFrame:
        acute_df = patient_groups.rows_of(
            filter_acute_visits(visits).select(*VISIT_COLUMNS)
        ).distinct()
        flagged_df = flag_stays(patient_groups, acute_df, program)
        return (
            flagged_df
            if diagnoses is None
            else with_onsets(patient_groups, flagged_df, diagnoses, program)
        )

    return apply_per_group(filter_acute_visits(visits), PATIENT_KEYS, add_flags)


def index_admissions(
    visits: DataFrame, diagnoses: DataFrame | None = None, program: Program = HRRP
) -> DataFrame:
    """Return index admissions without readmission flags: all-cause, or by ``diagnoses`` category."""
    stays_df = filter_stays(visits)

    def apply_washout(patient_groups: RegularGroups) -> DataFrame:
        previous_stay = max_before(F.struct(START_COLUMN, END))
        df = patient_groups.running(
            patient_groups.rows_of(stays_df).distinct(),
            _STAY_ORDER,
            before=previous_stay,
        )
        flagged_df = df.select(
            *VISIT_COLUMNS,
            _los_hours().alias("los_hours"),
            _is_index(F.col("before")[END], program).alias("is_index"),
            F.col("before")[START_COLUMN].alias("previous_start"),
        )
        return (
            flagged_df
            if diagnoses is None
            else with_onsets(patient_groups, flagged_df, diagnoses, program)
        )

    flagged_df, (id_column, *other_columns, _) = (
        apply_per_group(stays_df, PATIENT_KEYS, apply_washout),
        FLAG_COLUMNS,
    )
    if diagnoses is None:
        return flagged_df.filter("is_index").select(id_column, *other_columns)
    return category_admissions(flagged_df, program).select(
        id_column, "hrrp_category", *other_columns
    )


def readmission_flags_all_cause(
    visits: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Return one row per index admission, with a 0/1 all-cause readmission flag across hospitals."""
    return (
        build_flagged_stays(visits, program=program)
        .filter("is_index")
        .select(*FLAG_COLUMNS)
    )


def category_admissions(flagged_df: DataFrame, program: Program = HRRP) -> DataFrame:
    """Explode flagged stays with onset columns into one row per index admission and category."""
    return _explode_categories(
        flagged_df,
        {
            category.name: is_index_in_category(category)
            for category in program.categories
        },
    )


def readmission_flags_by_condition(
    visits: DataFrame, diagnoses: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Return one row per index admission and category, applying the washout within each category."""
    admissions_df = category_admissions(
        build_flagged_stays(visits, diagnoses, program), program
    )
    return admissions_df.select(FLAG_COLUMNS[0], "hrrp_category", *FLAG_COLUMNS[1:])


def condition_visits(
    visits: DataFrame, diagnoses: DataFrame, program: Program = HRRP
) -> DataFrame:
    """Return one row per stay and category diagnosed at or before the start of the stay."""
    stays_df = filter_stays(visits)
    with_onsets_df = apply_per_group(
        stays_df,
        PATIENT_KEYS,
        lambda groups: with_onsets(
            groups, groups.rows_of(stays_df).distinct(), diagnoses, program
        ),
    )
    return _explode_categories(
        with_onsets_df,
        {category.name: is_in_category(category) for category in program.categories},
    ).select(
        VISIT_COLUMNS[0],
        "hrrp_category",
        *VISIT_COLUMNS[1:],
        _los_hours().alias("los_hours"),
    )


def readmission_episodes(visits: DataFrame, program: Program = HRRP) -> DataFrame:
    """Sessionize each patient's stays into episodes to identify repeated readmissions.

    A stay starts a new episode if it begins after the readmission window of every earlier stay.
    """
    stays_df = filter_stays(visits)
    gap = F.unix_micros(START_COLUMN) - F.unix_micros("latest_end")
    is_new_episode = F.coalesce(
        gap > program.return_days * MICROS_PER_DAY, F.lit(True)
    ).cast("bigint")

    def build_episodes(patient_groups: RegularGroups) -> DataFrame:
        df = patient_groups.rows_of(stays_df).distinct()
        df = patient_groups.running(df, _STAY_ORDER, latest_end=max_before(F.col(END)))
        df = patient_groups.running(df, _STAY_ORDER, opened=sum_before(is_new_episode))
        return df.groupBy(
            *PATIENT_KEYS, (F.col("opened") + is_new_episode).alias("episode")
        ).agg(
            F.max(F.when(is_new_episode == 1, F.col("visit_occurrence_id"))).alias(
                "first_visit_id"
            ),
            F.min(START_COLUMN).alias("episode_start"),
            F.max(END).alias("episode_end"),
            F.count("*").alias("stay_count"),
            F.count_distinct("hospital_id").alias("hospital_count"),
        )

    return apply_per_group(stays_df, PATIENT_KEYS, build_episodes).select(
        "first_visit_id",
        *PATIENT_KEYS,
        "episode_start",
        "episode_end",
        "stay_count",
        "hospital_count",
    )


def _is_index(previous_end: Column, program: Program) -> Column:
    gap = F.unix_micros(START_COLUMN) - F.unix_micros(previous_end)
    return F.coalesce(gap >= (program.washout_days + 1) * MICROS_PER_DAY, F.lit(True))


def _los_hours() -> Column:
    elapsed = F.unix_micros(END) - F.unix_micros(START_COLUMN)
    return F.call_function("div", elapsed, F.lit(MICROS_PER_HOUR))


def _explode_categories(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    category_names = F.array(
        *(F.when(predicate, name) for name, predicate in predicates.items())
    )
    return df.withColumn("hrrp_category", F.explode(category_names)).filter(
        "hrrp_category IS NOT NULL"
    )
